"""Corpus-wide aggregation by shingle or window hash, shuffling only a few bytes per hash.

One row per shingle would shuffle several times the corpus size. Instead, documents are partitioned into *blocks*
of bounded size. Each block pre-aggregates its hashes and emits one packed row (a *cell*) per *bucket* of the hash
range, so even a hash that occurs in every document is shuffled only once per block. Each bucket sends a block a
*response* with the totals of only those hashes that also occur in other blocks.

A block sends to at most ``fan_out`` buckets, and a bucket receives from at most that many blocks; otherwise cells
would shrink to single hashes. With more blocks, each group of ``fan_out`` blocks (a ``team``) gets its own buckets,
which act as the blocks of another aggregation level with finer buckets. One level handles 64 GB of text, and two
handle a petabyte.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tapemill.functions.clock import integer_divide
from tapemill.llm.batches import pack, run_starts, spark_schema, unpack

BLOCK_BYTES = 2**22

CELLS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "totals": pa.binary(),
    }
)

_LOW_BITS = np.uint64(2**32 - 1)


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the total size in bytes of a string or binary column."""
    return df.agg(F.sum(octet_length(column))).first()[0] or 0


def block_count(
    spark: SparkSession, size_bytes: int, block_bytes: int = BLOCK_BYTES
) -> int:
    """Return the number of blocks needed for ``size_bytes``, with at least one per core."""
    return max(
        math.ceil(size_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )


@dataclass(frozen=True)
class Tally:
    """Aggregates integers by hash across ``blocks`` blocks, using a ufunc such as ``np.add`` or ``np.minimum``.

    Unless ``exact`` is set, hashes are compared only by bucket and low 32 bits. About one hash in 7,000 then
    collides with another, so counts are upper bounds: suitable for pruning, but not for final decisions. ``ranges``
    is the number of buckets in the previous aggregation level.
    """

    blocks: int
    combine: np.ufunc = np.add
    exact: bool = False
    fan_out: int = 2**14
    ranges: int = 1

    def submit(self, block_id: int, hashes: np.ndarray, values: np.ndarray) -> pa.Table:
        """Pre-aggregate one block's values by hash into ``CELLS_SCHEMA`` rows."""
        keys = self._keys(hashes)
        order, group_starts, totals = self._total(keys, values)
        keys = keys[order[group_starts]]
        buckets = (self._bucket(keys) if self._sends_whole_hashes else keys >> 32).view(
            np.int64
        )
        cell_starts = run_starts(buckets)
        return self._cells(
            np.full(len(cell_starts), block_id),
            buckets[cell_starts],
            keys,
            totals,
            np.append(cell_starts, len(keys)),
        )

    def settle(self, cells: DataFrame) -> DataFrame:
        """Merge the submitted partial aggregates and return the responses, keyed by ``block``."""
        schema = spark_schema(CELLS_SCHEMA)
        buckets = cells.withColumn(
            "team", integer_divide(col("block"), self.fan_out)
        ).groupBy("team", "bucket")
        if self.blocks <= self.fan_out:
            return buckets.applyInArrow(
                lambda bucket_cells: self._answer(bucket_cells), schema
            )
        next_level_responses = self._next_hop.settle(
            buckets.applyInArrow(
                lambda bucket_cells: self._pass_on(bucket_cells), schema
            )
        )
        next_level_responses = next_level_responses.withColumn(
            "range", integer_divide(col("bucket"), self._next_hop._width)
        )
        cogrouped = buckets.cogroup(next_level_responses.groupBy("block", "range"))
        return cogrouped.applyInArrow(
            lambda bucket_cells, responses: self._pass_back(bucket_cells, responses),
            schema,
        )

    def look_up(
        self, hashes: np.ndarray, values: np.ndarray, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the corpus-wide total of each hash a block submitted, and whether it occurs more than once."""
        keys = self._keys(hashes)
        order, group_starts, totals = self._total(keys, values)
        group_sizes = np.diff(group_starts, append=len(keys))
        shared_keys, shared_totals, offsets = self._entries(responses)
        if not self._sends_whole_hashes:
            shared_keys = (
                np.repeat(
                    responses["bucket"].to_numpy().view(np.uint64) << 32,
                    np.diff(offsets),
                )
                | shared_keys
            )
        shared_indices = np.searchsorted(keys[order[group_starts]], shared_keys)
        is_duplicate = group_sizes > 1
        totals[shared_indices], is_duplicate[shared_indices] = shared_totals, True
        group_ids = _inverse_indices(order, group_sizes)
        return totals[group_ids], is_duplicate[group_ids]

    @property
    def _width(self) -> int:
        return min(self.blocks, self.fan_out)

    @property
    def _next_hop(self) -> "Tally":
        return replace(
            self,
            blocks=math.ceil(self.blocks / self.fan_out),
            ranges=self.ranges * self._width,
        )

    @property
    def _sends_whole_hashes(self) -> bool:
        return self.exact or self.blocks > self.fan_out

    @property
    def _key_type(self) -> type:
        return np.uint64 if self._sends_whole_hashes else np.uint32

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * np.uint64(self.ranges * self._width) >> 32

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return the aggregation key of each hash. Sorting the keys groups them by bucket."""
        return (
            hashes
            if self._sends_whole_hashes
            else self._bucket(hashes) << 32 | hashes & _LOW_BITS
        )

    def _total(
        self, keys: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        group_starts = run_starts(keys[order])
        return (
            order,
            group_starts,
            self.combine.reduceat(values[order], group_starts, dtype=np.int64),
        )

    def _answer(self, cells: pa.Table) -> pa.Table:
        keys, values, _ = self._entries(cells)
        order, group_starts, totals = self._total(keys, values)
        group_sizes = np.diff(group_starts, append=len(keys))
        group_ids = _inverse_indices(order, group_sizes)
        return self._replies(cells, totals[group_ids], (group_sizes > 1)[group_ids])

    def _pass_on(self, cells: pa.Table) -> pa.Table:
        keys, values, _ = self._entries(cells)
        return self._next_hop.submit(cells["team"][0].as_py(), keys, values)

    def _pass_back(self, cells: pa.Table, responses: pa.Table) -> pa.Table:
        keys, values, _ = self._entries(cells)
        return self._replies(cells, *self._next_hop.look_up(keys, values, responses))

    def _replies(
        self, cells: pa.Table, totals: np.ndarray, is_shared: np.ndarray
    ) -> pa.Table:
        keys, _, offsets = self._entries(cells)
        shared_indices = np.flatnonzero(is_shared)
        offsets = np.searchsorted(shared_indices, offsets)
        responses = self._cells(
            cells["block"],
            cells["bucket"],
            keys[shared_indices],
            totals[shared_indices],
            offsets,
        )
        return responses.filter(np.diff(offsets) > 0)

    def _entries(self, cells: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack cells into flat key and total arrays, plus per-cell offsets."""
        keys, offsets = unpack(cells["keys"], self._key_type)
        return keys, unpack(cells["totals"], np.int64)[0], offsets

    def _cells(
        self, blocks, buckets, keys: np.ndarray, totals: np.ndarray, offsets: np.ndarray
    ) -> pa.Table:
        return pa.table(
            [
                blocks,
                buckets,
                pack(keys.astype(self._key_type), offsets),
                pack(totals, offsets),
            ],
            CELLS_SCHEMA,
        )


def _inverse_indices(order: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Map each key, in its original order, to its index among the sorted distinct keys."""
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return group_ids
