"""Build each document's set of word shingles, sorted by ascending document frequency."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tapemill.llm.batches import sizes_to_offsets, sorted_distinct, spark_schema
from tapemill.llm.tally import CELLS_SCHEMA, Tally, block_count, total_bytes
from tapemill.llm.words import split_words, rolling_hashes

_SHINGLE_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "shingles": pa.list_(pa.int64()),
        "n_probes": pa.int32(),
        "family": pa.int64(),
        "second_family": pa.int64(),
        "n_edits": pa.int32(),
    }
)


def _shingle_sets(texts: pa.ChunkedArray, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text shorter than ``shingle_size`` words is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = rolling_hashes(word_hashes, shingle_size)
    return [
        (
            sorted_distinct(shingle_hashes[start : end - shingle_size + 1])
            if end - start >= shingle_size
            else rolling_hashes(word_hashes[start:end], end - start)
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


@dataclass(frozen=True)
class _ShingleRanker:
    size: int
    threshold: Fraction
    tally: Tally

    def submit(self, block: pa.Table) -> pa.Table:
        shingles = np.concatenate(_shingle_sets(block["text"], self.size))
        return self.tally.submit(
            block["block"][0].as_py(), shingles, np.ones(len(shingles), np.int8)
        )

    def rank(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        sets = _shingle_sets(block["text"], self.size)
        sizes = [len(shingles) for shingles in sets]
        doc_freqs, _ = self.tally.look_up(
            np.concatenate(sets), np.ones(sum(sizes), np.int8), totals
        )
        ranked = map(
            self._rarest_first, sets, np.split(doc_freqs, sizes_to_offsets(sizes)[1:-1])
        )
        return pa.table(
            [block["doc_id"], block["text_hash"], sizes, *map(list, zip(*ranked))],
            _SHINGLE_SETS_SCHEMA,
        )

    def _rarest_first(self, shingles: np.ndarray, doc_freqs: np.ndarray) -> tuple:
        max_missing = len(shingles) - math.ceil(self.threshold * len(shingles))
        n_unshared = int(np.count_nonzero(doc_freqs == 1))
        if n_unshared > max_missing or not len(shingles):
            return xxhash.xxh3_128_digest(shingles), *[None] * 5
        order = np.argsort(doc_freqs, kind="stable")
        # Edits are rarer than this and boilerplate is more frequent, so both are excluded from the family keys.
        typical_freq = doc_freqs[order[max_missing]]
        signed = shingles.view(np.int64)
        is_edit = 2 * doc_freqs <= typical_freq
        core = signed[~is_edit & (doc_freqs < 2 * typical_freq)]
        digest = xxhash.xxh3_128_digest(shingles[doc_freqs > 1], seed=len(shingles))
        return (
            digest,
            signed[order[n_unshared:]],
            max_missing + 1 - n_unshared,
            core.min(),
            core.max(),
            is_edit.sum(),
        )


def ranked_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``text_hash``, ``n_shingles`` and a 128-bit ``digest``.

    Sets share a digest if they are equal, or have the same size and differ only in shingles unique to their document,
    such as copies with different serial numbers. Such sets have the same similarity to any other set.

    The other five columns are null if a set has too many unshared shingles to reach the Jaccard ``threshold`` with
    any other. ``shingles`` lists those shared with other documents, rarest first. Any matching set contains one of
    the first ``n_probes`` (prefix filtering). ``family`` and ``second_family`` are MinHash values that similar sets
    are likely to share, and ``n_edits`` counts the shingles that are much rarer than those.
    """
    hashed_docs = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )
    n_blocks = block_count(docs.sparkSession, total_bytes(hashed_docs, "text"))
    ranker = _ShingleRanker(shingle_size, threshold, Tally(n_blocks))
    blocks = hashed_docs.withColumn(
        "block", pmod(xxhash64("doc_id", "text_hash"), lit(n_blocks))
    ).groupBy("block")
    partial_counts = blocks.applyInArrow(
        lambda block: ranker.submit(block), spark_schema(CELLS_SCHEMA)
    )
    global_counts = ranker.tally.settle(partial_counts).groupBy("block")
    return blocks.cogroup(global_counts).applyInArrow(
        lambda block, totals: ranker.rank(block, totals),
        spark_schema(_SHINGLE_SETS_SCHEMA),
    )
