"""Substring deduplication: remove passages that occur in an earlier document, using prefix doubling.

A word window can only be a duplicate if both its halves are. Short windows are therefore counted first, only the
duplicates are combined into candidates of twice the length, and this repeats until no candidates remain. The step
that would exceed the removal length is capped at that length, using overlapping halves: 4, 8, 13, 26, 52 and so
on. Only the first level reads the texts; a longer window's hash is computed from the hashes of its halves.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tapemill.llm.batches import annotate, sizes_to_offsets, pack, spark_schema, unpack
from tapemill.llm.tally import (
    BLOCK_BYTES,
    CELLS_SCHEMA,
    Tally,
    block_count,
    total_bytes,
)
from tapemill.llm.words import SPACE, chain, split_words
from tapemill.operators.staging import IterationCheckpointer, broadcast_if_small

_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

# Per-document state after a level, including the starts and hashes ("names") of its next-level candidates.
_STATE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "longest_repeat": pa.int64(),
        "removed_spans": _SPANS,
        "starts": pa.binary(),
        "names": pa.binary(),
        "candidates": pa.int64(),
    }
)
_DEDUPLICATED_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "kept_text": pa.string(),
        "removed_spans": _SPANS,
    }
)

# A window position packs the row index within the block into the high bits and the start word into these low bits.
_START_BITS = 32
_NAME_BYTES = 8


def _row_offsets(positions: np.ndarray, num_rows: int) -> np.ndarray:
    return np.searchsorted(positions, np.arange(num_rows + 1) << _START_BITS)


def _covered_spans(positions: np.ndarray, length: int, num_rows: int) -> pa.Array:
    """Merge the windows at the given sorted positions into a list of word spans for each row."""
    gaps = np.flatnonzero(np.diff(positions) > length)
    first_positions = np.append(positions[:1], positions[gaps + 1])
    last_positions = np.append(positions[gaps], positions[-1:])
    spans = pa.StructArray.from_arrays(
        [first_positions.astype(np.int32), last_positions.astype(np.int32) + length],
        ["start", "end"],
    )
    return pa.ListArray.from_arrays(_row_offsets(first_positions, num_rows), spans)


@dataclass(frozen=True)
class _WindowCountLevel:
    """One counting pass over windows of ``length`` words. The first level sets ``from_text`` to read the raw text."""

    length: int
    window: int
    blocks: int
    from_text: bool = False

    @property
    def next_length(self) -> int:
        return (
            min(2 * self.length, self.window)
            if self.length < self.window
            else 2 * self.length
        )

    @property
    def tally(self) -> Tally:
        return Tally(self.blocks, np.minimum, exact=self.length >= self.window)

    def run(self, df: DataFrame) -> DataFrame:
        """Run this level and return the updated per-document state."""
        blocks = df.withColumn("block", pmod("row_key", lit(self.blocks))).groupBy(
            "block"
        )
        cells = blocks.applyInArrow(
            lambda block: self._submit(block), spark_schema(CELLS_SCHEMA)
        )
        responses = self.tally.settle(cells).groupBy("block")
        return blocks.cogroup(responses).applyInArrow(
            lambda left, right: self._advance(left, right), spark_schema(_STATE_SCHEMA)
        )

    def _candidates(self, block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Return the deduplicated block and the positions and hashes of its windows."""
        if self.from_text:
            _, unique_indices = np.unique(
                np.column_stack((block["doc_id"], block["row_key"])),
                axis=0,
                return_index=True,
            )
            block = block.take(unique_indices)
            words = split_words(block["text"])
            window_starts, hashes = words.windows(words.hashes(), self.length)
            offsets = np.searchsorted(window_starts, words.bounds)
            starts = window_starts - np.repeat(words.bounds[:-1], np.diff(offsets))
        else:
            (starts, offsets), (hashes, _) = unpack(block["starts"], np.int32), unpack(
                block["names"], np.uint64
            )
        return (
            block,
            np.repeat(np.arange(len(block)) << _START_BITS, np.diff(offsets)) + starts,
            hashes,
        )

    def _owners(self, block: pa.Table, positions: np.ndarray) -> np.ndarray:
        """Return each window's ``doc_id``. Only the level that removes passages needs it; the others get zeros."""
        if self.length != self.window:
            return np.zeros(len(positions), np.int8)
        return block["doc_id"].to_numpy()[positions >> _START_BITS]

    def _submit(self, block: pa.Table) -> pa.Table:
        block, positions, hashes = self._candidates(block)
        return self.tally.submit(
            block["block"][0].as_py(), hashes, self._owners(block, positions)
        )

    def _advance(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        block, positions, hashes = self._candidates(block)
        num_rows = len(block)
        doc_ids = self._owners(block, positions)
        min_doc_ids, is_duplicate = self.tally.look_up(hashes, doc_ids, responses)
        if self.length > self.window:
            longest_repeat = block["longest_repeat"].to_numpy().copy()
            spans = block["removed_spans"].cast(_SPANS)
        else:
            longest_repeat = np.zeros(num_rows, np.int64)
            spans = _covered_spans(
                positions[min_doc_ids < doc_ids], self.length, num_rows
            )

        positions = positions[is_duplicate]
        hashes = hashes[is_duplicate]
        if self.length >= self.window:
            longest_repeat[positions >> _START_BITS] = self.length
        step = self.next_length - self.length
        left_indices = np.flatnonzero(positions[step:] == positions[:-step] + step)
        offsets = _row_offsets(positions[left_indices], num_rows)
        starts = pack(positions[left_indices].astype(np.int32), offsets)
        hashes = pack(chain(hashes[left_indices], hashes[left_indices + step]), offsets)
        state = pa.table(
            [
                block["doc_id"],
                block["row_key"],
                longest_repeat,
                spans,
                starts,
                hashes,
                np.diff(offsets),
            ],
            _STATE_SCHEMA,
        )
        return state.filter((np.diff(offsets) > 0) | (longest_repeat > 0))


def _find_repeats(
    df: DataFrame, window: int, seed_length: int, block_bytes: int, max_length: float
) -> DataFrame:
    """Run all levels and return the final state: one row per distinct document with a repeated window."""
    spark = df.sparkSession
    checkpointer = IterationCheckpointer("repeats")
    level = _WindowCountLevel(
        seed_length,
        window,
        block_count(spark, total_bytes(df, "text"), block_bytes),
        from_text=True,
    )
    state = checkpointer.stage(level.run(df))
    while level.length < max_length and (
        num_candidates := state.agg(F.sum("candidates")).first()[0]
    ):
        level = _WindowCountLevel(
            level.next_length,
            window,
            block_count(spark, num_candidates * _NAME_BYTES, block_bytes),
        )
        state = checkpointer.stage(
            level.run(state.filter("candidates > 0")).unionByName(
                state.filter("candidates = 0")
            )
        )
    return state.select("doc_id", "row_key", "longest_repeat", "removed_spans")


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the ranges, which must be disjoint and non-empty."""
    deltas = np.zeros(size + 1, np.int8)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int8).view(bool)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.RecordBatch:
    words, spans = split_words(texts), spans.cast(_SPANS).fill_null([])
    doc_offsets = words.bounds[pc.list_parent_indices(spans).to_numpy()]
    starts, ends = (
        doc_offsets + endpoint.to_numpy() for endpoint in spans.flatten().flatten()
    )
    kept_indices = np.flatnonzero(~_range_mask(starts, ends, len(words.starts)))
    bounds = np.searchsorted(kept_indices, words.bounds)

    # Include the separator after each kept word, normalized to a space.
    content = words.content.copy()
    starts = words.starts[kept_indices]
    ends = words.ends[kept_indices] + 1
    content[words.ends] = SPACE
    joined = pack(
        content[_range_mask(starts, ends, len(content))],
        sizes_to_offsets(ends - starts)[bounds],
    )
    n_words = np.diff(words.bounds)
    kept_texts = pc.ascii_rtrim(joined.view(pa.string()), " ")
    return pa.record_batch(
        [n_words, n_words - np.diff(bounds), kept_texts, spans],
        schema=_DEDUPLICATED_SCHEMA,
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    seed_length: int = 4,
    block_bytes: int = BLOCK_BYTES,
    measure: bool = True,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Matching uses the
    original input, not the text left after removal. ``seed_length`` (the initial window length) and
    ``block_bytes`` do not affect the result.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the remaining words
    joined by single spaces), ``removed_spans`` (zero-based word indices, end exclusive) and ``longest_repeat``
    (the largest of ``window``, ``2 * window``, ``4 * window``, ... at which a sequence from the document occurs
    at least twice in the corpus, or 0). With ``measure=False`` the doubling stops at ``window``, which removes
    the same words and can halve the work.

    Null text is treated as empty. Rows with a null ``doc_id`` cannot be ordered, so they are excluded from
    matching and keep all their words. Rows with the same ``doc_id`` are not deduplicated against each other, and
    duplicate rows count once. Other columns are ignored, and empty input produces empty output.
    """
    if min(window, seed_length) < 1:
        raise ValueError("window and seed must be at least one word")
    keyed_docs = docs.select(col("doc_id").cast("long"), "text").withColumn(
        "row_key", xxhash64("doc_id", "text")
    )
    max_length = math.inf if measure else window
    repeats = _find_repeats(
        keyed_docs.dropna(subset="doc_id"),
        window,
        min(seed_length, window),
        block_bytes,
        max_length,
    )
    docs_with_spans = keyed_docs.join(
        broadcast_if_small(repeats), ["doc_id", "row_key"], "left"
    ).fillna({"longest_repeat": 0})
    return annotate(
        docs_with_spans, _remove_spans, _DEDUPLICATED_SCHEMA, ["text", "removed_spans"]
    ).select("doc_id", *_DEDUPLICATED_SCHEMA.names, "longest_repeat")
