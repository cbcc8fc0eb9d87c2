"""Pack tokenized documents into fixed-length training sequences, splitting documents only when necessary."""

import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tapemill.llm.batches import sizes_to_offsets, pack, spark_schema
from tapemill.llm.bin_completion import complete_bins
from tapemill.llm.tokenizing import Encoder
from tapemill.operators.numbering import ROW_NO, with_consecutive_row_number
from tapemill.operators.staging import stage

CAPACITY = 1024

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PLACEMENTS_SCHEMA = pa.schema(
    {"key": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
)
_PIECES_PER_BATCH = 1024


def _split_token_ids(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    eos_id: int,
) -> pa.Table:
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = np.arange(len(doc_index)) - sizes_to_offsets(piece_counts)[doc_index]
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    packed_ids = pack(
        np.insert(token_ids, offsets[1:], eos_id), sizes_to_offsets(end - start)
    )
    return pa.table(
        [doc_ids.take(doc_index), piece_index, start, end - start, packed_ids],
        _PIECES_SCHEMA,
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Only a document's first piece can be shorter than ``capacity``.
    ``tokenizer_file`` is read on the driver and defaults to ``byte_bpe_50k.json`` in the directory
    given by the ``TOKENIZER_DIR`` environment variable.

    A null or empty text produces one piece containing only ``eos_id``. Duplicate rows and rows with a null ``doc_id``
    are processed like any other. Other columns are ignored, and empty input produces empty output.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(broadcast_tokenizer.value)
            pieces = _split_token_ids(
                batch["doc_id"], *encoder.encode(batch["text"]), capacity, eos_id
            )
            yield from pieces.to_batches(_PIECES_PER_BATCH)

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, spark_schema(_PIECES_SCHEMA)
    )


def _place(
    shard: pa.Table, n_shards: int, capacity: int, steps_per_piece: int
) -> pa.Table:
    shard = shard.sort_by(ROW_NO)
    lengths = shard["length"].to_pylist()
    if not (lengths[0] or 0) > 0 or lengths[-1] > capacity:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    bins = complete_bins(lengths, capacity, steps_per_piece * len(lengths))
    piece_counts = [len(items) for items in bins]
    sizes = np.concatenate(bins)
    bin_ids = np.repeat(np.arange(len(bins)), piece_counts)
    prefix_sums = sizes_to_offsets(sizes)
    offsets = prefix_sums[:-1] - prefix_sums[sizes_to_offsets(piece_counts)[bin_ids]]
    length_order = np.argsort(sizes, kind="stable")
    sequence_ids = bin_ids * n_shards + shard["shard"][0].as_py()
    return pa.table(
        [shard["key"], sequence_ids[length_order], offsets[length_order]],
        _PLACEMENTS_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    shard_pieces: int = 8192,
    steps_per_piece: int = 2,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, contiguous from 0, using the fewest sequences found.

    Pieces are sorted by length and assigned round-robin to shards of at most ``shard_pieces``, so each shard has the
    corpus's length distribution and packing it independently costs only about one extra sequence. Shards are packed
    by bin completion, which tries at most ``steps_per_piece`` completions per piece and is never worse than best fit.

    All columns are kept; existing ``sequence_id`` and ``offset`` columns are replaced. Ties in ``length`` are broken by
    ``doc_id`` and ``piece``, so the result does not depend on partitioning. Duplicate rows are placed separately, and
    empty input produces empty output. A length that is null or outside 1 to ``capacity`` raises an error.
    """
    keyed_pieces = stage(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("key")
        ),
        "pieces",
    )
    sort_cols = ["length", "doc_id", "piece"]
    ranked, n_pieces = with_consecutive_row_number(
        keyed_pieces.select("key", *(f"row.{name}" for name in sort_cols)), sort_cols
    )
    n_shards = max(math.ceil(n_pieces / shard_pieces), 1)
    sharded = ranked.select(
        "key", "length", ROW_NO, (col(ROW_NO) % n_shards).alias("shard")
    )
    # The rows are small but expensive to pack, so adaptive query execution must not coalesce their partitions.
    n_partitions = min(
        n_shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    grouped = sharded.repartition(n_partitions, "shard").groupBy("shard")
    placements = grouped.applyInArrow(
        lambda shard: _place(shard, n_shards, capacity, steps_per_piece),
        spark_schema(_PLACEMENTS_SCHEMA),
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in pieces.columns
        if name not in ("sequence_id", "offset")
    ]
    return keyed_pieces.join(placements, "key").select(
        *passthrough_cols, "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``pack_pieces`` sequence: concatenated ``ids``, plus per-piece ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    output_cols = (
        concatenated_ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", *output_cols)
    )


def packing_plan(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize, split and pack the documents, replacing each piece's token ids with the checksum ``ids_crc32``.

    This is sufficient for a data loader that tokenizes the texts itself, which can verify its ids against the checksum.
    """
    pieces = tokenize_and_split(docs, tokenizer_file, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )
