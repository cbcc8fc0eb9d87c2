"""Benchmark contamination detection using greedy string tiling, which also finds fragmented and reordered items.

A tile consists of *seeds*: n-grams of ``min_match`` words shared by a document and an item. A fixed-size bitmap
first filters each document down to the spans that may contain seeds. These are joined with the items' seeds, and
only pairs with enough total or consecutive seeds are tiled. The benchmark is never collected to the driver, so it
can be of any size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from tapemill.llm.batches import (
    annotate,
    iter_chunk_slices,
    sorted_distinct,
    spark_schema,
)
from tapemill.llm.bitmaps import collect_bitmap, is_set
from tapemill.llm.tiling import greedy_tiles
from tapemill.llm.words import (
    CharNormalizer,
    TokenizedTexts,
    plain_character,
    split_words,
)
from tapemill.operators.staging import broadcast_if_small, stage

_BITMAP_BITS = 26
_COMMON_SEED_USES = 8

_HASHES = pa.list_(pa.int64())
_ITEMS_SCHEMA = pa.schema({"item_words": _HASHES, "seeds": _HASHES})
_CANDIDATE_DOCS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "places": _HASHES,
        "words": _HASHES,
        "seeds": _HASHES,
    }
)
_TILE = pa.struct({"item_start": pa.int32(), "start": pa.int32(), "length": pa.int32()})


def _row_key(id_col: str) -> Column:
    return xxhash64(col(id_col).cast("long"), "text")


def _split_normalized_words(
    texts: pa.Array, normalizer: CharNormalizer
) -> TokenizedTexts:
    return split_words(
        pa.array([normalizer(text or "") for text in texts.to_pylist()], pa.string())
    )


def _hash_items(texts: pa.Array, min_match: int) -> pa.RecordBatch:
    words = _split_normalized_words(texts, CharNormalizer(plain_character))
    starts, seeds = words.windows(hashes := words.hashes(), min_match)
    item_words = pa.ListArray.from_arrays(words.bounds, hashes.view(np.int64))
    item_seeds = pa.ListArray.from_arrays(
        np.searchsorted(starts, words.bounds), seeds.view(np.int64)
    )
    return pa.record_batch([item_words, item_seeds], schema=_ITEMS_SCHEMA)


def _seed_bitmap(items: DataFrame) -> np.ndarray:
    """Build an 8 MB bitmap of all item seeds, indexed by the leading bits of each seed's hash."""
    slots = items.select(explode("seeds").alias("seed"))
    slots = slots.select(shiftrightunsigned("seed", 64 - _BITMAP_BITS).alias("slot"))
    return collect_bitmap(slots, 2**_BITMAP_BITS)


def _extract_candidate_spans(
    docs: pa.RecordBatch, bitmap: np.ndarray, min_match: int, normalizer: CharNormalizer
) -> pa.RecordBatch:
    """Return documents with bitmap hits: the matching ``seeds``, their ``words`` and word positions (``places``)."""
    words = _split_normalized_words(docs["text"], normalizer)
    starts, seeds = words.windows(hashes := words.hashes(), min_match)
    slots = (seeds >> 64 - _BITMAP_BITS).view(np.int64)
    hits = np.flatnonzero(is_set(bitmap, slots))
    starts = starts[hits]
    seeds = seeds[hits].view(np.int64)
    positions = sorted_distinct(np.add.outer(starts, np.arange(min_match)).ravel())
    offsets = np.searchsorted(positions, words.bounds)
    list_columns = [
        pa.ListArray.from_arrays(
            offsets, positions - np.repeat(words.bounds[:-1], np.diff(offsets))
        ),
        pa.ListArray.from_arrays(offsets, hashes[positions].view(np.int64)),
        pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), seeds),
    ]
    return pa.record_batch(
        [docs["doc_id"], docs["row_key"], *list_columns], schema=_CANDIDATE_DOCS_SCHEMA
    ).filter(np.diff(offsets) > 0)


def _find_candidate_documents(
    docs: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    bitmap = docs.sparkSession.sparkContext.broadcast(_seed_bitmap(items))

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer = CharNormalizer(plain_character)
        for batch in batches:
            yield from (
                _extract_candidate_spans(
                    batch[chunk], bitmap.value, min_match, normalizer
                )
                for chunk in iter_chunk_slices(batch["text"])
            )

    keyed_docs = docs.select(
        col("doc_id").cast("long"), _row_key("doc_id").alias("row_key"), "text"
    )
    return keyed_docs.mapInArrow(
        extract_spans, spark_schema(_CANDIDATE_DOCS_SCHEMA)
    ).dropDuplicates(["row_key"])


def _find_candidate_pairs(
    candidate_docs: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    """Find document-item pairs whose shared seeds could cover the item's required word count (``needs``).

    A prefix shared by thousands of items would pair them all with every document containing it. To avoid this
    fan-out, an item's common seeds are assumed to match and skip the join, unless they alone meet the threshold.
    """
    seeds = items.select(
        "item_key", "needs", posexplode("seeds").alias("place", "seed")
    )
    common_flags = seeds.groupBy("seed").agg(
        (count("*") > _COMMON_SEED_USES).alias("common")
    )
    seeds = seeds.join(common_flags, "seed")
    word_positions = transform(
        collect_set("place"), lambda start: sequence(start, start + min_match - 1)
    )
    covered_count = size(array_distinct(flatten(word_positions)))
    assumed_coverage = (
        seeds.filter("common")
        .groupBy("item_key", "needs")
        .agg(covered_count.alias("granted"))
        .filter("granted < needs")
    )
    seeds = seeds.join(assumed_coverage.drop("needs"), "item_key", "left").filter(
        "NOT common OR granted IS NULL"
    )

    matches = candidate_docs.select(
        "row_key", explode(array_distinct("seeds")).alias("seed")
    ).join(seeds, "seed")
    pairs = matches.groupBy("row_key", "item_key", "needs", "granted").agg(
        covered_count.alias("covered")
    )
    return pairs.filter("covered + coalesce(granted, 0) >= needs").select(
        "row_key", "item_key"
    )


def _pairs_with_long_run(
    candidate_docs: DataFrame, items: DataFrame, run_length: int
) -> DataFrame:
    """Find document-item pairs that share ``run_length`` consecutive seeds.

    The join key is a hash of the whole run, so shorter phrases common to many items produce no pairs.
    """
    starts = sequence(lit(1), size("seeds") - run_length + 1)
    run_hashes = array_distinct(
        transform(starts, lambda start: xxhash64(F.slice("seeds", start, run_length)))
    )
    doc_runs, item_runs = (
        df.filter(size("seeds") >= run_length).select(
            key, explode(run_hashes).alias("run")
        )
        for df, key in ((candidate_docs, "row_key"), (items, "item_key"))
    )
    return doc_runs.join(item_runs, "run").select("row_key", "item_key")


def _tile_item(
    item_words: list[int], positions: list[int], words: list[int], min_match: int
) -> list[tuple[int, int, int]]:
    """Tile an item against a document's candidate spans, separated by None so that no tile crosses a gap."""
    tokens, source_positions = [], []
    for (previous, position), word in zip(pairwise([-1, *positions]), words):
        gap = [None] * (position > previous + 1)
        tokens += [*gap, word]
        source_positions += [*gap, position]
    return sorted(
        (i, source_positions[j], length)
        for i, j, length in greedy_tiles(item_words, tokens, min_match)
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_match: int = 4,
    min_words: int = 10,
    long_match: int = 13,
) -> DataFrame:
    """Find each pair of a document and a ``benchmark`` item (``item_id``, ``text``) that it leaks.

    Words are case-insensitive runs of letters and digits. Tiles of at least ``min_match`` words must cover
    ``min_coverage`` of the item's words and at least ``min_words`` words (all of them for shorter items). A single
    tile of ``long_match`` words is sufficient regardless of the item's length.

    Returns ``doc_id``, ``item_id``, ``coverage``, ``tiles`` (zero-based word positions) and ``row_key``, a hash of
    the document's id and text. Null or empty texts and items shorter than ``min_match`` words never match. Null
    ids are preserved, and duplicate rows in either input count once. Other columns are ignored, and an empty input
    produces no rows.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a match needs at least one word, and the coverage must be above 0 and at most 1"
        )
    items = benchmark.select(
        "item_id", "text", _row_key("item_id").alias("item_key")
    ).distinct()
    items = annotate(
        items, partial(_hash_items, min_match=min_match), _ITEMS_SCHEMA
    ).drop("text")
    word_count = size("item_words")
    required_count = greatest(
        ceil(F.round(word_count * min_coverage, 9)), least(word_count, lit(min_words))
    )
    items = stage(items.withColumn("needs", required_count), "benchmark-seeds")
    candidate_docs = stage(
        _find_candidate_documents(docs, items, min_match), "seeded-stretches"
    )

    @arrow_udf("array<struct<item_start: int, start: int, length: int>>")
    def tile(item_words: pa.Array, positions: pa.Array, words: pa.Array) -> pa.Array:
        pairs = zip(item_words, positions, words)
        return pa.array(
            [
                _tile_item(*(field.values.tolist() for field in pair), min_match)
                for pair in pairs
            ],
            pa.list_(_TILE),
        )

    long_run_pairs = _pairs_with_long_run(
        candidate_docs, items, max(long_match - min_match + 1, 1)
    )
    pairs = (
        _find_candidate_pairs(candidate_docs, items, min_match)
        .union(long_run_pairs)
        .distinct()
    )
    pairs = pairs.join(items, "item_key").join(candidate_docs, "row_key")
    tiled_pairs = pairs.withColumn(
        "tiles", tile.asNondeterministic()("item_words", "places", "words")
    )
    covered_count = aggregate(
        "tiles.length", lit(0), lambda total, length: total + length
    )
    leaks = tiled_pairs.filter(
        (covered_count >= col("needs")) | (array_max("tiles.length") >= long_match)
    )
    return leaks.select(
        "doc_id",
        "item_id",
        (covered_count / word_count).alias("coverage"),
        "tiles",
        "row_key",
    )


def _with_leaks(docs: DataFrame, benchmark: DataFrame, **thresholds) -> DataFrame:
    """Wrap each input row in a ``row`` struct and left-join its leak summary."""
    best_item_id = F.min(struct((-col("coverage")).alias("lack"), "item_id"))["item_id"]
    aggregates = (
        count("*").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    leaks = stage(
        find_leaks(docs, benchmark, **thresholds).groupBy("row_key").agg(*aggregates),
        "leaks",
    )
    keyed_docs = docs.select(
        _row_key("doc_id").alias("row_key"), struct("*").alias("row")
    )
    return keyed_docs.join(broadcast_if_small(leaks), "row_key", "left").fillna(
        {"n_items": 0, "coverage": 0.0}
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **thresholds) -> DataFrame:
    """Flag documents that leak benchmark items.

    Returns one row per input row: ``doc_id``, ``contaminated``, the number of leaked items (``n_items``), and the
    ``item_id`` and ``coverage`` of the best-covered item (lowest id on a tie; null and 0 for a clean document).

    See ``find_leaks`` for ``thresholds`` and edge-case handling.
    """
    contaminated = (col("n_items") > 0).alias("contaminated")
    return _with_leaks(docs, benchmark, **thresholds).select(
        "row.doc_id", contaminated, "n_items", "item_id", "coverage"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **thresholds) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a benchmark item, preserving all columns."""
    return (
        _with_leaks(docs, benchmark, **thresholds).filter("n_items = 0").select("row.*")
    )
