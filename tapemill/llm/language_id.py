"""Language identification with one Bloom filter of character n-grams per language.

The filters are stored bit-sliced: a slot holds one bit for each language, so the AND of an n-gram's slots is
the bitmask of all languages that contain it.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, explode, shiftright

from tapemill.llm.batches import (
    annotate_texts,
    iter_chunk_slices,
    run_starts,
    spark_schema,
)
from tapemill.llm.bitmaps import collect_bitmap, is_set
from tapemill.llm.words import CharNormalizer, chain, plain_character
from tapemill.operators.staging import stage

UNDETERMINED = "und"

_SLOT_BITS = 20
_SLOTS = 2**_SLOT_BITS
_PROBES = 3
_COUNTS_SCHEMA = pa.schema(
    {"language": pa.int32(), "gram": pa.int64(), "uses": pa.int64()}
)
_PREDICTION_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})

# Row m holds the eight bits of the byte m.
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def _normalize_character(character: str) -> str:
    return (
        " "
        if character.isnumeric() and not character.isalpha()
        else plain_character(character)
    )


def _hash_ngrams(
    text: str, normalizer: CharNormalizer, orders: Sequence[int]
) -> np.ndarray:
    """Hash every n-gram of the text's lowercased letters and word separators."""
    code_points = normalizer.code_points(text).astype(np.uint64)
    hashes = np.ones(len(code_points) + 1, np.uint64)
    ngrams = []
    for order in range(1, max(orders) + 1):
        hashes = chain(hashes[:-1], code_points[order - 1 :])
        if order in orders:
            ngrams.append(hashes)
    return np.concatenate(ngrams)


def _slots(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    return (
        ngrams.view(np.int64) >> probe * _SLOT_BITS & _SLOTS - 1
        for probe in range(_PROBES)
    )


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, ordered by descending language frequency.

    Bit ``l % 8`` of ``masks[l // 8, slot]`` belongs to language ``l``.
    """

    languages: Sequence[str]
    orders: Sequence[int]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the fraction of n-grams found in each language's filter, corrected for its false positive rate."""
        masks = np.bitwise_and.reduce(
            [self.masks.take(slots, axis=1) for slots in _slots(ngrams)]
        )
        popcounts = np.concatenate(
            [np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in masks]
        )
        hit_rates = popcounts[: len(self.languages)] / max(len(ngrams), 1)
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )


def _count_ngrams(
    examples: DataFrame, languages: Sequence[str], orders: Sequence[int]
) -> DataFrame:
    language_ids = {
        language: language_id for language_id, language in enumerate(languages)
    }

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalizer = CharNormalizer(_normalize_character)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                ngrams_by_language = defaultdict(list)
                for row in batch[chunk].to_pylist():
                    ngrams_by_language[language_ids[row["lang"]]].append(
                        _hash_ngrams(row["text"], normalizer, orders)
                    )
                for language_id, ngram_arrays in ngrams_by_language.items():
                    ngrams = np.concatenate(ngram_arrays).view(np.int64)
                    ngrams.sort()
                    starts = run_starts(ngrams)
                    frequencies = np.diff(starts, append=len(ngrams))
                    yield pa.record_batch(
                        [
                            np.full(len(starts), language_id),
                            ngrams[starts],
                            frequencies,
                        ],
                        _COUNTS_SCHEMA,
                    )

    partial_counts = examples.mapInArrow(
        count_partition_ngrams, spark_schema(_COUNTS_SCHEMA)
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))


def _build_bloom_bitmap(ngrams: DataFrame, n_languages: int) -> np.ndarray:
    """Build a single bitmap that concatenates the Bloom filters of all languages."""
    probes = [
        shiftright("gram", probe * _SLOT_BITS).bitwiseAND(_SLOTS - 1)
        for probe in range(_PROBES)
    ]
    slots = explode(
        array(*[col("language").cast("long") * _SLOTS + slot for slot in probes])
    )
    return collect_bitmap(ngrams.select(slots.alias("slot")), n_languages * _SLOTS)


def train_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (1, 3, 5),
    min_share: float = 5e-6,
    max_languages: int = 2048,
) -> LanguageFilters:
    """Build the filters from all documents with a non-null ``text`` and ``lang``.

    A language's filter contains the n-grams whose relative frequency in that language is at least ``min_share``. This
    keeps quotations and mislabelled documents from saturating the filters as the corpus grows, and caps each filter at
    ``1 / min_share`` entries. Each filter takes 128 KB on every executor, so more than ``max_languages`` distinct
    ``lang`` values raise ``ValueError``; such a column is unlikely to hold language labels.
    """
    examples = docs.select("lang", "text").dropna()
    doc_counts = examples.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in doc_counts.take(max_languages + 1)]
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    ngram_counts = stage(_count_ngrams(examples, languages, orders), "language-grams")
    min_counts = ngram_counts.groupBy("language").agg(
        (F.sum("uses") * min_share).alias("floor")
    )
    frequent_ngrams = (
        ngram_counts.join(broadcast(min_counts), "language")
        .filter("uses >= floor")
        .select("language", "gram")
    )
    masks = np.zeros((-(-len(languages) // 8), _SLOTS), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    bitmap = _build_bloom_bitmap(frequent_ngrams, len(languages))
    for language_id in range(len(languages)):
        bits = is_set(bitmap, language_id * _SLOTS + np.arange(_SLOTS)).astype(np.uint8)
        masks[language_id // 8] |= bits << language_id % 8
        false_positive_rates[language_id] = bits.mean() ** _PROBES
    return LanguageFilters(languages, tuple(orders), masks, false_positive_rates)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred``, the language matching the largest fraction of n-grams in the full ``text``, and its ``score``.

    Ties go to the language with more training documents. Texts that are null or have no letters get ``und`` and 0, as
    do all texts if the model has no languages. Every row, including duplicates, is scored independently and kept.
    Existing columns with either output name are replaced, and empty input produces empty output.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(vars(filters))
    normalizer = CharNormalizer(_normalize_character)

    def predict_language(text: str) -> tuple[str, float]:
        model = LanguageFilters(**broadcast_filters.value)
        if not model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        scores = model.shares(_hash_ngrams(text, normalizer, model.orders))
        return model.languages[scores.argmax()], scores.max()

    return annotate_texts(docs, predict_language, _PREDICTION_SCHEMA)
