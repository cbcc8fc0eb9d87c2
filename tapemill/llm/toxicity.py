"""Toxicity scoring with a weighted lexicon, extended to the corpus's languages using labelled documents."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    flatten,
    floor,
    inline,
    least,
    lit,
    log,
    log2,
    sort_array,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from tapemill.llm.batches import annotate_texts, iter_chunk_slices, spark_schema
from tapemill.llm.toxic_terms import (
    EXCEPTIONS,
    SEED_TERMS,
    TermMatcher,
    Deobfuscator,
    with_spaced_variants,
)
from tapemill.operators.staging import broadcast_if_small, stage

REJECT_SCORE = 0.7

# Smoothing added to every word count, so that a single match does not get a short text rejected.
_PADDING_WORDS = 500
_STEM_LENGTHS = range(4, 9)
_VOTES_PER_DOCUMENT = 3
_SEED_EVIDENCE = 2
_STEPS_PER_DOUBLING = 8

_TOXIC_RATE_SCHEMA = pa.schema(
    {"toxic_rate": pa.float64(), "toxic_terms": pa.list_(pa.string())}
)
_COUNTS_SCHEMA = pa.schema(
    {"term": pa.string(), "toxic": pa.int64(), "clean": pa.int64()}
)
_WORD_COUNTS_SCHEMA = pa.schema(
    {"uses": pa.list_(pa.struct({"word": pa.string(), "times": pa.int32()}))}
)


def normalize_terms(terms: Mapping[str, float]) -> dict[str, float]:
    """Normalize plain words and phrases to the form ``Lexicon`` expects, keeping their weights."""
    return dict(zip(map(Deobfuscator(), terms), terms.values()))


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted phrases, and the rejection threshold in weight per word."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: normalize_terms(SEED_TERMS)
    )
    exceptions: Sequence[str] = EXCEPTIONS
    reject_rate: float = 0.002


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``toxic_terms`` (matches in the full ``text``), ``toxic_rate`` (their weight per word) and ``score``.

    The score increases with the rate from 0 towards 1, and equals ``REJECT_SCORE`` at the lexicon's ``reject_rate``.
    Null or empty text scores 0. Every row is scored independently and kept, including duplicates. Existing columns
    with these three names are overwritten, and empty input produces empty output.
    """
    normalize = Deobfuscator()
    matcher = TermMatcher(with_spaced_variants(lexicon.weights), lexicon.exceptions)

    def compute_toxic_rate(text: str) -> tuple[float, list[str]]:
        matches = matcher.matches(normalized_text := normalize(text))
        smoothed_length = normalized_text.count(" ") - 1 + _PADDING_WORDS
        return sum(weight for weight, _ in matches) / smoothed_length, sorted(
            {term.strip() for _, term in matches}
        )

    score = 1 - F.pow(lit(1 - REJECT_SCORE), col("toxic_rate") / lexicon.reject_rate)
    return annotate_texts(docs, compute_toxic_rate, _TOXIC_RATE_SCHEMA).withColumn(
        "score", score
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``REJECT_SCORE``, with all columns unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), lexicon)
    return scored.filter(col("score") < REJECT_SCORE).select("row.*")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and clean document frequencies of every word and stem, per chunk."""
    normalize = Deobfuscator()
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            toxic_counts, total_counts = Counter(), Counter()
            for row in batch[chunk].to_pylist():
                words = set(normalize(row["text"]).split())
                terms = {
                    f" {word[:length]}"
                    for word in words
                    for length in _STEM_LENGTHS
                    if length < len(word)
                }
                terms.update(f" {word} " for word in words)
                total_counts.update(terms)
                toxic_counts.update(terms if row["toxic"] else ())
            toxic_freqs = np.array(
                [toxic_counts.get(term, 0) for term in total_counts], np.int64
            )
            yield pa.record_batch(
                [
                    list(total_counts),
                    toxic_freqs,
                    np.fromiter(total_counts.values(), np.int64) - toxic_freqs,
                ],
                _COUNTS_SCHEMA,
            )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return a term's log-likelihood ratio against the null hypothesis that its documents are toxic at ``base_rate``."""
    doc_count = col("toxic") + col("clean")
    class_rates = (("toxic", base_rate), ("clean", 1 - base_rate))
    return sum(
        coalesce(col(name) * log(col(name) / (doc_count * rate)), lit(0.0))
        for name, rate in class_rates
    )


def _with_stems(term: Column) -> Column:
    """Return an array of the term (a word or stem) and the shorter stems that are prefixes of it."""
    term_length = F.length(trim(term))
    stems = (
        when(term_length > length, substring(term, 1, length + 1))
        for length in _STEM_LENGTHS
    )
    return array_compact(array(term, *stems))


def _select_terms_by_vote(
    toxic_docs: DataFrame, candidates: DataFrame, exceptions: Sequence[str]
) -> DataFrame:
    """Select each candidate ``term`` that ranks among the top matches by evidence in at least two toxic texts.

    When a toxic text has many near-duplicates, all its rare words look predictive from counts alone. Voting filters
    them out, because they rank below the text's actual insults, which also occur in other toxic texts.
    """
    normalize = Deobfuscator()
    matcher = TermMatcher({}, exceptions)

    def count_words(text: str) -> tuple[list[tuple[str, int]]]:
        return (list(Counter(matcher.unexcused_words(normalize(text))).items()),)

    word_counts = annotate_texts(
        toxic_docs.withColumn("voter", xxhash64("text")),
        count_words,
        _WORD_COUNTS_SCHEMA,
    )
    word_counts = word_counts.select("voter", inline("uses"))
    word_counts = word_counts.withColumn(
        "term", explode(_with_stems(concat(lit(" "), "word", lit(" "))))
    )
    matches = word_counts.join(
        broadcast_if_small(candidates.select("term", "evidence")), "term"
    )
    matches = matches.groupBy("voter", "word", "times").agg(
        F.max(struct("evidence", "term")).alias("best")
    )
    occurrences = array_repeat("best", least("times", lit(_VOTES_PER_DOCUMENT)))
    ranked = sort_array(flatten(collect_list(occurrences)), asc=False)
    votes = matches.groupBy("voter").agg(
        F.slice(ranked, 1, _VOTES_PER_DOCUMENT).alias("votes")
    )
    vote_counts = (
        votes.select(explode(array_distinct("votes.term")).alias("term"))
        .groupBy("term")
        .count()
    )
    return vote_counts.filter("count >= 2").select("term")


def _tune_reject_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the median of the rate thresholds that maximize F1 on the examples."""
    rate_bin = floor(log2("toxic_rate") * _STEPS_PER_DOUBLING).alias("step")
    histogram = (
        score_toxicity(examples, lexicon).groupBy(rate_bin, "toxic").count().collect()
    )
    steps = [row.step for row in histogram if row.step is not None]
    if not steps:
        return lexicon.reject_rate

    def compute_f1(threshold: int) -> float:
        rejected = [
            (toxic, count)
            for step, toxic, count in histogram
            if step is not None and step >= threshold
        ]
        predicted_plus_actual = sum(count for _, count in rejected) + sum(
            count for _, toxic, count in histogram if toxic
        )
        return (
            2 * sum(count for toxic, count in rejected if toxic) / predicted_plus_actual
        )

    # Unseen toxic texts match fewer terms than the training examples, so also search well below the observed rates.
    scores = {
        threshold: compute_f1(threshold)
        for threshold in range(min(steps) - 3 * _STEPS_PER_DOUBLING, max(steps) + 1)
    }
    best_thresholds = [
        threshold
        for threshold, score in scores.items()
        if score == max(scores.values())
    ]
    return 2 ** (best_thresholds[len(best_thresholds) // 2] / _STEPS_PER_DOUBLING)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Lexicon | None = None,
    max_terms: int | None = None,
) -> Lexicon:
    """Extend and reweight ``seeds`` with the words and stems that predict the ``toxic`` label.

    Each distinct labelled text is counted once. A new term must occur in at least three toxic texts and have a lift
    of at least 0.5, where lift is ``(precision - base_rate) / (1 - base_rate)``. Its weight is a smoothed
    ``-log(1 - lift)``, so summing weights corresponds to multiplying independent probabilities of benign use. The
    toxic texts vote on these candidates, and every selected term is kept unless ``max_terms`` is set, which limits
    the new terms to those with the most evidence.

    Null texts, ids and labels are dropped. A document with conflicting labels counts as toxic, as does a text if at
    least half of its labelled copies are. The seeds are returned unchanged unless both classes have examples.
    """
    seeds = seeds or Lexicon()
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    examples = (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast_if_small(doc_labels), "doc_id")
    )
    majority_label = (avg(col("toxic").cast("int")) >= 0.5).alias("toxic")
    examples = stage(examples.groupBy("text").agg(majority_label), "toxicity-examples")
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return seeds
    base_rate = class_counts[True] / (class_counts[True] + class_counts[False])

    counts = examples.mapInArrow(_count_terms, spark_schema(_COUNTS_SCHEMA)).groupBy(
        "term"
    )
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = counts.withColumns(
        {
            "seen": col("toxic") + col("clean"),
            "evidence": _log_likelihood_ratio(base_rate),
        }
    )
    counts = counts.withColumn(
        "lift", (col("toxic") / col("seen") - base_rate) / (1 - base_rate)
    )
    is_seed = col("term").isin(list(seeds.weights))
    candidates = stage(
        counts.filter(is_seed | expr("toxic >= 3 AND lift >= 0.5")),
        "toxicity-candidates",
    )

    selected_terms = _select_terms_by_vote(
        examples.filter("toxic"), candidates.filter("lift > 0"), seeds.exceptions
    )
    # Also include the words and longer stems that start with a selected stem, as they may have higher weights.
    new_terms = candidates.filter(~is_seed).withColumn(
        "through", explode(_with_stems(col("term")))
    )
    new_terms = (
        new_terms.join(selected_terms.toDF("through"), "through", "semi")
        .drop("through")
        .distinct()
    )
    if max_terms is not None:
        new_terms = new_terms.orderBy(desc("evidence"), "term").limit(max_terms)

    weights = dict(seeds.weights)
    for row in candidates.filter(is_seed).unionByName(new_terms).collect():
        benign_count = row.seen * (1 - max(row.lift, 0.0)) + _SEED_EVIDENCE * math.exp(
            -weights.get(row.term, 0.0)
        )
        weights[row.term] = math.log((row.seen + _SEED_EVIDENCE) / benign_count)
    lexicon = replace(seeds, weights=weights)
    return replace(lexicon, reject_rate=_tune_reject_threshold(examples, lexicon))
