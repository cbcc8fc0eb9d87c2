"""Queries that apply the corpus operators to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tapemill.llm.decontamination import flag_contaminated
from tapemill.llm.jaccard_join import near_duplicate_classes
from tapemill.llm.language_id import identify_languages, train_language_filters
from tapemill.llm.licenses import scan_licenses
from tapemill.llm.packing import packing_plan
from tapemill.llm.pii import find_personal_data
from tapemill.llm.pii_patterns import BASE_KINDS
from tapemill.llm.substring_dedup import remove_repeated_passages
from tapemill.llm.tables import read_corpus_table
from tapemill.llm.toxicity import REJECT_SCORE, learn_lexicon, score_toxicity
from tapemill.llm.url_filter import (
    ALLOW,
    BLOCK,
    filter_urls,
    mine_block_rules,
    create_rules_df,
    build_weak_labels,
)

# Explicit allow and block rules for the crawl, by host and path.
URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("long")


def _format_spans(spans: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard >= 0.9 on 3-word shingles)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_classes(
        docs, shingle_words=3, threshold=0.9, count_links=True
    ).drop("text_hash")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents, and return word counts and a digest of each remaining text."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=13
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest, "longest_repeat")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by explicit rule, falling back to rules mined from the crawl's weak labels."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_rules_df(spark, URL_RULES)
    return filter_urls(
        pages, rules, mine_block_rules(build_weak_labels(pages, rules))
    ).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training to evaluate accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    filters = train_language_filters(docs.filter(~col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their most restrictive category and the notice locations."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_category", "notices")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing half of a benchmark item or one of its 13-grams, and report the best-covered item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding a third of the labels out of training to evaluate accuracy."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, 3)
    scored = score_toxicity(docs, learn_lexicon(docs, labels.filter(~held_out)))
    predicted = (col("score") >= REJECT_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts by kind, a digest of those matches and all detected PII spans."""
    annotated = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    kinds = col("base_spans.kind")
    counts = [_count_occurrences(kinds, kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    digest = sha2(_format_spans("base_spans"), 256).alias("base_sha256")
    return annotated.select(
        "doc_id", *counts, digest, _format_spans("spans").alias("spans")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk in packed training sequences of 1,024 tokens."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"))
