"""Build training sequences from raw documents: filter toxicity, deduplicate, decontaminate, redact PII, and pack.

Each stage takes the session, the previous stage's output, and the data directory. Null and empty texts pass every
filter and are packed as empty documents; an empty input produces no sequences. All stages except the last preserve
their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit, try_add, try_subtract

from tapemill.llm.decontamination import drop_contaminated
from tapemill.llm.jaccard_join import drop_near_duplicates
from tapemill.llm.packing import packing_plan
from tapemill.llm.pii import redact_personal_data
from tapemill.llm.tables import read_corpus_table
from tapemill.llm.toxicity import drop_toxic, learn_lexicon
from tapemill.operators.staging import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labelled documents in ``sf_dir``."""
    labelled_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, learn_lexicon(labelled_docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the first document per cluster (0.8 Jaccard threshold on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with items from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars`` by the change in text length."""
    text_length = coalesce(length("text"), lit(0))
    redacted = redact_personal_data(
        docs.withColumn("n_chars", try_subtract("n_chars", text_length))
    )
    return redacted.withColumn("n_chars", try_add("n_chars", text_length))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 1,024-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to ``corpus-<stage>-<run>`` in the shared directory for the next to read.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), f"corpus-{name}")
    return docs
