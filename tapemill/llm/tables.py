"""Schemas and reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
