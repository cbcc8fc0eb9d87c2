"""Readers and writers for plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapemill.functions.clock import HOUR, period_index
from tapemill.sources.folders import escape_glob

_TRADE_FIELDS = (
    "exchange string, symbol string, timestamp bigint, local_timestamp bigint, id bigint, side string, "
    "price double, amount double"
)

# Schemas of the tables in a data directory. Declaring them avoids a Spark job for schema inference.
SCHEMAS = {
    "trades": _TRADE_FIELDS,
    "backfill_trades": f"delivery_id bigint, {_TRADE_FIELDS}",
    "tape_lines": "path string, line_no bigint, line string",
    "text_trades": (
        "exchange string, symbol string, timestamp string, local_timestamp string, id string, "
        "side string, price double, amount string, time string"
    ),
    "history_trades": (
        "id string, market string, price string, size string, side string, liquidation string, time string"
    ),
    "book_updates": (
        "update_id bigint, exchange string, symbol string, timestamp bigint, local_timestamp bigint, "
        "is_snapshot boolean, side string, price double, amount double"
    ),
    "instruments": (
        "exchange string, symbol string, kind string, base_asset string, quote_asset string, "
        "tick_size double, expiry date, description string"
    ),
}

# By default a file stream skips files that are a week older than the newest it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``SCHEMAS`` from a data directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the named table from Parquet files arriving under ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        recursiveFileLookup=True, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def rebalance_by_hour(df: DataFrame, time_column: str) -> DataFrame:
    """Rebalance rows by hour before writing to a time-partitioned table.

    Otherwise every task writes a small file to every partition. Spark splits skewed hours across tasks
    and coalesces small ones, producing evenly sized files.
    """
    return (
        df.withColumn("_hour", period_index(time_column, HOUR))
        .hint("rebalance", "_hour")
        .drop("_hour")
    )


def write_table(
    df: DataFrame,
    output_dir: str,
    name: str,
    partition_by: Sequence[str] = (),
    *,
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Write ``df`` as the named table in ``output_dir`` and return the table read back.

    Overwrites the whole table, or with ``keep_other_partitions`` only the partitions present in ``df``.
    """
    path = table_path(output_dir, name)
    writer = df.write.option(
        "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
    )
    writer.partitionBy(*partition_by).parquet(path, mode="overwrite")
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(escape_glob(path))
        .select(*df.columns)
    )
