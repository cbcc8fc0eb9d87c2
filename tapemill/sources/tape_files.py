"""Readers for the recorder's daily gzip CSV files.

The files are unquoted and in practice contain truncated or concatenated lines, repeated headers and error
messages. They are therefore read as text, split on commas and parsed against the declared schema. Spark's
CSV reader would pad short lines with nulls and let a stray quote consume the following fields.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    rand,
    size,
    split,
    substr,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tapemill.functions.evaluation import with_computed
from tapemill.functions.parsing import parse_finite, parse_integer
from tapemill.sources.folders import escape_glob, qualified_uri
from tapemill.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS

# The fields of a daily file, in file order.
TAPE_SCHEMA = StructType(
    [
        StructField("exchange", StringType()),
        StructField("symbol", StringType()),
        StructField("timestamp", LongType()),
        StructField("local_timestamp", LongType()),
        StructField("id", StringType()),
        StructField("side", StringType()),
        StructField("price", DoubleType()),
        StructField("amount", DoubleType()),
    ]
)
TAPE_FIELDS = TAPE_SCHEMA.fieldNames()
TAPE_HEADER = ",".join(TAPE_FIELDS)

LARGE_FILE_BYTES = 64 * 2**20

# Number of salt buckets for a file just above the size threshold; larger files get proportionally more.
_LARGE_FILE_SPLITS = 4
_PARSERS = {LongType(): parse_integer, DoubleType(): parse_finite}
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.{gz,csv}"}
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}


def _relative_file_path(spark: SparkSession, folder: str) -> Column:
    return substr("_metadata.file_path", lit(len(qualified_uri(spark, folder)) + 2))


def _repartition_large_files(
    lines: DataFrame, path: Column, large_file_bytes: int
) -> DataFrame:
    """Repartition the lines of large files for parallel parsing, since gzip files are not splittable.

    Lines are salted into evenly sized buckets per file rather than distributed round-robin. Each task then
    holds only a few days, so a table partitioned by day does not get a small file per task per day. The
    fixed seed keeps the salt deterministic across task retries.
    """
    columns = [path.alias("path"), col("value").alias("line")]
    file_size = col("_metadata.file_size")
    is_large = file_size > large_file_bytes
    salt = floor(
        rand(seed=0) * _LARGE_FILE_SPLITS * file_size / (large_file_bytes + 1)
    ).alias("piece")
    rebalanced = (
        lines.filter(is_large)
        .select(*columns, salt)
        .hint("rebalance", "path", "piece")
        .drop("piece")
    )
    return lines.filter(~is_large).select(*columns).unionByName(rebalanced)


def list_tape_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative, URI-encoded ``path`` of every daily file under ``folder``."""
    files = (
        spark.read.format("binaryFile")
        .options(**_RECURSIVE_READ_OPTIONS)
        .load(escape_glob(folder))
    )
    return files.select(_relative_file_path(spark, folder).alias("path"))


def read_tape_folder(
    spark: SparkSession,
    folder: str,
    paths: Sequence[str] | None = None,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Read ``path`` and ``line`` from all files under ``folder``, or only the given ``paths`` from its listing."""
    locations = (
        [folder] if paths is None else [f"{folder}/{unquote(path)}" for path in paths]
    )
    reader = spark.read.options(**_RECURSIVE_READ_OPTIONS, **_STRICT_READ_OPTIONS)
    lines = reader.text([escape_glob(location) for location in locations])
    return _repartition_large_files(
        lines, _relative_file_path(spark, folder), large_file_bytes
    )


def read_lines_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``path`` and ``line`` from all files under ``folder``, with ordering columns.

    ``place`` increments by 1 within each ``block``, the file split read by one task.
    """
    lines = spark.read.options(**_RECURSIVE_READ_OPTIONS, **_STRICT_READ_OPTIONS).text(
        escape_glob(folder)
    )
    block = col("_metadata.file_block_start").alias("block")
    row_id = monotonically_increasing_id().alias("place")
    return lines.select(
        _relative_file_path(spark, folder).alias("path"),
        block,
        row_id,
        col("value").alias("line"),
    )


def read_tape_files(
    spark: SparkSession, files: Sequence[str], large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Read ``path`` (the file URI) and ``line`` from the given files; duplicate paths are read once."""
    lines = spark.read.options(**_STRICT_READ_OPTIONS).text(
        [escape_glob(file) for file in sorted(set(files))]
    )
    return _repartition_large_files(lines, col("_metadata.file_path"), large_file_bytes)


def read_tape_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = 1000,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Stream ``path`` and ``line`` from daily files arriving under ``folder``."""
    reader = spark.readStream.options(
        **_RECURSIVE_READ_OPTIONS, **_STRICT_READ_OPTIONS, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    lines = reader.option("maxFilesPerTrigger", files_per_batch).text(folder)
    return _repartition_large_files(
        lines, _relative_file_path(spark, folder), large_file_bytes
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array by splitting ``line`` on commas."""
    return with_computed(lines, {"fields": split("line", ",")})


def is_trade_line() -> Column:
    """Return a predicate for split lines that have the expected field count and are not the header."""
    return (size("fields") == len(TAPE_FIELDS)) & (col("line") != TAPE_HEADER)


def field_text(name: str) -> Column:
    """Return the named field of a split line as a raw string, or null if the line has too few fields."""
    return get("fields", TAPE_FIELDS.index(name))


def _field_value(name: str) -> Column:
    raw_value = field_text(name)
    parser = _PARSERS.get(TAPE_SCHEMA[name].dataType)
    return parser(raw_value) if parser else when(raw_value != "", raw_value)


def with_field_values(df: DataFrame) -> DataFrame:
    """Add a typed column for each field of the split lines; empty or malformed values become null."""
    return with_computed(df, {name: _field_value(name) for name in TAPE_FIELDS})


def parse_trade_lines(lines: DataFrame) -> DataFrame:
    """Parse each trade line into typed columns, appended after the other columns of ``lines``."""
    return with_field_values(split_lines(lines).filter(is_trade_line())).drop(
        "line", "fields"
    )
