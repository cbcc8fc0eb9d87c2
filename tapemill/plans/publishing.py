"""Publish the tier files atomically as a release, and index a release's contents."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from tapemill.functions.clock import utc_day
from tapemill.operators.staging import materialize
from tapemill.plans.tier_cvd import (
    DEFAULT_CVD_SETTINGS,
    CvdSettings,
    write_tier_folders,
)
from tapemill.sources.csv_files import read_csv_fields
from tapemill.sources.folders import escape_glob
from tapemill.sources.releases import Release, get_current_release


def prepare_release(
    spark: SparkSession,
    source: str,
    output: str,
    settings: CvdSettings = DEFAULT_CVD_SETTINGS,
) -> Release:
    """Write the CVD series for the Parquet trades at ``source`` as an unpublished release under ``output``."""
    release = Release(spark, output)
    write_tier_folders(spark.read.parquet(source), release.folder, settings)
    return release


def publish_release(
    spark: SparkSession,
    source: str,
    output: str,
    settings: CvdSettings = DEFAULT_CVD_SETTINGS,
) -> str:
    """Write the time-ordered ``vol_tier_<n>`` folders, publish them atomically, and return the release path."""
    release = prepare_release(spark, source, output, settings)
    release.publish()
    return release.folder


def build_release_index(
    spark: SparkSession, output: str, settings: CvdSettings = DEFAULT_CVD_SETTINGS
) -> DataFrame:
    """Return the row range, time range and closing CVD for each tier and day of the current release.

    Row numbers are zero-based and run across a tier's files in name order, excluding headers. Rows are counted per
    file split, so only the aggregated counts need to be sorted.
    """
    release_path = escape_glob(get_current_release(spark, output))
    schema = StructType.fromDDL("time_us bigint, cum_sum_cvd double")

    def read_tier(tier: int) -> DataFrame:
        block = struct("_metadata.file_name", "_metadata.file_block_start").alias(
            "block"
        )
        return read_csv_fields(spark, f"{release_path}/vol_tier_{tier}", schema).select(
            "*", block, lit(tier).alias("tier")
        )

    rows = reduce(DataFrame.unionByName, map(read_tier, settings.tiers.numbers))
    rows = rows.withColumns(
        {"place": monotonically_increasing_id(), "day": utc_day("time_us")}
    )
    block_stats = rows.groupBy("tier", "block", "day").agg(
        count("*").alias("lines"),
        F.min(struct("place", "time_us")).alias("first"),
        F.max(struct("place", "time_us", "cum_sum_cvd")).alias("last"),
    )
    running_count = F.sum("lines").over(Window.partitionBy("tier").orderBy("block"))
    row_offset = (
        running_count
        - 1
        - F.max("last.place").over(Window.partitionBy("tier", "block"))
    )
    block_stats = materialize(block_stats).withColumns(
        {
            f"{bound}_row": col(f"{bound}.place") + row_offset
            for bound in ("first", "last")
        }
    )
    return block_stats.groupBy("tier", "day").agg(
        F.min("first_row").alias("first_row"),
        F.max("last_row").alias("last_row"),
        min_by("first.time_us", "first_row").alias("first_us"),
        max_by("last.time_us", "last_row").alias("last_us"),
        max_by("last.cum_sum_cvd", "last_row").alias("last_cvd"),
    )
