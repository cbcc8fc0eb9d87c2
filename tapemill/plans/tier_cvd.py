"""The main job: running volume, cumulative volume delta (CVD) and its z-score for each volume tier.

Trades are aggregated into millisecond bars, bars are bucketed into tiers by size, and each tier gets its own series,
so that pressure from small and large orders can be analysed separately. The input is scanned once.
"""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    md5,
    substring_index,
    timestamp_micros,
)

from tapemill.functions.clock import HOUR, MILLISECOND, floor_time
from tapemill.functions.sides import SideRule
from tapemill.functions.tiers import SIZE_TIERS, Tiers
from tapemill.operators.bars import build_millisecond_bars, filter_tiered_bars
from tapemill.operators.scores import with_running_totals_and_z_score
from tapemill.operators.series import PartitionStrategy, Series
from tapemill.operators.staging import stage
from tapemill.operators.trades import trades_from_staged_text
from tapemill.sources.csv_files import read_staged_tape, write_csv
from tapemill.sources.tables import write_table
from tapemill.sources.tape_files import parse_trade_lines, read_tape_files

log = logging.getLogger(__name__)

_BAR_COLUMNS = ("sum_size", "mean_price", "sum_size_usd", "sum_side")
_SERIES_COLUMNS = (
    "cum_sum",
    "side_new",
    "size_new",
    "cum_sum_cvd",
    "cum_sum_cvd_normalized",
)


@dataclass(frozen=True)
class CvdSettings:
    """Configuration for building the CVD series.

    ``keys`` are the grouping columns; if empty, all markets are combined. ``span`` is the duration of the
    series segment that a task processes at a time, and does not affect the result. With ``ordered``,
    the files in each output folder are in time order, at the cost of an extra sort.
    """

    keys: Sequence[str] = ()
    side_rule: SideRule = SideRule.BUY_COUNT
    tiers: Tiers = SIZE_TIERS
    span: int = HOUR
    ordered: bool = False


DEFAULT_CVD_SETTINGS = CvdSettings()


def build_labelled_bars(
    trades: DataFrame, settings: CvdSettings = DEFAULT_CVD_SETTINGS
) -> DataFrame:
    """Build all millisecond bars with their side balance ``sum_side`` and ``tier`` (null if no tier matches)."""
    side_balance = settings.side_rule.balance(col("buy_count"), col("trade_count"))
    bars = build_millisecond_bars(trades, settings.keys)
    bars = bars.withColumns(
        {"sum_side": side_balance, "tier": settings.tiers.label("sum_size")}
    )
    return bars.select(*settings.keys, "time_us", "trade_count", *_BAR_COLUMNS, "tier")


def tier_series(
    trades: DataFrame, settings: CvdSettings = DEFAULT_CVD_SETTINGS
) -> DataFrame:
    """Return one row per tiered bar, with the running totals of its series up to and including that bar.

    ``side_new`` is the bar's weight under the side rule and ``size_new`` its weighted size. ``cum_sum``
    accumulates the sizes, ``cum_sum_cvd`` the weighted sizes, and ``cum_sum_cvd_normalized`` is the z-score
    of the latter over the whole series (null if the series has a single bar or zero variance).
    """
    return _build_cvd_series(
        filter_tiered_bars(build_labelled_bars(trades, settings)), settings
    )


def _build_cvd_series(
    bars: DataFrame,
    settings: CvdSettings,
    partition_strategy: PartitionStrategy = PartitionStrategy.ADAPTIVE,
) -> DataFrame:
    bars = bars.withColumn("side_new", settings.side_rule.weight(col("sum_side")))
    bars = bars.withColumn("size_new", col("side_new") * col("sum_size"))
    series = Series(
        [*settings.keys, "tier"], span=settings.span, placement=partition_strategy
    )
    scored = with_running_totals_and_z_score(
        bars, series, {"cum_sum": "sum_size", "cum_sum_cvd": "size_new"}, "cum_sum_cvd"
    )
    scored = scored.withColumnRenamed("z", "cum_sum_cvd_normalized")
    return scored.select(*series.keys, "time_us", *_BAR_COLUMNS, *_SERIES_COLUMNS)


def _write_partitioned(
    series: DataFrame,
    output: str,
    partition_columns: Sequence[str],
    settings: CvdSettings,
    single_line_columns: Sequence[str] = (),
) -> DataFrame:
    output_df = (
        series.orderBy(*partition_columns, "time_us") if settings.ordered else series
    )
    return write_csv(output_df, output, "tiers", partition_columns, single_line_columns)


def _build_sorted_cvd_series(bars: DataFrame, settings: CvdSettings) -> DataFrame:
    """Build one tier's time-sorted series. An unkeyed series is computed in order to avoid shuffling its wide rows."""
    if settings.keys:
        return _build_cvd_series(bars, settings).orderBy("time_us")
    return _build_cvd_series(
        bars, settings, PartitionStrategy.ORDERED
    ).sortWithinPartitions("time_us")


def write_tier_folders(
    trades: DataFrame,
    output: str,
    settings: CvdSettings = DEFAULT_CVD_SETTINGS,
    projection: Callable[[DataFrame], DataFrame] = lambda series: series,
) -> DataFrame:
    """Write the CVD series to the CSV folders ``<output>/vol_tier_<n>``, and read them back.

    Each folder's files are in time order, and ``projection`` selects their columns. An empty tier gets only a header.
    The bars are staged partitioned by tier, so the input is scanned once and each write reads only its own partition.
    """
    spark = trades.sparkSession
    staged_bars = stage(
        filter_tiered_bars(build_labelled_bars(trades, settings)).drop("trade_count"),
        "tier-bars",
        ["tier"],
    )

    def write_tier(tier: int) -> DataFrame:
        series = _build_sorted_cvd_series(
            staged_bars.filter(col("tier") == tier), settings
        )
        written_df = write_csv(
            projection(series.drop("tier")), output, f"vol_tier_{tier}"
        )
        return written_df.select(lit(tier).alias("tier"), "*")

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_tier), tier)
            for tier in settings.tiers.numbers
        ]
    return reduce(DataFrame.unionByName, [future.result() for future in futures])


def write_series(
    trades: DataFrame, output: str, settings: CvdSettings = DEFAULT_CVD_SETTINGS
) -> DataFrame:
    """Write the CVD series as CSV partitioned by tier, under ``<output>/tiers/tier=<n>``.

    A rerun overwrites all partitions. Returns the rows read back from the output.
    """
    return _write_partitioned(tier_series(trades, settings), output, ["tier"], settings)


def run_on_table(
    spark: SparkSession,
    source: str,
    output: str,
    settings: CvdSettings = DEFAULT_CVD_SETTINGS,
) -> DataFrame:
    """Write the CVD series for the Parquet trade table at ``source``, and read them back."""
    return write_series(spark.read.parquet(source), output, settings)


def run_on_staged_csv(
    spark: SparkSession,
    source: str,
    output: str,
    settings: CvdSettings = DEFAULT_CVD_SETTINGS,
    multiline: bool = False,
) -> DataFrame:
    """Write the CVD series for staged CSV trades to ``<output>/vol_tier_<n>``, using the published schema.

    Timestamps are parsed from the text field ``time``. The schema names the bar time ``time2`` and includes a
    constant column ``tempCol``. Each tier's files are in time order; an empty tier gets only a
    header. ``multiline`` is passed to ``read_staged_tape``. A rerun overwrites the folders. Returns the
    rows read back from the output, with their tier.
    """
    trades = trades_from_staged_text(read_staged_tape(spark, source, multiline))
    time_column = timestamp_micros("time_us").alias("time2")
    constant_column = lit(0).alias("tempCol")
    columns = [
        *settings.keys,
        time_column,
        *_BAR_COLUMNS,
        constant_column,
        *_SERIES_COLUMNS,
    ]
    return write_tier_folders(
        trades, output, settings, lambda series: series.select(columns)
    )


def run_per_file(
    spark: SparkSession,
    files: Sequence[str],
    output: str,
    settings: CvdSettings = DEFAULT_CVD_SETTINGS,
) -> DataFrame:
    """Stage a list of daily gzip files and compute separate series for each file in a single pass.

    Trades are written to ``<output>/staged.parquet`` and the series to ``<output>/tiers/file=<f>/tier=<n>``,
    where ``<f>`` is the file name plus a hash of its full path, since names are not unique across folders.
    A missing or corrupt file is logged and fails the run before any series is overwritten. Returns the
    series read back from the output, with the source file URI as ``path``.
    """
    try:
        trades = parse_trade_lines(read_tape_files(spark, files))
        trades = trades.withColumn("time_us", floor_time("timestamp", MILLISECOND))
        staged_trades = write_table(trades, output, "staged")
    except Exception as error:
        reason, _, _ = str(error).partition("\n\tat ")
        log.error("could not stage the daily files: %s", " ".join(reason.split()))
        raise
    series = tier_series(
        staged_trades, replace(settings, keys=("path", *settings.keys))
    )
    file_key = concat_ws("-", substring_index("path", "/", -1), md5("path"))
    return _write_partitioned(
        series.withColumn("file", file_key),
        output,
        ["file", "tier"],
        settings,
        ["path"],
    ).drop("file")
