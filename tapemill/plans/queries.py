"""Query entry points for the batch jobs. Each reads a data directory and writes any output to a new work folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapemill.functions.clock import DAY, floor_time
from tapemill.functions.sides import SideRule
from tapemill.operators.trades import MARKET_KEYS, is_late
from tapemill.plans import backfill, daily_series, ingest, late_bars, publishing
from tapemill.plans.dedupe import deduplicate_by_first_arrival
from tapemill.plans.tier_cvd import CvdSettings, build_labelled_bars, run_on_table
from tapemill.sources.folders import new_work_folder
from tapemill.sources.tables import read_table, table_path, write_table


def tier_cvd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running volume, CVD and its z-score per volume tier across all markets, and write CSV per tier."""
    return run_on_table(
        spark, table_path(data_dir, "trades"), new_work_folder(spark, "tier_cvd")
    )


def tier_cvd_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tier series with each bar signed by its majority side, so that CVD can decrease."""
    output = new_work_folder(spark, "tier_cvd_signed")
    return run_on_table(
        spark,
        table_path(data_dir, "trades"),
        output,
        CvdSettings(side_rule=SideRule.SIGNED),
    )


def tier_cvd_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute separate tier series for each exchange and symbol."""
    output = new_work_folder(spark, "tier_cvd_by_market")
    series = run_on_table(
        spark, table_path(data_dir, "trades"), output, CvdSettings(keys=MARKET_KEYS)
    )
    return series.drop("side_new", "size_new")


def ms_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of millisecond bars with their tier, including bars with a null tier."""
    bars = build_labelled_bars(read_table(spark, data_dir, "trades"))
    return write_table(bars, new_work_folder(spark, "ms_bars"), "bars")


def typed_trade_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive trades as a typed table partitioned by day, with millisecond time, notional and buy flag."""
    return ingest.archive_trades(
        read_table(spark, data_dir, "trades"), new_work_folder(spark, "archive")
    )


def quarantine_tape_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw lines that violate the trade schema, with their source and rejection reason."""
    lines = read_table(spark, data_dir, "tape_lines")
    return ingest.validate_lines(
        lines, new_work_folder(spark, "quarantine")
    ).quarantined


def load_history_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load legacy-format trades into a typed table."""
    return ingest.load_history(
        read_table(spark, data_dir, "history_trades"), new_work_folder(spark, "history")
    )


def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated trade table, keeping the first arrival of each trade."""
    deduplicated = deduplicate_by_first_arrival(read_table(spark, data_dir, "trades"))
    return write_table(deduplicated, new_work_folder(spark, "dedupe"), "trades")


def backfill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert backfilled trades into the stored trade table and return the result."""
    location = new_work_folder(spark, "backfill")
    backfill.store_tape(read_table(spark, data_dir, "trades"), location)
    backfill.upsert_deliveries(read_table(spark, data_dir, "backfill_trades"), location)
    return backfill.read_tape(spark, location)


def backfill_cvd_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much the backfill changes each tier's daily closing CVD."""
    trades = read_table(spark, data_dir, "trades")
    return backfill.restate_daily_cvd(
        trades, read_table(spark, data_dir, "backfill_trades")
    )


def late_trade_bar_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late trades into the bar table and return it, showing which bars are inserted or change tier."""
    trades = read_table(spark, data_dir, "trades")
    location = new_work_folder(spark, "late_bars")
    late_bars.store_bars(trades.filter(~is_late()), location)
    late_bars.merge_late_trades(
        trades.filter(is_late()), location, delivery="late arrivals"
    )
    return late_bars.read_bars(spark, location)


def tier_cvd_daily_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tier series for all earlier days, then append the latest day in an incremental run."""
    trades = read_table(spark, data_dir, "trades")
    location = new_work_folder(spark, "daily_series")
    (latest_day,) = trades.agg(floor_time(F.max("timestamp"), DAY)).first()
    daily_series.append_days(trades.filter(col("timestamp") < latest_day), location)
    daily_series.append_days(trades.filter(col("timestamp") >= latest_day), location)
    return daily_series.read_series(spark, location)


def publish_tier_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a release, leave a second one unpublished, and return the daily index of the one visible to readers."""
    source = table_path(data_dir, "trades")
    output = new_work_folder(spark, "tier_release")
    publishing.publish_release(spark, source, output)
    publishing.prepare_release(
        spark, source, output, CvdSettings(side_rule=SideRule.SIGNED)
    )
    return publishing.build_release_index(spark, output)
