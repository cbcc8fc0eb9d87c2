"""Query entry points that run the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.quality import cleaning, files, gaps, prices, reports, text_fields
from tapemill.sources.folders import new_work_folder
from tapemill.sources.tables import read_table, write_table


def tier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's trades by tier, or by the reason the main job drops them."""
    return reports.summarize_trade_outcomes(read_table(spark, data_dir, "trades"))


def tape_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid sides, late rows and duplicates per exchange and day."""
    return reports.count_quality_issues(read_table(spark, data_dir, "trades"))


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each exchange's hourly median and tail latency, to help choose the allowed lateness."""
    return reports.compute_feed_latency(read_table(spark, data_dir, "trades"))


def approx_bar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bar counts per exchange, per day and overall, using HyperLogLog sketches."""
    return reports.estimate_bar_counts(read_table(spark, data_dir, "trades"))


def infer_tape_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each daily file's column types from its values."""
    return text_fields.infer_column_types(read_table(spark, data_dir, "tape_lines"))


def daily_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily files with counts of preceding missing days and of trades from other days or exchanges."""
    return files.build_file_inventory(read_table(spark, data_dir, "tape_lines"))


def text_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged trades whose text and epoch timestamps do not map to the same bar."""
    return text_fields.find_timestamp_mismatches(
        read_table(spark, data_dir, "text_trades")
    )


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each market's missing trade ID ranges, and count the IDs that the backfill recovers."""
    trades = read_table(spark, data_dir, "trades")
    return gaps.find_missing_id_ranges(
        trades, read_table(spark, data_dir, "backfill_trades")
    )


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over five minutes in an exchange's trades, with the trade count on other exchanges during each."""
    return gaps.find_exchange_time_gaps(read_table(spark, data_dir, "trades"))


def bad_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced more than 5 percent from their market's 15-minute median."""
    return prices.find_price_outliers(read_table(spark, data_dir, "trades"))


def tick_rule_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer buy or sell from the last price change for trades whose side is missing or invalid."""
    return prices.infer_missing_sides(read_table(spark, data_dir, "trades"))


def side_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's recorded sides with the tick rule to detect feeds that report inverted sides."""
    return prices.compute_tick_rule_agreement(read_table(spark, data_dir, "trades"))


def clean_trade_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a trade table with the backfill merged, duplicates and price outliers removed, and sides repaired."""
    trades, backfill_trades = (
        read_table(spark, data_dir, name) for name in ("trades", "backfill_trades")
    )
    return write_table(
        cleaning.clean_trades(trades, backfill_trades),
        new_work_folder(spark, "clean_tape"),
        "trades",
    )
