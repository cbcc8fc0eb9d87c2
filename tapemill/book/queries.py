"""Order book queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.book import (
    consolidation,
    depth,
    executions,
    quote_changes,
    quotes,
    reconciliation,
)
from tapemill.sources.tables import read_table


def top_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid and ask after every message in the level-2 feed."""
    return quotes.best_quotes(read_table(spark, data_dir, "book_updates"))


def effective_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective spread per market and hour, using the quote preceding each trade."""
    trades = read_table(spark, data_dir, "trades")
    return executions.hourly_effective_spread(
        trades, read_table(spark, data_dir, "book_updates")
    )


def hidden_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume executed against hidden orders at or inside the best quotes, per market and hour."""
    trades = read_table(spark, data_dir, "trades")
    return executions.hourly_hidden_volume(
        trades, read_table(spark, data_dir, "book_updates")
    )


def book_depth_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten levels per side at five-minute intervals."""
    return depth.depth_snapshots(read_table(spark, data_dir, "book_updates"))


def book_liquidity_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate resting volume added and removed per minute and side, with a running balance."""
    return depth.liquidity_delta(read_table(spark, data_dir, "book_updates"))


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-of-book order flow imbalance and mid-price change per five-minute interval."""
    return quote_changes.flow_imbalance(read_table(spark, data_dir, "book_updates"))


def book_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crossed books, one-sided books and level-2 feed gaps per market and hour."""
    return quote_changes.feed_health(read_table(spark, data_dir, "book_updates"))


def book_snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the reconstructed book and each full snapshot from the venue."""
    return reconciliation.snapshot_differences(
        read_table(spark, data_dir, "book_updates")
    )


def consolidated_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's best bid and ask across venues, with the quoting exchanges and a crossed-market flag."""
    updates = read_table(spark, data_dir, "book_updates")
    return consolidation.consolidate_quotes(
        updates, read_table(spark, data_dir, "instruments")
    )
