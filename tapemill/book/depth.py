"""Resting liquidity: periodic depth snapshots and the volume added and removed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from tapemill.book.history import (
    LEVEL_KEYS,
    BookHistory,
    segment_updates,
    snapshot_time,
    filter_valid_updates,
)
from tapemill.functions.clock import MINUTE, floor_time
from tapemill.functions.numeric import sum_if
from tapemill.operators.numbering import ROW_NO, SEGMENT_ROWS
from tapemill.operators.series import SEGMENT, Series
from tapemill.operators.trades import MARKET_KEYS


def depth_snapshots(
    updates: DataFrame, depth: int = 10, width: int = 5 * MINUTE
) -> DataFrame:
    """Return the top ``depth`` levels per side at the end of each ``width`` interval that has an update.

    ``cum_amount`` is the cumulative amount from the best level through the current one. To avoid a global
    sort, the feed is reduced to the latest update per level and interval before the first shuffle.
    """
    intervals = Series(MARKET_KEYS, "timestamp", width)
    levels = BookHistory.of(
        intervals.cut(filter_valid_updates(updates))
    ).closing_levels(depth)
    depth_window = Window.partitionBy(SEGMENT, *MARKET_KEYS, "side").orderBy("level_no")
    return levels.select(
        *MARKET_KEYS,
        intervals.segment_start().alias("start_us"),
        "side",
        "level_no",
        "price",
        "amount",
        F.sum("amount").over(depth_window).alias("cum_amount"),
    )


def level_changes(updates: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Return non-snapshot updates with a ``change`` column: the new amount minus the level's previous amount."""
    feed = segment_updates(updates, segment_rows)
    rows = feed.unionByName(
        BookHistory.of(feed).overwritten_levels(), allowMissingColumns=True
    )
    segment_window = Window.partitionBy(SEGMENT, *MARKET_KEYS).orderBy(ROW_NO)
    rows = rows.withColumn("cleared_us", F.max(snapshot_time()).over(segment_window))

    level_window = Window.partitionBy(*reversed(LEVEL_KEYS), SEGMENT).orderBy(ROW_NO)
    was_cleared = lag("timestamp").over(level_window) < col("cleared_us")
    previous_amount = when(was_cleared, 0.0).otherwise(
        lag("amount", default=0.0).over(level_window)
    )
    return rows.withColumn("change", col("amount") - previous_amount).filter(
        ~col("is_snapshot")
    )


def liquidity_delta(updates: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Aggregate resting volume added and removed per market, side and minute, with a running balance."""
    change = col("change")
    changes = level_changes(updates, segment_rows)
    minute_totals = changes.groupBy(
        *MARKET_KEYS, "side", floor_time("timestamp", MINUTE).alias("minute_us")
    ).agg(
        sum_if(change > 0, change).alias("added"),
        sum_if(change < 0, -change).alias("removed"),
    )
    running_window = Window.partitionBy(*MARKET_KEYS, "side").orderBy("minute_us")
    return minute_totals.withColumn(
        "balance", F.sum(col("added") - col("removed")).over(running_window)
    )
