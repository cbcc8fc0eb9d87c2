"""Summary reports on data quality issues, tier coverage, feed latency and bar counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    try_subtract,
    when,
)

from tapemill.functions.clock import (
    HOUR,
    MILLISECOND,
    floor_time,
    period_index,
    utc_day,
)
from tapemill.functions.numeric import approx_integer_quantiles
from tapemill.functions.sides import has_valid_side
from tapemill.functions.tiers import SIZE_TIERS
from tapemill.operators.trades import all_not_null, is_late

# 2**15 HyperLogLog registers estimate a distinct count with a standard error of 0.6 percent.
SKETCH_BITS = 15


def summarize_trade_outcomes(trades: DataFrame) -> DataFrame:
    """Aggregate bar count, trade count and volume per day and outcome (``fate``), accounting for every trade.

    The outcome is the tier of the trade's bar, or the reason the main job drops it: ``size_ten`` for a bar exactly
    on the top tier boundary, ``no_size`` for a bar with only null amounts, ``no_time`` for a trade with no bar time.
    """
    bars = trades.groupBy(floor_time("timestamp", MILLISECOND).alias("time_us")).agg(
        count("*").alias("trade_count"), F.sum("amount").alias("volume")
    )
    tier_label = concat(lit("tier_"), SIZE_TIERS.label("volume").cast("string"))
    drop_reason = when(isnull("time_us"), "no_time").when(isnull("volume"), "no_size")
    outcome = coalesce(drop_reason, tier_label, lit("size_ten"))
    return bars.groupBy(utc_day("time_us").alias("day"), outcome.alias("fate")).agg(
        count("time_us").alias("bar_count"),
        F.sum("trade_count").alias("trade_count"),
        F.sum("volume").alias("volume"),
    )


def _is_null_or_non_positive(column_name: str) -> Column:
    return isnull(column_name) | (col(column_name) <= 0)


def count_quality_issues(trades: DataFrame) -> DataFrame:
    """Count the rows with each issue that distorts bars, per exchange and day; a row may have several issues."""
    has_key = all_not_null("symbol", "id")
    return trades.groupBy("exchange", utc_day("timestamp").alias("day")).agg(
        count("*").alias("row_count"),
        count_if(_is_null_or_non_positive("price")).alias("bad_price"),
        count_if(_is_null_or_non_positive("amount")).alias("bad_amount"),
        count_if(~has_valid_side()).alias("odd_side"),
        count_if(~has_key).alias("no_key"),
        count_if(is_late()).alias("late_count"),
        count_if(col("local_timestamp") < col("timestamp")).alias("early_count"),
        (count_if(has_key) - count_distinct("symbol", "id")).alias("repeat_count"),
    )


def compute_feed_latency(trades: DataFrame) -> DataFrame:
    """Compute the maximum and approximate p50 and p99 latency per exchange and arrival hour."""
    latencies = trades.withColumn("delay", try_subtract("local_timestamp", "timestamp"))
    hourly_groups = latencies.filter(all_not_null("exchange", "delay")).groupBy(
        "exchange", floor_time("local_timestamp", HOUR).alias("hour_us")
    )
    quantiles = approx_integer_quantiles("delay", {"p50_us": 0.5, "p99_us": 0.99})
    return hourly_groups.agg(
        count("*").alias("trade_count"), F.max("delay").alias("max_us"), *quantiles
    )


def estimate_bar_counts(trades: DataFrame) -> DataFrame:
    """Count trades and estimate bar counts per exchange and day; a null in either column marks a total row.

    One HyperLogLog sketch is built per exchange and day. Totals merge the sketches instead of re-aggregating trades.
    """
    valid_trades = trades.filter(all_not_null("exchange", "timestamp"))
    sketches = valid_trades.groupBy("exchange", utc_day("timestamp").alias("day")).agg(
        count("*").alias("trade_count"),
        hll_sketch_agg(period_index("timestamp", MILLISECOND), SKETCH_BITS).alias(
            "sketch"
        ),
    )
    totals = sketches.cube("exchange", "day").agg(
        F.sum("trade_count").alias("trade_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("bar_estimate"),
    )
    return totals.filter(col("trade_count") > 0)
