"""Aggregated views of the tier series for publishing and charts: statistics, candles and a minute grid.

These views need only summary statistics per interval, not the CVD of every bar, so the bars are sorted once
and all downstream steps process at most one row per tier and minute.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, last, least, lit, max_by, when

from tapemill.functions.clock import DAY, MINUTE, floor_time, minutes_of_day
from tapemill.functions.numeric import null_to_zero
from tapemill.functions.tiers import SIZE_TIERS, Tiers
from tapemill.operators.bars import tier_bars
from tapemill.operators.scores import (
    accumulate_segment_stats,
    compute_segment_stats,
    scale_columns_over,
    apply_segment_offsets,
    z_score,
)
from tapemill.operators.series import SEGMENT, Series
from tapemill.operators.staging import materialize


def cvd_statistics(trades: DataFrame, tiers: Tiers = SIZE_TIERS) -> DataFrame:
    """Return one row per tier, including empty tiers, with closing totals and the CVD mean and standard deviation."""
    series = Series(["tier"])
    bars = series.cut(tier_bars(trades, tiers)).withColumn(
        "delta", col("size") * col("buy_count")
    )
    segment_stats = compute_segment_stats(
        bars, series, "delta", F.sum("size").alias("volume")
    )
    tier_stats = (
        accumulate_segment_stats(segment_stats, series, "delta")
        .groupBy("tier")
        .agg(
            F.max("row_count").alias("bar_count"),
            F.sum("volume").alias("volume"),
            max_by("level_close", SEGMENT).alias("last_cvd"),
            max_by("level_mean", SEGMENT).alias("mean_cvd"),
            max_by("level_deviation", SEGMENT).alias("std_cvd"),
        )
    )
    all_tiers = trades.sparkSession.range(1).select(
        explode(lit(list(tiers.numbers))).alias("tier")
    )
    return all_tiers.join(tier_stats, "tier", "left").withColumn(
        "bar_count", null_to_zero("bar_count")
    )


def signed_cvd_candles(
    trades: DataFrame, width: int = 5 * MINUTE, tiers: Tiers = SIZE_TIERS
) -> DataFrame:
    """Resample each tier's signed CVD into OHLC candles of ``width``, each opening at the tier's previous close."""
    series = Series(["tier"], span=width)
    segment_stats = compute_segment_stats(
        series.cut(tier_bars(trades, tiers)), series, "flow"
    )
    return apply_segment_offsets(segment_stats, series, "flow").select(
        "tier",
        series.segment_start().alias("start_us"),
        col("row_count").alias("bar_count"),
        col("level_open").alias("cvd_open"),
        greatest("level_open", "level_high").alias("cvd_high"),
        least("level_open", "level_low").alias("cvd_low"),
        col("level_close").alias("cvd_close"),
    )


def normalized_minute_grid(trades: DataFrame, tiers: Tiers = SIZE_TIERS) -> DataFrame:
    """Return signed CVD z-scores, one column per tier, for every minute of each day with a tiered bar.

    ``z_<n>`` is the z-score of the tier's latest bar as of the end of the minute, forward-filled across days.
    """
    series = Series(["tier"], span=MINUTE)
    segment_stats = compute_segment_stats(
        series.cut(tier_bars(trades, tiers)), series, "flow"
    )
    scaled = accumulate_segment_stats(segment_stats, series, "flow").withColumns(
        scale_columns_over(series.all_segments)
    )
    z = z_score("level_close")
    closes = materialize(
        scaled.select("tier", series.segment_start().alias("minute_us"), z.alias("z"))
    )

    days = closes.select(floor_time("minute_us", DAY).alias("day_us")).distinct()
    grid = days.select(explode(minutes_of_day("day_us")).alias("minute_us"))
    grid = grid.withColumn("tier", explode(lit(list(tiers.numbers))))
    latest_z = last("z", ignorenulls=True).over(
        Window.partitionBy("tier").orderBy("minute_us")
    )
    filled = closes.unionByName(grid, allowMissingColumns=True).withColumn(
        "z", latest_z
    )
    return filled.groupBy("minute_us").agg(
        *[
            F.max(when(col("tier") == tier, col("z"))).alias(f"z_{tier}")
            for tier in tiers.numbers
        ]
    )
