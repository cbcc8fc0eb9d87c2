"""Extreme z-score episodes and maximum drawdown of the CVD per market and tier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, signum, struct, when

from tapemill.functions.numeric import is_finite, round_to
from tapemill.operators.bars import build_market_bars, filter_tiered_bars
from tapemill.operators.numbering import SEGMENT_ROWS
from tapemill.operators.runs import Sessionizer
from tapemill.operators.scores import with_running_totals_and_z_score
from tapemill.operators.series import Series, with_running_totals
from tapemill.operators.trades import MARKET_KEYS

MARKET_TIERS = Series([*MARKET_KEYS, "tier"])


def extreme_episodes(
    trades: DataFrame, beyond: float = 2.0, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Find runs of consecutive bars per market and tier where the signed CVD's absolute z-score exceeds ``beyond``.

    ``direction`` is 1 above ``beyond`` and -1 below ``-beyond``. ``peak_z`` is the z-score farthest from 0.
    """
    bars = filter_tiered_bars(build_market_bars(trades)).select(
        *MARKET_TIERS.keys, "time_us", "flow"
    )
    scored = with_running_totals_and_z_score(
        bars, MARKET_TIERS, {"cvd": "flow", "bar_no": lit(1)}, "cvd"
    )
    z = round_to("z", 6)
    extreme_bars = scored.filter(is_finite("z") & (F.abs(z) > beyond)).withColumns(
        {
            "direction": signum(z).cast("int"),
            "last_bar_no": col("bar_no"),
            "start_us": col("time_us"),
            "end_us": col("time_us"),
            "bar_count": lit(1),
            "reach": F.abs(z),
        }
    )
    sessionizer = Sessionizer(
        keys=[*MARKET_TIERS.keys, "direction"],
        max_gap=1,
        measures={
            "start_us": F.min,
            "end_us": F.max,
            "bar_count": F.sum,
            "reach": F.max,
        },
        span=segment_rows,
        start="bar_no",
        end="last_bar_no",
    )
    peak_z = col("direction") * col("reach")
    episodes = sessionizer.whole(sessionizer.fragments(extreme_bars))
    return episodes.select(
        *MARKET_TIERS.keys,
        "start_us",
        "end_us",
        "direction",
        "bar_count",
        peak_z.alias("peak_z"),
    )


def _drawdown_struct(peak: Column, trough: Column) -> Column:
    """Build a peak-to-trough struct that sorts by largest drawdown, then by earliest trough."""
    return struct(
        round_to(trough["level"] + peak["level"], 6).alias("change"),
        trough["time_us"].alias("trough_us"),
        peak["time_us"].alias("peak_us"),
    )


def deepest_falls(trades: DataFrame) -> DataFrame:
    """Compute the maximum drawdown of signed CVD per market and tier, with its peak and trough timestamps.

    The maximum drawdown lies either within one segment, or between a segment's low and the high of all
    preceding segments. Ties go to the earliest bars; the timestamps are null if there is no drawdown.
    """
    series = MARKET_TIERS
    bars = filter_tiered_bars(build_market_bars(trades)).select(
        *series.keys, "time_us", "flow"
    )
    bars = with_running_totals(bars, series, {"cvd": "flow"})

    # Negate the level of each high so that min() picks the earliest of equal highs.
    level = round_to("cvd", 6)
    points = bars.withColumns(
        {
            "high": struct((-level).alias("level"), "time_us"),
            "low": struct(level.alias("level"), "time_us"),
        }
    )
    points = points.withColumn("high", F.min("high").over(series.in_segment))
    segments = series.summarize(
        points,
        F.min("high").alias("high"),
        F.min("low").alias("low"),
        F.min(_drawdown_struct(col("high"), col("low"))).alias("inner_fall"),
    )
    segments = segments.withColumn("high", F.min("high").over(series.earlier_segments))
    cross_segment_drawdown = when(
        col("high").isNotNull(), _drawdown_struct(col("high"), col("low"))
    )
    max_drawdowns = segments.groupBy(*series.keys).agg(
        F.min(least("inner_fall", cross_segment_drawdown)).alias("fall")
    )
    has_drawdown = col("fall.change") < 0
    return max_drawdowns.select(
        *series.keys,
        F.abs("fall.change").alias("max_fall"),
        *[
            when(has_drawdown, col(f"fall.{name}")).alias(name)
            for name in ("peak_us", "trough_us")
        ],
    )
