"""Liquidation analysis of the historical trade data, which flags forced trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tapemill.functions.clock import MINUTE, SECOND, floor_time
from tapemill.functions.numeric import sum_if
from tapemill.operators.runs import Sessionizer
from tapemill.operators.staging import broadcast_if_small, materialize
from tapemill.sources.history import clean_history


def forced_and_voluntary_cvd(history: DataFrame) -> DataFrame:
    """Compute volume and separate running CVDs for liquidations and all other trades, per market and minute."""
    is_forced = col("forced").eqNullSafe(True)
    delta = col("direction") * col("size")
    minute_totals = (
        clean_history(history)
        .groupBy("market", floor_time("time_us", MINUTE).alias("minute_us"))
        .agg(
            F.sum("size").alias("volume"),
            sum_if(is_forced, "size").alias("forced_volume"),
            sum_if(is_forced, delta).alias("forced_cvd"),
            sum_if(~is_forced, delta).alias("voluntary_cvd"),
        )
    )
    market_window = Window.partitionBy("market").orderBy("minute_us")
    return minute_totals.withColumns(
        {
            name: F.sum(name).over(market_window)
            for name in ("forced_cvd", "voluntary_cvd")
        }
    )


def detect_cascades(
    history: DataFrame, max_gap: int = 10 * SECOND, min_trades: int = 3
) -> DataFrame:
    """Sessionize liquidations into cascades per market and direction.

    ``market_volume`` is the total volume traded during a cascade. Cascades are matched to trades by an
    equi-join on time buckets. A bucket holds at most one cascade per direction, so each trade matches at most two.
    """
    trades = materialize(
        clean_history(history).select(
            "market", "time_us", "direction", "size", "forced"
        )
    )
    sessionizer = Sessionizer(
        ["market", "direction"], max_gap, {"trade_count": F.sum, "forced_volume": F.sum}
    )
    time_us = col("time_us")
    liquidations = trades.filter("forced").withColumns(
        {
            "start_us": time_us,
            "end_us": time_us,
            "trade_count": lit(1),
            "forced_volume": col("size"),
        }
    )
    cascades = materialize(
        sessionizer.whole(
            sessionizer.fragments(sessionizer.cells(liquidations)),
            col("trade_count") >= min_trades,
        )
    )

    bucketed_cascades = cascades.withColumn(
        "cell",
        explode(sequence(sessionizer.cell("start_us"), sessionizer.cell("end_us"))),
    )
    bucketed_trades = trades.select(
        "market", sessionizer.cell(time_us).alias("cell"), "time_us", "size"
    )
    candidates = bucketed_trades.join(
        broadcast_if_small(bucketed_cascades), ["market", "cell"]
    )
    matched = candidates.filter(time_us.between(col("start_us"), col("end_us")))
    return matched.groupBy(*cascades.columns).agg(F.sum("size").alias("market_volume"))
