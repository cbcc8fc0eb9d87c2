"""Alternative volume delta aggregations: in dollars, by per-market tiers, across venues, per session and by side rule."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from tapemill.functions.clock import HOUR, MINUTE, floor_time, utc_day
from tapemill.functions.sides import signed
from tapemill.functions.tiers import DOLLAR_TIERS, Tiers
from tapemill.operators.bars import build_market_bars
from tapemill.operators.scores import with_running_totals_and_z_score
from tapemill.operators.series import SEGMENT, Series, with_running_totals
from tapemill.operators.staging import broadcast_if_small, materialize
from tapemill.operators.trades import (
    DOLLAR,
    MARKET_KEYS,
    MARKET_DAY_KEYS,
    join_listings,
    notional,
)


def dollar_tier_cvd(
    trades: DataFrame, instruments: DataFrame, tiers: Tiers = DOLLAR_TIERS
) -> DataFrame:
    """Tier the bars of dollar-quoted markets by notional and compute one CVD per tier across all markets.

    Bars with the same tier and timestamp share one CVD value. Every market can contribute a bar to the same
    millisecond, so the series is partitioned into one-minute segments.
    """
    dollar_markets = instruments.filter(col("quote_asset") == DOLLAR).select(
        *MARKET_KEYS
    )
    bars = build_market_bars(join_listings(trades, dollar_markets)).select(
        *MARKET_KEYS,
        "time_us",
        tiers.label("sum_size_usd").alias("tier"),
        col("sum_size_usd").alias("notional"),
        (col("direction") * col("sum_size_usd")).alias("flow"),
    )
    return with_running_totals(
        bars, Series(["tier"], span=MINUTE), {"cvd": "flow"}
    ).select(*bars.columns, "cvd")


def per_market_tier_cvd(trades: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute signed CVD and its z-score per market and tier, using market-specific tier bounds.

    ``bounds`` has one row per market; its non-key columns are the inclusive upper size bounds of all tiers
    but the last. Markets missing from ``bounds`` are dropped.
    """
    exceeded_flags = [
        (col("size") > col(name)).cast("int")
        for name in bounds.columns
        if name not in MARKET_KEYS
    ]
    bars = build_market_bars(trades).join(
        broadcast_if_small(materialize(bounds)), list(MARKET_KEYS)
    )
    bars = bars.select(
        *MARKET_KEYS,
        sum(exceeded_flags, lit(1)).alias("tier"),
        "time_us",
        "size",
        "flow",
    )
    return with_running_totals_and_z_score(
        bars, Series([*MARKET_KEYS, "tier"]), {"cvd": "flow"}, "cvd"
    ).drop(SEGMENT)


def asset_dollar_cvd(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Aggregate dollar notional, delta and running CVD across all venues per asset, market kind and hour."""
    dollar_markets = instruments.filter(
        (col("quote_asset") == DOLLAR) & col("base_asset").isNotNull()
    )
    dollar_trades = join_listings(
        trades, dollar_markets.select(*MARKET_KEYS, "base_asset", "kind")
    )
    hourly = dollar_trades.groupBy(
        "base_asset", "kind", floor_time("timestamp", HOUR).alias("hour_us")
    ).agg(
        count_distinct("exchange").alias("venue_count"),
        F.sum(notional()).alias("notional"),
        F.sum(signed(notional())).alias("delta"),
    )
    asset_window = Window.partitionBy("base_asset", "kind").orderBy("hour_us")
    return hourly.withColumn("cvd", F.sum("delta").over(asset_window))


def session_totals(trades: DataFrame) -> DataFrame:
    """Return every bar with its market's cumulative volume, VWAP and CVD since UTC midnight."""
    bars = build_market_bars(
        trades, [F.sum(signed("amount")).alias("delta")]
    ).withColumn("day", utc_day("time_us"))
    totals = {
        "session_volume": "sum_size",
        "session_notional": "sum_size_usd",
        "session_cvd": "delta",
    }
    return with_running_totals(bars, Series(MARKET_DAY_KEYS), totals).select(
        *MARKET_KEYS,
        "time_us",
        "session_volume",
        (col("session_notional") / col("session_volume")).alias("session_vwap"),
        "session_cvd",
    )


def delta_by_side_rule(trades: DataFrame) -> DataFrame:
    """Compute each market's daily volume delta by buy count, by each bar's majority side and by each trade's side.

    The last two differ only for ``mixed_bars``, which contain both buy and non-buy trades.
    """
    bars = build_market_bars(trades, [F.sum(signed("amount")).alias("delta")])
    buy_count = col("buy_count")
    return bars.groupBy(*MARKET_KEYS, utc_day("time_us").alias("day")).agg(
        F.sum("size").alias("volume"),
        F.sum(col("size") * buy_count).alias("count_delta"),
        F.sum("flow").alias("majority_delta"),
        F.sum("delta").alias("trade_delta"),
        count_if((buy_count > 0) & (buy_count < col("trade_count"))).alias(
            "mixed_bars"
        ),
    )
