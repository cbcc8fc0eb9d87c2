"""Millisecond bars: the fills of one order share a timestamp, so each bar represents one order.

Building bars also protects downstream steps from data skew. Partial aggregation runs before the shuffle,
so even a millisecond containing a third of all trades produces only one row per task. The resulting
series has at most 1000 rows per second regardless of the trade rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from tapemill.functions.clock import MILLISECOND, floor_time
from tapemill.functions.numeric import round_size
from tapemill.functions.sides import SideRule, is_buy
from tapemill.functions.tiers import SIZE_TIERS, Tiers
from tapemill.operators.trades import MARKET_KEYS, notional, filter_valid_trades


def build_millisecond_bars(
    trades: DataFrame, keys: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate trades by ``keys`` and ``time_us`` into counts, totals, mean price and ``extra`` aggregates.

    Trades without a timestamp are dropped. Null amounts and prices are ignored; null keys form their own group.
    """
    bucketed = trades.withColumn("time_us", floor_time("timestamp", MILLISECOND))
    bucketed = bucketed.filter(
        col("timestamp").isNotNull() & col("time_us").isNotNull()
    )
    return bucketed.groupBy("time_us", *keys).agg(
        count("*").alias("trade_count"),
        count_if(is_buy()).alias("buy_count"),
        F.sum("amount").alias("sum_size"),
        avg("price").alias("mean_price"),
        F.sum(notional()).alias("sum_size_usd"),
        *extra,
    )


def with_flow(bars: DataFrame, tiers: Tiers = SIZE_TIERS) -> DataFrame:
    """Add the rounded ``size``, its ``tier``, the majority side as ``direction``, and ``flow``.

    ``flow`` is the size signed by direction, or 0 when the buy and non-buy counts are equal.
    """
    balance = SideRule.SIGNED.balance(col("buy_count"), col("trade_count"))
    enriched = bars.withColumns(
        {
            "size": round_size("sum_size"),
            "tier": tiers.label("sum_size"),
            "direction": SideRule.SIGNED.weight(balance),
        }
    )
    return enriched.withColumn("flow", col("direction") * col("size"))


def filter_tiered_bars(bars: DataFrame) -> DataFrame:
    """Keep only bars with a non-null tier."""
    return bars.filter(col("tier").isNotNull())


def tier_bars(trades: DataFrame, tiers: Tiers = SIZE_TIERS) -> DataFrame:
    """Build bars with flow across all markets combined, keeping only those with a tier."""
    return filter_tiered_bars(with_flow(build_millisecond_bars(trades), tiers))


def build_market_bars(trades: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Build per-market bars with flow from valid trades, including bars without a tier."""
    return with_flow(
        build_millisecond_bars(filter_valid_trades(trades), MARKET_KEYS, extra)
    )
