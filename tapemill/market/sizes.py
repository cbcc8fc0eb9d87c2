"""Size statistics per market: largest bars, bar size quantiles and frequent trade amounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tapemill.functions.clock import utc_day
from tapemill.functions.numeric import approx_quantiles, sum_columns
from tapemill.operators.bars import build_market_bars
from tapemill.operators.ranking import top_n_per_group
from tapemill.operators.trades import MARKET_KEYS, MARKET_DAY_KEYS, filter_valid_trades


def daily_largest_bars(trades: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` largest bars per market and day, with their price range and share of daily volume."""
    bars = build_market_bars(
        trades, [F.min("price").alias("low_price"), F.max("price").alias("high_price")]
    )
    bars = bars.withColumn("day", utc_day("time_us"))

    # Aggregate every bar measure so that the daily totals and the ranking reuse the same shuffle of bars.
    price_range = [
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
    ]
    day_totals = bars.groupBy(*MARKET_DAY_KEYS).agg(
        *sum_columns("trade_count", "buy_count", "sum_size"), *price_range
    )
    top_bars = top_n_per_group(bars, MARKET_DAY_KEYS, [desc("size"), "time_us"], count)
    share = col("size") / F.max("sum_size").over(Window.partitionBy(*MARKET_DAY_KEYS))
    combined = top_bars.unionByName(day_totals, allowMissingColumns=True).withColumn(
        "day_share", share
    )
    return combined.filter(col("place").isNotNull()).select(
        *MARKET_DAY_KEYS,
        "place",
        "time_us",
        "size",
        "trade_count",
        "buy_count",
        "low_price",
        "high_price",
        "day_share"
    )


def estimate_bar_size_quantiles(trades: DataFrame) -> DataFrame:
    """Return each market's bar count and approximate 50th, 90th and 99th percentiles of bar size."""
    quantiles = approx_quantiles(
        "size", {"size_p50": 0.5, "size_p90": 0.9, "size_p99": 0.99}
    )
    return (
        build_market_bars(trades)
        .groupBy(*MARKET_KEYS)
        .agg(F.count("*").alias("bar_count"), *quantiles)
    )


def find_frequent_amounts(trades: DataFrame, k: int = 100) -> DataFrame:
    """Find the amounts that occur in at least ``1 / k`` of a market's trades (heavy hitters). Counts are exact.

    At most ``k`` amounts can meet that threshold, so only each market's top ``k`` need to be compared with
    its total.
    """
    counts = (
        filter_valid_trades(trades)
        .groupBy("amount", *MARKET_KEYS)
        .agg(F.count("*").alias("count_estimate"))
    )
    totals = counts.groupBy(*MARKET_KEYS).agg(
        F.sum("count_estimate").alias("market_trades")
    )
    candidates = top_n_per_group(
        counts, MARKET_KEYS, [desc("count_estimate"), "amount"], k
    ).join(totals, list(MARKET_KEYS))
    frequent_amounts = candidates.filter(
        col("count_estimate") * k >= col("market_trades")
    )
    return frequent_amounts.select(
        *MARKET_KEYS, "amount", "count_estimate", "market_trades"
    )
