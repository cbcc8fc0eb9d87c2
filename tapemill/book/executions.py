"""Effective spread and hidden volume, measured by matching trades to the prevailing quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, try_divide, when

from tapemill.book.quotes import best_quotes
from tapemill.functions.clock import HOUR, MINUTE, floor_time, exceeds_time_gap
from tapemill.functions.numeric import sum_if, sum_columns
from tapemill.functions.sides import has_valid_side, is_buy
from tapemill.operators.asof import asof_join
from tapemill.operators.staging import broadcast_if_small, materialize, stage
from tapemill.operators.trades import MARKET_KEYS, filter_valid_trades


def _filter_quoted_market_trades(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    quoted_markets = broadcast_if_small(
        materialize(quotes.select(*MARKET_KEYS).distinct())
    )
    return filter_valid_trades(trades).join(
        quoted_markets, list(MARKET_KEYS), "left_semi"
    )


def hourly_effective_spread(trades: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the volume-weighted effective spread per market and hour, in basis points.

    The effective spread is twice the distance between the trade price and the mid price. A trade is matched
    only if the best bid is below the best ask after all strictly earlier messages.
    """
    bid, ask = col("bid_price"), col("ask_price")
    mids = best_quotes(updates).select(
        *MARKET_KEYS, "timestamp", when(bid < ask, bid / 2 + ask / 2).alias("mid")
    )
    mids = stage(mids, "mid-prices")
    fills = _filter_quoted_market_trades(trades, mids).select(
        *MARKET_KEYS, "timestamp", "price", "amount"
    )

    matched = asof_join(fills, mids, MARKET_KEYS, "timestamp").dropna(subset="mid")
    spread = 2e4 * F.abs(col("price") - col("mid")) / col("mid")
    return matched.groupBy(
        *MARKET_KEYS, floor_time("timestamp", HOUR).alias("hour_us")
    ).agg(
        count("*").alias("matched_count"),
        (F.sum(spread * col("amount")) / F.sum("amount")).alias("spread_bps"),
    )


def hourly_hidden_volume(
    trades: DataFrame, updates: DataFrame, max_age: int = MINUTE
) -> DataFrame:
    """Compute the volume executed against hidden orders per market and hour.

    Hidden orders can absorb a one-sided CVD without the price moving. They are inferred from trades inside
    the spread, and from same-timestamp trades that together exceed the displayed amount at the best price.
    A trade is included only if it has a valid side and the prevailing best bid is below the best ask.

    A quote older than ``max_age`` may simply have missed the orders, so trades matched to it count only
    toward ``stale_volume``. ``hidden_share`` is null if every trade in the hour has a stale quote.
    """
    quotes = stage(best_quotes(updates), "quotes").withColumn(
        "quoted_us", col("timestamp")
    )
    valid_trades = _filter_quoted_market_trades(trades, quotes).filter(has_valid_side())
    fills = valid_trades.groupBy("timestamp", "price", *MARKET_KEYS, "side").agg(
        *sum_columns("amount")
    )

    price, amount, bid, ask = map(col, ("price", "amount", "bid_price", "ask_price"))
    is_inside_spread = (bid < price) & (price < ask)
    displayed_amount = when(is_inside_spread, 0.0).when(
        is_buy() & (price == ask), col("ask_amount")
    )
    displayed_amount = displayed_amount.when(
        ~is_buy() & (price == bid), col("bid_amount")
    )
    matched = asof_join(fills, quotes, MARKET_KEYS, "timestamp").filter(bid < ask)
    is_stale = exceeds_time_gap("timestamp", "quoted_us", max_age)
    matched = matched.withColumns(
        {
            "stale": when(is_stale, amount).otherwise(0.0),
            "amount": when(is_stale, 0.0).otherwise(amount),
        }
    )
    matched = matched.withColumn(
        "hidden", greatest(amount - displayed_amount, lit(0.0))
    )
    return matched.groupBy(
        *MARKET_KEYS, floor_time("timestamp", HOUR).alias("hour_us")
    ).agg(
        F.sum(amount).alias("volume"),
        sum_if(is_inside_spread, amount).alias("inside_volume"),
        sum_if(~is_buy(), "hidden").alias("hidden_bid_volume"),
        sum_if(is_buy(), "hidden").alias("hidden_ask_volume"),
        try_divide(F.sum("hidden"), F.sum(amount)).alias("hidden_share"),
        F.sum("stale").alias("stale_volume"),
    )
