"""Order flow imbalance and feed health metrics derived from consecutive top-of-book quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, log, try_subtract, when

from tapemill.book.history import ASK, BID
from tapemill.book.quotes import numbered_quotes
from tapemill.functions.clock import HOUR, MINUTE, floor_time
from tapemill.functions.numeric import null_to_zero, sum_if
from tapemill.operators.asof import with_previous
from tapemill.operators.numbering import series_by_row_number
from tapemill.operators.staging import materialize
from tapemill.operators.trades import MARKET_KEYS

_QUOTE_COLUMNS = ("timestamp", "bid_price", "bid_amount", "ask_price", "ask_amount")


def _quote_changes(updates: DataFrame) -> DataFrame:
    return with_previous(
        materialize(numbered_quotes(updates)),
        series_by_row_number(MARKET_KEYS),
        _QUOTE_COLUMNS,
    )


def _net_order_flow(side: str) -> Column:
    """Return the amount added minus the amount removed at one side's best level, accounting for price changes."""
    price_change = col(f"{side}_price") - col(f"previous_{side}_price")
    improvement = price_change if side == BID else -price_change
    added = when(improvement >= 0, col(f"{side}_amount"))
    removed = when(improvement <= 0, col(f"previous_{side}_amount"))
    return null_to_zero(added) - null_to_zero(removed)


def flow_imbalance(updates: DataFrame, width: int = 5 * MINUTE) -> DataFrame:
    """Compute order flow imbalance (Cont, Kukanov and Stoikov) and mid-price change per market and interval.

    The imbalance is the order book's analogue of volume delta: net flow at the best bid minus that at the best ask.
    Unlike CVD, it captures orders placed or cancelled without trading. A message is included only if
    the best bid is below the best ask both before and after it.
    """
    bid, ask = col("bid_price"), col("ask_price")
    previous_bid = col("previous_bid_price")
    previous_ask = col("previous_ask_price")
    changes = _quote_changes(updates).filter(
        (bid < ask) & (previous_bid < previous_ask)
    )
    return changes.groupBy(
        *MARKET_KEYS, floor_time("timestamp", width).alias("start_us")
    ).agg(
        count("*").alias("message_count"),
        F.sum(_net_order_flow(BID) - _net_order_flow(ASK)).alias("imbalance"),
        F.sum(1e4 * log((bid + ask) / (previous_bid + previous_ask))).alias(
            "mid_move_bps"
        ),
    )


def feed_health(updates: DataFrame, width: int = HOUR) -> DataFrame:
    """Count crossed and one-sided book states and measure feed gaps per market and interval.

    A crossed book indicates a missed level deletion. Each gap, and any time the book was crossed
    during it, is attributed to the interval of the message that ends the gap.
    """
    gap_us = try_subtract("timestamp", "previous_timestamp")
    was_crossed = col("previous_bid_price") >= col("previous_ask_price")
    intervals = _quote_changes(updates).groupBy(
        *MARKET_KEYS, floor_time("timestamp", width).alias("start_us")
    )
    return intervals.agg(
        count("*").alias("message_count"),
        count_if(col("bid_price") >= col("ask_price")).alias("crossed_count"),
        count_if(isnull("bid_price") | isnull("ask_price")).alias("one_sided_count"),
        sum_if(was_crossed, gap_us).alias("crossed_us"),
        F.max(gap_us).alias("longest_pause_us"),
    )
