"""Row-level preparation of a trade tape."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tapemill.functions.clock import (
    MILLISECOND,
    SECOND,
    floor_time,
    exceeds_time_gap,
    utc_day,
)
from tapemill.functions.evaluation import with_computed
from tapemill.functions.parsing import parse_double, parse_staged_time
from tapemill.functions.sides import BUY, is_buy

MARKET_KEYS = ("exchange", "symbol")
MARKET_DAY_KEYS = (*MARKET_KEYS, "day")
TRADE_KEYS = (*MARKET_KEYS, "id")
DOLLAR = "USD"
LATENESS_THRESHOLD = 10 * SECOND


def all_not_null(*names: str) -> Column:
    """Return whether all of the named columns are non-null."""
    condition = lit(True)
    for name in names:
        condition &= col(name).isNotNull()
    return condition


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with non-null market keys and timestamp, and a positive price and amount."""
    return trades.filter(
        all_not_null(*MARKET_KEYS, "timestamp")
        & (col("price") > 0)
        & (col("amount") > 0)
    )


def join_listings(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Inner join valid trades with ``listings`` on the market keys.

    Spark broadcasts the listings automatically as long as their files are within the broadcast threshold.
    """
    return filter_valid_trades(trades).join(listings, list(MARKET_KEYS))


def is_late(threshold: int = LATENESS_THRESHOLD) -> Column:
    """Return whether a trade arrived more than ``threshold`` after its event time; false if either time is null."""
    return exceeds_time_gap("local_timestamp", "timestamp", threshold)


def notional() -> Column:
    """Return a trade's value in the quote asset."""
    return col("price") * col("amount")


def tape_position() -> Column:
    """Return a struct sort key for a market's trades: timestamp, then id (nulls first), then price.

    Its minimum and maximum in a group are the first and last trade, and can be merged across groups.
    """
    return struct("timestamp", "id", "price")


def to_typed_trades(trades: DataFrame) -> DataFrame:
    """Convert trades to the typed schema: buy flag ``side``, ``size``, notional ``size_usd``, ``time_us``, ``day``."""
    return trades.select(
        *MARKET_KEYS,
        "timestamp",
        "local_timestamp",
        "id",
        is_buy().cast("int").alias("side"),
        "price",
        col("amount").alias("size"),
        notional().alias("size_usd"),
        floor_time("timestamp", MILLISECOND).alias("time_us"),
        utc_day("timestamp").alias("day"),
    )


def trades_from_typed(typed_df: DataFrame) -> DataFrame:
    """Convert typed trades to the analysis schema. The flag only identifies buys, so other sides become null."""
    return typed_df.withColumns(
        {"side": when(col("side") == 1, BUY), "amount": col("size")}
    )


def trades_from_staged_text(staged_df: DataFrame) -> DataFrame:
    """Parse a staged tape into trades: derive ``timestamp`` from the ``time`` string and ``amount`` as a double."""
    return with_computed(
        staged_df,
        {"timestamp": parse_staged_time("time"), "amount": parse_double("amount")},
    )
