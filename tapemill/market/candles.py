"""Time-based OHLCV candles and close-to-close realized volatility."""

from collections.abc import Callable, Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lag,
    lit,
    log,
    log2,
    max_by,
    min_by,
    pmod,
    rint,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from tapemill.functions.clock import MINUTE, SECOND, floor_time, utc_day
from tapemill.functions.sides import is_buy
from tapemill.operators.trades import (
    MARKET_KEYS,
    MARKET_DAY_KEYS,
    notional,
    tape_position,
    filter_valid_trades,
)

# Maps each candle column to the aggregate function used to merge it.
_MERGE_AGGREGATES = {
    "first_trade": F.min,
    "last_trade": F.max,
    "high_price": F.max,
    "low_price": F.min,
    "trade_count": F.sum,
    "volume": F.sum,
    "buy_volume": F.sum,
    "notional": F.sum,
}
# Bit widths for the microseconds in a minute and the low bits of an id. Together they fill a non-negative int64.
_TIME_BITS, _ID_BITS = 26, 37


def merge_candles(
    candles: DataFrame, keys: Sequence[str] = ("start_us", *MARKET_KEYS)
) -> DataFrame:
    """Merge partial candles into one candle per ``keys``, regardless of input order."""
    return candles.groupBy(*keys).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items()]
    )


def build_single_trade_candles(trades: DataFrame, width: int) -> DataFrame:
    """Convert each valid trade to a mergeable candle of ``width``, preserving its tape position."""
    return filter_valid_trades(trades).withColumns(
        {
            "start_us": floor_time("timestamp", width),
            "first_trade": tape_position(),
            "last_trade": tape_position(),
            "high_price": col("price"),
            "low_price": col("price"),
            "trade_count": lit(1),
            "volume": col("amount"),
            "buy_volume": when(is_buy(), col("amount")).otherwise(0.0),
            "notional": notional(),
        }
    )


def build_partial_candles(trades: DataFrame, width: int) -> DataFrame:
    """Pre-aggregate valid trades into one or a few mergeable partial candles per market and ``width`` interval.

    Taking the minimum of the ``tape_position`` struct would make Spark sort all trades in a task. Packing the position
    into a numeric sort key lets a task hold just one row per candle. The fields that do not fit (the high bits of the
    time and id, and the price's binary exponent) become extra grouping keys, so ordering is exact for all values.
    String ids cannot be packed and fall back to one partial candle per trade.
    """
    if not isinstance(trades.schema["id"].dataType, IntegralType):
        return build_single_trade_candles(trades, width)
    offset = pmod("timestamp", lit(width))
    exponent = rint(log2("price")) - 1
    low_time = offset.bitwiseAND(2**_TIME_BITS - 1)
    low_id = coalesce("id", lit(0)).bitwiseAND(2**_ID_BITS - 1)
    packed = filter_valid_trades(trades).withColumns(
        {
            "start_us": floor_time("timestamp", width),
            "high_time": shiftright(offset, _TIME_BITS),
            "high_id": col("id") - low_id,
            "exponent": exponent,
            "place": low_time * 2**_ID_BITS + low_id,
        }
    )
    mantissa = (try_divide("price", F.pow(2.0, "exponent")) * 2.0**52).try_cast("long")
    ranked = packed.withColumn(
        "rank", col("place").cast("decimal(19,0)") * 2**54 + coalesce(mantissa, lit(0))
    )

    def get_boundary_trade(agg_fn: Callable, agg_by_fn: Callable) -> Column:
        timestamp = agg_fn("timestamp")
        trade_id = agg_by_fn("id", "place")
        price = agg_by_fn("price", "rank")
        return struct(
            timestamp.alias("timestamp"), trade_id.alias("id"), price.alias("price")
        )

    partial_candles = ranked.groupBy(
        "start_us", *MARKET_KEYS, "high_time", "high_id", "exponent"
    ).agg(
        get_boundary_trade(F.min, min_by).alias("first_trade"),
        get_boundary_trade(F.max, max_by).alias("last_trade"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        count("*").alias("trade_count"),
        F.sum("amount").alias("volume"),
        F.sum(when(is_buy(), col("amount")).otherwise(0.0)).alias("buy_volume"),
        F.sum(notional()).alias("notional"),
    )
    return partial_candles.select("start_us", *MARKET_KEYS, *_MERGE_AGGREGATES)


def finalize_candles(candles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Project mergeable candles to the output schema: ``keys``, OHLC prices, trade count, volumes and VWAP."""
    return candles.select(
        *keys,
        col("first_trade.price").alias("open_price"),
        "high_price",
        "low_price",
        col("last_trade.price").alias("close_price"),
        "trade_count",
        "volume",
        "buy_volume",
        (col("notional") / col("volume")).alias("vwap"),
    )


def candles(
    trades: DataFrame, widths_s: Sequence[int] = (60, 3600, 86400)
) -> DataFrame:
    """Build candles per market at several widths. Trades are aggregated once, then rolled up into wider candles."""
    base = merge_candles(build_partial_candles(trades, gcd(*widths_s) * SECOND))
    buckets = [
        struct(
            lit(width).alias("width_s"),
            floor_time("start_us", width * SECOND).alias("start_us"),
        )
        for width in widths_s
    ]
    keys = [*MARKET_KEYS, "width_s", "start_us"]
    return finalize_candles(
        merge_candles(
            base.select(*MARKET_KEYS, *_MERGE_AGGREGATES, inline(array(*buckets))), keys
        ),
        keys,
    )


def daily_volatility(trades: DataFrame, width: int = 5 * MINUTE) -> DataFrame:
    """Compute realized volatility and the largest absolute log return per market and day.

    Volatility is the square root of the sum of squared close-to-close log returns. Intervals with no trades are
    skipped, and returns never span midnight.
    """
    closes = merge_candles(build_partial_candles(trades, width)).withColumn(
        "day", utc_day("start_us")
    )
    close = col("last_trade.price")
    prev_close = lag(close).over(
        Window.partitionBy(*MARKET_DAY_KEYS).orderBy("start_us")
    )
    return (
        closes.withColumn("move", log(close / prev_close))
        .groupBy(*MARKET_DAY_KEYS)
        .agg(
            count("move").alias("return_count"),
            sqrt(F.sum(col("move") * col("move"))).alias("volatility"),
            F.max(F.abs("move")).alias("largest_move"),
        )
    )
