"""Infer the taker side from prices and timestamps, for tapes without a reliable side column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, rint, signum, sqrt

from tapemill.functions.clock import MILLISECOND, MINUTE, floor_time
from tapemill.functions.numeric import sum_columns
from tapemill.functions.sides import SELL
from tapemill.models.linear import (
    fit_logistic_regression,
    get_latest_day_start,
    bounded_log_return,
)
from tapemill.operators.bars import build_market_bars
from tapemill.operators.series import Series
from tapemill.operators.staging import materialize
from tapemill.operators.surroundings import (
    neighbour,
    neighbour_columns,
    with_bounded_window_columns,
)
from tapemill.operators.trades import MARKET_KEYS, tape_position, filter_valid_trades

_SERIES = Series(MARKET_KEYS)
_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
_MAX_NEIGHBOUR_GAP = 5 * MINUTE
_TYPICAL_SPREAD = 3e-4
# Number of feature quantization levels on each side of 0.
_LEVELS = 5


def _decayed_price_diff(step: int) -> Column:
    """Compute the quantized open-price return from a neighbouring bar, decaying to 0 at ``_MAX_NEIGHBOUR_GAP``."""
    gap_us = F.abs(neighbour("time_us", step) - col("time_us"))
    decay = greatest(1 - sqrt(gap_us / _MAX_NEIGHBOUR_GAP), lit(0.0))
    decayed_return = decay * bounded_log_return(
        col("open_price"), neighbour("open_price", step), _TYPICAL_SPREAD
    )
    return rint(decayed_return * _LEVELS) / _LEVELS


def score_trade_sides(trades: DataFrame) -> DataFrame:
    """Score the latest day's valid trades with ``p_buy``, training on the explicit buy/sell sides of earlier days.

    Features are computed per millisecond bar, whose fills belong to one order. A buy starts at the ask, above
    nearby sells, and walks up the book. The side is never used as a feature. Features are quantized, so the
    training trades aggregate into a count table of bounded size and the fit iterates over that table only.
    """
    extra_aggs = [
        F.min(tape_position())["price"].alias("open_price"),
        F.max(tape_position())["price"].alias("close_price"),
        count_if(col("side") == SELL).alias("sell_count"),
    ]
    window_cols = neighbour_columns(
        _SERIES, ["time_us", "open_price"], _NEIGHBOUR_OFFSETS
    )
    bars = with_bounded_window_columns(
        build_market_bars(trades, extra_aggs),
        _SERIES,
        window_cols,
        behind=_MAX_NEIGHBOUR_GAP,
        ahead=_MAX_NEIGHBOUR_GAP,
    )
    expressions = [
        signum(col("close_price") - col("open_price")),
        *map(_decayed_price_diff, _NEIGHBOUR_OFFSETS),
    ]
    features = {
        f"feature_{index}": expression for index, expression in enumerate(expressions)
    }
    bars = materialize(
        bars.withColumns(features).select(
            *MARKET_KEYS, "time_us", "buy_count", "sell_count", *features
        )
    )

    latest_day_start = get_latest_day_start(bars, "time_us")
    training = bars.filter(col("time_us") < latest_day_start).groupBy(*features)
    training = materialize(training.agg(*sum_columns("buy_count", "sell_count")))
    p_buy = fit_logistic_regression(
        training, [col(name) for name in features], col("buy_count"), col("sell_count")
    )
    scores = bars.filter(col("time_us") >= latest_day_start).select(
        *MARKET_KEYS, "time_us", p_buy.alias("p_buy")
    )
    latest_trades = filter_valid_trades(trades).filter(
        col("timestamp") >= latest_day_start
    )
    scored = latest_trades.withColumn(
        "time_us", floor_time("timestamp", MILLISECOND)
    ).join(scores, ["time_us", *MARKET_KEYS])
    return scored.select(
        *MARKET_KEYS, "timestamp", "id", "side", "price", "amount", "p_buy"
    )
