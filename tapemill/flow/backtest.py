"""Backtest of a trading strategy based on each tier's normalized CVD.

There is no look-ahead bias: z-scores use only a trailing window, orders fill at the next trade after their signal,
and prices are validated only against earlier prices.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    log,
    map_from_arrays,
    max_by,
    min_by,
    sort_array,
    stddev_samp,
    when,
)

from tapemill.flow.recent import MIN_DEVIATION
from tapemill.functions.clock import MINUTE, period_index, utc_day
from tapemill.functions.numeric import null_to_zero, round_to, sum_if
from tapemill.functions.tiers import SIZE_TIERS
from tapemill.operators.bars import build_market_bars
from tapemill.operators.numbering import (
    series_by_row_number,
    with_consecutive_row_number,
)
from tapemill.operators.surroundings import (
    neighbour,
    neighbour_columns,
    with_bounded_window_columns,
)
from tapemill.operators.trades import MARKET_KEYS, MARKET_DAY_KEYS, tape_position

_PRECEDING_BAR_OFFSETS = (-3, -2, -1)


@dataclass(frozen=True)
class Strategy:
    """Parameters of a CVD z-score strategy.

    At the close of each interval of ``width``, compute the CVD z-score over the last ``lookback`` intervals.
    Go long above ``entry``, short below ``-entry``, and flat otherwise. Buying or selling one unit costs ``fee_bps``.
    Orders never fill at a price whose relative deviation from the median of the market's previous three bars exceeds
    ``tolerance``. This skips an isolated outlier but accepts a real price jump at its third bar.
    """

    width: int = 5 * MINUTE
    lookback: int = 12
    entry: float = 1.5
    fee_bps: float = 2.0
    tolerance: float = 0.05


def _intraday_window() -> WindowSpec:
    return Window.partitionBy(*MARKET_DAY_KEYS, "tier").orderBy("interval")


def _aggregate_intervals(trades: DataFrame, strategy: Strategy) -> DataFrame:
    """Aggregate ``flow`` per market, interval and tier, with the first and last prices eligible for a fill."""
    bars = build_market_bars(trades, [F.min(tape_position())["price"].alias("price")])
    bars, _ = with_consecutive_row_number(
        bars.select(*MARKET_KEYS, "time_us", "tier", "flow", "price"),
        [*MARKET_KEYS, "time_us"],
    )
    series = series_by_row_number(MARKET_KEYS)
    tiers = list(SIZE_TIERS.numbers)
    lagged_prices = neighbour_columns(series, ["price"], _PRECEDING_BAR_OFFSETS)
    bars = with_bounded_window_columns(
        bars, series, lagged_prices, behind=len(_PRECEDING_BAR_OFFSETS)
    )
    median_price = sort_array(
        array(*[neighbour("price", offset) for offset in _PRECEDING_BAR_OFFSETS])
    )[1]
    is_valid_price = (
        null_to_zero(round_to(F.abs(col("price") / median_price - 1), 8))
        <= strategy.tolerance
    )
    bars = bars.withColumns(
        {"day": utc_day("time_us"), "sound_us": when(is_valid_price, col("time_us"))}
    )
    intervals = bars.groupBy(
        *MARKET_DAY_KEYS, period_index("time_us", strategy.width).alias("interval")
    ).agg(
        F.min("sound_us").alias("filled_us"),
        min_by("price", "sound_us").alias("fill_price"),
        max_by("price", "sound_us").alias("close_price"),
        map_from_arrays(
            lit(tiers), array(*[sum_if(col("tier") == n, "flow") for n in tiers])
        ).alias("flows"),
    )
    return intervals.select("*", explode("flows").alias("tier", "flow"))


def positions(trades: DataFrame, strategy: Strategy = Strategy()) -> DataFrame:
    """Return the ``position`` held from ``filled_us`` per market, day, tier and interval with a valid price.

    The position follows the signal of the previous interval that day and is entered at ``fill_price``. Only
    ``close_price``, the interval's last valid price, depends on later trades.
    """
    trailing_window = _intraday_window().rangeBetween(
        1 - strategy.lookback, Window.currentRow
    )
    intervals = _aggregate_intervals(trades, strategy).withColumn(
        "cvd", F.sum("flow").over(_intraday_window())
    )
    stddev = stddev_samp("cvd").over(trailing_window)
    z_score = when(
        stddev >= MIN_DEVIATION,
        (col("cvd") - avg("cvd").over(trailing_window)) / stddev,
    )
    signal = (
        when(round_to("z", 6) > strategy.entry, 1)
        .when(round_to("z", 6) < -strategy.entry, -1)
        .otherwise(0)
    )
    positions_df = intervals.withColumn("z", z_score).withColumn(
        "position", lag(signal, default=0).over(_intraday_window())
    )
    columns = "tier", "interval", "filled_us", "fill_price", "position", "close_price"
    return positions_df.dropna(subset="filled_us").select(*MARKET_DAY_KEYS, *columns)


def backtest_by_tier(trades: DataFrame, strategy: Strategy = Strategy()) -> DataFrame:
    """Sum the log returns of ``positions`` per market, day and tier, in basis points, gross and net of fees.

    ``held_count`` counts the intervals with an open position and ``turnover`` the units bought and sold.
    Any position still open at the end of the day is closed at the last valid price.
    """
    position = col("position")
    next_price = col("next_price")
    positions_df = positions(trades, strategy).withColumns(
        {
            "next_price": lead("fill_price").over(_intraday_window()),
            "before": lag(position, default=0).over(_intraday_window()),
        }
    )
    gross_bps = F.sum(
        position * 1e4 * (log(coalesce(next_price, "close_price")) - log("fill_price"))
    )
    turnover = F.sum(F.abs(position - col("before"))) + sum_if(
        next_price.isNull(), F.abs(position)
    )
    return positions_df.groupBy(*MARKET_DAY_KEYS, "tier").agg(
        count("*").alias("interval_count"),
        count_if(position != 0).alias("held_count"),
        turnover.alias("turnover"),
        gross_bps.alias("gross_bps"),
        (gross_bps - strategy.fee_bps * turnover).alias("net_bps"),
    )
