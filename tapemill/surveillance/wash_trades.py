"""Score markets for wash trading, which inflates volume without moving CVD.

A wash trade is a round trip: a buy and a sell of the same amount, in either order, in quick succession and at
about the same price. Equal amounts also match by chance, especially round lots. The baseline is the number of
matches expected if they were no more clustered in time than trades of different amounts, so patterns in a
trader's own equal-sized trades cannot inflate it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expm1,
    greatest,
    least,
    lit,
    log,
    signum,
    sqrt,
    when,
)

from tapemill.functions.clock import HOUR, SECOND, floor_time, period_index
from tapemill.functions.numeric import null_to_zero, sum_if, sum_columns
from tapemill.functions.sides import BUY, SELL
from tapemill.operators.series import Series
from tapemill.operators.staging import stage
from tapemill.operators.surroundings import (
    neighbour,
    neighbour_columns,
    with_bounded_window_columns,
)
from tapemill.operators.trades import MARKET_KEYS, filter_valid_trades

_PERIOD_KEYS = [*MARKET_KEYS, "start_us"]


def _poisson_deviance_residual(observed: Column, expected: Column) -> Column:
    """Return a Poisson count's excess over ``expected`` in standard deviations (deviance residual), floored at 0."""
    deviance = 2 * (observed * log(observed / expected) - (observed - expected))
    return when(observed > expected, sqrt(greatest(deviance, lit(0.0)))).otherwise(0.0)


def _estimate_expected_round_trips(
    prints: DataFrame, width: int, max_delay: int
) -> DataFrame:
    """Estimate the round trips expected by chance per period from the buy and sell counts of each amount.

    Trading is bursty. ``clustering_factor`` measures how much more often a buy and a sell of different amounts
    share a time bucket of width ``max_delay`` than they would at a uniform rate.
    """
    buys = col("buys").cast("double")
    sells = col("sells")
    bucket_count = width / max_delay
    unequal_pairs = (F.sum(buys) * F.sum(sells) - F.sum(buys * sells)).alias("pairs")
    by_bucket = prints.groupBy(
        *_PERIOD_KEYS, period_index("timestamp", max_delay).alias("cell"), "amount"
    )
    same_bucket_pairs = (
        by_bucket.agg(*sum_columns("buys", "sells"))
        .groupBy(*_PERIOD_KEYS, "cell")
        .agg(unequal_pairs)
    )
    amount_counts = prints.groupBy(*_PERIOD_KEYS, "amount").agg(
        *sum_columns("buys", "sells")
    )
    same_bucket_pairs = same_bucket_pairs.groupBy(_PERIOD_KEYS).agg(
        F.sum("pairs").alias("close")
    )
    pair_counts = (
        amount_counts.groupBy(_PERIOD_KEYS)
        .agg(unequal_pairs)
        .join(same_bucket_pairs, _PERIOD_KEYS)
    )
    clustering_factor = greatest(
        (col("close") + 1) / (col("pairs") / bucket_count + 1), lit(1.0)
    )

    expected_reversals = 2 * buys * sells / (buys + sells)
    within_delay_prob = -expm1(-clustering_factor * (buys + sells) / bucket_count)
    two_sided_amounts = amount_counts.filter(buys * sells > 0).join(
        pair_counts, _PERIOD_KEYS
    )
    return two_sided_amounts.groupBy(_PERIOD_KEYS).agg(
        F.sum(expected_reversals * within_delay_prob).alias("by_chance")
    )


def score_wash_trading(
    trades: DataFrame,
    width: int = HOUR,
    max_delay: int = SECOND,
    max_price_gap: float = 10e-4,
    score_threshold: float = 3.0,
) -> DataFrame:
    """Score each market and period of length ``width`` for wash trading.

    A *print* groups the trades with the same amount and timestamp. ``round_trips`` counts buys offset by a sell in
    the same print, plus remaining trades reversed by the next print within ``max_delay``; the relative price
    difference must not exceed ``max_price_gap``. ``by_chance`` is the expected count, and ``score`` is the excess in
    standard deviations. A period is ``suspicious`` if it reaches ``score_threshold`` with more than one round trip.
    ``wash_volume`` is the offsetting round-trip volume, and ``wash_share`` is its fraction of total volume.
    """

    def prices_match(price: Column, other_price: Column) -> Column:
        return F.abs(log(price) - log(other_price)) <= max_price_gap

    side_prices = [
        F.min(when(col("side") == side, col("price"))) for side in (BUY, SELL)
    ]
    buys, sells = (count_if(col("side") == side) for side in (BUY, SELL))
    prints = (
        filter_valid_trades(trades)
        .groupBy("timestamp", "amount", *MARKET_KEYS)
        .agg(
            count("*").alias("trade_count"),
            buys.alias("buys"),
            sells.alias("sells"),
            (buys - sells).alias("net"),
            when(prices_match(*side_prices), least(buys, sells))
            .otherwise(0)
            .alias("at_once"),
            F.min("price").alias("price"),
        )
    )
    prints = stage(
        prints.withColumn("start_us", floor_time("timestamp", width)), "prints"
    )
    series = Series(["amount", *MARKET_KEYS], "timestamp", 10 * max_delay)
    lag_lead_columns = neighbour_columns(series, ["timestamp", "price", "net"], (-1, 1))
    with_neighbours = with_bounded_window_columns(
        prints, series, lag_lead_columns, behind=max_delay, ahead=max_delay
    )

    def count_reversed_trades(offset: int) -> Column:
        """Count the print's trades that are reversed by the neighbouring print at ``offset``."""
        is_within_delay = (
            F.abs(neighbour("timestamp", offset) - col("timestamp")) <= max_delay
        )
        is_reversal = prices_match(neighbour("price", offset), col("price")) & (
            signum("net") * neighbour("net", offset) < 0
        )
        return when(
            is_within_delay & is_reversal,
            least(F.abs("net"), F.abs(neighbour("net", offset))),
        ).otherwise(0)

    with_reversals = with_neighbours.withColumns(
        {
            "with_previous": count_reversed_trades(-1),
            "with_next": count_reversed_trades(1),
        }
    )
    leg_volume = least(F.abs("net"), col("with_previous") + col("with_next")) * col(
        "amount"
    )
    offsetting_volume = least(
        *[sum_if(sign * col("net") > 0, leg_volume) for sign in (1, -1)]
    )
    period_stats = with_reversals.groupBy(_PERIOD_KEYS).agg(
        F.sum("trade_count").alias("trade_count"),
        F.sum(col("trade_count") * col("amount")).alias("volume"),
        F.sum(col("at_once") + col("with_previous")).alias("round_trips"),
        (2 * (F.sum(col("at_once") * col("amount")) + offsetting_volume)).alias(
            "wash_volume"
        ),
    )
    period_stats = period_stats.join(
        _estimate_expected_round_trips(prints, width, max_delay), _PERIOD_KEYS, "left"
    )
    score = _poisson_deviance_residual(col("round_trips"), col("by_chance"))
    return period_stats.withColumns(
        {
            "by_chance": null_to_zero("by_chance"),
            "wash_share": col("wash_volume") / col("volume"),
            "score": score,
            "suspicious": (score >= score_threshold) & (col("round_trips") > 1),
        }
    )
