"""Price response to order flow: markouts, forward returns by z-score, and divergences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    inline,
    last,
    lit,
    log,
    posexplode,
    signum,
    struct,
)

from tapemill.functions.clock import HOUR, SECOND, floor_time
from tapemill.functions.numeric import round_to, sum_if
from tapemill.functions.tiers import SIZE_TIERS
from tapemill.operators.bars import build_market_bars, filter_tiered_bars
from tapemill.operators.scores import with_running_totals_and_z_score
from tapemill.operators.series import Series
from tapemill.operators.surroundings import through, with_bounded_window_columns
from tapemill.operators.trades import MARKET_KEYS, tape_position

TIER_FLOWS = tuple(f"flow_{tier}" for tier in SIZE_TIERS.numbers)


def with_forward_prices(bars: DataFrame, horizons_s: Sequence[int]) -> DataFrame:
    """Add ``price_after_<h>``: the mean price of the market's latest bar at most ``h`` seconds later.

    This may be the current bar. All horizons are computed in one sorted pass, without a join.
    """
    max_horizon_us = max(horizons_s) * SECOND
    series = Series(MARKET_KEYS, span=max(HOUR, max_horizon_us))
    forward_prices = {
        f"price_after_{h}": last("mean_price").over(through(series, h * SECOND))
        for h in horizons_s
    }
    return with_bounded_window_columns(
        bars, series, forward_prices, ahead=max_horizon_us
    )


def markouts(trades: DataFrame, horizons_s: Sequence[int] = (1, 60, 300)) -> DataFrame:
    """Compute the mean forward log return, signed by bar direction, per market, tier and horizon in basis points.

    Positive markouts indicate informed flow: the price keeps moving in the direction of the tier's orders.
    """

    def aggregate_horizon(horizon: int) -> Column:
        return_bps = 1e4 * log(col(f"price_after_{horizon}") / col("mean_price"))
        return struct(
            lit(horizon).alias("horizon_s"),
            count("*").alias("bar_count"),
            avg(col("direction") * return_bps).alias("mean_markout"),
        )

    bars = filter_tiered_bars(
        with_forward_prices(build_market_bars(trades), horizons_s)
    ).filter(col("direction") != 0)
    markout_stats = bars.groupBy(*MARKET_KEYS, "tier").agg(
        array(*map(aggregate_horizon, horizons_s)).alias("horizons")
    )
    return markout_stats.select(*MARKET_KEYS, "tier", inline("horizons"))


def returns_by_zscore(trades: DataFrame, horizon_s: int = 300) -> DataFrame:
    """Compute the mean ratio of forward price to bar price per tier and floored z-score of a market's signed CVD."""
    ratio = col(f"price_after_{horizon_s}") / col("mean_price")
    bars = filter_tiered_bars(
        with_forward_prices(build_market_bars(trades), [horizon_s])
    )
    bars = bars.select(*MARKET_KEYS, "tier", "time_us", "flow", ratio.alias("ratio"))
    scored = with_running_totals_and_z_score(
        bars, Series([*MARKET_KEYS, "tier"]), {"cvd": "flow"}, "cvd"
    ).filter(col("z").isNotNull())
    return scored.groupBy(
        "tier", floor(round_to("z", 6)).cast("int").alias("z_floor")
    ).agg(count("*").alias("bar_count"), avg("ratio").alias("mean_ratio"))


def interval_flows(trades: DataFrame, width: int) -> DataFrame:
    """Aggregate each tier's flow, the close price and the close/open ratio per market and interval of ``width``."""
    bars = build_market_bars(
        trades,
        [F.min(tape_position()).alias("first"), F.max(tape_position()).alias("last")],
    )
    return bars.groupBy(
        floor_time("time_us", width).alias("start_us"), *MARKET_KEYS
    ).agg(
        *[
            sum_if(col("tier") == tier, "flow").alias(f"flow_{tier}")
            for tier in SIZE_TIERS.numbers
        ],
        F.max("last")["price"].alias("close_price"),
        (F.max("last")["price"] / F.min("first")["price"]).alias("price_ratio"),
    )


def interval_flows_by_tier(trades: DataFrame, width: int) -> DataFrame:
    """Unpivot ``interval_flows`` to one row per market, interval and ``tier``, with that tier's ``flow``."""
    flows = interval_flows(trades, width).select(
        "*", posexplode(array(*TIER_FLOWS)).alias("tier", "flow")
    )
    return flows.withColumn("tier", col("tier") + 1).drop(*TIER_FLOWS)


def detect_divergences(trades: DataFrame) -> DataFrame:
    """Find the hours in which a tier's net flow and its market's price change have opposite signs."""
    by_tier = interval_flows_by_tier(trades, HOUR).select(
        *MARKET_KEYS,
        col("start_us").alias("hour_us"),
        "tier",
        round_to("flow", 6).alias("delta"),
        (col("price_ratio") - 1).alias("price_change"),
    )
    return by_tier.filter(signum("delta") * signum("price_change") < 0)
