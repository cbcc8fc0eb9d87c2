"""Volume breakdowns by price, hour of day and market."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    grouping_id,
    try_divide,
    when,
)

from tapemill.functions.clock import hour_of_day, utc_day, integer_divide
from tapemill.functions.numeric import round_to, sum_if, sum_columns
from tapemill.functions.sides import is_buy
from tapemill.functions.tiers import SIZE_TIERS
from tapemill.operators.bars import build_market_bars, filter_tiered_bars
from tapemill.operators.ranking import top_n_per_group
from tapemill.operators.trades import (
    MARKET_KEYS,
    MARKET_DAY_KEYS,
    notional,
    filter_valid_trades,
)

_PRICE_DECIMAL_TYPE = "decimal(36, 18)"


def _price_in_ticks() -> Column:
    """Convert the price to ticks, rounding half up. Uses exact decimals, falling back to doubles when out of range."""
    price = col("price").try_cast(_PRICE_DECIMAL_TYPE)
    tick = col("tick_size").try_cast(_PRICE_DECIMAL_TYPE)
    approx_ticks = col("price") / col("tick_size")
    exact_ticks = when(
        (tick > 0) & (approx_ticks < 2.0**62),
        integer_divide(price + price + tick, tick + tick),
    )
    return coalesce(exact_ticks, floor(approx_ticks + 0.5))


def compute_volume_profile(
    trades: DataFrame, instruments: DataFrame, band_ticks: int = 100
) -> DataFrame:
    """Compute each market's daily buy and non-buy volume per price band of ``band_ticks`` ticks.

    ``is_peak`` flags the day's highest-volume band, with ties going to the lowest band. Volume is pre-aggregated
    by price so that the expensive decimal division runs once per price instead of once per trade.
    """
    prices = (
        filter_valid_trades(trades)
        .groupBy("price", *MARKET_KEYS, utc_day("timestamp").alias("day"))
        .agg(
            sum_if(is_buy(), "amount").alias("buy_volume"),
            sum_if(~is_buy(), "amount").alias("other_volume"),
        )
    )
    ticks = instruments.filter(col("tick_size") > 0).select(*MARKET_KEYS, "tick_size")
    banded = prices.join(ticks, list(MARKET_KEYS)).withColumn(
        "band", integer_divide(_price_in_ticks(), band_ticks)
    )
    bands = banded.groupBy(*MARKET_DAY_KEYS, "band", "tick_size").agg(
        *sum_columns("buy_volume", "other_volume")
    )
    volume_desc = [round_to(col("buy_volume") + col("other_volume"), 6).desc(), "band"]
    peaks = top_n_per_group(bands, MARKET_DAY_KEYS, volume_desc, 1).select(
        *MARKET_DAY_KEYS, col("band").alias("peak")
    )
    return bands.join(peaks, list(MARKET_DAY_KEYS)).select(
        *MARKET_DAY_KEYS,
        "band",
        (col("band") * float(band_ticks) * col("tick_size")).alias("band_price"),
        "buy_volume",
        "other_volume",
        (col("band") == col("peak")).alias("is_peak"),
    )


def compute_hourly_tier_volume(trades: DataFrame) -> DataFrame:
    """Compute each tier's volume per market and UTC hour of day, and each hour's share of the market's volume."""
    bars = filter_tiered_bars(build_market_bars(trades))
    hourly_totals = bars.groupBy(
        *MARKET_KEYS, hour_of_day("time_us").alias("hour_of_day")
    ).agg(
        count_distinct(utc_day("time_us")).alias("day_count"),
        *[
            sum_if(col("tier") == tier, "size").alias(f"volume_{tier}")
            for tier in SIZE_TIERS.numbers
        ],
        F.sum("size").alias("volume"),
    )
    share = try_divide("volume", F.sum("volume").over(Window.partitionBy(*MARKET_KEYS)))
    return hourly_totals.withColumn("hour_share", share).drop("volume")


def compute_turnover_rollup(trades: DataFrame) -> DataFrame:
    """Roll up trade count and notional from day, exchange and symbol (``depth`` 3) to the grand total (0).

    ``parent_share`` is a row's share of its parent subtotal. Subtotals are computed from the leaf-level
    totals, so each trade is aggregated only once.
    """
    levels = ["day", *MARKET_KEYS]
    value = notional()
    measures = {
        "trade_count": count("*"),
        "notional": F.sum(value),
        "buy_notional": sum_if(is_buy(), value),
    }
    valid_trades = filter_valid_trades(trades).withColumn("day", utc_day("timestamp"))
    leaf_totals = valid_trades.groupBy(*levels).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    rollup = leaf_totals.rollup(*levels).agg(depth, *sum_columns(*measures))
    parent_keys = [
        when(col("depth") > level, col(name))
        for level, name in enumerate(levels[:-1], start=1)
    ]
    share = try_divide(
        "notional", F.sum("notional").over(Window.partitionBy("depth", *parent_keys))
    )
    return rollup.filter(col("trade_count") > 0).select(
        "depth", *levels, *measures, when(col("depth") > 0, share).alias("parent_share")
    )
