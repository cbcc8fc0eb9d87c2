"""Continuous futures series per asset, with back-adjusted prices and a CVD carried across expiries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from tapemill.functions.clock import utc_day
from tapemill.functions.numeric import round_to
from tapemill.functions.sides import signed
from tapemill.operators.bars import build_millisecond_bars
from tapemill.operators.series import Series, with_running_totals
from tapemill.operators.staging import broadcast_if_small, materialize
from tapemill.operators.trades import (
    MARKET_DAY_KEYS,
    join_listings,
    notional,
    filter_valid_trades,
)

CHAIN_KEYS = ("exchange", "base_asset", "quote_asset")


def roll_schedule(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the front contract's ``symbol`` and price ``adjustment`` per chain and trading day, except the first.

    The front contract has the highest volume on the chain's previous trading day; ties are broken by earliest expiry,
    then by symbol. A roll back-adjusts all earlier days by the ratio of the new contract's VWAP to the old one's,
    both from the previous trading day. No adjustment is made if the old contract did not trade that day.
    """
    futures = (
        instruments.filter(col("kind") == "future")
        .select(*CHAIN_KEYS, "symbol", "expiry")
        .dropna()
    )
    daily = join_listings(trades, futures).groupBy(
        *CHAIN_KEYS, "symbol", "expiry", utc_day("timestamp").alias("day")
    )
    volume = F.sum("amount")
    daily = materialize(
        daily.agg(
            round_to(volume, 6).alias("volume"),
            (F.sum(notional()) / volume).alias("vwap"),
        )
    )

    most_active_contract = F.min(
        struct(-col("volume"), "expiry", "symbol", "vwap")
    ).alias("busiest")
    chain_window = Window.partitionBy(*CHAIN_KEYS).orderBy("day")
    days = daily.groupBy(*CHAIN_KEYS, "day").agg(most_active_contract)
    days = days.withColumns(
        {
            "symbol": lag("busiest.symbol").over(chain_window),
            "next_day": lead("day").over(chain_window),
        }
    )
    days = days.dropna(subset="symbol").join(
        daily, [*CHAIN_KEYS, "symbol", "day"], "left"
    )

    next_roll_ratio = when(
        col("next_day").isNotNull(), try_divide("busiest.vwap", "vwap")
    )
    adjustment = product(coalesce(next_roll_ratio, lit(1.0))).over(
        Window.partitionBy(*CHAIN_KEYS).orderBy(desc("day"))
    )
    return days.select(*CHAIN_KEYS, "day", "symbol", adjustment.alias("adjustment"))


def continuous_series(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build each chain's front-contract bars with ``mean_price``, ``adjusted_price`` and the running ``cvd``.

    A chain is the set of dated futures sharing an exchange, base asset and quote asset; see ``roll_schedule``.
    """
    schedule = broadcast_if_small(materialize(roll_schedule(trades, instruments)))
    front_trades = (
        filter_valid_trades(trades)
        .withColumn("day", utc_day("timestamp"))
        .join(schedule, list(MARKET_DAY_KEYS))
    )
    bars = build_millisecond_bars(
        front_trades,
        [*CHAIN_KEYS, "symbol", "adjustment"],
        [F.sum(signed("amount")).alias("delta")],
    )
    adjusted_price = (col("mean_price") * col("adjustment")).alias("adjusted_price")
    bars = bars.select(
        *CHAIN_KEYS,
        "time_us",
        "symbol",
        "mean_price",
        adjusted_price,
        col("delta").alias("cvd")
    )
    return with_running_totals(bars, Series(CHAIN_KEYS), {"cvd": "cvd"}).select(
        *bars.columns
    )
