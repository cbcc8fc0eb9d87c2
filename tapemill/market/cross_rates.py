"""Cross-market prices: index prices, derivative basis over spot, and USD conversion rates."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnull, lit, log, median, try_divide, when

from tapemill.functions.clock import HOUR, MINUTE, floor_time, exceeds_time_gap, utc_day
from tapemill.functions.numeric import sum_if, sum_columns
from tapemill.functions.sides import signed
from tapemill.operators.asof import forward_fill
from tapemill.operators.numbering import (
    SEGMENT_ROWS,
    series_by_row_number,
    with_monotonic_row_number,
)
from tapemill.operators.staging import materialize
from tapemill.operators.trades import (
    DOLLAR,
    MARKET_KEYS,
    MARKET_DAY_KEYS,
    all_not_null,
    join_listings,
    notional,
    filter_valid_trades,
)

_ASSET_PAIR_KEYS = ("base_asset", "quote_asset")


def compute_index_prices(
    trades: DataFrame, instruments: DataFrame, width: int = MINUTE
) -> DataFrame:
    """Compute each asset's index price per interval as the median VWAP of its USD spot and perpetual markets.

    With three or more markets, the index is robust to a single outlier. ``dispersion_bps`` is the log spread between
    the lowest and highest VWAP. The median is taken over one value per market, regardless of trade count.
    """
    is_eligible = (col("quote_asset") == DOLLAR) & col("kind").isin("spot", "perpetual")
    enriched = join_listings(
        trades,
        instruments.filter(is_eligible & all_not_null(*_ASSET_PAIR_KEYS)).select(
            *MARKET_KEYS, "base_asset"
        ),
    )
    market_vwaps = enriched.groupBy(
        floor_time("timestamp", width).alias("start_us"), "base_asset", *MARKET_KEYS
    ).agg(
        F.sum(notional()).alias("notional"),
        (F.sum(notional()) / F.sum("amount")).alias("vwap"),
    )
    return market_vwaps.groupBy("base_asset", "start_us").agg(
        F.count("*").alias("market_count"),
        median("vwap").alias("index_price"),
        (1e4 * (log(F.max("vwap")) - log(F.min("vwap")))).alias("dispersion_bps"),
        F.sum("notional").alias("notional"),
    )


def compute_spot_basis(
    trades: DataFrame,
    instruments: DataFrame,
    max_age: int = MINUTE,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Compute the mean trade premium over the latest spot price, in basis points, per derivative market and hour.

    An asset pair's spot price is the VWAP of its spot trades at one timestamp, across all venues. A trade
    is matched if that price is at most ``max_age`` old. Spot and derivative trades are aggregated per
    timestamp in a single pass, and the spot price is then forward-filled.
    """
    enriched = join_listings(
        trades,
        instruments.filter(all_not_null(*_ASSET_PAIR_KEYS)).select(
            *MARKET_KEYS, "kind", *_ASSET_PAIR_KEYS
        ),
    )
    derivative_keys = [
        when(col("kind") != "spot", col(name)).alias(name) for name in MARKET_KEYS
    ]
    prices = enriched.groupBy("timestamp", *_ASSET_PAIR_KEYS, *derivative_keys).agg(
        F.count("*").alias("trade_count"),
        avg("price").alias("price"),
        (F.sum(notional()) / F.sum("amount")).alias("spot_price"),
    )
    # Spot rows have null market keys, so they sort before derivative rows with the same timestamp.
    is_spot = isnull("exchange")
    ordered = with_monotonic_row_number(
        prices, [*_ASSET_PAIR_KEYS, "timestamp", "exchange"]
    ).withColumn("spot_us", col("timestamp"))
    filled = forward_fill(
        ordered,
        series_by_row_number(_ASSET_PAIR_KEYS, segment_rows),
        is_spot,
        ["spot_price", "spot_us"],
    )

    is_matched = col("spot_us").isNotNull() & ~exceeds_time_gap(
        "timestamp", "spot_us", max_age
    )
    basis = 1e4 * (try_divide("price", "spot_price") - 1)
    matched_count = sum_if(is_matched, "trade_count")
    return (
        filled.filter(~is_spot)
        .groupBy(*MARKET_KEYS, floor_time("timestamp", HOUR).alias("hour_us"))
        .agg(
            F.sum("trade_count").alias("trade_count"),
            matched_count.alias("matched_count"),
            try_divide(
                sum_if(is_matched, basis * col("trade_count")), matched_count
            ).alias("mean_basis"),
        )
    )


def _aggregate_usd_rates(edges: DataFrame, hops: int) -> DataFrame:
    return edges.groupBy("day", col("base_asset").alias("asset")).agg(
        lit(hops).alias("hops"),
        (F.sum(col("notional") * col("usd_rate")) / F.sum("volume")).alias("usd_rate"),
        F.sum("trade_count").alias("trade_count"),
    )


def _aggregate_market_days(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    market_days = (
        filter_valid_trades(trades)
        .groupBy(*MARKET_KEYS, utc_day("timestamp").alias("day"))
        .agg(
            F.count("*").alias("trade_count"),
            F.sum("amount").alias("volume"),
            F.sum(notional()).alias("notional"),
            F.sum(signed(notional())).alias("delta"),
        )
    )
    return market_days.join(
        instruments.select(*MARKET_KEYS, "kind", *_ASSET_PAIR_KEYS),
        list(MARKET_KEYS),
        "left",
    )


def _resolve_usd_rates(market_days: DataFrame) -> DataFrame:
    spot = market_days.filter(
        (col("kind") == "spot")
        & all_not_null(*_ASSET_PAIR_KEYS)
        & (col("base_asset") != DOLLAR)
    )
    edges = materialize(
        spot.groupBy("day", *_ASSET_PAIR_KEYS).agg(
            *sum_columns("notional", "volume", "trade_count")
        )
    )
    usd_edges = edges.filter(col("quote_asset") == DOLLAR).withColumn(
        "usd_rate", lit(1.0)
    )
    rates = frontier = materialize(_aggregate_usd_rates(usd_edges, hops=1))
    for hops in count(2):
        quote_rates = frontier.select(
            "day", col("asset").alias("quote_asset"), "usd_rate"
        )
        visited = rates.select("day", col("asset").alias("base_asset"))
        next_edges = edges.join(quote_rates, ["day", "quote_asset"]).join(
            visited, ["day", "base_asset"], "left_anti"
        )
        frontier = materialize(_aggregate_usd_rates(next_edges, hops))
        if frontier.isEmpty():
            return rates
        rates = rates.unionByName(frontier)


def compute_usd_rates(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute each asset's daily USD rate along the shortest paths of spot markets to USD.

    The rate is the asset's VWAP against quote assets one hop closer to USD, converted at their rates.
    Pairs are never inverted and resolved rates are never updated, so cycles are safe. Trades are scanned once;
    the breadth-first search runs on one row per day and asset pair until a hop finds no new assets.
    """
    return _resolve_usd_rates(_aggregate_market_days(trades, instruments))


def compute_usd_turnover(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute each market's daily notional and volume delta in USD, regardless of quote asset.

    USD values are null for markets missing from ``instruments`` and on days with no path of spot markets
    from the quote asset to USD.
    """
    market_days = materialize(_aggregate_market_days(trades, instruments))
    rates = _resolve_usd_rates(market_days).select(
        "day", col("asset").alias("quote_asset"), "usd_rate"
    )
    rate = when(col("quote_asset") == DOLLAR, 1.0).otherwise(col("usd_rate"))
    measures = ("notional", "delta")
    return market_days.join(rates, ["day", "quote_asset"], "left").select(
        *MARKET_DAY_KEYS,
        "quote_asset",
        *measures,
        *[(col(name) * rate).alias(f"usd_{name}") for name in measures],
    )
