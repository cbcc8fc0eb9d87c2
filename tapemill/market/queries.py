"""Query entry points that build the market reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.market import candles, cross_rates, net_flow, profiles, sizes, slices
from tapemill.sources.tables import read_table


def ohlcv_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minute, hourly and daily candles with volume, buy volume and VWAP."""
    return candles.candles(read_table(spark, data_dir, "trades"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's daily realized volatility from five-minute closes."""
    return candles.daily_volatility(read_table(spark, data_dir, "trades"))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each market's day into 50 equal-volume slices and return the buy share of each."""
    return slices.volume_slices(read_table(spark, data_dir, "trades"))


def flow_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return VPIN, an indicator of informed trading, over each market's trailing 50 volume slices."""
    return slices.compute_vpin(read_table(spark, data_dir, "trades"))


def delta_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars per market and day that close when net buying or selling reaches 25,000."""
    return net_flow.build_net_flow_bars(read_table(spark, data_dir, "trades"))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's daily buy and non-buy volume by price band, flagging the highest-volume band."""
    return profiles.compute_volume_profile(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "instruments"),
    )


def intraday_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each size tier's volume by market and hour of day."""
    return profiles.compute_hourly_tier_volume(read_table(spark, data_dir, "trades"))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade count and notional by day, exchange and symbol, with subtotals and shares."""
    return profiles.compute_turnover_rollup(read_table(spark, data_dir, "trades"))


def largest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest bars per market and day, with their price ranges."""
    return sizes.daily_largest_bars(read_table(spark, data_dir, "trades"))


def approx_tier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suggested tier bounds for each market, based on approximate bar size quantiles."""
    return sizes.estimate_bar_size_quantiles(read_table(spark, data_dir, "trades"))


def frequent_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts that occur in at least 1% of a market's trades."""
    return sizes.find_frequent_amounts(read_table(spark, data_dir, "trades"))


def asset_index_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's median USD price and price dispersion across markets, per minute."""
    trades = read_table(spark, data_dir, "trades")
    return cross_rates.compute_index_prices(
        trades, read_table(spark, data_dir, "instruments")
    )


def derivative_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly premium of perpetual and dated contracts over the latest spot price."""
    trades = read_table(spark, data_dir, "trades")
    return cross_rates.compute_spot_basis(
        trades, read_table(spark, data_dir, "instruments")
    )


def usd_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's daily USD rate, derived from direct or multi-hop spot market conversions."""
    trades = read_table(spark, data_dir, "trades")
    return cross_rates.compute_usd_rates(
        trades, read_table(spark, data_dir, "instruments")
    )


def dollar_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's daily notional and volume delta in USD, including markets quoted in other assets."""
    trades = read_table(spark, data_dir, "trades")
    return cross_rates.compute_usd_turnover(
        trades, read_table(spark, data_dir, "instruments")
    )
