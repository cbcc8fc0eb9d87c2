"""Volume delta queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.flow import (
    backtest,
    extremes,
    lead_lag,
    liquidations,
    price_response,
    recent,
    tier_views,
    variants,
)
from tapemill.flow.futures import continuous_series
from tapemill.market.sizes import estimate_bar_size_quantiles
from tapemill.sources.tables import read_table


def tier_cvd_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's closing totals and the mean and standard deviation used for its z-score."""
    return tier_views.cvd_statistics(read_table(spark, data_dir, "trades"))


def cvd_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's signed CVD as five-minute candles."""
    return tier_views.signed_cvd_candles(read_table(spark, data_dir, "trades"))


def tier_cvd_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-filled normalized CVD for every minute, with a column for each of the four tiers."""
    return tier_views.normalized_minute_grid(read_table(spark, data_dir, "trades"))


def rolling_cvd_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's CVD z-score over a trailing one-hour window."""
    return recent.trailing_zscore(read_table(spark, data_dir, "trades"))


def decayed_cvd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's exponentially decayed CVD with a half-life of ten minutes."""
    return recent.decaying_cvd(read_table(spark, data_dir, "trades"))


def cvd_extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a market's tier CVD stays more than two standard deviations from its mean."""
    return extremes.extreme_episodes(read_table(spark, data_dir, "trades"))


def cvd_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum CVD drawdown (the largest net selling) per market and tier."""
    return extremes.deepest_falls(read_table(spark, data_dir, "trades"))


def notional_tier_cvd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one CVD per dollar notional tier, comparable across assets regardless of unit price."""
    trades = read_table(spark, data_dir, "trades")
    return variants.dollar_tier_cvd(trades, read_table(spark, data_dir, "instruments"))


def quantile_tier_cvd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's tier CVD with bounds at the 50th, 90th and 99th percentiles of its own bar sizes."""
    trades = read_table(spark, data_dir, "trades")
    return variants.per_market_tier_cvd(
        trades, estimate_bar_size_quantiles(trades).drop("bar_count")
    )


def asset_cvd_across_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's hourly dollar CVD across all venues, split into spot, perpetual and dated markets."""
    trades = read_table(spark, data_dir, "trades")
    return variants.asset_dollar_cvd(trades, read_table(spark, data_dir, "instruments"))


def session_vwap_cvd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bar with its market's cumulative volume, VWAP and CVD since UTC midnight."""
    return variants.session_totals(read_table(spark, data_dir, "trades"))


def cvd_side_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's daily volume delta under the three side classification rules."""
    return variants.delta_by_side_rule(read_table(spark, data_dir, "trades"))


def tier_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's markouts at horizons of 1, 60 and 300 seconds."""
    return price_response.markouts(read_table(spark, data_dir, "trades"))


def cvd_zscore_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean five-minute forward price ratio per tier and z-score bucket."""
    return price_response.returns_by_zscore(read_table(spark, data_dir, "trades"))


def cvd_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each tier's trailing z-score signal per market and day, without look-ahead bias."""
    return backtest.backtest_by_tier(read_table(spark, data_dir, "trades"))


def cvd_price_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a tier's flow and the price moved in opposite directions."""
    return price_response.detect_divergences(read_table(spark, data_dir, "trades"))


def tier_flow_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations between the tiers' per-minute flows at lags of up to five minutes."""
    return lead_lag.flow_correlations(read_table(spark, data_dir, "trades"))


def order_sign_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's order sign autocorrelation at lags of 1 to 64 bars."""
    return lead_lag.direction_autocorrelation(read_table(spark, data_dir, "trades"))


def liquidation_cvd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute CVD of historical trades, split into liquidations and voluntary trades."""
    return liquidations.forced_and_voluntary_cvd(
        read_table(spark, data_dir, "history_trades")
    )


def liquidation_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of same-direction liquidations with the total market volume traded during each."""
    return liquidations.detect_cascades(read_table(spark, data_dir, "history_trades"))


def continuous_futures_cvd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's continuous futures series, with roll-adjusted prices and a single running CVD."""
    return continuous_series(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "instruments"),
    )
