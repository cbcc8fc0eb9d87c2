"""Query entry points that run each model against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.models.common_factor import fit_flow_factor
from tapemill.models.comovement import find_comovement_groups
from tapemill.models.forced_trades import estimate_liquidation_flow, score_liquidations
from tapemill.models.price_direction import score_price_direction
from tapemill.models.price_impact import fit_price_impact
from tapemill.models.regimes import cluster_market_hours
from tapemill.models.size_tiers import cluster_bar_sizes
from tapemill.models.trade_side import score_trade_sides
from tapemill.models.volume_forecast import forecast_hourly_volume
from tapemill.sources.tables import read_table


def price_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest day's five-minute intervals with the probability that the next interval closes higher."""
    return score_price_direction(read_table(spark, data_dir, "trades"))


def trade_side_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest day's trades with a buy probability, without using their reported side."""
    return score_trade_sides(read_table(spark, data_dir, "trades"))


def liquidation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trade on the historical tape's latest day with a liquidation probability."""
    return score_liquidations(read_table(spark, data_dir, "history_trades"))


def inferred_liquidations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly liquidation volume and delta on the newer tape, training on the historical tape."""
    return estimate_liquidation_flow(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "history_trades"),
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each market's volume one hour ahead for every hour of the latest day."""
    return forecast_hourly_volume(read_table(spark, data_dir, "trades"))


def tier_price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price impact per unit of flow for each market and tier."""
    return fit_price_impact(read_table(spark, data_dir, "trades"))


def flow_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster market hours into four regimes by activity and volume imbalance."""
    return cluster_market_hours(read_table(spark, data_dir, "trades"))


def natural_size_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each market's bar sizes into four tiers."""
    return cluster_bar_sizes(read_table(spark, data_dir, "trades"))


def comoving_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markets whose returns are correlated and which could therefore share a CVD series."""
    return find_comovement_groups(read_table(spark, data_dir, "trades"))


def common_flow_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's loading on the common order flow factor."""
    return fit_flow_factor(read_table(spark, data_dir, "trades"))
