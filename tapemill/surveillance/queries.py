"""Queries that run the surveillance detectors on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.sources.tables import read_table
from tapemill.surveillance.parent_orders import find_parent_orders
from tapemill.surveillance.wash_trades import score_wash_trading


def parent_order_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct large parent orders from their small, evenly spaced slices."""
    return find_parent_orders(read_table(spark, data_dir, "trades"))


def wash_trade_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each market and hour for round trips that inflate volume without moving CVD."""
    return score_wash_trading(read_table(spark, data_dir, "trades"))
