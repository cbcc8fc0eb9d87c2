"""Cluster market hours into regimes by activity and volume imbalance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    hypot,
    lit,
    log,
    stddev_pop,
)

from tapemill.functions.clock import HOUR, floor_time
from tapemill.functions.numeric import finite_or_zero
from tapemill.functions.sides import signed
from tapemill.operators.staging import materialize
from tapemill.operators.trades import MARKET_KEYS, filter_valid_trades


def aggregate_market_hours(trades: DataFrame) -> DataFrame:
    """Compute ``trade_count``, ``volume`` and ``imbalance`` (signed / total volume) per market and traded hour."""
    return (
        filter_valid_trades(trades)
        .groupBy(*MARKET_KEYS, floor_time("timestamp", HOUR).alias("hour_us"))
        .agg(
            count("*").alias("trade_count"),
            F.sum("amount").alias("volume"),
            finite_or_zero(F.sum(signed("amount")) / F.sum("amount")).alias(
                "imbalance"
            ),
        )
    )


def cluster_market_hours(
    trades: DataFrame, regime_count: int = 4, min_trades: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a k-means ``regime`` to each market hour with at least ``min_trades`` trades.

    Regimes are numbered by increasing ``activity``, the log ratio of the hour's volume to the market's mean.
    Both ``activity`` and ``imbalance`` are scaled to unit variance before clustering.
    """
    hourly = aggregate_market_hours(trades).filter(col("trade_count") >= min_trades)
    activity = log(col("volume") / avg("volume").over(Window.partitionBy(*MARKET_KEYS)))
    hourly = materialize(
        hourly.select(*MARKET_KEYS, "hour_us", activity.alias("activity"), "imbalance")
    )

    features = [finite_or_zero("activity"), col("imbalance")]
    stddevs = hourly.agg(*map(stddev_pop, features)).first()
    if not any(stddevs):
        return hourly.withColumn("regime", lit(1))
    scaled = [feature / (stddev or 1.0) for feature, stddev in zip(features, stddevs)]
    training = hourly.select(array_to_vector(array(*scaled)).alias("features"))
    model = KMeans(k=regime_count, seed=seed, maxIter=100, tol=3e-3).fit(training)

    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = array(
        *[
            hypot(*[feature - coord for feature, coord in zip(scaled, centroid)])
            for centroid in centroids
        ]
    )
    return hourly.withColumn(
        "regime", array_position(distances, array_min(distances)).cast("int")
    )
