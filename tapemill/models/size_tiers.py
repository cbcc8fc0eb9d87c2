"""Derive size tiers for each market by running k-means on log bar sizes.

Log sizes ``x`` are pre-aggregated into narrow histogram bins (*cells*). A cell's aggregates give exact results as
long as all of its sizes have the same nearest centroid. K-means therefore runs on the cells, any cell crossed by a
tier boundary is subdivided, and the process repeats until no cell is crossed. This takes only a few passes over the
sizes regardless of the iteration count, and a task only needs to load a market's cells.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    floor,
    get,
    inline,
    lit,
    log,
    posexplode,
    sequence,
)

from tapemill.operators.bars import build_market_bars
from tapemill.operators.staging import broadcast_if_small, materialize, stage
from tapemill.operators.trades import MARKET_KEYS

# Distances within this tolerance are treated as tied, and ties go to the lower tier.
_TIE_TOLERANCE = 1e-9
_CELL_KEYS = [*MARKET_KEYS, "depth", "cell"]
_FITTED_SCHEMA = (
    "exchange string, symbol string, centres array<double>, counts array<bigint>, "
    "crossed array<struct<depth: int, cell: bigint>>"
)


def _assign_cells(sizes: DataFrame, split_factor: int) -> DataFrame:
    """Add ``cell``, the bin index of each log size at the row's ``depth``."""
    return sizes.withColumn("cell", floor(col("x") * F.pow(lit(split_factor), "depth")))


def _aggregate_cells(sizes: DataFrame) -> DataFrame:
    return sizes.groupBy(_CELL_KEYS).agg(
        F.min("x").alias("least"),
        F.max("x").alias("greatest"),
        F.sum("bars").alias("bars"),
        F.sum(col("bars") * col("x")).alias("total"),
    )


def _fit_kmeans(cells: pa.Table, tier_count: int, iterations: int) -> pa.Table:
    """Fit k-means to one market's cells. Centroids and counts are exact unless a tier boundary ``crossed`` a cell."""
    min_x, max_x, bar_counts, sum_x = (
        cells[name].to_numpy() for name in ("least", "greatest", "bars", "total")
    )
    cell_points = np.stack([min_x, np.clip(sum_x / bar_counts, min_x, max_x), max_x])
    centroids = (
        min_x.min()
        + (max_x.max() - min_x.min()) * (np.arange(tier_count) + 0.5) / tier_count
    )
    is_crossed = np.zeros(len(cells), dtype=bool)
    for _ in range(iterations):
        distances = np.abs(cell_points - centroids[:, None, None])
        tier_at_min, tier_at_mean, tier_at_max = np.argmax(
            distances <= distances.min(axis=0) + _TIE_TOLERANCE, axis=0
        )
        is_crossed |= tier_at_min != tier_at_max
        counts = np.bincount(tier_at_mean, bar_counts, tier_count)
        np.divide(
            np.bincount(tier_at_mean, sum_x, tier_count),
            counts,
            out=centroids,
            where=counts > 0,
        )
    crossed_cells = (
        cells.select(["depth", "cell"])
        .to_struct_array()
        .combine_chunks()
        .filter(is_crossed)
    )
    fitted = cells.select(MARKET_KEYS)[:1].append_column(
        "centres", pa.array([centroids])
    )
    fitted = fitted.append_column("counts", pa.array([counts.astype(np.int64)]))
    return fitted.append_column(
        "crossed", pa.ListArray.from_arrays([0, len(crossed_cells)], crossed_cells)
    )


def cluster_bar_sizes(
    trades: DataFrame, tier_count: int = 4, iterations: int = 20, split_bits: int = 10
) -> DataFrame:
    """Return the centroid size and the final iteration's bar count for each market and tier.

    Centroids start evenly spaced between the minimum and maximum log size; empty clusters keep their centroid.
    Each unit of log size, and each refined cell, is split into ``2**split_bits`` cells. The value of
    ``split_bits`` does not affect the result.
    """
    split_factor = 2**split_bits
    size_counts = (
        build_market_bars(trades)
        .filter(col("size") > 0)
        .groupBy("size", *MARKET_KEYS)
        .count()
    )
    sizes = stage(
        size_counts.select(
            *MARKET_KEYS, log("size").alias("x"), col("count").alias("bars")
        ),
        "bar-sizes",
    )
    cells = materialize(
        _aggregate_cells(_assign_cells(sizes.withColumn("depth", lit(1)), split_factor))
    )
    for max_depth in count(1):
        fitted = cells.groupBy(*MARKET_KEYS).applyInArrow(
            lambda group: _fit_kmeans(group, tier_count, iterations), _FITTED_SCHEMA
        )
        fitted = materialize(fitted)
        crossed_cells = fitted.select(*MARKET_KEYS, inline("crossed"))
        if crossed_cells.isEmpty():
            break
        crossed_cells = broadcast_if_small(crossed_cells)
        sizes_by_depth = _assign_cells(
            sizes.withColumn("depth", explode(sequence(lit(1), lit(max_depth)))),
            split_factor,
        )
        to_refine = sizes_by_depth.join(
            crossed_cells, _CELL_KEYS, "left_semi"
        ).withColumn("depth", col("depth") + 1)
        cells = materialize(
            cells.join(crossed_cells, _CELL_KEYS, "left_anti").unionByName(
                _aggregate_cells(_assign_cells(to_refine, split_factor))
            )
        )
    return fitted.select("*", posexplode("centres").alias("index", "centre")).select(
        *MARKET_KEYS,
        (col("index") + 1).alias("tier"),
        exp("centre").alias("center_size"),
        get("counts", "index").alias("bar_count"),
    )
