"""Group markets by the correlation of their hourly returns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    log,
    min_by,
    sequence,
    struct,
    when,
)

from tapemill.functions.clock import HOUR, period_index
from tapemill.operators.components import connected_components
from tapemill.operators.medians import compute_exact_medians
from tapemill.operators.numbering import ROW_NO, with_consecutive_row_number
from tapemill.operators.staging import materialize
from tapemill.operators.trades import MARKET_KEYS, filter_valid_trades

BLOCK_MARKETS = 256
# Maximum returns per block (markets x hours), so longer histories get fewer markets per block.
BLOCK_RETURNS = 2**22

_CORRELATION_DECIMALS = 6
# A variance this small relative to the mean square is floating-point noise from a constant series.
_EPSILON = 1e-12


def compute_hourly_returns(trades: DataFrame) -> DataFrame:
    """Return one row per market with ``returns``, the hour-over-hour log returns of its median price."""
    valid_trades = filter_valid_trades(trades).withColumn(
        "hour", period_index("timestamp", HOUR)
    )
    market_window = Window.partitionBy(*MARKET_KEYS).orderBy("hour")
    is_consecutive = lag("hour").over(market_window) == col("hour") - 1
    log_return = log(col("median") / lag("median").over(market_window))
    hourly = compute_exact_medians(valid_trades, [*MARKET_KEYS, "hour"], "price")
    hourly = hourly.withColumn(
        "return", when(is_consecutive, struct("hour", log_return.alias("move")))
    )
    return hourly.groupBy(*MARKET_KEYS).agg(collect_list("return").alias("returns"))


def _pairwise_correlations(returns: pa.ListArray, min_hours: int) -> np.ndarray:
    """Compute the Pearson correlation of each market pair over their overlapping hours, or NaN if undefined."""
    entries = returns.flatten()
    hours, col_idx = np.unique(entries.field("hour").to_numpy(), return_inverse=True)
    row_idx = np.repeat(np.arange(len(returns)), returns.value_lengths().to_numpy())
    values, mask = np.zeros((2, len(returns), len(hours)))
    values[row_idx, col_idx], mask[row_idx, col_idx] = (
        entries.field("move").to_numpy(zero_copy_only=False),
        1.0,
    )
    overlap_counts = mask @ mask.T
    sums = values @ mask.T
    sum_squares = (values * values) @ mask.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_deviations = sum_squares - sums * sums / overlap_counts
        sum_sq_deviations[
            (overlap_counts < min_hours) | (sum_sq_deviations <= _EPSILON * sum_squares)
        ] = np.nan
        return (values @ values.T - sums * sums.T / overlap_counts) / np.sqrt(
            sum_sq_deviations * sum_sq_deviations.T
        )


def _compute_tile_links(
    tile: pa.Table, min_hours: int, min_correlation: float
) -> pa.Table:
    """Return each market's link count and smallest reachable node ID within a tile (a pair of blocks)."""
    node_ids = tile[ROW_NO].to_numpy()
    block_ids = tile["block"].to_numpy()
    correlations = _pairwise_correlations(tile["returns"].combine_chunks(), min_hours)
    pair_sides = block_ids if block_ids.min() < block_ids.max() else node_ids
    adjacency = (np.round(correlations, _CORRELATION_DECIMALS) >= min_correlation) & (
        pair_sides[:, None] != pair_sides
    )
    labels, previous_labels = node_ids, None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1),
            labels,
        )
    return pa.table(
        {"node": node_ids, "other": labels, "link_count": adjacency.sum(axis=1)}
    )


def find_comovement_groups(
    trades: DataFrame,
    min_hours: int = 24,
    min_correlation: float = 0.8,
    block_markets: int = BLOCK_MARKETS,
) -> DataFrame:
    """Return each market's link count and group (its connected component in the correlation graph).

    Two markets are linked if their hourly returns have a correlation of at least ``min_correlation`` over at
    least ``min_hours`` overlapping hours. Each group is identified by its smallest market key.

    To avoid one row per market pair, markets are split into blocks. Each task multiplies the return matrices
    of two blocks and emits one edge per market, which preserves the connectivity within that tile.
    """
    markets, market_count = with_consecutive_row_number(
        compute_hourly_returns(trades), MARKET_KEYS
    )
    hour_count = markets.select(explode("returns.hour")).distinct().count()
    block_markets = min(block_markets, BLOCK_RETURNS // (hour_count + 1) or 1)
    block, partner = col("block"), col("partner")
    block_ids = sequence(
        lit(0), lit(max(market_count - 1, 0) // block_markets).cast("long")
    )
    market_blocks = markets.select(
        ROW_NO, "returns", period_index(ROW_NO, block_markets).alias("block")
    )
    tiles = market_blocks.withColumn("partner", explode(block_ids))
    tiles = tiles.withColumns(
        {"low": least(block, partner), "high": greatest(block, partner)}
    )
    edges = materialize(
        tiles.groupBy("low", "high").applyInArrow(
            lambda tile: _compute_tile_links(tile, min_hours, min_correlation),
            "node long, other long, link_count long",
        )
    )

    nodes = markets.select(col(ROW_NO).alias("node"), *MARKET_KEYS)
    members = nodes.join(connected_components(edges), "node")
    groups = members.groupBy("component").agg(
        count("*").alias("group_size"),
        *[min_by(name, "node").alias(f"group_{name}") for name in MARKET_KEYS],
    )
    link_counts = edges.groupBy("node").agg(F.sum("link_count").alias("link_count"))
    return (
        members.join(link_counts, "node")
        .join(groups, "component")
        .drop("node", "component")
    )
