"""Estimate the price impact per unit of order flow for each market and size tier."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit, log

from tapemill.flow.price_response import TIER_FLOWS, interval_flows
from tapemill.functions.clock import MINUTE
from tapemill.operators.trades import MARKET_KEYS


def fit_ridge_per_group(
    samples: DataFrame,
    keys: Sequence[str],
    feature_cols: Sequence[str],
    target_col: str,
    penalty: float,
) -> DataFrame:
    """Fit a ridge regression without intercept per group, returning ``sample_count`` and coefficients ``beta_<n>``.

    One aggregation builds the normal equations for all groups, which are solved by Gaussian elimination in
    column expressions. A positive ``penalty`` makes them positive definite, so no pivoting is needed.
    """
    feature_count = len(feature_cols)
    columns = [*feature_cols, target_col]
    positions = [
        (row, col)
        for row, col in combinations_with_replacement(range(feature_count + 1), 2)
        if row < feature_count
    ]
    cell_names = {(row, col): f"cell_{row}_{col}" for row, col in positions}
    matrix = {position: F.col(cell_names[position]) for position in positions}
    products = [
        (
            F.sum(F.col(columns[row]) * F.col(columns[col])) + penalty * (row == col)
        ).alias(cell_names[row, col])
        for row, col in positions
    ]
    equations = samples.groupBy(*keys).agg(count("*").alias("sample_count"), *products)
    # Pivots are never below the penalty in exact arithmetic; the clamp only guards against rounding error.
    pivots = [
        greatest(matrix[step, step], lit(penalty)) for step in range(feature_count)
    ]
    for step in range(feature_count - 1):
        equations = equations.withColumns(
            {
                cell_names[row, col]: matrix[row, col]
                - matrix[step, row] * matrix[step, col] / pivots[step]
                for row, col in positions
                if row > step
            }
        )
    betas = [f"beta_{index}" for index in range(1, feature_count + 1)]
    for row in reversed(range(feature_count)):
        solved_terms = sum(
            (
                matrix[row, col] * F.col(betas[col])
                for col in range(row + 1, feature_count)
            ),
            lit(0.0),
        )
        equations = equations.withColumn(
            betas[row], (matrix[row, feature_count] - solved_terms) / pivots[row]
        )
    return equations.select(*keys, "sample_count", *betas)


def fit_price_impact(
    trades: DataFrame, interval_us: int = 5 * MINUTE, penalty: float = 1.0
) -> DataFrame:
    """Estimate each market's same-interval price impact, in basis points per unit of each tier's flow."""
    samples = interval_flows(trades, interval_us).withColumn(
        "move", 1e4 * log("price_ratio")
    )
    return fit_ridge_per_group(samples, MARKET_KEYS, TIER_FLOWS, "move", penalty)
