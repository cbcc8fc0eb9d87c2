"""Common order flow factor: the first principal component of hourly volume imbalance across markets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    struct,
    try_divide,
    var_pop,
)

from tapemill.models.regimes import aggregate_market_hours
from tapemill.operators.staging import materialize
from tapemill.operators.trades import MARKET_KEYS

MAX_DIRECTIONS = 128

# Approximate limit on the number of elements per matrix in a task.
_MAX_MATRIX_CELLS = 2**21
_TOLERANCE = 1e-7


def _gram_product(
    markets: DataFrame, hours: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute ``X'X @ vectors``, where X is the market-by-hour matrix of ``entries`` with mean-centred rows."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(vectors.shape)
        chunk_size = max(_MAX_MATRIX_CELLS // len(hours), 1)
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch["entries"][start : start + chunk_size]
                entries = chunk.flatten()
                dense = np.zeros((len(chunk), len(hours)))
                row_idx = np.repeat(
                    np.arange(len(chunk)), chunk.value_lengths().to_numpy()
                )
                dense[row_idx, np.searchsorted(hours, entries.field("hour_us"))] = (
                    entries.field("imbalance")
                )
                dense -= dense.mean(axis=1, keepdims=True)
                product += dense.T @ (dense @ vectors)
        yield pa.record_batch(
            {"cell": np.arange(product.size), "value": product.ravel()}
        )

    partial_products = markets.select("entries").mapInArrow(
        multiply_partition, "cell long, value double"
    )
    cells = partial_products.groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.toArrow().sort_by("cell")["value"].to_numpy().reshape(vectors.shape)


def find_leading_eigenpair(
    matmul: Callable[[np.ndarray], np.ndarray],
    dimension: int,
    block_size: int,
    max_products: int = 200,
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue and its unit eigenvector for the covariance matrix applied by ``matmul``.

    Uses restarted block Lanczos, adding ``block_size`` basis vectors per matrix product. One product is enough
    when ``block_size`` equals ``dimension``. Raises ``ArithmeticError`` if not converged within ``max_products``.
    """
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((dimension, block_size))
    ).Q
    product = matmul(basis)
    for _ in range(max_products):
        eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
        eigvals = eigvals[-3 * block_size :]
        eigvecs = eigvecs[:, -3 * block_size :]
        basis = basis @ eigvecs
        product = product @ eigvecs
        residuals = product - basis * eigvals
        if (
            np.linalg.norm(residuals[:, -1])
            <= _TOLERANCE * max(eigvals[-1], _TOLERANCE)
            or len(eigvals) == dimension
        ):
            return float(eigvals[-1]), basis[:, -1]
        new_block = np.linalg.qr(
            np.hstack([basis, residuals[:, ::-1][:, :block_size]])
        ).Q[:, len(eigvals) :]
        basis = np.hstack([basis, new_block])
        product = np.hstack([product, matmul(new_block)])
    raise ArithmeticError(
        f"the leading eigenvector did not converge in {max_products} products"
    )


def fit_flow_factor(
    trades: DataFrame, max_directions: int = MAX_DIRECTIONS
) -> DataFrame:
    """Return each market's ``loading`` on the common factor and the factor's explained variance ratio.

    Covers every hour in which any market traded, filling in 0 for markets with no trades. The sign is chosen so the
    loadings have a non-negative sum. Both values are null with fewer than two hours or zero variance.

    The market-by-market covariance matrix is never built. Instead, this solves for the factor's hourly time series,
    whose length is bounded by the date range, and projects each market onto it to get its loading.
    """
    imbalances = materialize(
        aggregate_market_hours(trades)
        .select(*MARKET_KEYS, "hour_us", "imbalance")
        .dropna()
    )
    hours = np.sort(
        imbalances.select("hour_us").distinct().toArrow()["hour_us"].to_numpy()
    )
    active_hours = count("*")
    mean = avg("imbalance")
    inactive_fraction = 1 - try_divide(active_hours, lit(len(hours)))
    markets = materialize(
        imbalances.groupBy(*MARKET_KEYS).agg(
            collect_list(struct("hour_us", "imbalance")).alias("entries"),
            (
                active_hours * (var_pop("imbalance") + mean * mean * inactive_fraction)
            ).alias("squares"),
        )
    )
    (total_sum_squares,) = markets.agg(F.sum("squares")).first()
    if not total_sum_squares:
        return markets.select(
            *MARKET_KEYS,
            *[
                lit(None).cast("double").alias(n)
                for n in ("loading", "explained_share")
            ],
        )

    block_size = min(
        len(hours), max_directions, max(_MAX_MATRIX_CELLS // len(hours), 1)
    )
    eigval, eigvec = find_leading_eigenpair(
        lambda vectors: _gram_product(markets, hours, vectors), len(hours), block_size
    )
    weights = pa.table(
        {"hour_us": hours, "weight": (eigvec - eigvec.mean()) / np.sqrt(eigval)}
    )
    weighted = imbalances.join(
        trades.sparkSession.createDataFrame(weights), "hour_us"
    ).groupBy(*MARKET_KEYS)
    loadings = materialize(
        weighted.agg(F.sum(col("imbalance") * col("weight")).alias("loading"))
    )
    sign = 1 if loadings.agg(F.sum("loading")).first()[0] >= 0 else -1
    return loadings.withColumns(
        {
            "loading": sign * col("loading"),
            "explained_share": lit(eigval / total_sum_squares),
        }
    )
