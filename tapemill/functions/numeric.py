"""Numeric column expressions and aggregates."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    try_divide,
    when,
)

SIZE_DECIMALS = 8
QUANTILE_ACCURACY = 5000
INTEGER_SKETCH_SIZE = 2**13


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def round_to(value: Column | str, decimals: int) -> Column:
    """Round a double half away from zero.

    ``F.round`` converts every double to a BigDecimal via a string, which costs more than building the
    bar being rounded. Values too large for the requested precision, infinities and NaN are returned unchanged.
    """
    value, scale = as_column(value), 10.0**decimals
    scaled = F.abs(value) * scale
    return when(
        scaled < 2.0**52, signum(value) * floor(scaled + 0.5) / scale + 0.0
    ).otherwise(value)


def round_size(value: Column | str) -> Column:
    """Round a sum of amounts so that an order's partial fills add up to exactly its size."""
    return round_to(value, SIZE_DECIMALS)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(as_column(value), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, as_column(value)).otherwise(0))


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value to the range ``[low, high]``; null becomes ``low``."""
    return least(greatest(as_column(value), lit(low)), lit(high))


def is_finite(value: Column | str) -> Column:
    """Check that a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(as_column(value)) < float("inf")


def finite_or_zero(value: Column | str) -> Column:
    """Replace null, NaN and infinite doubles with 0."""
    return when(is_finite(value), as_column(value)).otherwise(0.0)


def correlation(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs, returning null if either column is constant.

    ``F.corr`` raises an error for a constant column in ANSI mode.
    """
    return try_divide(
        regr_sxy(left, right), sqrt(regr_sxx(left, right)) * sqrt(regr_syy(left, right))
    )


def approx_quantiles(
    value: Column | str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return aggregates that estimate the named quantiles of doubles from a single mergeable sketch.

    Each estimate is an observed value, with a relative rank error of at most ``1 / QUANTILE_ACCURACY``.
    """
    estimates = percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def approx_integer_quantiles(
    value: Column | str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return named quantile aggregates for 64-bit integers, which ``approx_quantiles`` would round to doubles.

    Each estimate is an observed value. The sketch is randomized; the relative rank error rarely exceeds 1/2500.
    """
    sketch = kll_sketch_agg_bigint(value, INTEGER_SKETCH_SIZE)
    return [
        kll_sketch_get_quantile_bigint(sketch, lit(rank)).alias(name)
        for name, rank in quantiles.items()
    ]
