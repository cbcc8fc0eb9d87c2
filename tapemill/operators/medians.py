"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tapemill.operators.numbering import (
    SEGMENT_ROWS,
    series_by_row_number,
    with_monotonic_row_number,
)
from tapemill.operators.series import with_running_totals


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Compute ``median``, ``lowest``, ``highest`` and ``value_count`` per group. Values must be non-null.

    For an even count, the median is the mean of the two middle values. Spark's built-in exact percentile holds
    a group's distinct values in one task's memory; this counts them and then ranks them across tasks instead.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    ranked = with_running_totals(
        with_monotonic_row_number(value_counts, [*keys, value_col]),
        series_by_row_number(keys, segment_rows),
        {"rank": "copies"},
        final={"value_count": "rank"},
    )
    midpoint_offset = 2 * col("rank") - col("value_count")
    lower_middle = F.min(when(midpoint_offset >= 0, col(value_col)))
    upper_middle = F.min(when(midpoint_offset > 0, col(value_col)))
    return ranked.groupBy(*keys).agg(
        (lower_middle / 2 + upper_middle / 2).alias("median"),
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
        F.max("value_count").alias("value_count"),
    )
