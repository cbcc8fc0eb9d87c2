"""As-of joins: enrich each row with the latest reference record known at its timestamp.

Reference values are forward-filled in one sorted pass, which avoids a range join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lag, lit, max_by, when

from tapemill.operators.numbering import (
    SEGMENT_ROWS,
    series_by_row_number,
    with_monotonic_row_number,
)
from tapemill.operators.series import Series

_FACT_POSITION = "_fact_at"


def forward_fill(
    df: DataFrame, series: Series, is_reference: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Fill ``value_cols`` from the series' latest reference row at or before each row's position.

    Expects at most one reference row per position. Values are null before the first reference row.
    """
    df = series.cut(
        df.withColumn(_FACT_POSITION, when(is_reference, col(series.position)))
    )
    latest = {
        name: max_by(name, _FACT_POSITION) for name in (*value_cols, _FACT_POSITION)
    }
    summaries = series.summarize(
        df, *[value.alias(name) for name, value in latest.items()]
    )
    initial_values = summaries.withColumns(
        {name: latest[name].over(series.earlier_segments) for name in latest}
    )
    filled = series.resume(
        df,
        initial_values,
        {name: latest[name].over(series.in_segment) for name in value_cols},
    )
    return filled.drop(_FACT_POSITION)


def asof_join(
    df: DataFrame,
    reference: DataFrame,
    keys: Sequence[str],
    time_col: str,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Left join each row to the latest ``reference`` row with matching ``keys`` and a strictly earlier timestamp.

    ``reference`` holds the join keys, ``time_col`` and the value columns, with one row per key and timestamp. Any
    number of rows in ``df`` may share a timestamp, so the inputs are unioned, sorted and segmented by row count.
    """
    value_cols = [name for name in reference.columns if name not in (*keys, time_col)]
    flagged_reference = reference.withColumn("_is_fact", lit(True))
    combined = df.withColumn("_is_fact", lit(False)).unionByName(
        flagged_reference, allowMissingColumns=True
    )
    numbered = with_monotonic_row_number(combined, [*keys, time_col, "_is_fact"])
    is_reference = col("_is_fact")
    joined = forward_fill(
        numbered, series_by_row_number(keys, segment_rows), is_reference, value_cols
    )
    return joined.filter(~is_reference).select(*df.columns, *value_cols)


def with_previous(
    df: DataFrame, series: Series, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous_<name>`` from the series' preceding row, regardless of the gap. Positions must be unique."""
    previous_cols = {f"previous_{name}": col(name) for name in value_cols}
    df = series.cut(df).withColumns(previous_cols)
    last_values = series.summarize(
        df, *[max_by(name, series.position).alias(name) for name in previous_cols]
    )
    initial_values = last_values.withColumns(
        {name: lag(name).over(series.over_segments) for name in previous_cols}
    )
    return series.resume(
        df,
        initial_values,
        {name: lag(name).over(series.in_segment) for name in previous_cols},
    )
