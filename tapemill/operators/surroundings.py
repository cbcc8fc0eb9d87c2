"""Windows with bounded lookback and lookahead over a segmented series.

Rows near a segment boundary are replicated into the adjacent segment, so every row's full window is
available in one sorted pass, without a range join.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, lead, lit, pmod, sequence

from tapemill.operators.series import SEGMENT, Series

_OFFSET = "_offset"


def segment_with_overlap(
    df: DataFrame, series: Series, *, behind: int = 0, ahead: int = 0
) -> DataFrame:
    """Assign rows to overlapping segments, each extended backward by ``behind`` and forward by ``ahead``."""
    if max(behind, ahead) > series.span:
        raise ValueError("a window cannot reach further than one segment")
    source_segment = series.segment()
    offset = pmod(series.position, lit(series.span))
    first_segment = source_segment - (offset < ahead).cast("long")
    last_segment = source_segment + (offset >= series.span - behind).cast("long")
    return df.withColumn(SEGMENT, explode(sequence(first_segment, last_segment)))


def with_bounded_window_columns(
    df: DataFrame,
    series: Series,
    columns: Mapping[str, Column],
    *,
    behind: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add ``columns`` over ``series.in_segment``, with lookback up to ``behind`` and lookahead up to ``ahead``."""
    source_segment = series.segment()
    offset = pmod(series.position, lit(series.span))
    expanded_df = segment_with_overlap(df, series, behind=behind, ahead=ahead)
    expanded_df = expanded_df.withColumn(
        _OFFSET, offset + (source_segment - col(SEGMENT)) * series.span
    )
    return (
        expanded_df.withColumns(dict(columns))
        .filter(col(SEGMENT) == source_segment)
        .drop(_OFFSET)
    )


def through(series: Series, ahead: int) -> WindowSpec:
    """Return a window over the segment's rows up to ``ahead`` past the current row's position.

    For use with ``with_bounded_window_columns``. An expanding frame costs one update per row, whereas
    Spark recomputes the aggregate of a sliding frame for every row.
    """
    return series.in_segment.orderBy(_OFFSET).rangeBetween(
        Window.unboundedPreceding, ahead
    )


def neighbour_columns(
    series: Series, names: Sequence[str], offsets: Iterable[int]
) -> dict[str, Column]:
    """Build lead and lag columns of ``names`` at the given row ``offsets``, for ``with_bounded_window_columns``.

    Read them with ``neighbour``. Spark re-evaluates a window function wherever an expression repeats
    it, so computing each value once is several times faster than inlining the function.
    """
    return {
        _neighbour_column_name(name, offset): lead(name, offset).over(series.in_segment)
        for offset in offsets
        for name in names
        if offset != 0
    }


def neighbour(name: str, offset: int) -> Column:
    """Return column ``name`` at a row ``offset``: lead if positive, lag if negative, the current row if 0."""
    return col(_neighbour_column_name(name, offset) if offset else name)


def _neighbour_column_name(name: str, offset: int) -> str:
    return f"_{name}_{abs(offset)}_{'later' if offset > 0 else 'earlier'}"
