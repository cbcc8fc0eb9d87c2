"""Ordered row numbering, for data that cannot be split into bounded segments by time alone.

Any number of trades or book updates can share a timestamp. Segmenting by row number instead bounds
the segment size, however skewed the timestamps are.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tapemill.operators.series import Series
from tapemill.operators.staging import stage

ROW_NO = "row_no"
SEGMENT_ROWS = 2**17

# monotonically_increasing_id() stores the position within a partition in this many low bits.
_POSITION_BITS = 33


def series_by_row_number(
    keys: Sequence[str], segment_rows: int = SEGMENT_ROWS
) -> Series:
    """Return a series grouped by ``keys`` and ordered by row number, with at most ``segment_rows`` per segment."""
    return Series(keys, ROW_NO, segment_rows)


def with_monotonic_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``row_no``, which increases with ``order_by`` (nulls first) but may have gaps.

    The range key is salted with the source partition ID, so even identical rows are spread across
    tasks. Range bounds are sampled, so the result is staged to keep the numbers stable.
    """
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    sorted_df = partitioned_df.drop("_origin").sortWithinPartitions(*order_by)
    return stage(
        sorted_df.withColumn(ROW_NO, monotonically_increasing_id()), "numbered"
    )


def with_consecutive_row_number(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add a gapless, zero-based ``row_no`` ordered by ``order_by``; return the result and its row count.

    Only the row count of each partition is collected to the driver.
    """
    numbered_df = with_monotonic_row_number(df, order_by)
    partition_id = shiftright(ROW_NO, _POSITION_BITS).cast("int")
    row_counts = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=0,
        )
    )
    # Encode the offsets as JSON so they form a single literal, regardless of the partition count.
    offset = get(from_json(lit(str(offsets)), "array<bigint>"), partition_id)
    return numbered_df.withColumn(
        ROW_NO, offset + col(ROW_NO) % 2**_POSITION_BITS
    ), sum(row_counts.values())
