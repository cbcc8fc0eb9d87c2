"""Ordered window calculations over series that are too large for one task.

A window over an entire series shuffles it into one task, so the series is split into segments instead.
Each segment is aggregated to one summary row, and a window over the summaries computes the state carried
over from earlier segments. That *seed row* is prepended to the segment before an ordinary window is
applied. This needs no join or broadcast, and null keys need no special handling.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, try_multiply
from pyspark.sql.types import BooleanType, DateType, NumericType

from tapemill.functions.clock import HOUR, period_index
from tapemill.functions.numeric import as_column, sum_columns

SEGMENT = "_segment"

_MAX_GATHERED_PARTITIONS_PER_CORE = 8


class PartitionStrategy(Enum):
    """How segments are partitioned for the final pass over a series.

    ``ADAPTIVE`` lets Spark coalesce partitions by compressed size. ``SPREAD`` prevents coalescing, for a pass
    that needs many times that size in memory. ``ORDERED`` range-partitions by segment, so the partitions are
    in order; it scans the input several times, so the input should be materialized.
    """

    ADAPTIVE = auto()
    SPREAD = auto()
    ORDERED = auto()


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``keys``, ordered by the non-null integer ``position`` and segmented every ``span``.

    The span bounds the work per task: an hour contains at most 3.6 million millisecond bars of a
    series, and a year aggregates to 8760 summary rows. Data with an unbounded number of rows per
    position is numbered first; see ``tapemill.operators.numbering``.
    """

    keys: Sequence[str]
    position: str = "time_us"
    span: int = HOUR
    placement: PartitionStrategy = PartitionStrategy.ADAPTIVE

    def segment(self) -> Column:
        """Return the index of the segment containing the row's position."""
        return period_index(self.position, self.span)

    def segment_start(self) -> Column:
        """Return the segment start position for a data or summary row."""
        return try_multiply(SEGMENT, lit(self.span))

    def cut(self, df: DataFrame) -> DataFrame:
        """Add the segment index column."""
        return df.withColumn(SEGMENT, self.segment())

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition a segmented DataFrame by segment and keys, so that later steps share one shuffle.

        Since version 4.1, Spark preserves this partitioning through a union of two co-partitioned DataFrames,
        but then does not coalesce small partitions. If the session has far more shuffle partitions than cores,
        the input is therefore returned unchanged and each step shuffles separately. The same applies to any
        partition strategy other than ``ADAPTIVE``.
        """
        if self.placement is not PartitionStrategy.ADAPTIVE:
            return df
        spark = df.sparkSession
        partitions_per_core = (
            int(spark.conf.get("spark.sql.shuffle.partitions"))
            / spark.sparkContext.defaultParallelism
        )
        return (
            df
            if partitions_per_core > _MAX_GATHERED_PARTITIONS_PER_CORE
            else df.repartition(SEGMENT, *self.keys)
        )

    def summarize(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate a segmented DataFrame to one summary row per segment of each series."""
        return df.groupBy(SEGMENT, *self.keys).agg(*aggregates)

    @property
    def in_segment(self) -> WindowSpec:
        """Cumulative window over a segment's rows, including the current row and its ties."""
        return Window.partitionBy(SEGMENT, *self.keys).orderBy(self.position)

    @property
    def over_segments(self) -> WindowSpec:
        """Cumulative window over a series' segment summaries, including the current one."""
        return Window.partitionBy(*self.keys).orderBy(SEGMENT)

    @property
    def earlier_segments(self) -> WindowSpec:
        """Window over the segment summaries preceding the current one."""
        return self.over_segments.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def all_segments(self) -> WindowSpec:
        """Window over all segment summaries of the series."""
        return self.over_segments.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def fillers(self, df: DataFrame, besides: Sequence[str] = ()) -> list[Column]:
        """Return aggregates that fill a seed row's remaining columns with placeholder values from its segment.

        The values are never used. They make the summaries read the same columns as the data rows, which
        lets Spark reuse one shuffle for both instead of scanning the source twice. An ``ORDERED`` series
        needs none, because its input is materialized.
        """
        if self.placement is PartitionStrategy.ORDERED:
            return []
        excluded_cols = {SEGMENT, self.position, *self.keys, *besides}
        return [
            first(field.name).alias(field.name)
            for field in df.schema
            if field.name not in excluded_cols
            and isinstance(field.dataType, NumericType | BooleanType | DateType)
        ]

    def _place(self, df: DataFrame) -> DataFrame:
        if self.placement is PartitionStrategy.SPREAD:
            num_partitions = int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            return df.repartition(num_partitions, SEGMENT, *self.keys)
        if self.placement is PartitionStrategy.ORDERED:
            return df.repartitionByRange(SEGMENT, *self.keys)
        return df

    def resume(
        self, df: DataFrame, seed_df: DataFrame, columns: Mapping[str, Column]
    ) -> DataFrame:
        """Add window ``columns`` to a segmented DataFrame, evaluated with each segment's seed row prepended.

        A seed row has a null position, which sorts it first and distinguishes it from the data rows.
        """
        windowed_df = self._place(
            df.unionByName(seed_df, allowMissingColumns=True)
        ).withColumns(dict(columns))
        output_cols = dict.fromkeys([*df.columns, *columns])
        return windowed_df.filter(col(self.position).isNotNull()).select(*output_cols)


def with_running_totals(
    df: DataFrame,
    series: Series,
    totals: Mapping[str, Column | str],
    final: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add each of ``totals`` as a cumulative sum over the series, up to and including the row's position.

    ``final`` maps each additional output column to the total whose final value it holds.
    """
    final = final or {}
    df = series.cut(df).withColumns(
        {name: as_column(value) for name, value in totals.items()}
    )
    summaries = series.summarize(
        df, *sum_columns(*totals), *series.fillers(df, besides=list(totals))
    )
    seed_df = summaries.withColumns(
        {name: F.sum(name).over(series.earlier_segments) for name in totals}
        | {
            name: F.sum(total).over(series.all_segments)
            for name, total in final.items()
        }
    )
    return series.resume(
        df,
        seed_df,
        {name: F.sum(name).over(series.in_segment) for name in totals}
        | {name: first(name).over(series.in_segment) for name in final},
    )
