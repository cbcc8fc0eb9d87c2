"""Gap-based sessionization that avoids sorting all of a key's events in one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tapemill.functions.clock import HOUR, exceeds_time_gap, period_index


@dataclass(frozen=True)
class Sessionizer:
    """Groups events by ``keys`` into sessions whose consecutive events are at most ``max_gap`` apart.

    All steps operate on *intervals*, or partial sessions: rows with the keys, the integer positions ``start``
    and ``end``, and the ``measures``, each mapped to the aggregate function that merges it. A single event
    is an interval whose start equals its end.
    """

    keys: Sequence[str]
    max_gap: int
    measures: Mapping[str, Callable[[str], Column]]
    span: int = HOUR
    start: str = "start_us"
    end: str = "end_us"

    def cell(self, position: Column | str) -> Column:
        """Return a position's cell index. A cell is a bucket too narrow to contain two sessions of one key."""
        return period_index(position, self.max_gap + 1)

    def cells(self, events: DataFrame) -> DataFrame:
        """Merge the events in each cell. Partial aggregation reduces even dense events before the shuffle."""
        return self._merge(
            events.withColumns(
                {"_group": self._segment(), "_run": self.cell(self.start)}
            )
        )

    def fragments(self, intervals: DataFrame) -> DataFrame:
        """Merge cells or existing fragments, which may overlap, into sessions split every ``span``."""
        return self._chain(intervals.withColumn("_group", self._segment()))

    def whole(self, fragments: DataFrame, condition: Column | None = None) -> DataFrame:
        """Merge fragments into complete sessions, optionally filtered by ``condition``.

        Only a fragment at a segment boundary can continue in another segment, so only those few are
        shuffled into one window partition per key.
        """
        condition = lit(True) if condition is None else condition
        start_offset = pmod(self.start, lit(self.span))
        end_offset = start_offset + (col(self.end) - col(self.start))
        at_boundary = (start_offset < self.max_gap) | (
            end_offset >= self.span - self.max_gap
        )
        candidates = fragments.filter(at_boundary | condition)
        return self._chain(
            candidates.withColumn("_group", when(~at_boundary, col(self.start)))
        ).filter(condition)

    def _segment(self) -> Column:
        return period_index(self.start, self.span)

    def _chain(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("_group", *self.keys).orderBy(self.start)
        max_prior_end = F.max(self.end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = intervals.withColumn(
            "_breaks", exceeds_time_gap(self.start, max_prior_end, self.max_gap)
        )
        return self._merge(
            flagged_df.withColumn(
                "_run", F.sum(col("_breaks").cast("long")).over(window)
            )
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        agg_funcs = {self.start: F.min, self.end: F.max, **self.measures}
        aggregates = [
            agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
        ]
        return (
            intervals.groupBy("_run", "_group", *self.keys)
            .agg(*aggregates)
            .drop("_run", "_group")
        )
