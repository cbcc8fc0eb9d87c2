"""Parquet tables with atomic commits, so a job can be safely interrupted at any point.

Spark cannot safely overwrite a directory it is reading. Each change is therefore written to a new directory,
and a small commit file, written last, lists each table's directories and the changes already applied. Until
then, readers see the previous snapshot, and a restarted job reapplies the change.

Only one job may write to a location at a time. This module never deletes data: ``unused_folders`` lists
the directories that external storage cleanup may remove.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from tapemill.functions.clock import DAY, MINUTE, period_index
from tapemill.sources import folders
from tapemill.sources.tables import rebalance_by_hour

Period = int | None

# Overwrites of more periods than this are rebalanced by hour before writing.
_FEW_PERIODS = 16
# When appends leave a period with more directories than this, similarly sized ones are compacted.
MAX_FOLDERS_PER_PERIOD = 32
# A directory's size tier is the integer logarithm of its size to this base.
_SIZE_RATIO = 8
# Maximum time ranges per scan; beyond this, ranges are merged across the shortest gaps.
_MAX_RANGES = 64
_EARLIEST, _LATEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Table:
    """A table definition, partitioned into periods of length ``span`` by the epoch-microsecond column ``clock``.

    A change reads and rewrites only the affected periods. Rows with a null timestamp, and all rows of a
    table without ``clock``, belong to the period ``None``. If appended rows are partial results that are
    merged on read, ``combine`` applies the same merge during compaction.
    """

    name: str
    clock: str | None = None
    span: int = DAY
    combine: Callable[[DataFrame], DataFrame] | None = None

    def period(self) -> Column:
        """Return an expression for a row's period."""
        return (
            period_index(self.clock, self.span)
            if self.clock
            else lit(None).cast("long")
        )

    def periods_of(self, df: DataFrame) -> set[Period]:
        """Collect the distinct periods in ``df``; the result size is bounded by the time span, not the row count."""
        return {period for (period,) in df.select(self.period()).distinct().collect()}


@dataclass(frozen=True)
class WriteResult:
    """The newly written rows, read back from their files, and the periods they were written to."""

    rows: DataFrame
    periods: set[Period]


def collect_time_ranges(
    df: DataFrame, clock: str, reach: int = 0
) -> list[tuple[int, int]]:
    """Return a bounded list of inclusive ranges covering every row's timestamp plus or minus ``reach``.

    Only each minute's min and max timestamps are collected, so driver memory is bounded by the time span.
    """
    minute_bounds = (
        df.dropna(subset=clock)
        .groupBy(period_index(clock, MINUTE))
        .agg(F.min(clock), F.max(clock))
    )
    ranges = sorted(
        (max(start - reach, _EARLIEST), min(end + reach, _LATEST))
        for _, start, end in minute_bounds.collect()
    )
    gaps = sorted((ranges[i][0] - ranges[i - 1][1], i) for i in range(1, len(ranges)))
    splits = sorted(i for gap, i in gaps[1 - _MAX_RANGES :] if gap > MINUTE)
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise([0, *splits, len(ranges)])
        if ranges
    ]


class TableStore:
    """The tables at one location. Changes are visible to this instance immediately, and to others after ``commit``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location
        self._commit_count = self._count_commits()
        self._state = {"applied": {}, "schemas": {}, "folders": {}}
        if self._commit_count:
            self._state = json.loads(
                folders.read_text(spark, self._commit_file(self._commit_count))
            )

    @property
    def revision(self) -> int:
        """The revision number of the next commit."""
        return self._commit_count + 1

    def has_table(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self._state["schemas"]

    def has_applied(self, change_id: str, sequence_number: int = 0) -> bool:
        """Return whether a change was applied. Recurring changes, such as micro-batches, use increasing numbers."""
        return self._state["applied"].get(change_id, -1) >= sequence_number

    def periods(self, table: Table) -> set[Period]:
        """Return the table's non-empty periods."""
        return {period for period, _ in self._folders(table)}

    def read(
        self,
        table: Table,
        periods: Collection[Period] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table or the given periods. An unwritten table reads as empty, with the schema of ``like``."""
        if self.has_table(table):
            paths = [
                path
                for period, path in self._folders(table)
                if periods is None or period in periods
            ]
            return self._read_folders(table, paths)
        if like is None:
            raise LookupError(f"no table {table.name} at {self._location}")
        return self._spark.read.schema(like.schema).parquet()

    def read_ranges(
        self,
        table: Table,
        ranges: Collection[tuple[int, int]],
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read the rows whose timestamp falls in any of the inclusive ranges.

        Files are sorted by time, so Parquet statistics let the scan skip files and pages outside the ranges.
        """
        period_ranges = [
            range(start // table.span, end // table.span + 1) for start, end in ranges
        ]
        periods = {
            period
            for period in self.periods(table) - {None}
            if any(period in r for r in period_ranges)
        }
        predicate = " OR ".join(
            f"`{table.clock}` >= {start}L AND `{table.clock}` <= {end}L"
            for start, end in ranges
        )
        return self.read(table, periods, like).filter(predicate if periods else "false")

    def append(self, table: Table, df: DataFrame) -> WriteResult:
        """Append ``df`` to the table.

        Compaction is size-tiered, so each row is rewritten a logarithmic number of times, and a small
        batch never triggers a rewrite of a large daily partition.
        """
        result = self.replace(table, df, periods=())
        for period in result.periods:
            paths = [
                path
                for folder_period, path in self._folders(table)
                if folder_period == period
            ]
            if len(paths) > MAX_FOLDERS_PER_PERIOD:
                self._compact(table, paths)
        return result

    def replace(
        self, table: Table, df: DataFrame, periods: Collection[Period] | None = None
    ) -> WriteResult:
        """Overwrite the given periods, or the whole table, with ``df``."""
        if table.clock and (periods is None or len(periods) > _FEW_PERIODS):
            df = rebalance_by_hour(df, table.clock)
        retained_entries = (
            []
            if periods is None
            else [entry for entry in self._folders(table) if entry[0] not in periods]
        )
        return self._write(table, df, retained_entries)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        periods: Collection[Period] | None = None,
    ) -> WriteResult:
        """Upsert ``df``, rewriting the affected periods by applying ``combine`` to their existing and new rows.

        ``df`` must contain all of the table's columns. Pass ``periods`` if they are already known, to avoid
        an extra scan.
        """
        if periods is None:
            periods = table.periods_of(df)
        existing = self.read(table, periods, like=df)
        return self.replace(
            table, combine(existing.unionByName(df.select(*existing.columns))), periods
        )

    def commit(self, change_id: str | None = None, sequence_number: int = 0) -> None:
        """Atomically commit all pending changes and record ``change_id``, if given, as applied."""
        if change_id is not None:
            self._state["applied"][change_id] = sequence_number
        folders.write_text_atomically(
            self._spark, self._commit_file(self.revision), json.dumps(self._state)
        )
        self._commit_count += 1

    def unused_folders(self) -> list[str]:
        """List directories that were superseded or orphaned by an interrupted run, excluding in-progress writes."""
        unused = []
        for name, entries in self._state["folders"].items():
            active_paths = {path for _, path in entries}
            for write_dir in folders.list_child_names(
                self._spark, f"{self._location}/{name}"
            ):
                if int(write_dir.partition("-")[0]) <= self._commit_count:
                    paths = {path for _, path in self._parts_of(f"{name}/{write_dir}")}
                    unused += (
                        sorted(paths - active_paths)
                        if paths & active_paths
                        else [f"{name}/{write_dir}"]
                    )
        return [f"{self._location}/{folder}" for folder in unused]

    def _write(
        self, table: Table, df: DataFrame, retained_entries: list[tuple[Period, str]]
    ) -> WriteResult:
        folder = f"{table.name}/{self.revision:08d}-{uuid.uuid4().hex[:8]}"
        with_period = df.withColumn(
            "period", coalesce(table.period().cast("string"), lit("null"))
        )
        if table.clock:
            with_period = with_period.sortWithinPartitions("period", table.clock)
        with_period.write.partitionBy("period").parquet(f"{self._location}/{folder}")
        new_entries = self._parts_of(folder)
        self._state["folders"][table.name] = retained_entries + new_entries
        self._state["schemas"][table.name] = df.schema.jsonValue()
        return WriteResult(
            self._read_folders(table, [path for _, path in new_entries]),
            {period for period, _ in new_entries},
        )

    def _compact(self, table: Table, paths: list[str]) -> None:
        paths_by_tier = defaultdict(list)
        for path in paths:
            size = folders.size_in_bytes(self._spark, f"{self._location}/{path}")
            paths_by_tier[int(math.log(size, _SIZE_RATIO))].append(path)
        paths_to_compact = max(paths_by_tier.values(), key=len)
        df = self._read_folders(table, paths_to_compact)
        df = table.combine(df).select(*df.columns) if table.combine else df
        df = rebalance_by_hour(df, table.clock) if table.clock else df
        self._write(
            table,
            df,
            [
                entry
                for entry in self._folders(table)
                if entry[1] not in paths_to_compact
            ],
        )

    def _parts_of(self, folder: str) -> list[tuple[Period, str]]:
        return [
            (json.loads(name.removeprefix("period=")), f"{folder}/{name}")
            for name in folders.list_child_names(
                self._spark, f"{self._location}/{folder}"
            )
            if name.startswith("period=")
        ]

    def _folders(self, table: Table) -> list[tuple[Period, str]]:
        return self._state["folders"].get(table.name, [])

    def _read_folders(self, table: Table, paths: list[str]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType.fromJson(self._state["schemas"][table.name])
        )
        return reader.parquet(
            *[folders.escape_glob(f"{self._location}/{path}") for path in paths]
        )

    def _commit_file(self, revision: int) -> str:
        return f"{self._location}/_commits/{revision:08d}.json"

    def _count_commits(self) -> int:
        """Count commits by exponential search instead of listing them; commit numbers are contiguous."""
        count, step = 0, 1
        while step:
            if folders.exists(self._spark, self._commit_file(count + step)):
                count, step = count + step, step * 2
            else:
                step //= 2
        return count
