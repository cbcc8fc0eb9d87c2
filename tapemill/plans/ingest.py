"""Tape ingestion: staging, validation, the typed archive, and resumable loading."""

import logging
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, when

from tapemill.functions.clock import DAY, day_start, floor_time, millisecond_text
from tapemill.functions.numeric import null_to_zero
from tapemill.operators.staging import broadcast_if_small, materialize, stage
from tapemill.operators.trades import trades_from_typed, to_typed_trades
from tapemill.sources.csv_files import write_csv
from tapemill.sources.folders import list_child_names, exists
from tapemill.sources.history import to_typed_history
from tapemill.sources.store import Table, TableStore
from tapemill.sources.tables import rebalance_by_hour, table_path, write_table
from tapemill.sources.tape_files import (
    TAPE_FIELDS,
    TAPE_HEADER,
    field_text,
    list_tape_folder,
    parse_trade_lines,
    read_lines_in_order,
    read_tape_folder,
    split_lines,
    with_field_values,
)

log = logging.getLogger(__name__)

LOADED_TRADES = Table("trades", clock="timestamp")
LOADED_FILES = Table("loaded_files")
FILES_PER_COMMIT = 2000


def stage_tape_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the trades from all daily gzip files under ``folder`` as CSV to ``<output>/staged``.

    Adds ``time``, the timestamp floored to the millisecond as a UTC string. The source ``path`` follows
    the nine fields of a staged tape, so the analysis can read the output unchanged. A rerun overwrites
    the output. Returns the rows as read back.
    """
    trades = parse_trade_lines(read_tape_folder(spark, folder))
    staged_df = trades.select(
        *TAPE_FIELDS, millisecond_text("timestamp").alias("time"), "path"
    )
    return write_csv(staged_df, output, "staged", single_line=staged_df.columns)


def _has_day_partitions(spark: SparkSession, archive_path: str) -> bool:
    return exists(spark, archive_path) and any(
        name.startswith("day=") for name in list_child_names(spark, archive_path)
    )


def archive_trades(
    trades: DataFrame, output: str, days: Collection[date] | None = None
) -> DataFrame:
    """Write typed trades to ``<output>/archive.parquet``, partitioned by day, and return the entire archive.

    An initial load writes all trades, with null timestamps in a separate partition. Later loads must specify
    ``days`` and overwrite only those partitions. Daily files contain out-of-range trades, which must not overwrite
    other partitions: trades from other days or with a null timestamp are appended to
    ``<output>/set_aside.parquet``, and their count is logged.
    """
    if days is not None:
        is_target_day = coalesce(
            floor_time("timestamp", DAY).isin([day_start(day) for day in days]),
            lit(False),
        )
        out_of_range_df = trades.filter(~is_target_day)
        trades = trades.filter(is_target_day)
        if count := out_of_range_df.count():
            out_of_range_df.write.parquet(
                table_path(output, "set_aside"), mode="append"
            )
            log.warning(
                "%d trades are not of the days being loaded and were set aside", count
            )
    elif _has_day_partitions(trades.sparkSession, table_path(output, "archive")):
        raise ValueError(
            f"{output} already has an archive: name the days that this load replaces"
        )
    typed_df = to_typed_trades(rebalance_by_hour(trades, "timestamp"))
    return write_table(typed_df, output, "archive", ["day"], keep_other_partitions=True)


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """Read the archive in ``output`` as trades for analysis. Filtering on ``day`` prunes partitions."""
    return trades_from_typed(spark.read.parquet(table_path(output, "archive"))).select(
        *TAPE_FIELDS, "day"
    )


def read_history(spark: SparkSession, source: str) -> DataFrame:
    """Read a legacy-schema Parquet table as trades for the main job, with ``market`` available as a key."""
    typed_df = to_typed_history(spark.read.parquet(source))
    return trades_from_typed(typed_df).withColumnRenamed("time_us", "timestamp")


def load_history(history: DataFrame, output: str) -> DataFrame:
    """Write a legacy-schema tape as typed trades to ``<output>/history.parquet`` and read it back."""
    return write_table(to_typed_history(history), output, "history")


class LineValidationResult(NamedTuple):
    """Typed trades from valid lines, and invalid lines with a rejection reason; both with path and line number."""

    accepted: DataFrame
    quarantined: DataFrame


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``path``, ``line_no`` and ``line`` from all daily files under ``folder``, the same ones a load reads."""
    lines = stage(read_lines_in_order(spark, folder), "lines")
    cumulative_window = Window.partitionBy("path").orderBy("block")
    blocks = lines.groupBy("path", "block").agg(
        F.max("place").alias("last"), F.count("*").alias("lines")
    )
    offsets_df = materialize(
        blocks.select(
            "path",
            "block",
            (F.sum("lines").over(cumulative_window) - col("last")).alias("shift"),
        )
    )
    line_no = (col("place") + col("shift")).alias("line_no")
    return lines.join(broadcast_if_small(offsets_df), ["path", "block"]).select(
        "path", line_no, "line"
    )


def _first_validation_error() -> Column:
    error = when(size("fields") != len(TAPE_FIELDS), "field_count")
    error = error.when(col("timestamp").isNull(), "timestamp")
    for name in ("local_timestamp", "price", "amount"):
        error = error.when((field_text(name) != "") & col(name).isNull(), name)
    return error


def validate_lines(lines: DataFrame, output: str) -> LineValidationResult:
    """Split raw lines (``path``, ``line_no``, ``line``) into typed trades and quarantined lines, in one pass.

    Empty lines and headers are ignored. A line is invalid if it has the wrong field count, no parseable timestamp,
    or another numeric field that is non-empty but unparseable; ``reason`` identifies the first failed check.
    Results are written to ``<output>/checked_lines.parquet/verdict=accepted`` and ``verdict=quarantined``.
    """
    split_df = split_lines(lines.filter(~col("line").isin("", TAPE_HEADER)))
    validated_df = with_field_values(split_df).withColumn(
        "reason", _first_validation_error()
    )
    is_invalid = col("reason").isNotNull()
    classified_df = validated_df.drop("fields").withColumns(
        {
            "line": when(is_invalid, col("line")),
            "verdict": when(is_invalid, "quarantined").otherwise("accepted"),
        }
    )
    stored_df = write_table(classified_df, output, "checked_lines", ["verdict"])
    return LineValidationResult(
        accepted=stored_df.filter(col("verdict") == "accepted").select(
            "path", "line_no", *TAPE_FIELDS
        ),
        quarantined=stored_df.filter(col("verdict") == "quarantined").select(
            "path", "line_no", "line", "reason"
        ),
    )


def load_tape_folder(
    spark: SparkSession,
    folder: str,
    location: str,
    files_per_commit: int = FILES_PER_COMMIT,
    max_commits: int | None = None,
) -> int:
    """Incrementally load new daily files into the table at ``location``; return the number of files loaded.

    Files are loaded in batches, and each batch's trades are committed atomically with its list of
    files. A run can therefore fail at any point, or stop early after ``max_commits``, and the next run
    neither skips nor duplicates a file.
    """
    store = TableStore(spark, location)
    files_df = list_tape_folder(spark, folder)
    file_count = commit_count = 0
    while commit_count != max_commits:
        pending_df = files_df.join(
            store.read(LOADED_FILES, like=files_df), "path", "left_anti"
        )
        paths = [path for (path,) in pending_df.orderBy("path").take(files_per_commit)]
        if paths or not store.has_table(LOADED_FILES):
            trades = parse_trade_lines(read_tape_folder(spark, folder, paths))
            store.append(LOADED_TRADES, trades.filter(col("timestamp").isNotNull()))
            store.append(
                LOADED_FILES,
                pending_df.filter(col("path") <= max(paths, default="")).hint(
                    "rebalance"
                ),
            )
            store.commit()
        file_count = file_count + len(paths)
        commit_count = commit_count + 1
        if len(paths) < files_per_commit:
            break
    return file_count


def read_loaded_trades(spark: SparkSession, location: str) -> DataFrame:
    """Read the trades from all committed files, each with its source ``path``."""
    return TableStore(spark, location).read(LOADED_TRADES)


def summarize_loaded_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the count, time range and volume of the stored trades for each committed file."""
    store = TableStore(spark, location)
    stats_df = (
        store.read(LOADED_TRADES)
        .groupBy("path")
        .agg(
            F.count("*").alias("trade_count"),
            F.min("timestamp").alias("first_us"),
            F.max("timestamp").alias("last_us"),
            F.sum("amount").alias("volume"),
        )
    )
    return (
        store.read(LOADED_FILES)
        .join(stats_df, "path", "left")
        .withColumn("trade_count", null_to_zero("trade_count"))
    )
