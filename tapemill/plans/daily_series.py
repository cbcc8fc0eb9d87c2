"""Incremental daily load of the tier series table.

Alongside the series, the store keeps one state row per tier with its closing totals and CVD moments.
Later days depend only on that row, so the cost of a daily run is independent of the history's length.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from tapemill.functions.clock import DAY, day_start, period_index, utc_day
from tapemill.operators.bars import tier_bars
from tapemill.operators.ranking import top_n_per_group
from tapemill.operators.scores import (
    MOMENT_COLUMNS,
    accumulate_segment_stats,
    compute_segment_stats,
    apply_offsets_and_scale,
    compute_offsets_and_scale,
)
from tapemill.operators.series import SEGMENT, Series
from tapemill.operators.staging import materialize
from tapemill.sources.store import Table, TableStore

log = logging.getLogger(__name__)

SERIES = Table("tier_series", clock="time_us")
CARRIED_TOTALS = Table("carried_totals")

_BY_TIER = Series(["tier"])
_TOTAL_COLUMNS = ["cum_sum", "cum_sum_cvd"]
_MAX_TIME_US = 2**63 - 1


def append_days(trades: DataFrame, location: str, end_date: date | None = None) -> int:
    """Append the complete UTC days in ``trades`` to the series at ``location``; return the number of days added.

    A run usually adds one day. Catching up on several in one pass gives the same result as loading them
    individually: ``z_at_load`` scores a bar against its tier through the end of its own day. Days up to the
    latest stored one are skipped and their trade count is logged, so reruns are idempotent and stored
    rows are never rewritten.

    For the same reason, a scheduled run should pass the last complete day as ``end_date`` (inclusive).
    Otherwise a single trade from the next day, or with a far-future timestamp, would make later runs
    skip every day up to and including that trade's day.
    """
    if end_date is not None:
        trades = trades.filter(col("timestamp") < day_start(end_date) + DAY)
    store = TableStore(trades.sparkSession, location)
    if stored_days := store.periods(SERIES):
        is_new = col("timestamp") > min((max(stored_days) + 1) * DAY - 1, _MAX_TIME_US)
        new_count, skipped_count = trades.agg(
            count_if(is_new), count_if(~is_new)
        ).first()
        if skipped_count:
            log.warning(
                "%d trades belong to days that are already stored and were skipped",
                skipped_count,
            )
        if not new_count:
            return 0
        trades = trades.filter(is_new)
    bars = tier_bars(trades).select(
        "tier",
        "time_us",
        "size",
        col("size").alias("cum_sum"),
        (col("size") * col("buy_count")).alias("cum_sum_cvd"),
    )
    bars = _BY_TIER.cut(materialize(bars))
    stats_df = compute_segment_stats(
        bars, _BY_TIER, "cum_sum_cvd", F.sum("cum_sum").alias("cum_sum")
    )
    stats_df = stats_df.unionByName(store.read(CARRIED_TOTALS, like=stats_df))
    stats_df = materialize(accumulate_segment_stats(stats_df, _BY_TIER, "cum_sum_cvd"))

    day_window = Window.partitionBy(
        "tier", period_index(SEGMENT, DAY // _BY_TIER.span)
    ).orderBy(SEGMENT)
    day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_df = compute_offsets_and_scale(stats_df, _BY_TIER, _TOTAL_COLUMNS, day_window)
    scored_df = apply_offsets_and_scale(
        bars, _BY_TIER, seed_df, _TOTAL_COLUMNS, "cum_sum_cvd"
    )
    append_result = store.append(
        SERIES,
        scored_df.select(
            utc_day("time_us").alias("day"),
            "tier",
            "time_us",
            "size",
            *_TOTAL_COLUMNS,
            col("z").alias("z_at_load"),
        ),
    )
    store.replace(CARRIED_TOTALS, _get_latest_cumulative_stats(stats_df))
    store.commit()
    return len(append_result.periods)


def _get_latest_cumulative_stats(stats_df: DataFrame) -> DataFrame:
    closing_df = stats_df.withColumns(
        {name: F.sum(name).over(_BY_TIER.over_segments) for name in _TOTAL_COLUMNS}
    )
    return top_n_per_group(closing_df, ["tier"], [desc(SEGMENT)], 1).select(
        SEGMENT, "tier", *_TOTAL_COLUMNS, *MOMENT_COLUMNS
    )


def read_series(spark: SparkSession, location: str) -> DataFrame:
    """Read all stored days of the series."""
    return TableStore(spark, location).read(SERIES)
