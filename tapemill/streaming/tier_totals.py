"""Maintain running volume and CVD per tier and minute, handling late trades that move a bar to another tier."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tapemill.functions.clock import DAY, MILLISECOND, MINUTE, floor_time
from tapemill.functions.numeric import sum_columns
from tapemill.operators.bars import (
    build_millisecond_bars,
    filter_tiered_bars,
    with_flow,
)
from tapemill.operators.series import Series, with_running_totals
from tapemill.operators.staging import broadcast_if_small
from tapemill.sources.store import Table, TableStore, collect_time_ranges

_SUM_COLUMNS = ("trade_count", "buy_count", "sum_size")


def _merge_partial_bars(parts: DataFrame) -> DataFrame:
    return parts.groupBy("time_us").agg(*sum_columns(*_SUM_COLUMNS))


def _merge_minute_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("minute_us", "tier").agg(
        *sum_columns("bar_count", "volume", "delta")
    )


BAR_PARTS = Table("bar_parts", clock="time_us", combine=_merge_partial_bars)
MINUTE_CHANGES = Table(
    "minute_changes", clock="minute_us", combine=_merge_minute_changes
)


def _entries(bars: DataFrame, sign: int) -> DataFrame:
    """Return each bar's contribution to its tier and minute, or its retraction if ``sign`` is -1."""
    return filter_tiered_bars(with_flow(bars)).select(
        floor_time("time_us", MINUTE).alias("minute_us"),
        "tier",
        lit(sign).alias("bar_count"),
        (sign * col("size")).alias("volume"),
        (sign * col("size") * col("buy_count")).alias("delta"),
    )


def add_trades(store: TableStore, trades: DataFrame) -> None:
    """Append the batch's partial bars and the resulting changes to the totals per tier and minute.

    An existing bar is retracted and re-added with its new values, so it counts only in the tier of its final size.
    """
    partial_bars = build_millisecond_bars(trades).select("time_us", *_SUM_COLUMNS)
    stored_parts = store.read_ranges(
        BAR_PARTS,
        collect_time_ranges(trades, "timestamp", reach=MILLISECOND),
        like=partial_bars,
    )
    new_parts = store.append(BAR_PARTS, partial_bars).rows
    previous_bars = _merge_partial_bars(
        stored_parts.join(
            broadcast_if_small(new_parts.select("time_us")), "time_us", "left_semi"
        )
    )
    changes = _entries(
        _merge_partial_bars(previous_bars.unionByName(new_parts)), 1
    ).unionByName(_entries(previous_bars, -1))
    store.append(
        MINUTE_CHANGES, _merge_minute_changes(changes.dropna(subset="minute_us"))
    )


def current_totals(store: TableStore) -> DataFrame:
    """Return the bar count, cumulative volume and CVD for each tier and minute with at least one bar.

    Running totals are computed on read, from a few rows per minute, because a late trade changes all later totals.
    """
    minute_totals = _merge_minute_changes(store.read(MINUTE_CHANGES)).filter(
        "bar_count > 0"
    )
    running_totals = with_running_totals(
        minute_totals,
        Series(["tier"], "minute_us", DAY),
        {"cum_sum": "volume", "cum_sum_cvd": "delta"},
    )
    return running_totals.select(
        "tier", "minute_us", "bar_count", "cum_sum", "cum_sum_cvd"
    )
