"""Bars that close whenever net buying or selling reaches a limit.

Each bar's boundary depends on the previous one, which window functions cannot express. Instead, trades are
aggregated per millisecond in parallel, each day is split into segments at guaranteed bar closes, and only
the totals within a segment are scanned sequentially, one bar at a time.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tapemill.functions.clock import HOUR, period_index, utc_day
from tapemill.functions.numeric import null_to_zero, round_to
from tapemill.functions.sides import signed
from tapemill.operators.bars import build_market_bars
from tapemill.operators.series import Series, with_running_totals
from tapemill.operators.staging import broadcast_if_small, materialize, stage
from tapemill.operators.trades import MARKET_KEYS, MARKET_DAY_KEYS, notional

_DECIMALS = 6
_MIN_LOOKAHEAD_ROWS = 64
_SEGMENT_KEYS = ("stretch", *MARKET_DAY_KEYS)
_SUM_COLUMNS = ("trade_count", "volume", "delta")


def _assign_segments(
    ms_totals: DataFrame, limit: float, bucket_width: int
) -> DataFrame:
    """Add ``stretch``, the segment index within each market and day. Every segment starts with a new bar.

    A millisecond whose absolute delta is at least twice the limit always closes its bar, whatever the running total.
    The day is split after the first such millisecond in each time bucket of ``bucket_width``.
    """
    keys = [*MARKET_DAY_KEYS, "cell"]
    bucketed = ms_totals.withColumn("cell", period_index("time_us", bucket_width))
    guaranteed_close_us = when(F.abs("delta") >= 2 * limit, col("time_us"))
    preceding_window = (
        Window.partitionBy(*MARKET_DAY_KEYS)
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = bucketed.groupBy(keys).agg(F.min(guaranteed_close_us).alias("cut_us"))
    boundaries = materialize(
        boundaries.withColumn("earlier_cuts", count("cut_us").over(preceding_window))
    )
    segment_id = col("earlier_cuts") + null_to_zero(
        (col("time_us") > col("cut_us")).cast("int")
    )
    return bucketed.join(broadcast_if_small(boundaries), keys).select(
        *ms_totals.columns, segment_id.alias("stretch")
    )


def _find_bar_starts(ms_totals: pa.RecordBatch, limit: float) -> np.ndarray:
    """Return each bar's start index in a sorted batch, finding closes with a cumulative sum and adaptive lookahead."""
    key_changed = np.zeros(ms_totals.num_rows - 1, dtype=bool)
    for key in ms_totals.select(_SEGMENT_KEYS).columns:
        key_changed |= pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
    delta = ms_totals["delta"].to_numpy()
    close_threshold = limit - 0.5 * 10.0**-_DECIMALS
    starts = []
    start = 0
    lookahead = _MIN_LOOKAHEAD_ROWS
    for end in [*(np.flatnonzero(key_changed) + 1).tolist(), len(delta)]:
        while start < end:
            limit_reached = (
                np.abs(delta[start : min(start + lookahead, end)].cumsum())
                >= close_threshold
            )
            bar_length = (
                int(limit_reached.argmax()) + 1 if limit_reached.any() else end - start
            )
            if bar_length > lookahead:
                lookahead *= 4
            else:
                starts.append(start)
                start = start + bar_length
                lookahead = max(2 * bar_length, _MIN_LOOKAHEAD_ROWS)
    return np.array(starts)


def _merge_into_bars(
    batches: Iterator[pa.RecordBatch], limit: float
) -> Iterator[pa.RecordBatch]:
    """Merge sorted millisecond totals into bars, carrying each batch's last bar into the next as a single row."""
    last_bar = []
    for batch in batches:
        rows = pa.concat_batches([*last_bar, batch])
        starts = _find_bar_starts(rows, limit)
        merged = {
            name: np.add.reduceat(rows[name].to_numpy(), starts)
            for name in _SUM_COLUMNS
        }
        merged["last_us"] = rows["last_us"].take(
            np.append(starts[1:], rows.num_rows) - 1
        )
        columns = [
            merged[name] if name in merged else rows[name].take(starts)
            for name in rows.column_names
        ]
        bars = pa.record_batch(columns, rows.schema)
        yield bars[:-1]
        last_bar = [bars[-1:]]
    yield from last_bar


def build_net_flow_bars(
    trades: DataFrame, limit: float = 25_000.0, bucket_width: int = HOUR
) -> DataFrame:
    """Build bars per market and day that close once their signed notional reaches ``limit`` in either direction.

    Trades in the same millisecond stay in one bar, and no excess carries over to the next. ``closed`` is false
    only for a day's last bar, if it did not reach the limit.

    ``bucket_width`` is roughly the time range one task scans for a busy market and does not affect the result. A day
    with no guaranteed close is scanned as one segment, which has at most 86.4 million rows regardless of trade count.
    """
    totals = build_market_bars(trades, [F.sum(signed(notional())).alias("delta")])
    totals = totals.select(
        *MARKET_KEYS,
        utc_day("time_us").alias("day"),
        "time_us",
        "trade_count",
        "sum_size",
        "delta",
    )
    segments = _assign_segments(
        stage(totals, "millisecond-totals"), limit, bucket_width
    )
    segments = segments.withColumnsRenamed(
        {"time_us": "first_us", "sum_size": "volume"}
    )
    ordered = segments.repartition(*_SEGMENT_KEYS).sortWithinPartitions(
        *_SEGMENT_KEYS, "first_us"
    )
    ordered = ordered.withColumn("last_us", col("first_us"))

    delta = round_to("delta", _DECIMALS)
    bars = ordered.mapInArrow(
        partial(_merge_into_bars, limit=limit), ordered.schema
    ).drop("stretch")
    bars = bars.withColumns({"delta": delta, "closed": F.abs(delta) >= limit})
    numbered = with_running_totals(
        bars, Series(MARKET_DAY_KEYS, "first_us", bucket_width), {"bar_no": lit(1)}
    )
    return numbered.select(
        *MARKET_DAY_KEYS,
        "bar_no",
        "first_us",
        "last_us",
        "trade_count",
        "volume",
        "delta",
        "closed",
    )
