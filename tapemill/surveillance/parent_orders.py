"""Reconstruct large parent orders from small, evenly spaced trades.

An execution algorithm trades the same amount on the same side at a regular interval. Each slice falls in a
low size tier, so the tier series attribute a large trader's flow to small traders.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, log, max_by, min_by, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tapemill.functions.clock import DAY, MILLISECOND, SECOND, floor_time, period_index
from tapemill.functions.numeric import sum_columns
from tapemill.functions.sides import has_valid_side, signed
from tapemill.functions.tiers import SIZE_TIERS
from tapemill.operators.components import connected_components
from tapemill.operators.series import SEGMENT, Series
from tapemill.operators.staging import materialize
from tapemill.operators.surroundings import segment_with_overlap
from tapemill.operators.trades import MARKET_KEYS, filter_valid_trades
from tapemill.surveillance.rhythm import PacingSettings, find_periodic_runs

_MATCH_KEYS = ("amount", *MARKET_KEYS, "side")
_GROUP_KEYS = (*_MATCH_KEYS, SEGMENT)
_PRINTS_PER_SEARCH = 2**17

# The part of a run within one segment. If the run continues, ``next_us`` is its next slice and ``beats`` counts up to it.
_FRAGMENT_SCHEMA = pa.schema(
    {"amount": pa.float64()}
    | dict.fromkeys((*MARKET_KEYS, "side"), pa.string())
    | dict.fromkeys(
        ("start_us", "end_us", "next_us", "slice_count", "beats"), pa.int64()
    )
    | dict.fromkeys(("start_price", "end_price"), pa.float64())
)


def _find_group_starts(prints: pa.Table) -> np.ndarray:
    """Return the index of the first row of each group in the sorted prints."""
    key_changes = [
        pc.not_equal(prints[name][1:], prints[name][:-1]).to_numpy()
        for name in _GROUP_KEYS
    ]
    return np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted prints into tables large enough to search efficiently, without splitting any group."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= _PRINTS_PER_SEARCH:
            prints = pa.Table.from_batches(buffer).combine_chunks()
            if last_group_start := _find_group_starts(prints)[-1]:
                yield prints[:last_group_start]
            buffer = prints[last_group_start:].to_batches()
            row_count = 0
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer).combine_chunks()


def _find_run_fragments(
    prints: pa.Table, span: int, pacing: PacingSettings
) -> pa.RecordBatch:
    """Find periodic runs in each group of sorted prints, including overlap rows, and clip them to its segment."""
    group_starts = _find_group_starts(prints)
    times = prints["time_us"].to_numpy()
    prices = prints["price"].to_numpy()
    group_ids = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(prints))
    )
    fragments = []
    for rows, beats in find_periodic_runs(
        (times - times[group_starts][group_ids]).astype(float), group_ids, pacing
    ):
        (group_record,) = prints.slice(rows[0], 1).to_pylist()
        if len(
            in_segment := np.flatnonzero(times[rows] // span == group_record[SEGMENT])
        ):
            first = rows[in_segment[0]]
            last = rows[in_segment[-1]]
            has_next = in_segment[-1] + 1 < len(rows)
            fragment = {
                "start_us": times[first],
                "end_us": times[last],
                "next_us": times[rows[in_segment[-1] + 1]] if has_next else None,
                "slice_count": len(in_segment),
                "beats": beats[in_segment[-1] + has_next] - beats[in_segment[0]],
                "start_price": prices[first],
                "end_price": prices[last],
            }
            fragments.append(group_record | fragment)
    return pa.RecordBatch.from_pylist(fragments, _FRAGMENT_SCHEMA)


def _merge_run_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments into complete runs by linking each one to the fragment that starts at its ``next_us``."""
    nodes = fragments.withColumn("node", struct("start_us", *_MATCH_KEYS))
    next_node = struct(col("next_us").alias("start_us"), *_MATCH_KEYS).alias("other")
    components = connected_components(
        nodes.dropna(subset="next_us").select("node", next_node)
    )
    return (
        nodes.join(components, "node", "left")
        .groupBy(coalesce("component", "node"), *_MATCH_KEYS)
        .agg(
            F.min("start_us").alias("start_us"),
            F.max("end_us").alias("end_us"),
            *sum_columns("slice_count", "beats"),
            (
                log(max_by("end_price", "end_us"))
                - log(min_by("start_price", "start_us"))
            ).alias("move"),
        )
    )


def find_parent_orders(
    trades: DataFrame, pacing: PacingSettings = PacingSettings()
) -> DataFrame:
    """Return one row per parent order with its time range, pace, slice count, total amount and price move.

    ``slice_tier`` is the size tier of a single slice and ``order_tier`` is that of the whole order.
    ``price_move_bps`` is the adverse price move from the first slice to the last.

    Matching trades in the same time bucket, a tenth of the fastest pace wide, count as one print. A group holds
    one day of prints, plus overlap, for a market, side and amount, so its row count is bounded regardless of trade
    density. Each task streams through its groups and searches small ones in batches.
    """
    valid_trades = filter_valid_trades(trades).where(has_valid_side())
    bucketed_trades = valid_trades.withColumn(
        "cell", period_index("timestamp", pacing.fastest // 10)
    )
    # Repartition first: most prints have one trade, so map-side aggregation would hold a whole split in memory.
    prints = (
        bucketed_trades.repartition("cell", *_MATCH_KEYS)
        .groupBy("cell", *_MATCH_KEYS)
        .agg(
            floor_time(F.min("timestamp"), MILLISECOND).alias("time_us"),
            F.min("price").alias("price"),
        )
    )
    overlap = pacing.min_slices * pacing.slowest
    series = Series(_MATCH_KEYS, span=max(DAY, 4 * overlap))
    segmented_prints = segment_with_overlap(
        prints.dropna(subset="time_us").drop("cell"),
        series,
        behind=overlap,
        ahead=overlap,
    )
    sorted_prints = segmented_prints.repartition(*_GROUP_KEYS).sortWithinPartitions(
        *_GROUP_KEYS, "time_us"
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_run_fragments(table, series.span, pacing)
            for table in _rebatch_by_group(batches)
        )

    fragments = sorted_prints.mapInArrow(
        search_partition, from_arrow_schema(_FRAGMENT_SCHEMA)
    )

    total_amount = col("amount") * col("slice_count")
    return (
        _merge_run_fragments(materialize(fragments))
        .where(col("slice_count") >= pacing.min_slices)
        .select(
            *MARKET_KEYS,
            "side",
            "start_us",
            "end_us",
            ((col("end_us") - col("start_us")) / col("beats") / SECOND).alias("pace_s"),
            "slice_count",
            (col("beats") + 1 - col("slice_count")).alias("missed_slices"),
            col("amount").alias("slice_amount"),
            total_amount.alias("total_amount"),
            SIZE_TIERS.label("amount").alias("slice_tier"),
            SIZE_TIERS.label(total_amount).alias("order_tier"),
            signed(1e4 * col("move")).alias("price_move_bps"),
        )
    )
