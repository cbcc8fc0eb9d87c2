"""Order book state at every period boundary, computed without replaying a market's feed from the start.

A level's closing state remains valid until the level is updated again or cleared by a snapshot.
All periods can therefore be processed in parallel, using validity intervals measured in periods.
This works regardless of snapshot frequency or data skew toward a single market.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    desc,
    explode,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tapemill.operators.numbering import (
    SEGMENT_ROWS,
    series_by_row_number,
    with_monotonic_row_number,
)
from tapemill.operators.ranking import top_n_per_group
from tapemill.operators.series import SEGMENT
from tapemill.operators.staging import materialize
from tapemill.operators.trades import MARKET_KEYS, all_not_null

BID = "bid"
ASK = "ask"
LEVEL_KEYS = (*MARKET_KEYS, "side", "price")
LEVEL_UPDATE_COLUMNS = (*LEVEL_KEYS, "amount", "timestamp")


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Keep rows with non-null market keys and timestamp, a valid side, a positive price and a non-negative amount.

    Duplicates are not removed, because level updates are idempotent.
    """
    is_valid_level = (
        col("side").isin(BID, ASK) & (col("price") > 0) & (col("amount") >= 0)
    )
    return updates.filter(
        all_not_null(*MARKET_KEYS, "timestamp") & is_valid_level
    ).select(
        *LEVEL_UPDATE_COLUMNS,
        "update_id",
        col("is_snapshot").eqNullSafe(True).alias("is_snapshot")
    )


def snapshot_time() -> Column:
    """Return the timestamp for snapshot rows and null otherwise."""
    return when(col("is_snapshot"), col("timestamp"))


def segment_updates(updates: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Number the valid updates in feed order and split them into segments of at most ``segment_rows`` rows."""
    numbered = with_monotonic_row_number(
        filter_valid_updates(updates), [*MARKET_KEYS, "timestamp", "update_id"]
    )
    return series_by_row_number(MARKET_KEYS, segment_rows).cut(numbered)


def _price_priority_key() -> Column:
    return when(col("side") == BID, -col("price")).otherwise(col("price"))


def _shift_right(value: Column, num_bits: Column) -> Column:
    return call_function("shiftright", value, num_bits)


def _explode_tree_levels(length: Column) -> Column:
    return explode(sequence(lit(0), F.length(F.bin(length)) - 1))


@dataclass(frozen=True)
class BookHistory:
    """Price level history. ``periods`` has one row per market and feed segment, with a zero-based ``period`` index.

    ``levels`` holds the levels updated in each period that are still active at its close. ``next_write`` is the period
    of the level's next update and ``next_clear`` that of the snapshot that clears it; each is null if there is none.
    """

    periods: DataFrame
    levels: DataFrame

    @classmethod
    def of(cls, updates: DataFrame) -> "BookHistory":
        """Build the history from valid updates already segmented by time or row number."""
        latest_updates = updates.groupBy("price", SEGMENT, *MARKET_KEYS, "side").agg(
            F.max(struct("timestamp", "update_id", "amount")).alias("last"),
            F.min("timestamp").alias("first_us"),
            F.max(snapshot_time()).alias("snapshot_us"),
        )
        latest_updates = materialize(
            latest_updates.select("*", "last.timestamp", "last.amount").drop("last")
        )
        periods = _build_segment_metadata(latest_updates)

        period_updates = latest_updates.select(*LEVEL_UPDATE_COLUMNS, SEGMENT).join(
            periods, [*MARKET_KEYS, SEGMENT]
        )
        level_window = Window.partitionBy("price", *MARKET_KEYS, "side").orderBy(
            "period"
        )
        # A message can span a segment boundary, and its snapshot rows do not clear levels from the same message.
        survives_next_clear = col("timestamp") >= col("next_clear_us")
        levels = period_updates.withColumns(
            {
                "next_write": lead("period").over(level_window),
                "next_write_segment": lead(SEGMENT).over(level_window),
                "next_clear": when(
                    survives_next_clear, col("clear_after_next")
                ).otherwise(col("next_clear")),
            }
        )
        is_current = isnull("cleared_us") | (col("timestamp") >= col("cleared_us"))
        return cls(periods, levels.filter((col("amount") > 0) & is_current))

    def closing_levels(self, depth: int) -> DataFrame:
        """Return the top ``depth`` levels per side at the end of each segment, ranked by ``level_no``."""
        valid_to = least("next_write", "next_clear", "period_count")
        return self._best_levels(col("period"), valid_to, depth)

    def untouched_levels(self, depth: int) -> DataFrame:
        """Return the top ``depth`` opening levels per segment and side, among those the segment never updates."""
        valid_to = least("next_write", col("next_clear") + 1, "period_count")
        return self._best_levels(col("period") + 1, valid_to, depth).drop("level_no")

    def overwritten_levels(self) -> DataFrame:
        """Return each segment's opening levels that are updated within that segment."""
        active_levels = self.levels.filter(
            col("next_write") <= least("next_clear", "period_count")
        )
        return active_levels.select(
            *LEVEL_UPDATE_COLUMNS, col("next_write_segment").alias(SEGMENT)
        )

    def _best_levels(
        self, valid_from: Column, valid_to: Column, depth: int
    ) -> DataFrame:
        """Return the top levels per segment and side, where a level is active in periods ``[valid_from, valid_to)``.

        Exploding each level into all its active periods would cost O(depth * periods) in a deep book. Instead, as in a
        segment tree, each interval is split into aligned blocks of 1, 2, 4, ... periods, at most two per height.
        Each block keeps its top levels, and each period joins only to the one block per height that contains it.
        """
        intervals = self.levels.select(
            *LEVEL_UPDATE_COLUMNS, valid_from.alias("since"), valid_to.alias("until")
        )
        intervals = intervals.filter(col("since") < col("until"))
        intervals = intervals.withColumn(
            "height", _explode_tree_levels(col("until") - col("since"))
        )
        start = -_shift_right(-col("since"), col("height"))
        stop = _shift_right(col("until"), col("height"))
        boundary_blocks = array(
            when(start % 2 == 1, start), when(stop % 2 == 1, stop - 1)
        )
        blocks = (
            intervals.filter(start < stop)
            .withColumn("block", explode(boundary_blocks))
            .dropna(subset="block")
        )
        block_keys = ["block", "height", *MARKET_KEYS]
        top_block_levels = top_n_per_group(
            blocks, [*block_keys, "side"], [_price_priority_key()], depth
        )

        period_blocks = self.periods.withColumn(
            "height", _explode_tree_levels(col("period_count"))
        )
        period_blocks = period_blocks.withColumn(
            "block", _shift_right(col("period"), col("height"))
        )
        candidates = period_blocks.join(top_block_levels, block_keys).select(
            *LEVEL_UPDATE_COLUMNS, SEGMENT
        )
        return top_n_per_group(
            candidates,
            [SEGMENT, *MARKET_KEYS, "side"],
            [_price_priority_key()],
            depth,
            "level_no",
        )


def _build_segment_metadata(latest_updates: DataFrame) -> DataFrame:
    """Number each market's segments and find the snapshots before and after each one."""
    periods = latest_updates.groupBy(SEGMENT, *MARKET_KEYS).agg(
        F.min("first_us").alias("first_us"), F.max("snapshot_us").alias("snapshot_us")
    )
    market_window = Window.partitionBy(*MARKET_KEYS).orderBy(SEGMENT)
    previous_snapshot_us = F.max("snapshot_us").over(
        market_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = periods.withColumns(
        {
            "period": row_number().over(market_window) - 1,
            "period_count": count("*")
            .over(Window.partitionBy(*MARKET_KEYS))
            .cast("int"),
            "next_first_us": lead("first_us").over(market_window),
            "cleared_us": F.max("snapshot_us").over(market_window),
            "clears": col("snapshot_us").isNotNull()
            & ~col("snapshot_us").eqNullSafe(previous_snapshot_us),
        }
    )
    lookahead = (
        Window.partitionBy(*MARKET_KEYS)
        .orderBy(desc(SEGMENT))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def value_at_next_clear(col_name: str) -> Column:
        return F.min(when(col("clears"), col(col_name))).over(lookahead)

    periods = periods.withColumns(
        {
            "next_clear": value_at_next_clear("period"),
            "next_clear_us": value_at_next_clear("snapshot_us"),
        }
    )
    return periods.withColumn("clear_after_next", value_at_next_clear("next_clear"))
