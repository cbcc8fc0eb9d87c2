"""Join the live trade and book feeds to measure how the order book reacts to each large trade.

A *shock* is a timestamp at which a market had a large trade. A non-snapshot update counts as a reaction to
every shock in the same market within the preceding ``REACTION_WINDOW``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tapemill.book.history import ASK, BID, filter_valid_updates
from tapemill.functions.clock import SECOND, period_index
from tapemill.operators.series import SEGMENT, Series
from tapemill.operators.staging import broadcast_if_small, computed_once
from tapemill.operators.surroundings import through, with_bounded_window_columns
from tapemill.operators.trades import MARKET_KEYS, all_not_null
from tapemill.sources.store import Table, TableStore, collect_time_ranges

REACTION_WINDOW = 2 * SECOND

_EVENT_SERIES = Series(MARKET_KEYS, "timestamp", 5 * REACTION_WINDOW)
_MARKET_CELL_KEYS = ["cell", *MARKET_KEYS]
_COUNT_COLUMNS = ("bid_updates", "ask_updates", "removals")


def _latest_counts(reactions: DataFrame) -> DataFrame:
    """Return the latest counts per shock. Counts never decrease, so the maximum is the latest."""
    counts = [F.max(name).alias(name) for name in _COUNT_COLUMNS]
    return reactions.groupBy(*MARKET_KEYS, "timestamp").agg(
        *counts, F.min("first_delay_us").alias("first_delay_us")
    )


EVENTS = Table("events", clock="timestamp")
REACTIONS = Table("reactions", clock="timestamp", combine=_latest_counts)


def union_shocks_and_updates(
    trades: DataFrame, updates: DataFrame, amount_threshold: float = 10.0
) -> DataFrame:
    """Union both feeds into one event stream, in which shocks have a null ``update_id``."""
    shocks = trades.filter(
        all_not_null(*MARKET_KEYS, "timestamp") & (col("amount") > amount_threshold)
    )
    deltas = filter_valid_updates(updates).filter(~col("is_snapshot"))
    deltas = deltas.select(
        *MARKET_KEYS,
        "timestamp",
        "update_id",
        "side",
        (col("amount") == 0).alias("removes")
    )
    return deltas.unionByName(
        shocks.select(*MARKET_KEYS, "timestamp"), allowMissingColumns=True
    )


def count_reactions(events: DataFrame) -> DataFrame:
    """Deduplicate events and return one row of counts per shock with at least one reaction.

    Counts are the difference between two running totals. This avoids joining shocks to updates, which
    would be quadratic in a busy second.
    """
    event_counts = (
        events.distinct()
        .groupBy("timestamp", *MARKET_KEYS)
        .agg(
            bool_or(isnull("update_id")).alias("is_shock"),
            count_if(col("side") == BID).alias("bid_updates"),
            count_if(col("side") == ASK).alias("ask_updates"),
            count_if("removes").alias("removals"),
        )
    )
    has_updates = col("bid_updates") + col("ask_updates") > 0
    lookahead = (
        Window.partitionBy(SEGMENT, *MARKET_KEYS)
        .orderBy(desc("timestamp"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    metrics = {
        name: F.sum(name).over(through(_EVENT_SERIES, REACTION_WINDOW))
        - F.sum(name).over(through(_EVENT_SERIES, 0))
        for name in _COUNT_COLUMNS
    }
    metrics["first_delay_us"] = F.min(when(has_updates, col("timestamp"))).over(
        lookahead
    ) - col("timestamp")
    with_metrics = with_bounded_window_columns(
        event_counts, _EVENT_SERIES, metrics, ahead=REACTION_WINDOW
    )
    return with_metrics.filter(col("is_shock") & has_updates).select(
        *MARKET_KEYS, "timestamp", *metrics
    )


def _get_affected_cells(events: DataFrame) -> DataFrame:
    """Return each market's event cells and adjacent cells; a cell is a time bucket of length ``REACTION_WINDOW``.

    Shocks to ``recount`` are in an event's cell or the previous one; reactions are in the shock's cell or the next.
    """
    with_offsets = events.withColumn("step", explode(lit([-1, 0, 1])))
    cells = with_offsets.withColumn(
        "cell", period_index("timestamp", REACTION_WINDOW) + col("step")
    )
    return cells.groupBy(_MARKET_CELL_KEYS).agg(
        bool_or(col("step") <= 0).alias("recount")
    )


def _filter_events_in_cells(stored_events: DataFrame, cells: DataFrame) -> DataFrame:
    """Filter stored events to the given cells, keeping all updates and only the shocks to recount."""
    candidates = stored_events.withColumn(
        "cell", period_index("timestamp", REACTION_WINDOW)
    )
    candidates = candidates.join(broadcast_if_small(cells), _MARKET_CELL_KEYS)
    return candidates.filter(col("recount") | isnotnull("side")).select(
        *stored_events.columns
    )


def add_events(store: TableStore, events: DataFrame) -> None:
    """Append a batch of events and recompute reaction counts for the shocks it may affect.

    The whole batch is included in the recomputation, so the lookup runs before the append and reads only prior batches.
    """
    with computed_once(events), computed_once(_get_affected_cells(events)) as cells:
        affected_events = events
        if store.has_table(EVENTS):
            stored_events = store.read_ranges(
                EVENTS,
                collect_time_ranges(events, "timestamp", reach=2 * REACTION_WINDOW),
            )
            affected_events = events.unionByName(
                _filter_events_in_cells(stored_events, cells)
            )
        store.append(EVENTS, events)
        store.append(REACTIONS, count_reactions(affected_events))


def current_reactions(store: TableStore) -> DataFrame:
    """Return the bid, ask and removal counts and the first update's delay for each shock with a reaction."""
    return _latest_counts(store.read(REACTIONS))
