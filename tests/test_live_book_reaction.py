"""Tests for the streaming book reaction job: per-batch cost and edge case batches."""

import pytest

from tapemill.functions.clock import SECOND
from tapemill.operators.staging import computed_once
from tapemill.sources.store import TableStore
from tapemill.sources.tables import SCHEMAS
from tapemill.streaming.book_reaction import (
    REACTIONS,
    add_events,
    current_reactions,
    union_shocks_and_updates,
)
from tests.compare import assert_rows_equal
from tests.plans import written_plans
from tests.tapes import T0, Trade, Update, create_arrow_table


def events(spark, trades=(), updates=()):
    feeds = {"trades": trades, "book_updates": updates}
    return union_shocks_and_updates(
        *(
            spark.createDataFrame(create_arrow_table(SCHEMAS[name], rows))
            for name, rows in feeds.items()
        )
    )


def test_scans_only_previously_stored_events_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with written_plans(spark) as plans:
        add_events(store, events(spark, trades=[Trade(T0, amount=11.0)]))
        add_events(
            store, events(spark, updates=[Update(1, T0 + 2 * SECOND, "bid", 99.0, 0.0)])
        )
    assert [plan.count("FileScan") for plan in plans] == [0, 0, 0, 1]
    assert_rows_equal(
        current_reactions(store), [("north", "AAA", T0, 1, 0, 1, 2 * SECOND)]
    )


def test_edge_case_batches_recompute_only_potentially_affected_shocks(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    later_us = T0 + 3 * SECOND
    shock = Trade(T0, amount=11.0)
    update = Update(1, T0 + 7, "bid", 99.0, 1.0)
    shocks = [
        shock,
        shock,
        shock._replace(timestamp=None),
        shock._replace(symbol=None),
        Trade(later_us, amount=11.0),
    ]
    updates = [
        update,
        update._replace(update_id=2, symbol=None),
        Update(3, later_us + 1, "ask", 101.0, 1.0),
    ]
    add_events(store, events(spark, shocks, updates))
    add_events(store, events(spark))
    add_events(
        store, events(spark, [shock], [update, Update(4, T0 + 5, "ask", 101.0, 0.0)])
    )
    reactions_df = store.read(REACTIONS).drop("exchange", "symbol")
    assert_rows_equal(
        reactions_df, [(T0, 1, 0, 0, 7), (later_us, 0, 1, 0, 1), (T0, 1, 1, 1, 5)]
    )


@pytest.mark.parametrize("cached", [False, True])
def test_failed_batch_is_unpersisted_unless_cached_by_caller(spark, cached):
    batch_df = spark.range(7).cache() if cached else spark.range(7)
    with pytest.raises(RuntimeError), computed_once(batch_df):
        assert (
            batch_df.storageLevel.useDisk and batch_df.storageLevel.useMemory == cached
        )
        raise RuntimeError
    assert batch_df.storageLevel.useDisk == cached
    batch_df.unpersist()
