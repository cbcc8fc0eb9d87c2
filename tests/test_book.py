"""Test order books against a reference replay, using short segments so messages and snapshots cross boundaries."""

import math
from collections import Counter

import pytest

from tapemill.book import (
    consolidation,
    depth,
    executions,
    quote_changes,
    quotes,
    reconciliation,
)
from tapemill.functions.clock import DAY, MINUTE, SECOND
from tests.awkward_tables import generate_edge_case_updates
from tests.books import get_sorted_levels, replay_updates
from tests.compare import assert_rows_equal
from tests.tapes import T0, Trade, Update, create_df


def make_book_depletion_updates() -> list[Update]:
    """Build a deep book snapshot, then repeatedly delete the best bid so older levels reach the top of the book."""
    prices = [float(price) for price in range(140, 100, -1)]
    snapshot = [
        Update(update_id, T0, "bid", price, price / 10, True)
        for update_id, price in enumerate(prices)
    ]
    return snapshot + [
        Update(100 + n, T0 + (n + 1) * SECOND, "bid", price, 0.0)
        for n, price in enumerate(prices)
    ]


FEEDS = {
    "awkward": generate_edge_case_updates(seed=2),
    "draining": make_book_depletion_updates(),
}


@pytest.mark.parametrize(
    "feed, segment_rows",
    [("awkward", 1), ("awkward", 5), ("awkward", 64), ("draining", 3)],
)
def test_best_quotes_after_every_message(spark, feed, segment_rows):
    expected = {}
    for update, _, book in replay_updates(FEEDS[feed]):
        bid, ask = (
            (get_sorted_levels(book, side) or [(None, None)])[0]
            for side in ("bid", "ask")
        )
        expected[*update.market, update.timestamp] = (*bid, *ask)
    result_df = quotes.best_quotes(
        create_df(spark, "book_updates", FEEDS[feed]), segment_rows
    )
    assert_rows_equal(result_df, [key + quote for key, quote in expected.items()])


@pytest.mark.parametrize("feed", FEEDS)
def test_depth_at_end_of_every_interval(spark, feed):
    books = {
        (*update.market, update.timestamp // SECOND * SECOND): book
        for update, _, book in replay_updates(FEEDS[feed])
    }
    expected = [
        (*interval, side, rank, *level)
        for interval, book in books.items()
        for side in ("bid", "ask")
        for rank, level in enumerate(get_sorted_levels(book, side)[:3], start=1)
    ]
    result_df = depth.depth_snapshots(
        create_df(spark, "book_updates", FEEDS[feed]), depth=3, width=SECOND
    )
    assert_rows_equal(result_df.drop("cum_amount"), expected)


@pytest.mark.parametrize("segment_rows", [1, 7])
def test_liquidity_added_and_removed(spark, segment_rows):
    added, removed = Counter(), Counter()
    for update, delta, _ in replay_updates(FEEDS["awkward"]):
        if not update.is_snapshot:
            key = (*update.market, update.side, update.timestamp // MINUTE * MINUTE)
            added[key] += max(delta, 0.0)
            removed[key] += max(-delta, 0.0)
    result_df = depth.liquidity_delta(
        create_df(spark, "book_updates", FEEDS["awkward"]), segment_rows
    )
    assert_rows_equal(
        result_df.drop("balance"), [(*key, added[key], removed[key]) for key in added]
    )


def test_hidden_volume_counts_fills_inside_spread_or_beyond_displayed_size(spark):
    updates = [
        Update(1, T0, "bid", 99.0, 5.0),
        Update(2, T0, "ask", 100.0, 2.0),
        Update(3, T0 + 5, "ask", 100.0, 9.0),
    ]
    hidden = [
        Trade(T0 + 5, amount=1.5),
        Trade(T0 + 5, amount=1.5),
        Trade(T0 + 8, "sell", 5.0, 99.5),
    ]
    displayed = [Trade(T0 + 5, "buy", 7.0, 101.0), Trade(T0 + 6, "sell", 5.0, 99.0)]
    trades_df = create_df(
        spark,
        "trades",
        [*hidden, *displayed, Trade(T0, amount=7.0), Trade(T0 + 7, None, 50.0, 99.0)],
    )
    hourly_df = executions.hourly_hidden_volume(
        trades_df, create_df(spark, "book_updates", updates)
    )
    assert_rows_equal(hourly_df, [("north", "AAA", T0, 20.0, 5.0, 5.0, 1.0, 0.3, 0.0)])


def feed(spark, *messages):
    """Create a book updates DataFrame with sequential IDs from (seconds after T0, side, price, amount, ...) tuples."""
    rows = [
        Update(update_id, T0 + offset_seconds * SECOND, *fields)
        for update_id, (offset_seconds, *fields) in enumerate(messages)
    ]
    return create_df(spark, "book_updates", rows)


def test_hidden_volume_excludes_trades_against_stale_book(spark):
    amounts_by_age = {MINUTE: 1.0, MINUTE + 1: 2.0, 30 * DAY: 4.0}
    trades = [
        Trade(T0 + age, amount=amount, price=99.5)
        for age, amount in amounts_by_age.items()
    ]
    updates_df = feed(spark, (0, "bid", 99.0, 5.0), (0, "ask", 100.0, 2.0))
    hourly_df = executions.hourly_hidden_volume(
        create_df(spark, "trades", trades), updates_df
    )
    assert_rows_equal(
        hourly_df.select("volume", "hidden_share", "stale_volume"),
        [(1.0, 1.0, 2.0), (0.0, None, 4.0)],
    )


def test_order_flow_imbalance_sums_top_of_book_changes(spark):
    initial_book = (0, "bid", 99.0, 5.0), (0, "ask", 101.0, 2.0), (0, "ask", 104.0, 7.0)
    bid_size_increase = (1, "bid", 99.0, 8.0)
    bid_price_increase = (2, "bid", 100.0, 1.0)
    ask_removal = (3, "ask", 101.0, 0.0)
    ask_size_increase = 4, "ask", 104.0, 7.5
    imbalance_df = quote_changes.flow_imbalance(
        feed(
            spark,
            *initial_book,
            bid_size_increase,
            bid_price_increase,
            ask_removal,
            ask_size_increase,
        )
    )
    assert_rows_equal(
        imbalance_df, [("north", "AAA", T0, 4, 3 + 1 + 2 - 0.5, 1e4 * math.log(1.02))]
    )


def test_feed_health_reports_crossed_book_duration(spark):
    initial_book = (0, "bid", 99.0, 1.0), (1, "ask", 101.0, 1.0)
    updates_df = feed(
        spark, *initial_book, (10, "bid", 102.0, 1.0), (14, "bid", 102.0, 0.0)
    )
    assert_rows_equal(
        quote_changes.feed_health(updates_df),
        [("north", "AAA", T0, 4, 1, 1, 4 * SECOND, 9 * SECOND)],
    )


def test_snapshot_reconciliation_reports_mismatched_levels(spark):
    replayed = (
        (0, "bid", 99.0, 5.0, True),
        (0, "bid", 98.0, 1.0, True),
        (1, "bid", 97.0, 4.0),
        (2, "bid", 96.0, 0.0),
    )
    snapshot = (
        (9, "bid", 99.0, 5.0, True),
        (9, "bid", 98.0, 3.0, True),
        (9, "ask", 101.0, 0.5),
    )
    updates_df = feed(spark, *replayed, *snapshot, (10, "bid", 97.0, 4.0))
    differences_df = reconciliation.snapshot_differences(updates_df, span=SECOND)
    assert_rows_equal(
        differences_df, [("north", "AAA", T0 + 9 * SECOND, 1, 1, 1, 1, 6.5, 7 * SECOND)]
    )


def test_consolidation_handles_tied_crossed_and_stale_quotes(spark):
    south_fields = False, "AAA", "south"
    south_messages = (
        (1, "bid", 99.0, 2.0, *south_fields),
        (299, "ask", 98.0, 4.0, *south_fields),
        (300, "bid", 99.0, 0.0, *south_fields),
    )
    updates_df = feed(spark, (-1, "bid", 99.0, 1.0), *south_messages)
    instruments_df = create_df(
        spark,
        "instruments",
        [(venue, "AAA", "spot", "A", "USD") for venue in ("north", "south")],
    )
    expected = [
        (1, 99.0, 1.0, "north", None, None, None, False),
        (2, 99.0, 3.0, "north", None, None, None, False),
        (2, 99.0, 3.0, "north", 98.0, 4.0, "south", True),
        (1, None, None, None, 98.0, 4.0, "south", False),
    ]
    consolidated_df = consolidation.consolidate_quotes(
        updates_df, instruments_df
    ).orderBy("timestamp")
    assert [row[4:] for row in consolidated_df.collect()] == expected
