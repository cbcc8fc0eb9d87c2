"""Compare streaming jobs with pure-Python reference implementations run on the full input.

Rows arrive out of order. Each job is interrupted once before a batch commits and once just after, so one
batch is reprocessed and another is delivered twice.
"""

from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tapemill.functions.clock import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from tapemill.sources.store import TableStore
from tapemill.sources.tables import SCHEMAS
from tapemill.streaming.jobs import LIVE_JOBS
from tests.awkward_tables import generate_edge_case_trades, generate_edge_case_updates
from tests.books import replay_updates
from tests.compare import assert_rows_equal
from tests.stops import stop_after_commit, stop_before_commit
from tests.tapes import (
    T0,
    Trade,
    Update,
    create_arrow_table,
    compute_reference_bars,
    group_rows,
    format_tape_line,
    group_usable_rows,
    write_tape_file,
)

TRADES = generate_edge_case_trades(seed=3)
UPDATES = generate_edge_case_updates(seed=3)


class Run:
    """Test harness that runs a streaming job with its own input folder and tables."""

    def __init__(self, spark, folder: Path, name: str) -> None:
        self.spark = spark
        self.job = LIVE_JOBS[name]
        self.deliveries = 0
        self.inbox = folder / "inbox"
        self.location = str(folder / "job")

    def deliver(self, **tables: list) -> "Run":
        self.deliveries += 1
        for name, rows in tables.items():
            (self.inbox / name).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                create_arrow_table(SCHEMAS[name], rows),
                self.inbox / name / f"{self.deliveries}.parquet",
            )
        return self

    def catch_up(self):
        self.job.catch_up(self.spark, str(self.inbox), self.location)
        return self.job.result(self.spark, self.location)


def volume(trades: list[Trade]) -> float:
    return sum((trade.amount for trade in trades), 0.0)


def get_price_range(trades: list[Trade]) -> tuple[float, float]:
    return min(trade.price for trade in trades), max(trade.price for trade in trades)


def tier_cvd():
    for tier, bars in group_rows(
        (bar for bar in compute_reference_bars(TRADES) if bar.tier),
        lambda bar: bar.tier,
    ).items():
        bars_by_minute = group_rows(bars, lambda bar: bar.time_us // MINUTE * MINUTE)
        cumulative_sizes = accumulate(
            sum(bar.size for bar in minute_bars)
            for minute_bars in bars_by_minute.values()
        )
        cumulative_deltas = accumulate(
            sum(bar.size * bar.buy_count for bar in minute_bars)
            for minute_bars in bars_by_minute.values()
        )
        for (minute, minute_bars), size, delta in zip(
            bars_by_minute.items(), cumulative_sizes, cumulative_deltas
        ):
            yield tier, minute, len(minute_bars), size, delta


def minute_candles():
    for key, trades in group_usable_rows(
        TRADES, lambda trade: (*trade.market, trade.timestamp // MINUTE * MINUTE)
    ).items():
        sorted_trades, (low, high) = sorted(
            trades, key=lambda trade: trade.place
        ), get_price_range(trades)
        buy_volume = volume([trade for trade in trades if trade.sign > 0])
        yield *key, sorted_trades[0].price, high, low, sorted_trades[-1].price, len(
            trades
        ), volume(trades), buy_volume


def unique_trades():
    rows = [
        (
            *trade.market,
            trade.timestamp,
            trade.id,
            trade.side,
            trade.price,
            trade.amount,
        )
        for trade in TRADES
    ]
    return [
        *{row for row in rows if row[3] is not None},
        *[row for row in rows if row[3] is None],
    ]


def flow_alerts():
    windows = defaultdict(list)
    for (*market, minute), trades in group_usable_rows(
        TRADES, lambda t: (*t.market, t.timestamp // MINUTE)
    ).items():
        for offset in range(5):
            windows[*market, (minute - offset) * MINUTE] += trades
    for window, trades in windows.items():
        imbalance = sum(trade.sign * trade.amount for trade in trades) / volume(trades)
        if len(trades) >= 10 and round(abs(imbalance), 8) >= 0.8:
            yield *window, len(trades), volume(trades), imbalance


def trade_bursts():
    for key, trades in group_usable_rows(
        TRADES, lambda trade: (*trade.market, trade.sign)
    ).items():
        bursts = []
        for trade in sorted(trades, key=lambda trade: trade.timestamp):
            if not bursts or trade.timestamp - bursts[-1][-1].timestamp >= SECOND:
                bursts.append([])
            bursts[-1].append(trade)
        for burst in bursts:
            if len(burst) >= 5:
                yield *key, burst[0].timestamp, burst[-1].timestamp, len(burst), volume(
                    burst
                ), *get_price_range(burst)


def book_state():
    for book in {
        update.market: book for update, _, book in replay_updates(UPDATES)
    }.values():
        for latest in book.values():
            yield *latest.market, latest.side, latest.price, latest.amount, latest.timestamp, latest.update_id


def trade_book_reaction():
    updates_by_market = group_usable_rows(
        {update for update in UPDATES if not update.is_snapshot},
        lambda update: update.market,
    )
    for market, time in {
        (t.market, t.timestamp)
        for t in TRADES
        if (t.amount or 0) > 10 and t.timestamp is not None
    }:
        if matches := [
            update
            for update in updates_by_market.get(market, [])
            if 0 < update.timestamp - time <= 2 * SECOND
        ]:
            bid_count = sum(u.side == "bid" for u in matches)
            removal_count = sum(u.amount == 0 for u in matches)
            yield *market, time, bid_count, len(
                matches
            ) - bid_count, removal_count, min(u.timestamp for u in matches) - time


@pytest.mark.parametrize(
    "expected",
    [
        tier_cvd,
        minute_candles,
        unique_trades,
        flow_alerts,
        trade_bursts,
        book_state,
        trade_book_reaction,
    ],
)
def test_job_matches_reference_after_restarts(spark, tmp_path, expected):
    run = Run(spark, tmp_path, expected.__name__)
    expected_rows = list(expected())
    first_batch, second_batch, third_batch = (
        {"trades": TRADES[i::3], "book_updates": UPDATES[i::3]} for i in range(3)
    )
    with stop_after_commit():
        run.deliver(**first_batch).catch_up()
    with stop_before_commit():
        run.deliver(**second_batch).catch_up()
    assert expected_rows
    assert_rows_equal(run.deliver(**third_batch).catch_up(), expected_rows)


def test_daily_totals_use_event_date_and_count_each_file_once(spark, tmp_path):
    run = Run(spark, tmp_path, "tape_files")
    write_tape_file(
        run.inbox / "daily_files/a/day.csv.gz",
        [format_tape_line(T0, 2), format_tape_line("x"), format_tape_line(symbol="")],
    )
    with stop_after_commit():
        run.catch_up()
    write_tape_file(
        run.inbox / "daily_files/b/day.csv.gz",
        [format_tape_line(T0, 3, "sell"), format_tape_line(T0 + DAY, "NaN")],
    )
    totals_df = run.catch_up().selectExpr(
        "string(day)", "trade_count", "buy_count", "volume", "notional"
    )
    assert_rows_equal(
        totals_df, [("2022-01-02", 2, 1, 5.0, 500.0), ("2022-01-03", 1, 1, None, None)]
    )


def test_late_trade_reassigns_bar_tier_and_restates_later_days(spark, tmp_path):
    run = Run(spark, tmp_path, "tier_cvd")
    initial_df = run.deliver(
        trades=[Trade(T0, amount=0.5), Trade(T0 + DAY, amount=0.25)]
    ).catch_up()
    assert_rows_equal(initial_df, [(1, T0, 1, 0.5, 0.5), (1, T0 + DAY, 1, 0.75, 0.75)])
    restated_rows = [(2, T0, 1, 2.5, 5.0), (1, T0 + DAY, 1, 0.25, 0.25)]
    assert_rows_equal(
        run.deliver(trades=[Trade(T0 + 1, amount=2.0)]).catch_up(), restated_rows
    )
    assert_rows_equal(run.deliver(trades=[Trade(None)]).catch_up(), restated_rows)


def test_running_totals_carry_forward_without_reading_earlier_partitions(
    spark, tmp_path
):
    run = Run(spark, tmp_path, "tier_cvd")
    run.deliver(
        trades=[Trade(T0, amount=0.5), Trade(T0 + MINUTE, "sell", 0.25)]
    ).catch_up()
    previous_rows = (
        run.deliver(trades=[Trade(T0 + DAY, amount=2.0)]).catch_up().collect()
    )
    with patch.object(
        TableStore, "read", autospec=True, side_effect=TableStore.read
    ) as read_spy:
        totals_df = run.deliver(
            trades=[Trade(T0 + 2 * DAY + SECOND, amount=0.125)]
        ).catch_up()
    assert_rows_equal(totals_df, [*previous_rows, (1, T0 + 2 * DAY, 1, 0.875, 0.625)])
    *batch_reads, _ = read_spy.call_args_list
    assert [call.args[2] for call in batch_reads] == [set()]


@pytest.mark.parametrize(
    "name",
    [
        "tier_cvd",
        "minute_candles",
        "unique_trades",
        "flow_alerts",
        "trade_bursts",
        "trade_book_reaction",
    ],
)
def test_write_amplification_does_not_grow_with_daily_row_count(spark, tmp_path, name):
    def make_batch(times):
        trades = [Trade(time, amount=11.0, id=time) for time in times]
        return {
            "trades": trades,
            "book_updates": [
                Update(time, time + SECOND, "bid", 99.0, 1.0) for time in times
            ],
        }

    def measure_rows_written(history_hours):
        def count_stored_rows():
            return sum(
                pq.read_metadata(file).num_rows
                for file in Path(run.location).rglob("*.parquet")
            )

        run = Run(spark, tmp_path / str(history_hours), name)
        run.deliver(
            **make_batch(range(T0, T0 + history_hours * HOUR, 10 * SECOND))
        ).catch_up()
        initial_count = count_stored_rows()
        run.deliver(
            **make_batch(range(T0 + HOUR // 2, T0 + HOUR // 2 + 10 * SECOND, SECOND))
        ).catch_up()
        return count_stored_rows() - initial_count

    assert (
        0
        < measure_rows_written(history_hours=24)
        == measure_rows_written(history_hours=1)
        <= 40
    )


def test_late_trade_retracts_alerts_across_midnight(spark, tmp_path):
    run = Run(spark, tmp_path, "flow_alerts")
    assert run.deliver(trades=[Trade(T0)] * 10).catch_up().count() == 5
    remaining_df = run.deliver(trades=[Trade(T0 - 1, "sell", 9.0)]).catch_up()
    assert_rows_equal(remaining_df.select("start_us", "imbalance"), [(T0, 1.0)])


def test_late_trade_merges_bursts_across_midnight(spark, tmp_path):
    run = Run(spark, tmp_path, "trade_bursts")
    half_gap = 500 * MILLISECOND
    assert (
        run.deliver(trades=[Trade(T0 - half_gap), Trade(T0 + half_gap)] * 2)
        .catch_up()
        .isEmpty()
    )
    merged_df = run.deliver(trades=[Trade(T0)]).catch_up()
    assert_rows_equal(
        merged_df.select("start_us", "end_us", "trade_count"),
        [(T0 - half_gap, T0 + half_gap, 5)],
    )


def test_late_update_does_not_restore_deleted_price_level(spark, tmp_path):
    run = Run(spark, tmp_path, "book_state")
    run.deliver(
        book_updates=[
            Update(3, T0, "bid", 99.0, 1.0, True),
            Update(5, T0 + 9, "bid", 99.0, 0.0),
        ]
    ).catch_up()
    late_updates = [
        Update(1, T0 - 1, "ask", 101.0, 1.0),
        Update(4, T0 + 5, "bid", 99.0, 2.0),
        Update(2, T0, "ask", 102.0, 3.0),
    ]
    assert_rows_equal(
        run.deliver(book_updates=late_updates).catch_up().select("price", "amount"),
        [(102.0, 3.0)],
    )
