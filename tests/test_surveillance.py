"""Test that the detectors find patterns injected into random synthetic trades, with no false positives."""

from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapemill.functions.clock import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from tapemill.operators.series import SEGMENT
from tapemill.surveillance import parent_orders, rhythm
from tapemill.surveillance.parent_orders import find_parent_orders
from tapemill.surveillance.wash_trades import score_wash_trading
from tests.compare import assert_rows_equal
from tests.tapes import T0, Trade, create_df

EDGE_CASE_TRADES = [
    Trade(None),
    Trade(-1),
    Trade(amount=None),
    Trade(price=0.0),
    Trade(symbol=None),
    Trade(side="unknown"),
]


def generate_random_trades(hours: int = 8, count: int = 4000) -> list[Trade]:
    """Generate random trades starting two hours before midnight, plus edge cases. About 20% are round lots."""
    rng = Random(1)

    def generate_trade() -> Trade:
        amount = (
            rng.choice((1.0, 5.0, 10.0))
            if rng.random() < 0.2
            else round(rng.lognormvariate(0, 1), 3)
        )
        return Trade(
            T0 - 2 * HOUR + rng.randrange(hours * HOUR),
            rng.choice(("buy", "sell")),
            amount,
        )

    return [generate_trade() for _ in range(count)] + EDGE_CASE_TRADES


def slices(
    start: int, interval: int, count: int, side: str, amount: float
) -> list[Trade]:
    return [
        Trade(start + n * interval + n % 3 * 60 * MILLISECOND, side, amount, 100.0 + n)
        for n in range(count)
    ]


def test_reconstructs_complete_parent_orders_from_slices(spark):
    across_midnight = slices(T0 - 5 * MINUTE, 30 * SECOND, 25, "buy", 0.4321)
    long_running = slices(T0 - HOUR, 4 * MINUTE, 100, "sell", 2.2222)
    with_missing_slice = slices(T0 + HOUR, 5 * SECOND, 16, "sell", 0.4321)
    del with_missing_slice[7]
    too_short = slices(T0 + 2 * HOUR, 15 * SECOND, 4, "buy", 0.9876)
    noise_trade = Trade(T0 + 11 * SECOND, "buy", 0.4321)
    trades = [
        *generate_random_trades(),
        *across_midnight,
        *across_midnight[:3],
        noise_trade,
        *long_running,
        *with_missing_slice,
        *too_short,
    ]

    orders_df = find_parent_orders(create_df(spark, "trades", trades))
    expected = [
        ("buy", T0 - 5 * MINUTE, 30.0, 25, 0, 25 * 0.4321, 1, 4),
        ("sell", T0 - HOUR, 240.0, 100, 0, 100 * 2.2222, 2, 4),
        ("sell", T0 + HOUR, 5.0, 15, 1, 15 * 0.4321, 1, 3),
    ]
    columns = [
        "side",
        "start_us",
        "pace_s",
        "slice_count",
        "missed_slices",
        "total_amount",
        "slice_tier",
        "order_tier",
    ]
    assert_rows_equal(orders_df.select(columns), expected)


@pytest.mark.parametrize("per_hour", [60, 600])
def test_detects_single_parent_order_among_same_size_trades(spark, per_hour):
    rng = Random(per_hour)
    noise_trades = [
        Trade(T0 - HOUR + rng.randrange(3 * HOUR)) for _ in range(3 * per_hour)
    ]
    trades_df = create_df(
        spark,
        "trades",
        noise_trades + slices(T0 - 20 * MINUTE, 30 * SECOND, 100, "buy", 1.0),
    )
    (order,) = find_parent_orders(trades_df).collect()
    assert 100 <= order.slice_count <= 104 and order.pace_s == pytest.approx(
        30, abs=0.05
    )


def test_dense_round_lots_are_not_detected_as_parent_orders(spark):
    rng = Random(3)
    side_amount_pairs = [
        (side, amount) for side in ("buy", "sell") for amount in (1.0, 5.0, 10.0)
    ]
    round_lots = [
        Trade(T0 + rng.randrange(DAY), *rng.choice(side_amount_pairs))
        for _ in range(30_000)
    ]
    same_size_trades = [
        Trade(T0 + rng.randrange(DAY), symbol="BBB") for _ in range(30_000)
    ]
    assert (
        find_parent_orders(
            create_df(spark, "trades", round_lots + same_size_trades)
        ).collect()
        == []
    )


def test_detects_fast_slow_long_running_and_concurrent_orders_once_each(spark):
    concurrent_specs = (20 * SECOND, 4.4, 61), (47_500 * MILLISECOND, 4.4, 31)
    order_specs = [
        (SECOND, 1.1, 31),
        (6 * MINUTE, 2.2, 10),
        (10 * MINUTE, 3.3, 601),
        *concurrent_specs,
    ]
    order_slices = [
        slices(T0 - 9 * interval - interval // 3, interval, count, "buy", amount)
        for interval, amount, count in order_specs
    ]
    orders_df = find_parent_orders(
        create_df(spark, "trades", sum(order_slices, generate_random_trades()))
    )
    expected = [(interval / SECOND, *rest) for interval, *rest in order_specs]
    assert_rows_equal(
        orders_df.select("pace_s", "slice_amount", "slice_count"), expected
    )


def generate_random_timestamps(seed: int) -> np.ndarray:
    return (
        np.random.default_rng(seed).integers(0, HOUR // MILLISECOND, 5 + 40 * seed)
        * MILLISECOND
    )


def find_sorted_runs(groups: list[np.ndarray]) -> list[tuple]:
    times = [np.unique(group - group.min()).astype(float) for group in groups]
    group_ids = np.repeat(np.arange(len(times)), list(map(len, times)))
    runs = rhythm.find_periodic_runs(
        np.concatenate(times), group_ids, rhythm.PacingSettings()
    )
    return sorted(
        (row_indices.tolist(), slot_indices.tolist())
        for row_indices, slot_indices in runs
    )


def test_spurious_runs_are_pruned_before_extension():
    with patch.object(rhythm, "_extend", wraps=rhythm._extend) as extend_spy:
        assert (
            find_sorted_runs([generate_random_timestamps(seed) for seed in range(60)])
            == []
        )
    assert extend_spy.call_count == 0


def test_vectorized_pruning_preserves_all_runs():
    rng, groups = np.random.default_rng(1), []
    for seed in range(450):
        slot_indices = np.flatnonzero(rng.random(rng.integers(6, 25)) < 0.8)
        slice_times_ms = slot_indices * rng.integers(600, 90_000) + rng.integers(
            0, 250, len(slot_indices)
        )
        groups.append(
            np.append(
                generate_random_timestamps(seed % 20), slice_times_ms * MILLISECOND
            )
        )
    with patch.object(
        rhythm,
        "_holding",
        lambda _, candidates, pacing: np.arange(len(candidates.pace)),
    ):
        unpruned_runs = find_sorted_runs(groups)
    assert (
        50 < len(unpruned_runs) < len(groups)
        and find_sorted_runs(groups) == unpruned_runs
    )


def test_rebatching_combines_groups_without_splitting_them():
    amounts = [1.0] * 2 + [2.0] * 3 + [3.0] * 25 + [4.0] * 4
    common_fields = {"exchange": "north", "symbol": "AAA", "side": "buy", SEGMENT: 0}
    batches = pa.Table.from_pylist(
        [common_fields | {"amount": amount} for amount in amounts]
    ).to_batches(4)
    with patch.object(parent_orders, "_PRINTS_PER_SEARCH", 8):
        batch_amounts = [
            table["amount"].to_pylist()
            for table in parent_orders._rebatch_by_group(batches)
        ]
    assert batch_amounts == [amounts[:5], amounts[5:30], amounts[30:]]


def make_round_trip_trades(
    start: int, leg_count: int, pause: int = 200 * MILLISECOND, price_step: float = 0.0
) -> list[Trade]:
    return [
        Trade(start + n * pause, ("buy", "sell")[n % 2], 77.7, 100.0 + n * price_step)
        for n in range(leg_count)
    ]


def test_flags_only_rapid_same_price_round_trips(spark):
    wash_trades = make_round_trip_trades(T0 + MINUTE - 500 * MILLISECOND, 6)
    slow_trades = make_round_trip_trades(T0 + HOUR, 6, pause=5 * SECOND)
    rising_price_trades = make_round_trip_trades(T0 + 2 * HOUR, 6, price_step=1.0)
    buy_only_trades = [
        trade._replace(side="buy") for trade in make_round_trip_trades(T0 - HOUR, 6)
    ]
    scores_df = score_wash_trading(
        create_df(
            spark,
            "trades",
            [
                *generate_random_trades(),
                *wash_trades,
                *slow_trades,
                *rising_price_trades,
                *buy_only_trades,
            ],
        )
    )
    (flagged,) = scores_df.filter("suspicious").collect()
    assert flagged.start_us == T0 and flagged.round_trips >= 5
    assert 6 * 77.7 <= flagged.wash_volume < 7 * 77.7


def test_does_not_flag_coincidental_round_lot_matches(spark):
    rng = Random(2)
    round_lots = [
        Trade(T0 + rng.randrange(4 * HOUR), rng.choice(("buy", "sell")))
        for _ in range(8000)
    ]
    scores_df = score_wash_trading(create_df(spark, "trades", round_lots))
    min_round_trips, any_flagged, trade_count = scores_df.agg(
        F.min("round_trips"), F.max("suspicious"), F.sum("trade_count")
    ).first()
    assert min_round_trips > 100 and not any_flagged and trade_count == len(round_lots)


def test_flags_same_timestamp_and_paired_round_trips(spark):
    simultaneous_trades = [
        Trade(T0 + n * 10 * SECOND, side, 77.7)
        for n in range(200)
        for side in ("buy", "sell")
    ]
    paired_trades = [
        Trade(T0 + HOUR + n * 500 * MILLISECOND, ("buy", "sell")[n // 2 % 2], 77.7)
        for n in range(400)
    ]
    scores_df = score_wash_trading(
        create_df(spark, "trades", simultaneous_trades + paired_trades)
    )
    assert_rows_equal(
        scores_df.select("round_trips", "wash_share", "suspicious"),
        [(200, 1.0, True), (199, 0.995, True)],
    )
