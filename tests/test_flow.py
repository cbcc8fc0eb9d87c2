"""Tests for volume delta queries that have no SQL equivalent or whose sample tables fit in a single segment."""

import math
import statistics
from datetime import date
from itertools import accumulate
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from tapemill.catalog import load_reference_sql
from tapemill.flow import backtest, extremes, lead_lag, queries, recent, variants
from tapemill.flow.futures import CHAIN_KEYS, continuous_series
from tapemill.functions.clock import DAY, MILLISECOND, MINUTE, SECOND
from tapemill.sources.tables import read_table
from tests.awkward_tables import write_data_folder
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tapes import (
    T0,
    Trade,
    compute_reference_bars,
    create_df,
    group_rows,
    read_trades,
    group_usable_rows,
)


@pytest.mark.parametrize("half_life", [10 * MINUTE, SECOND])
def test_decaying_cvd_matches_recurrence_across_multi_decade_gaps(
    spark, data_dir, half_life
):
    expected, latest_by_tier = [], {}
    for bar in compute_reference_bars(read_trades(data_dir)):
        if bar.tier:
            prev_time_us, prev_cvd = latest_by_tier.get(bar.tier, (bar.time_us, 0.0))
            latest_by_tier[bar.tier] = bar.time_us, bar.flow + prev_cvd * 0.5 ** (
                (bar.time_us - prev_time_us) / half_life
            )
            expected.append(
                (bar.tier, bar.time_us, bar.flow, latest_by_tier[bar.tier][1])
            )
    assert_rows_equal(
        recent.decaying_cvd(read_table(spark, data_dir, "trades"), half_life), expected
    )


def test_trailing_zscore_is_numerically_stable_with_large_running_total(spark):
    rng, window_ms = Random(1), 20
    flows = [
        1e12,
        *[rng.choice((-1, 1)) * rng.randint(11, 30) * 1.0 for _ in range(150)],
    ]
    trades = [
        Trade(T0 + i * MILLISECOND, "buy" if flow > 0 else "sell", abs(flow))
        for i, flow in enumerate(flows)
    ]
    totals = list(accumulate(flows))
    expected = [(T0, 1, None)]
    for i in range(1, len(totals)):
        window = totals[max(i - window_ms, 0) : i + 1]
        shifted_totals = [total - window[-1] for total in window]
        z = -statistics.mean(shifted_totals) / statistics.stdev(shifted_totals)
        expected.append((trades[i].timestamp, len(window), z))
    scores_df = recent.trailing_zscore(
        create_df(spark, "trades", trades), window_ms * MILLISECOND
    )
    full_windows_df = scores_df.filter(scores_df.time_us >= expected[window_ms][0])
    assert_rows_equal(
        full_windows_df.select("time_us", "window_bars", "z"), expected[window_ms:]
    )


def test_extreme_episodes_are_merged_across_segments(spark, medium_dir):
    episodes_df = extremes.extreme_episodes(
        read_table(spark, medium_dir, "trades"), segment_rows=4
    )
    assert_matches_sql(
        episodes_df, load_reference_sql(queries.cvd_extreme_episodes), medium_dir
    )


def test_autocorrelation_pairs_bars_across_segments(spark, medium_dir):
    autocorr_df = lead_lag.direction_autocorrelation(
        read_table(spark, medium_dir, "trades"), segment_rows=64
    )
    assert_matches_sql(
        autocorr_df, load_reference_sql(queries.order_sign_memory), medium_dir
    )


def test_backtest_fills_after_signal_and_ignores_bad_print_but_not_real_drop(
    spark, tmp_path
):
    baseline = [("buy", 11.0, 100.0), ("sell", 11.0, 100.0)] * 2
    signal_trades = [
        Trade(T0 + i * 5 * MINUTE, *fields)
        for i, fields in enumerate([*baseline, ("buy", 500.0, 99.0)])
    ]
    bad_print = 1000.0
    fill_price = 100.0
    drop_prices = [90.0] * 5
    later_trades = [
        Trade(T0 + 25 * MINUTE + i * SECOND, amount=10.0, price=p)
        for i, p in enumerate([bad_print, fill_price, *drop_prices])
    ]
    pnl_df = queries.cvd_signal_backtest(
        spark, write_data_folder(tmp_path, {"trades": signal_trades + later_trades})
    )
    gross_bps = 1e4 * math.log(0.9)
    expected = [
        *[(tier, 6, 0, 0, 0.0, 0.0) for tier in (1, 2, 3)],
        (4, 6, 1, 2, gross_bps, gross_bps - 4),
    ]
    assert_rows_equal(pnl_df.drop("exchange", "symbol", "day"), expected)


def test_backtest_positions_have_no_lookahead_bias(spark, medium_dir, tmp_path):
    trades = [trade for trade in read_trades(medium_dir) if trade.is_usable]
    cutoff_us = sorted(trade.timestamp for trade in trades)[len(trades) * 3 // 5]
    perturbed_trades = [
        (
            trade._replace(price=trade.price * 0.8, amount=7.0, side="sell")
            if trade.timestamp > cutoff_us
            else trade
        )
        for trade in trades
    ]

    def collect_positions_until_cutoff(data_dir):
        with patch.object(backtest, "positions", wraps=backtest.positions) as spy:
            queries.cvd_signal_backtest(spark, data_dir)
        return (
            backtest.positions(*spy.call_args.args)
            .filter(f"filled_us <= {cutoff_us}")
            .drop("close_price")
            .collect()
        )

    expected = collect_positions_until_cutoff(medium_dir)
    assert sum(row.position != 0 for row in expected) > 500
    assert_rows_equal(
        collect_positions_until_cutoff(
            write_data_folder(tmp_path, {"trades": perturbed_trades})
        ),
        expected,
    )


def test_alternating_sign_pairs_correlate_negatively_at_lag_2_and_positively_at_lag_4(
    spark,
):
    trades = [Trade(T0 + i * SECOND, ("buy", "sell")[i // 2 % 2]) for i in range(13)]
    autocorr_df = lead_lag.direction_autocorrelation(
        create_df(spark, "trades", trades), lags=(1, 2, 4, 16)
    )
    assert_rows_equal(
        autocorr_df.drop("exchange", "symbol"),
        [(1, 12, 0.0), (2, 11, -1.0), (4, 9, 1.0), (16, 0, None)],
    )


def test_futures_roll_uses_previous_day_and_back_adjusts_earlier_prices(spark):
    expiries = {"MAR": date(2022, 3, 1), "JUN": date(2022, 6, 1)}
    instruments = [
        ("north", symbol, "future", "A", "USD", 1.0, expiry)
        for symbol, expiry in expiries.items()
    ]
    tied_volume_fills = (0, "MAR", 2.0, 100.0), (0, "JUN", 2.0, 1.0)
    fills = [
        *tied_volume_fills,
        (1, "MAR", 1.0, 100.0),
        (1, "JUN", 5.0, 110.0),
        (3, "JUN", 4.0, 120.0),
    ]
    trades = [
        Trade(T0 + day * DAY, "buy", amount, price, symbol=symbol)
        for day, symbol, amount, price in fills
    ]
    series_df = continuous_series(
        create_df(spark, "trades", trades), create_df(spark, "instruments", instruments)
    )
    assert_rows_equal(
        series_df.drop(*CHAIN_KEYS),
        [
            (T0 + DAY, "MAR", 100.0, 110.0, 1.0),
            (T0 + 3 * DAY, "JUN", 120.0, 120.0, 5.0),
        ],
    )


def test_tiers_use_per_market_bounds(spark, awkward_dir):
    bounds = {("north", "AAA"): (1.0, 12.25), ("south", "AAA"): (2.5, 2.5)}
    trades_by_market = group_usable_rows(
        read_trades(awkward_dir), lambda trade: trade.market
    )
    expected = []
    for market, (low, high) in bounds.items():
        tiered_bars = [
            bar._replace(tier=1 + (bar.size > low) + (bar.size > high))
            for bar in compute_reference_bars(trades_by_market[market])
        ]
        for tier, bars in group_rows(tiered_bars, lambda bar: bar.tier).items():
            totals = list(accumulate(bar.flow for bar in bars))
            mean = statistics.mean(totals)
            stddev = statistics.stdev(totals)
            for bar, total in zip(bars, totals):
                expected.append(
                    (
                        *market,
                        tier,
                        bar.time_us,
                        bar.size,
                        bar.flow,
                        total,
                        (total - mean) / stddev,
                    )
                )
    bounds_df = create_df(
        spark,
        "exchange string, symbol string, low double, high double",
        [m + b for m, b in bounds.items()],
    )
    assert_rows_equal(
        variants.per_market_tier_cvd(
            read_table(spark, awkward_dir, "trades"), bounds_df
        ),
        expected,
    )


def test_quantile_tiers_contain_expected_share_of_bars(spark, medium_dir):
    counts = dict(
        queries.quantile_tier_cvd(spark, medium_dir).groupBy("tier").count().collect()
    )
    shares = {tier: count / sum(counts.values()) for tier, count in counts.items()}
    assert shares == pytest.approx({1: 0.5, 2: 0.4, 3: 0.09, 4: 0.01}, abs=0.01)


def test_trailing_zscore_hour_buckets_are_not_coalesced_into_few_partitions(spark):
    trades_df = create_df(
        spark, "trades", [Trade(ts) for ts in range(T0, T0 + 8 * DAY, 5 * MINUTE)]
    )
    scores = (
        recent.trailing_zscore(trades_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    partition_sizes = [
        len(rows) for rows in group_rows(scores, lambda row: row.task).values()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4
