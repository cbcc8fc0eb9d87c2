"""Test estimates against exact counts, and quality checks with segments small enough to split the sample tables."""

import pytest
from pyspark.sql.functions import col, lit, unix_date

from tapemill.catalog import load_reference_sql
from tapemill.functions.clock import DAY, HOUR
from tapemill.quality import files, gaps, prices, queries, reports
from tapemill.quality.cleaning import clean_trades
from tapemill.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_quantile, assert_rows_equal
from tests.tapes import T0, Trade, create_df, group_rows, read_trades, format_tape_line


def test_latency_quantiles_are_within_rank_tolerance(spark, dense_dir):
    valid_trades = [
        t
        for t in read_trades(dense_dir)
        if None not in (t.exchange, t.timestamp, t.local_timestamp)
    ]
    groups = group_rows(
        valid_trades,
        lambda trade: (trade.exchange, trade.local_timestamp // HOUR * HOUR),
    )
    rows = {
        (row.exchange, row.hour_us): row
        for row in queries.approx_feed_latency(spark, dense_dir).collect()
    }
    assert rows.keys() == groups.keys()
    for key, row in rows.items():
        latencies = [trade.local_timestamp - trade.timestamp for trade in groups[key]]
        assert (row.trade_count, row.max_us) == (len(latencies), max(latencies))
        assert_quantile(row.p50_us, 0.5, latencies)
        assert_quantile(row.p99_us, 0.99, latencies)


def test_latency_overflowing_int64_is_skipped(spark):
    trades = [Trade(-(2**63), local_timestamp=T0), Trade(T0 + 5, local_timestamp=T0)]
    assert_rows_equal(
        reports.compute_feed_latency(create_df(spark, "trades", trades)),
        [("north", T0, 1, -5, -5, -5)],
    )


def test_latency_beyond_double_precision_is_reported_exactly(spark):
    latency = 2**62 + 1
    result = reports.compute_feed_latency(
        create_df(spark, "trades", [Trade(T0 - latency, local_timestamp=T0)])
    )
    assert_rows_equal(result, [("north", T0, 1, latency, latency, latency)])


def test_latency_quantiles_stay_accurate_when_merging_many_sketches(spark):
    count = 2_000_000
    columns = {
        "exchange": lit("north"),
        "local_timestamp": lit(T0),
        "timestamp": T0 - col("id"),
    }
    (row,) = reports.compute_feed_latency(
        spark.range(count, numPartitions=40).withColumns(columns)
    ).collect()
    assert (row.p50_us, row.p99_us) == pytest.approx(
        (0.5 * count, 0.99 * count), abs=0.001 * count
    )


def test_bar_estimates_are_within_five_percent(spark, dense_dir):
    groups = {}
    for trade in read_trades(dense_dir):
        if None not in (trade.exchange, trade.timestamp):
            for exchange in (trade.exchange, None):
                for day in (trade.timestamp // DAY, None):
                    groups.setdefault((exchange, day), []).append(
                        trade.timestamp // 1000
                    )
    rows = (
        queries.approx_bar_counts(spark, dense_dir)
        .withColumn("day", unix_date("day"))
        .collect()
    )
    assert len(rows) == len(groups)
    for row in rows:
        timestamps_ms = groups[row.exchange, row.day]
        assert row.trade_count == len(timestamps_ms)
        assert row.bar_estimate == pytest.approx(
            len(set(timestamps_ms)), rel=0.05, abs=2
        )


@pytest.mark.parametrize("segment_rows", [1, 4])
def test_tick_rule_looks_back_across_constant_price_segments(
    spark, awkward_dir, segment_rows
):
    sides = prices.infer_missing_sides(
        read_table(spark, awkward_dir, "trades"), segment_rows
    )
    assert_matches_sql(sides, load_reference_sql(queries.tick_rule_sides), awkward_dir)


def test_time_gaps_count_other_exchange_trades_across_segments(spark, awkward_dir):
    time_gaps = gaps.find_exchange_time_gaps(
        read_table(spark, awkward_dir, "trades"), segment_rows=3
    )
    assert_matches_sql(
        time_gaps, load_reference_sql(queries.feed_silences), awkward_dir
    )


def test_finds_very_large_and_cross_segment_id_gaps(spark):
    trades = create_df(
        spark,
        "trades",
        [Trade(id=trade_id) for trade_id in (-65, -64, -1, 0, 63, 64, 64, 5 * 10**9)],
    )
    deliveries = create_df(
        spark,
        "backfill_trades",
        [Trade(id=trade_id) for trade_id in (-99, -5, -5, 0, 65, 10**9, 10**10)],
    )
    id_gaps = gaps.find_missing_id_ranges(trades, deliveries, segment_rows=2).drop(
        "exchange", "symbol"
    )
    assert_rows_equal(
        id_gaps,
        [(-63, -2, 62, 1), (1, 62, 62, 0), (65, 5 * 10**9 - 1, 5 * 10**9 - 65, 2)],
    )


def test_feed_is_flagged_inverted_only_when_sides_are_swapped(spark, medium_dir):
    trades = read_table(spark, medium_dir, "trades")
    assert prices.compute_tick_rule_agreement(trades).filter("looks_inverted").isEmpty()
    inverted = prices.compute_tick_rule_agreement(
        trades.replace({"buy": "sell", "sell": "buy"}, subset="side")
    )
    assert_rows_equal(
        inverted.filter("trade_count >= 300").select("looks_inverted").distinct(),
        [(True,)],
    )


def test_file_inventory_finds_missing_days_and_misfiled_trades(spark):
    # These files and their malformed lines are synthetic.
    contents = {
        "a/north_trades_2022-01-02_SPOT.csv.gz": [
            format_tape_line(T0),
            format_tape_line(T0 - 1),
            format_tape_line("x"),
            "cut,off",
        ],
        "a/north_trades_2022-01-05_SPOT.csv.gz": [""],
        "b/north_trades_2022-01-09_SPOT.csv.gz": [format_tape_line(T0)],
        "a/south_trades_2022-01-02_SPOT.csv.gz": [
            format_tape_line(T0),
            format_tape_line(T0).removeprefix("north"),
        ],
        "a/north_trades_2022-02-30_SPOT.csv.gz": [format_tape_line(T0)],
    }
    lines = [
        (path, line_no, line)
        for path, file_lines in contents.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    expected_counts = [
        (4, 2, 1, 0, 0),
        (1, 0, 0, 0, 2),
        (1, 1, 1, 0, 0),
        (2, 2, 0, 1, 0),
        (1, 1, 0, 0, 0),
    ]
    inventory = files.build_file_inventory(create_df(spark, "tape_lines", lines)).drop(
        "exchange", "day"
    )
    assert_rows_equal(
        inventory, [(path, *counts) for path, counts in zip(contents, expected_counts)]
    )


def test_cleaning_repairs_trades_and_logs_dropped_counts(spark, caplog):
    sides = "buy", " Sell", None, "buy", "unknown", "buy", "buy"
    fills = zip(sides, (100.0, 101.0, 102.0, 500.0, 101.5, 0.0, 99.0))
    trades = [
        Trade(T0 + n, side, price=price, id=n, local_timestamp=n)
        for n, (side, price) in enumerate(fills)
    ]
    duplicate = trades[0]._replace(amount=9.0, local_timestamp=99)
    corrected = trades[6]._replace(amount=2.0, delivery_id=7)
    cleaned = clean_trades(
        create_df(spark, "trades", [*trades, duplicate]),
        create_df(spark, "backfill_trades", [corrected]),
    )
    expected = [
        (0, "buy", "recorded", 1.0, None),
        (1, "sell", "respelled", 1.0, None),
        (2, "buy", "tick_rule", 1.0, None),
        (4, "sell", "tick_rule", 1.0, None),
        (6, "buy", "recorded", 2.0, 7),
    ]
    assert_rows_equal(
        cleaned.select("id", "side", "side_source", "amount", "delivery_id"), expected
    )
    assert "1 unusable trades and 1 far-off prints" in caplog.text
