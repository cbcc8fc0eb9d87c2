"""Test that jobs updating a stored table give the same result regardless of batching, replays or interruptions."""

from pyspark.sql.functions import col

from tapemill.catalog import load_reference_sql
from tapemill.functions.clock import DAY, period_index
from tapemill.operators.trades import is_late
from tapemill.plans import backfill, daily_series, late_bars, queries
from tapemill.sources.store import TableStore
from tapemill.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.stops import stop_after_commit, stop_before_commit


def test_backfill_handles_duplicate_out_of_order_and_interrupted_batches(
    spark, awkward_dir, tmp_path
):
    trades, deliveries = (
        read_table(spark, awkward_dir, name) for name in ("trades", "backfill_trades")
    )
    location = str(tmp_path)
    backfill.store_tape(trades, location)
    with stop_before_commit():
        backfill.upsert_deliveries(deliveries, location)
    assert_rows_equal(backfill.read_tape(spark, location).drop("delivery_id"), trades)

    backfill.upsert_deliveries(deliveries.filter("delivery_id >= 400"), location)
    backfill.upsert_deliveries(deliveries.filter("delivery_id < 600"), location)
    assert_matches_sql(
        backfill.read_tape(spark, location),
        load_reference_sql(queries.backfill_upsert),
        awkward_dir,
    )
    null_key_deliveries = deliveries.filter(
        "exchange IS NULL OR symbol IS NULL OR id IS NULL"
    )
    assert_rows_equal(
        TableStore(spark, location).read(backfill.REJECTED_DELIVERIES),
        null_key_deliveries,
    )


def test_late_trade_merge_is_idempotent(spark, awkward_dir, tmp_path):
    trades = read_table(spark, awkward_dir, "trades")
    location = str(tmp_path)
    is_north = col("exchange").eqNullSafe("north")
    first_batch = trades.filter(is_late() & is_north)
    second_batch = trades.filter(is_late() & ~is_north)
    late_bars.store_bars(trades.filter(~is_late()), location)
    with stop_after_commit():
        late_bars.merge_late_trades(first_batch, location, "first")
    with stop_before_commit():
        late_bars.merge_late_trades(second_batch, location, "second")

    late_bars.store_bars(trades.filter(~is_late()), location)
    assert not late_bars.merge_late_trades(first_batch, location, "first")
    assert late_bars.merge_late_trades(second_batch, location, "second")
    assert_matches_sql(
        late_bars.read_bars(spark, location),
        load_reference_sql(queries.late_trade_bar_merge),
        awkward_dir,
    )


def test_daily_series_appends_incrementally_from_single_day_batches(
    spark, awkward_dir, tmp_path
):
    trades = read_table(spark, awkward_dir, "trades")
    location = str(tmp_path)
    day_col = period_index("timestamp", DAY)
    days = sorted(
        day for (day,) in trades.select(day_col).dropna().distinct().collect()
    )
    stored_files = set()
    for day in days:
        day_trades = trades.filter(day_col == day)
        if day == days[2]:
            with stop_before_commit():
                daily_series.append_days(day_trades, location)
        assert daily_series.append_days(day_trades, location) == 1
        previous_files = stored_files
        stored_files = set(daily_series.read_series(spark, location).inputFiles())
        assert previous_files < stored_files

    assert daily_series.append_days(trades.filter(day_col == days[-1]), location) == 0
    reference_sql = load_reference_sql(queries.tier_cvd_daily_append)
    assert_matches_sql(
        daily_series.read_series(spark, location), reference_sql, awkward_dir
    )
