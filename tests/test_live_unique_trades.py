"""Tests for streaming trade deduplication: per-batch cost and edge case batches."""

import math

from tapemill.sources.store import TableStore
from tapemill.streaming.unique_trades import add_trades, passed_trades
from tests.compare import assert_rows_equal
from tests.tapes import T0

SCHEMA = "exchange string, symbol string, timestamp long, id long, side string, price double, amount double"


def test_duplicate_lookup_skips_first_batch_and_scans_later_batches_once(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)

    def read_trade(trade_id):
        rows_read.add(1)
        return "north", "AAA", T0 + trade_id, trade_id, "buy", 100.0, 1.0

    for trade_ids in (range(10), range(5, 15)):
        add_trades(
            store,
            spark.sparkContext.parallelize(trade_ids, 2).map(read_trade).toDF(SCHEMA),
        )
    reads_for_write, reads_for_lookup = 2 * 20, 10
    assert (rows_read.value, passed_trades(store).count()) == (
        reads_for_write + reads_for_lookup,
        15,
    )


def test_deduplication_is_null_safe_and_keeps_all_trades_without_id(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows_with_id = [
        (None, None, None, 1, None, None, None),
        ("north", "", T0, 1, "buy", math.nan, 0.0),
    ]
    rows_without_id = [(None,) * 7, ("north", "AAA", T0, None, "buy", 100.0, 1.0)]
    for rows in (
        (rows_with_id + rows_without_id) * 2,
        [],
        rows_with_id + rows_without_id,
    ):
        add_trades(store, spark.sparkContext.parallelize(rows, 2).toDF(SCHEMA))
    assert_rows_equal(passed_trades(store), rows_with_id + rows_without_id * 3)
