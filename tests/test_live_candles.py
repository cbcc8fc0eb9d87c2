"""Tests for the cost of large batches in the streaming minute candles job."""

from tapemill.sources.tables import read_table
from tapemill.streaming.jobs import LIVE_JOBS
from tests.plans import written_plans


def test_batch_is_aggregated_into_candles_without_sorting_trades(
    spark, small_dir, tmp_path
):
    with written_plans(spark) as plans:
        LIVE_JOBS["minute_candles"].apply_once(
            read_table(spark, small_dir, "trades"), 0, str(tmp_path)
        )
    scan_stage = plans[0].split("Exchange")[-1]
    assert "HashAggregate" in scan_stage and "Sort" not in scan_stage
