"""Check that jobs scale to large trade datasets by inspecting their physical plans and partitioning."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, lit, repeat, spark_partition_id

from tapemill.flow import extremes, price_response, recent, variants
from tapemill.functions.clock import HOUR, MINUTE
from tapemill.market import candles, sizes, slices
from tapemill.operators.staging import broadcast_if_small, fits_broadcast, materialize
from tapemill.operators.trades import MARKET_KEYS, all_not_null
from tapemill.plans.tier_cvd import CvdSettings, tier_series
from tapemill.sources.tables import read_table
from tapemill.sources.tape_files import parse_trade_lines
from tests.compare import assert_rows_equal
from tests.tapes import T0


def get_final_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def series_by_market(trades: DataFrame) -> DataFrame:
    return tier_series(trades, CvdSettings(keys=MARKET_KEYS))


@pytest.mark.parametrize(
    "job",
    [
        tier_series,
        series_by_market,
        recent.trailing_zscore,
        recent.decaying_cvd,
        extremes.extreme_episodes,
        extremes.deepest_falls,
        variants.session_totals,
        price_response.markouts,
        price_response.returns_by_zscore,
        candles.candles,
        slices.volume_slices,
        sizes.daily_largest_bars,
    ],
)
def test_plan_has_one_scan_and_no_join_python_udf_or_single_partition(
    spark, small_dir, capsys, job
):
    plan = get_final_plan(job(read_table(spark, small_dir, "trades")), capsys)
    assert plan.count("FileScan") == 1
    assert not re.search("SinglePartition|Join|Cartesian|Python|InArrow", plan)


def test_tier_series_prunes_columns_and_aggregates_before_shuffle(
    spark, small_dir, capsys
):
    plan = get_final_plan(tier_series(read_table(spark, small_dir, "trades")), capsys)
    assert "PushedFilters: [IsNotNull(timestamp)]" in plan
    assert (
        "ReadSchema: struct<timestamp:bigint,side:string,price:double,amount:double>"
        in plan
    )
    assert "partial_sum(amount" in plan.split("FileScan")[0].split("Exchange")[-1]


@pytest.mark.parametrize(
    "job", [tier_series, series_by_market, extremes.extreme_episodes]
)
def test_segment_stats_and_scored_bars_reuse_shuffle_exchange(
    spark, small_dir, capsys, job
):
    plan = get_final_plan(job(read_table(spark, small_dir, "trades")), capsys)
    assert re.search(r"ReusedExchange .*hashpartitioning\(_segment", plan)
    assert re.search(r"Sort .*\n.*- Union", plan)


def test_excess_shuffle_partitions_are_coalesced_without_changing_results(
    spark, small_dir, settings
):
    trades = read_table(spark, small_dir, "trades")
    expected = series_by_market(trades).collect()
    settings({"spark.sql.shuffle.partitions": 5000})
    series = series_by_market(trades)
    assert_rows_equal(series, expected)
    assert series.rdd.getNumPartitions() == 1


@pytest.mark.parametrize("job", [candles.candles, candles.daily_volatility])
def test_candles_are_built_without_sorting_trades(spark, small_dir, capsys, job):
    scan_stage = get_final_plan(
        job(read_table(spark, small_dir, "trades")), capsys
    ).split("Exchange")[-1]
    assert "HashAggregate" in scan_stage and "Sort" not in scan_stage


def test_lines_are_parsed_once_despite_downstream_filters(spark, small_dir, capsys):
    trades = parse_trade_lines(read_table(spark, small_dir, "tape_lines")).filter(
        all_not_null(*MARKET_KEYS, "timestamp")
    )
    plan = get_final_plan(trades, capsys)
    assert (plan.count("split("), plan.count("RLIKE(")) == (1, 4)


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, capsys):
    plan = get_final_plan(
        sizes.daily_largest_bars(read_table(spark, small_dir, "trades")), capsys
    )
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_skewed_market_and_tier_is_spread_across_all_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    constants = {
        "exchange": "north",
        "symbol": "AAA",
        "side": "buy",
        "price": 1.0,
        "amount": 2.0,
    }
    times = spark.range(T0, T0 + 200 * HOUR, MINUTE).toDF("timestamp")
    trades = times.withColumns({name: lit(value) for name, value in constants.items()})
    partition_sizes = [
        count
        for _, count in series_by_market(trades)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(
    "limit_bytes, join", [(10**6, "BroadcastHashJoin"), (10**3, "SortMergeJoin")]
)
def test_table_is_broadcast_only_within_size_limit(spark, capsys, limit_bytes, join):
    lookup = materialize(spark.range(10).withColumn("text", repeat(lit("x"), 500)))
    assert join in get_final_plan(
        spark.range(100).join(broadcast_if_small(lookup, limit_bytes), "id"), capsys
    )


def test_arrays_count_toward_broadcast_limit(spark):
    lookup = spark.range(1).select(array_repeat(lit(0.5), 1000).alias("centres"))
    assert fits_broadcast(lookup, 10**4) and not fits_broadcast(lookup, 10**3)


def test_materialize_uses_configured_checkpoint_dir(spark):
    assert materialize(spark.range(3)).count() == 3
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )
