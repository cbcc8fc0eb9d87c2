"""Test the tiered cumulative volume delta (CVD) job against hand-calculated results for synthetic trades."""

import csv
import math
from functools import reduce
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, unix_micros

from tapemill.functions.clock import MILLISECOND, floor_time
from tapemill.functions.sides import SideRule
from tapemill.functions.tiers import Tiers
from tapemill.plans import ingest, tier_cvd
from tapemill.plans.tier_cvd import CvdSettings
from tapemill.sources.tables import SCHEMAS, read_table
from tapemill.sources.tape_files import TAPE_HEADER
from tests.compare import assert_rows_equal
from tests.tapes import (
    T0,
    Trade,
    create_arrow_table,
    create_df,
    format_tape_line,
    write_tape_file,
)

TAPE = [
    Trade(T0 + 123, "buy", 0.25),
    Trade(T0 + 999, "sell", 0.25, price=102.0),
    Trade(T0 + 1000, "buy", 0.5),
    Trade(T0 + 1001, "buy", 0.25),
    Trade(T0 + 2000, "sell", 1.0, price=104.0),
    Trade(T0 + 3000, "BUY", 4.5),
    Trade(T0 + 4000, "buy", 5.0),
    Trade(T0 + 5000, "buy", 10.0),
    Trade(T0 + 6000, None, 12.0),
    Trade(T0 + 7000, "buy", 16.0),
    Trade(None, "buy", 2.0),
    Trade(T0 + 8000, "buy", None),
    Trade(T0 + 9000, "buy", 2.0, price=None),
]

# tier, time_us, sum_size, mean_price, sum_size_usd, sum_side, cum_sum, side_new, size_new, CVD, z-score
SERIES = [
    (1, T0, 0.5, 101.0, 50.5, 1, 0.5, 1, 0.5, 0.5, -0.707107),
    (1, T0 + 1000, 0.75, 100.0, 75.0, 2, 1.25, 2, 1.5, 2.0, 0.707107),
    (2, T0 + 2000, 1.0, 104.0, 104.0, 0, 1.0, 0, 0.0, 0.0, -0.57735),
    (2, T0 + 3000, 4.5, 100.0, 450.0, 0, 5.5, 0, 0.0, 0.0, -0.57735),
    (2, T0 + 9000, 2.0, None, None, 1, 7.5, 1, 2.0, 2.0, 1.154701),
    (3, T0 + 4000, 5.0, 100.0, 500.0, 1, 5.0, 1, 5.0, 5.0, None),
    (4, T0 + 6000, 12.0, 100.0, 1200.0, 0, 12.0, 0, 0.0, 0.0, -0.707107),
    (4, T0 + 7000, 16.0, 100.0, 1600.0, 1, 28.0, 1, 16.0, 16.0, 0.707107),
]

# time_us, sum_side, side_new, CVD, z-score
SIGNED_SERIES = [
    (T0, 0, 0, 0.0, -0.707107),
    (T0 + 1000, 2, 1, 0.75, 0.707107),
    (T0 + 2000, -1, -1, -1.0, 1.03491),
    (T0 + 3000, -1, -1, -5.5, -0.960988),
    (T0 + 9000, 1, 1, -3.5, -0.073922),
    (T0 + 4000, 1, 1, 5.0, None),
    (T0 + 6000, -1, -1, -12.0, -0.707107),
    (T0 + 7000, 1, 1, 4.0, 0.707107),
]


def write_trades(path: Path, trades: list[Trade]) -> str:
    pq.write_table(create_arrow_table(SCHEMAS["trades"], trades), path)
    return str(path)


def write_staged(path: Path, *amounts_and_times: str) -> str:
    lines = [
        f"{TAPE_HEADER},time",
        *[f"north,AAA,,,,buy,100,{fields}" for fields in amounts_and_times],
    ]
    path.write_text("\n".join(lines))
    return str(path)


def read_csv_rows(folder: Path) -> list[list[str]]:
    """Return the shared header followed by the data rows of all CSV files, in filename order."""
    rows_per_file = [
        list(csv.reader(file.read_text().splitlines()))
        for file in sorted(folder.glob("*.csv"))
    ]
    return [rows_per_file[0][0], *[row for rows in rows_per_file for row in rows[1:]]]


@pytest.mark.parametrize("settings", [CvdSettings(), CvdSettings(span=2 * MILLISECOND)])
def test_series_with_buy_count_side_rule(spark, settings):
    assert_rows_equal(
        tier_cvd.tier_series(create_df(spark, "trades", TAPE), settings), SERIES
    )


def test_series_with_signed_side_rule(spark):
    series_df = tier_cvd.tier_series(
        create_df(spark, "trades", TAPE), CvdSettings(side_rule=SideRule.SIGNED)
    )
    columns = [
        "time_us",
        "sum_side",
        "side_new",
        "cum_sum_cvd",
        "cum_sum_cvd_normalized",
    ]
    assert_rows_equal(series_df.select(columns), SIGNED_SERIES)


def test_series_are_computed_per_key_including_null(spark):
    symbols = ["AAA", "aaa", "", None]
    trades_df = create_df(
        spark,
        "trades",
        [trade._replace(symbol=symbol) for symbol in symbols for trade in TAPE],
    )
    series_df = tier_cvd.tier_series(trades_df, CvdSettings(keys=["symbol"]))
    assert_rows_equal(
        series_df, [(symbol, *row) for symbol in symbols for row in SERIES]
    )


def test_custom_bounds_determine_tier_count(spark):
    series_df = tier_cvd.tier_series(
        create_df(spark, "trades", TAPE), CvdSettings(tiers=Tiers((10.0,)))
    )
    assert_rows_equal(
        series_df.groupBy("tier").agg(F.max("cum_sum")), [(1, 13.75), (2, 38.0)]
    )


def test_single_aggregation_matches_separate_aggregations_joined_on_time(
    spark, awkward_dir
):
    trades_df = read_table(spark, awkward_dir, "trades")
    grouped_by_time = trades_df.groupBy(
        floor_time("timestamp", MILLISECOND).alias("time_us")
    )
    agg_exprs = [
        "sum(amount)",
        "avg(price)",
        "sum(price * amount)",
        "count_if(side = 'buy')",
    ]
    joined_df = reduce(
        lambda left, right: left.join(right, "time_us"),
        [grouped_by_time.agg(F.expr(expr)) for expr in agg_exprs],
    )
    assert_rows_equal(
        tier_cvd.build_labelled_bars(trades_df).drop("trade_count", "tier"), joined_df
    )


def test_rerun_overwrites_all_tiers_and_removes_stale_partitions(spark, tmp_path):
    output_dir = tmp_path / "out"
    assert_rows_equal(
        tier_cvd.run_on_table(
            spark, write_trades(tmp_path / "all.parquet", TAPE), str(output_dir)
        ),
        SERIES,
    )
    assert read_csv_rows(output_dir / "tiers" / "tier=3")[0][:2] == [
        "time_us",
        "sum_size",
    ]

    rerun_df = tier_cvd.run_on_table(
        spark, write_trades(tmp_path / "small.parquet", TAPE[:4]), str(output_dir)
    )
    assert_rows_equal(rerun_df, SERIES[:2])
    assert [folder.name for folder in output_dir.glob("tiers/tier=*")] == ["tier=1"]


def test_staged_csv_produces_series_in_published_format(spark, tmp_path):
    rows = [
        (trade.timestamp, None, None, trade.side, trade.price, trade.amount)
        for trade in TAPE
    ]
    lines = [
        ",".join(
            ["north", "AAA", *["" if value is None else str(value) for value in row]]
        )
        for row in rows
    ]
    write_tape_file(tmp_path / "files" / "day.csv.gz", lines)
    ingest.stage_tape_folder(spark, f"{tmp_path}/files", str(tmp_path))

    series_df = tier_cvd.run_on_staged_csv(spark, f"{tmp_path}/staged", str(tmp_path))
    assert_rows_equal(
        series_df.withColumn("time2", unix_micros("time2")).drop("tempCol"), SERIES
    )
    assert [row[1] for row in read_csv_rows(tmp_path / "vol_tier_2")] == [
        "sum_size",
        "1.0",
        "4.5",
        "2.0",
    ]
    header, bar = read_csv_rows(tmp_path / "vol_tier_3")
    assert header == series_df.columns[1:]
    assert bar == [
        "2022-01-02 00:00:00.004",
        "5.0",
        "100.0",
        "500.0",
        "1",
        "0",
        "5.0",
        "1",
        "5.0",
        "5.0",
        "",
    ]


def test_unparseable_rows_are_skipped_and_nan_propagates_in_top_tier(spark, tmp_path):
    tier_cvd.run_on_staged_csv(
        spark,
        write_staged(tmp_path / "old.csv", "0.5,2022-01-02 00:00:00"),
        str(tmp_path),
    )
    amounts = ["20", "NaN", "30", "x"]
    rows = [
        f"{amount},2022-01-02 00:00:0{second}" for second, amount in enumerate(amounts)
    ]
    series_df = tier_cvd.run_on_staged_csv(
        spark, write_staged(tmp_path / "new.csv", *rows, "2,", "2,NaT"), str(tmp_path)
    )

    expected = [(4, 20.0, math.nan), (4, math.nan, math.nan), (4, math.nan, math.nan)]
    assert_rows_equal(
        series_df.select("tier", "cum_sum_cvd", "cum_sum_cvd_normalized"), expected
    )
    assert read_csv_rows(tmp_path / "vol_tier_1") == [series_df.columns[1:]]


def test_files_with_same_name_produce_separate_series(spark, tmp_path):
    files = [
        write_tape_file(
            tmp_path / folder / "day.csv.gz",
            [format_tape_line(T0, amount), format_tape_line(T0 + 1000, amount)],
        )
        for folder, amount in (("a", 2), ("b", 3))
    ]
    series_df = tier_cvd.run_per_file(spark, files, f"{tmp_path}/out")
    expected = [
        ("a/day.csv.gz", 2.0),
        ("a/day.csv.gz", 4.0),
        ("b/day.csv.gz", 3.0),
        ("b/day.csv.gz", 6.0),
    ]
    assert_rows_equal(
        series_df.select(substring_index("path", "/", -2), "cum_sum"), expected
    )
    assert len(list(tmp_path.glob("out/tiers/file=day.csv.gz-*/tier=2"))) == 2


@pytest.mark.parametrize("fault", ["missing", "cut short", "not gzip"])
def test_unreadable_file_is_logged_and_fails_job(spark, tmp_path, caplog, fault):
    valid_path = write_tape_file(
        tmp_path / "good.csv.gz",
        [format_tape_line(T0 + offset_us) for offset_us in range(500)],
    )
    invalid_path = tmp_path / "bad.csv.gz"
    if fault != "missing":
        invalid_path.write_bytes(
            Path(valid_path).read_bytes()[:200]
            if fault == "cut short"
            else b"plain text"
        )
    with pytest.raises(Exception, match="bad.csv.gz"):
        tier_cvd.run_per_file(spark, [valid_path, str(invalid_path)], f"{tmp_path}/out")
    assert "bad.csv.gz" in caplog.text
    assert not (tmp_path / "out" / "tiers").exists()
