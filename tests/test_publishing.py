"""Test publishing of tier file releases, including interrupted runs and concurrent writers."""

import csv
from pathlib import Path
from unittest.mock import patch

import pytest

from tapemill.functions.clock import DAY, MINUTE
from tapemill.plans import publishing
from tapemill.plans.tier_cvd import CvdSettings, write_series
from tapemill.sources import releases
from tests.compare import assert_rows_equal
from tests.plans import written_plans
from tests.tapes import T0, Trade, create_df

TIMES = range(T0, T0 + 2 * DAY, 7 * MINUTE)


def source(spark, folder: Path, amount: float) -> str:
    create_df(
        spark, "trades", [Trade(time, amount=amount) for time in TIMES]
    ).write.parquet(f"{folder}/{amount}")
    return f"{folder}/{amount}"


def read_csv_timestamps(folder: Path) -> list[int]:
    files = sorted(folder.glob("*.csv"))
    assert len(files) > 1
    return [
        int(row["time_us"])
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_release_is_time_ordered_and_indexed_consecutively_across_files(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.files.maxPartitionBytes": 2000,
        }
    )
    release_dir = publishing.publish_release(
        spark, source(spark, tmp_path, 2.0), str(tmp_path)
    )
    assert read_csv_timestamps(Path(release_dir, "vol_tier_2")) == list(TIMES)
    expected = [
        (2, 0, 205, TIMES[0], TIMES[205], 412.0),
        (2, 206, 411, TIMES[206], TIMES[411], 824.0),
    ]
    assert_rows_equal(
        publishing.build_release_index(spark, str(tmp_path)).drop("day"), expected
    )


def test_final_series_are_written_once_without_reshuffling(spark, tmp_path):
    trades_path = source(spark, tmp_path, 2.0)
    with written_plans(spark) as plans:
        publishing.publish_release(spark, trades_path, str(tmp_path))
    series_plans = [plan for plan in plans if "cum_sum_cvd_normalized" in plan]
    assert len(series_plans) == 4
    assert not any(
        "cum_sum_cvd_normalized" in plan.partition("Exchange")[2]
        for plan in series_plans
    )


def test_per_market_release_is_time_ordered(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    trades = [Trade(time, symbol="ABC"[index % 3]) for index, time in enumerate(TIMES)]
    create_df(spark, "trades", trades).write.parquet(f"{tmp_path}/trades")
    release_dir = publishing.publish_release(
        spark, f"{tmp_path}/trades", str(tmp_path), CvdSettings(keys=["symbol"])
    )
    assert read_csv_timestamps(Path(release_dir, "vol_tier_2")) == list(TIMES)


def test_write_series_supports_time_ordered_output(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    write_series(
        spark.read.parquet(source(spark, tmp_path, 2.0)),
        str(tmp_path),
        CvdSettings(ordered=True),
    )
    assert read_csv_timestamps(tmp_path / "tiers" / "tier=2") == list(TIMES)


def test_releases_are_published_atomically(spark, tmp_path):
    def get_published_tiers():
        return {
            row.tier
            for row in publishing.build_release_index(spark, output_dir).collect()
        }

    output_dir = f"{tmp_path}/out"
    first, second = (
        publishing.prepare_release(spark, source(spark, tmp_path, size), output_dir)
        for size in (0.5, 2.0)
    )
    with pytest.raises(LookupError):
        get_published_tiers()
    second.publish()
    assert get_published_tiers() == {2}
    first.publish()
    assert get_published_tiers() == {1}


def test_concurrent_publishes_resolve_deterministically_until_next_release(
    spark, tmp_path
):
    *concurrent_releases, next_release = (
        releases.Release(spark, str(tmp_path)) for _ in range(3)
    )
    with patch.object(releases, "_markers", return_value=[]):
        for release in concurrent_releases:
            release.publish()
    assert releases.get_current_release(spark, str(tmp_path)) == max(
        release.folder for release in concurrent_releases
    )
    next_release.publish()
    assert releases.get_current_release(spark, str(tmp_path)) == next_release.folder
