"""Tests for staging, archiving and loading, including reruns and interruptions. All input lines are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from tapemill.functions.clock import DAY
from tapemill.plans import ingest
from tapemill.sources.tables import read_table
from tapemill.sources.tape_files import TAPE_HEADER
from tests.compare import assert_rows_equal
from tests.stops import stop_before_commit
from tests.tapes import T0, Trade, create_df, format_tape_line, write_tape_file


def test_large_staged_file_is_read_in_multiple_partitions(spark, tmp_path, settings):
    symbols = ["AAA", '"A', 'A"" ', " #\\", "\u2028\x85"]
    expected = [(T0 + i, symbols[i % len(symbols)]) for i in range(1000)]
    write_tape_file(
        tmp_path / "in" / "a\nb.csv.gz",
        [format_tape_line(ts, symbol=symbol) for ts, symbol in expected],
    )
    settings({"spark.sql.files.maxPartitionBytes": 10_000})
    staged_df = ingest.stage_tape_folder(spark, f"{tmp_path}/in", str(tmp_path))
    assert_rows_equal(staged_df.select("timestamp", "symbol"), expected)
    assert (
        max(
            row_count
            for _, row_count in staged_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 200
    )


def test_rerun_overwrites_staged_data(spark, tmp_path):
    write_tape_file(tmp_path / "old" / "day.csv.gz", [format_tape_line(T0)])
    write_tape_file(
        tmp_path / "new" / "day.csv.gz", [format_tape_line(-1), format_tape_line("x")]
    )
    ingest.stage_tape_folder(spark, f"{tmp_path}/old", str(tmp_path))
    staged_df = ingest.stage_tape_folder(spark, f"{tmp_path}/new", str(tmp_path))
    assert_rows_equal(
        staged_df.select("timestamp", "time"),
        [(-1, "1969-12-31 23:59:59.999"), (None, None)],
    )


def test_rearchiving_overwrites_only_requested_days(spark, tmp_path):
    def create_trades_df(amount, *timestamps):
        return create_df(
            spark, "trades", [Trade(ts, amount=amount) for ts in timestamps]
        )

    timestamps = [None, -1, T0, T0 + DAY, T0 + 2 * DAY, 2**62]
    ingest.archive_trades(create_trades_df(1.0, *timestamps), str(tmp_path))
    ingest.archive_trades(
        create_trades_df(2.0, -1), str(tmp_path), days=[date(1969, 12, 31)]
    )
    archive_df = ingest.archive_trades(
        create_trades_df(3.0, *timestamps),
        str(tmp_path),
        days=[date(2022, 1, 2), date(2022, 1, 4)],
    )
    assert_rows_equal(
        archive_df.select("timestamp", "size"),
        zip(timestamps, [1.0, 2.0, 3.0, 1.0, 3.0, 1.0]),
    )


def test_trades_outside_reloaded_day_are_quarantined_without_overwriting_other_days(
    spark, tmp_path, caplog
):
    existing_trades = [Trade(ts) for ts in (None, None, T0, T0 + 1, T0 + DAY)]
    reload_df = create_df(
        spark, "trades", [Trade(ts, amount=2.0) for ts in (None, T0 + 2, T0 + DAY + 1)]
    )
    ingest.archive_trades(create_df(spark, "trades", existing_trades), str(tmp_path))
    with pytest.raises(ValueError, match="name the days"):
        ingest.archive_trades(reload_df, str(tmp_path))
    archive_df = ingest.archive_trades(
        reload_df, str(tmp_path), days=[date(2022, 1, 3)]
    )
    assert_rows_equal(
        archive_df.select("timestamp"),
        [(None,), (None,), (T0,), (T0 + 1,), (T0 + DAY + 1,)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/set_aside.parquet").select("timestamp"),
        [(None,), (T0 + 2,)],
    )
    assert "2 trades" in caplog.text


def test_line_numbers_match_between_split_plain_files_and_gzip_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 1000})
    lines = [TAPE_HEADER, *(format_tape_line(T0 + i) for i in range(200))]
    write_tape_file(tmp_path / "day.csv.gz", lines[1:])
    (tmp_path / "day.csv").write_text("\n".join(lines))
    expected = [
        (name, *numbered_line)
        for name in ("day.csv", "day.csv.gz")
        for numbered_line in enumerate(lines, start=1)
    ]
    assert_rows_equal(ingest.read_numbered_lines(spark, str(tmp_path)), expected)


def test_every_line_is_ignored_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "tape_lines")
    accepted_df, quarantined_df = ingest.validate_lines(lines_df, str(tmp_path))
    ignored_df = lines_df.filter(lines_df.line.isin("", TAPE_HEADER))
    key_cols = ["path", "line_no"]
    classified_df = accepted_df.select(key_cols).union(quarantined_df.select(key_cols))
    assert_rows_equal(
        classified_df.union(ignored_df.select(key_cols)), lines_df.select(key_cols)
    )
    assert accepted_df.filter("timestamp IS NULL").isEmpty()


@pytest.fixture
def daily_files(tmp_path):
    """Write five files with edge case names, one without trades; return the directory and expected file summaries."""
    names = [
        "a/day.csv.gz",
        "b/day.csv.gz",
        "c d/[1]*.csv.gz",
        "e/100%25+.csv.gz",
        "雲/鯉.csv.gz",
    ]
    for count, name in enumerate(names):
        write_tape_file(
            tmp_path / "files" / name, [format_tape_line(T0 + count, 2)] * count
        )
    summaries = [
        (count, T0 + count, T0 + count, 2.0 * count) for count in range(1, len(names))
    ]
    return f"{tmp_path}/files", [(0, None, None, None), *summaries]


def test_restarted_load_ingests_each_file_exactly_once(spark, tmp_path, daily_files):
    (input_dir, expected), table_dir = daily_files, f"{tmp_path}/table"
    assert (
        ingest.load_tape_folder(
            spark, input_dir, table_dir, files_per_commit=2, max_commits=1
        )
        == 2
    )
    with stop_before_commit():
        ingest.load_tape_folder(spark, input_dir, table_dir)
    assert ingest.summarize_loaded_files(spark, table_dir).count() == 2

    assert ingest.load_tape_folder(spark, input_dir, table_dir, files_per_commit=2) == 3
    assert ingest.load_tape_folder(spark, input_dir, table_dir) == 0
    assert_rows_equal(
        ingest.summarize_loaded_files(spark, table_dir).drop("path"), expected
    )


def test_corrupt_file_fails_load_until_replaced(spark, tmp_path, daily_files):
    (input_dir, expected), table_dir = daily_files, f"{tmp_path}/table"
    corrupt_file = tmp_path / "files" / "d.csv.gz"
    corrupt_file.write_bytes(b"plain text")
    with pytest.raises(Exception, match="d.csv.gz"):
        ingest.load_tape_folder(spark, input_dir, table_dir, files_per_commit=3)

    write_tape_file(corrupt_file, [format_tape_line(T0, 7)])
    assert ingest.load_tape_folder(spark, input_dir, table_dir) == 3
    assert_rows_equal(
        ingest.summarize_loaded_files(spark, table_dir).drop("path"),
        [*expected, (1, T0, T0, 7.0)],
    )
