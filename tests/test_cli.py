"""End-to-end tests of the CLI commands, chained as a user would run them."""

import shutil

import pytest

from tapemill.catalog import all_queries
from tapemill.cli import main
from tapemill.plans.late_bars import read_bars
from tapemill.sources.tables import table_path
from tapemill.streaming.jobs import LIVE_JOBS
from tests.awkward_tables import write_data_folder
from tests.compare import assert_rows_equal
from tests.tapes import T0, Trade, format_tape_line, write_tape_file


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr("tapemill.cli.build_session", lambda: spark)
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def data(tmp_path):
    trades = [Trade(T0, "buy", 2.0, id=1), Trade(T0 + 1000, "sell", 3.0, id=2)]
    history = [("1", "AAA", "100", "8", "buy", "False", "2022-01-02T00:00:00Z")]
    tables = {
        "trades": trades,
        "backfill_trades": [Trade(id=3, delivery_id=1)],
        "history_trades": history,
    }
    return write_data_folder(tmp_path, tables)


def test_daily_files_to_tier_files_end_to_end(spark, run, tmp_path, capsys):
    tape_file = write_tape_file(
        tmp_path / "files" / "day.csv.gz",
        [format_tape_line(T0, 2), format_tape_line(T0 + 1000, 3)],
    )
    run("stage", tmp_path / "files", tmp_path)
    run("analyse-staged", tmp_path / "staged", tmp_path)
    run("analyse-files", tape_file, tmp_path)
    for output_dir in ("vol_tier_2", "tiers"):
        assert_rows_equal(
            spark.read.csv(str(tmp_path / output_dir), header=True).select("cum_sum"),
            [("2.0",), ("5.0",)],
        )
    run("load", tmp_path / "files", tmp_path / "table")
    assert capsys.readouterr().out == "1 files loaded\n"


def test_cli_options_are_passed_to_main_job(spark, run, data):
    run(
        "analyse-table",
        table_path(data, "trades"),
        data,
        "--side-rule",
        "signed",
        "--keys",
        "symbol",
        "--bounds",
        9,
    )
    series_df = spark.read.csv(f"{data}/tiers", header=True).select(
        "symbol", "tier", "cum_sum_cvd"
    )
    assert_rows_equal(series_df, [("AAA", 1, "2.0"), ("AAA", 1, "-1.0")])


def test_main_job_reads_output_of_other_commands(spark, run, data, tmp_path):
    def compute_total_volume(source, kind):
        run("analyse-table", source, data, "--kind", kind)
        return (
            spark.read.csv(f"{data}/tiers", header=True)
            .selectExpr("sum(double(sum_size))")
            .first()[0]
        )

    run("archive", table_path(data, "trades"), data, "--days", "2022-01-02")
    run("store-tape", table_path(data, "trades"), f"{data}/tape")
    run("merge-backfill", table_path(data, "backfill_trades"), f"{data}/tape")
    write_tape_file(tmp_path / "files" / "day.csv.gz", [format_tape_line(T0, 7)])
    run("load", tmp_path / "files", tmp_path / "table")
    assert compute_total_volume(data, "archive") == 5.0
    assert compute_total_volume(f"{data}/tape", "stored-tape") == 6.0
    assert compute_total_volume(tmp_path / "table", "loaded") == 7.0
    assert compute_total_volume(table_path(data, "history_trades"), "history") == 8.0


def test_append_days_adds_each_completed_day_once(run, data, capsys):
    for through_date in ("2022-01-01", "2022-01-02", "2022-01-02"):
        run(
            "append-days",
            table_path(data, "trades"),
            f"{data}/series",
            "--through",
            through_date,
        )
    assert capsys.readouterr().out == "0 days added\n1 days added\n0 days added\n"


def test_malformed_lines_are_quarantined_with_path_and_line_number(
    spark, run, tmp_path, capsys
):
    # The malformed lines are synthetic.
    write_tape_file(
        tmp_path / "files" / "a.csv.gz",
        [format_tape_line(), "cut,off", format_tape_line()],
    )
    write_tape_file(
        tmp_path / "files" / "b.csv.gz",
        ["", format_tape_line(), format_tape_line(amount="n/a")],
    )
    run("check", tmp_path / "files", tmp_path)
    assert capsys.readouterr().out == "3 lines accepted, 2 quarantined\n"
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/checked_lines.parquet/verdict=quarantined"
    )
    assert_rows_equal(
        quarantined_df.select("path", "line_no", "reason"),
        [("a.csv.gz", 3, "field_count"), ("b.csv.gz", 4, "amount")],
    )


def test_streaming_job_processes_available_data_and_exits(spark, run, data, tmp_path):
    (tmp_path / "inbox" / "trades").mkdir(parents=True)
    shutil.copy(table_path(data, "trades"), tmp_path / "inbox" / "trades")
    run("watch", "minute_candles", tmp_path / "inbox", tmp_path / "job")
    assert_rows_equal(
        LIVE_JOBS["minute_candles"].result(spark, f"{tmp_path}/job").select("volume"),
        [(5.0,)],
    )
    run("export", "minute_candles", tmp_path / "job", data)
    assert_rows_equal(
        spark.read.parquet(table_path(data, "minute_candles")).select("volume"),
        [(5.0,)],
    )


def test_merge_late_is_idempotent_and_leaves_old_bars_unreferenced(
    spark, run, data, capsys
):
    run("store-bars", table_path(data, "trades"), f"{data}/stored")
    for _ in range(2):
        run(
            "merge-late",
            table_path(data, "backfill_trades"),
            f"{data}/stored",
            "monday",
        )
    assert capsys.readouterr().out == "merged\nalready in\n"
    assert_rows_equal(
        read_bars(spark, f"{data}/stored").select("sum_size", "outcome"),
        [(3.0, "updated"), (3.0, "kept")],
    )
    run("list-unused", f"{data}/stored")
    (unused_path,) = capsys.readouterr().out.splitlines()
    assert unused_path.startswith(f"{data}/stored/bars/00000001-")


def test_query_result_is_written_as_table(spark, run, data):
    run("query", "tier_coverage", data, data)
    assert_rows_equal(
        spark.read.parquet(table_path(data, "tier_coverage")).select("fate", "volume"),
        [("tier_2", 5.0)],
    )


def test_list_queries_prints_all_queries(capsys):
    main(["list-queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_unknown_query_is_rejected():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "in", "out"])
