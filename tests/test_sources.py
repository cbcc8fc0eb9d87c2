"""Tests for readers, writers and the table store. All file contents, including malformed ones, are synthetic."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tapemill.functions.clock import DAY, HOUR, MINUTE
from tapemill.functions.numeric import sum_columns
from tapemill.sources import folders, store
from tapemill.sources.csv_files import read_staged_tape, write_csv
from tapemill.sources.store import Table, TableStore
from tapemill.sources.tape_files import (
    TAPE_HEADER,
    parse_trade_lines,
    read_tape_folder,
    read_tape_stream,
)
from tests.compare import assert_rows_equal
from tests.tapes import T0, create_df, format_tape_line, write_tape_file

TOTALS = Table("totals", clock="time_us")


def totals(spark, *rows):
    return create_df(spark, "time_us bigint, total bigint", rows)


def add_up(rows):
    return rows.groupBy("time_us").agg(*sum_columns("total"))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a,"b"',
        "back\\slash\\",
        "two\r\nlines",
        "#hash",
        "雲鯉",
        "null",
    ]
    rows = [
        (text, number, number / 7 if number else None)
        for number, text in enumerate(texts)
    ]
    written_df = write_csv(
        create_df(spark, "text string, number bigint, share double", rows),
        f"{tmp_path}/[odd] *",
        "rows",
    )
    assert sorted(map(tuple, written_df.collect()), key=lambda row: row[1]) == rows


def test_read_staged_tape_resolves_columns_by_header_name(spark, tmp_path):
    (tmp_path / "tape.csv").write_text(
        f",time,{TAPE_HEADER}\n0,2022-01-02 00:00:00,north,AAA,5,6,7,buy,n/a,2\n"
    )
    staged_df = read_staged_tape(spark, str(tmp_path))
    assert_rows_equal(
        staged_df,
        [("north", "AAA", "5", "6", "7", "buy", None, "2", "2022-01-02 00:00:00")],
    )


def test_read_staged_tape_raises_on_missing_column(spark, tmp_path):
    (tmp_path / "tape.csv").write_text(f"{TAPE_HEADER}\n{format_tape_line()}\n")
    with pytest.raises(ValueError, match="'time'"):
        read_staged_tape(spark, str(tmp_path))


@pytest.mark.parametrize("large_file_bytes", [0, 2**20])
def test_malformed_lines_do_not_affect_other_rows(spark, tmp_path, large_file_bytes):
    valid_line = format_tape_line()
    lines = [
        valid_line,
        "",
        TAPE_HEADER,
        valid_line[:20],
        valid_line + valid_line,
        format_tape_line(symbol='"open'),
        ",,x,,,,NaN, 2e0 ",
    ]
    write_tape_file(tmp_path / "a b" / "day.csv.gz", lines)
    trades_df = parse_trade_lines(
        read_tape_folder(spark, str(tmp_path), large_file_bytes=large_file_bytes)
    )
    expected = [
        ("AAA", T0, 100.0, 1.0),
        ('"open', T0, 100.0, 1.0),
        (None, None, None, 2.0),
    ]
    assert_rows_equal(
        trades_df.select("symbol", "timestamp", "price", "amount"), expected
    )
    assert_rows_equal(trades_df.select("path").distinct(), [("a%20b/day.csv.gz",)])


def test_large_file_is_repartitioned_in_batch_and_streaming_reads(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    write_tape_file(tmp_path / "files" / "day.csv.gz", [format_tape_line()] * 999)
    batch_df = read_tape_folder(spark, f"{tmp_path}/files", large_file_bytes=0)
    batch_df.write.parquet(f"{tmp_path}/batch")
    stream_writer = read_tape_stream(
        spark, f"{tmp_path}/files", large_file_bytes=0
    ).writeStream.trigger(availableNow=True)
    stream_writer.start(
        f"{tmp_path}/stream", checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    for written_df in (
        spark.read.parquet(f"{tmp_path}/{folder}") for folder in ("batch", "stream")
    ):
        assert (written_df.count(), len(written_df.inputFiles())) == (1000, 8)


def test_file_just_over_size_threshold_uses_few_partitions(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    file = write_tape_file(tmp_path / "day.csv.gz", [format_tape_line()] * 999)
    lines_df = read_tape_folder(
        spark, str(tmp_path), large_file_bytes=Path(file).stat().st_size - 1
    )
    partition_sizes = [
        count for _, count in lines_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 and 1 < len(partition_sizes) <= 4


def test_work_folder_is_under_configured_checkpoint_dir(spark):
    assert folders.new_work_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_writes_are_visible_to_other_readers_only_after_commit(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path))
    writer.append(TOTALS, totals(spark, (T0, 1)))
    assert not TableStore(spark, str(tmp_path)).has_table(TOTALS)
    writer.commit("batch", 3)

    reader = TableStore(spark, str(tmp_path))
    assert_rows_equal(reader.read(TOTALS), [(T0, 1)])
    assert reader.has_applied("batch", 3) and not reader.has_applied("batch", 4)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table_store = TableStore(spark, str(tmp_path))
    table_store.replace(TOTALS, totals(spark, (-1, 1), (T0, 2), (None, 3)))
    unaffected_files = table_store.read(TOTALS, {-1}).inputFiles()
    assert table_store.merge(
        TOTALS, totals(spark, (T0, 10), (None, 10)), add_up
    ).periods == {T0 // DAY, None}
    assert table_store.read(TOTALS, {-1}).inputFiles() == unaffected_files
    assert_rows_equal(table_store.read(TOTALS), [(-1, 1), (T0, 12), (None, 13)])


def test_unused_folders_lists_only_replaced_and_orphaned_folders(spark, tmp_path):
    def get_data_folder(rows):
        return Path(urlparse(rows.inputFiles()[0]).path).parent

    orphaned_df = (
        TableStore(spark, str(tmp_path)).append(TOTALS, totals(spark, (T0, 1))).rows
    )
    table_store = TableStore(spark, str(tmp_path))
    table_store.replace(TOTALS, totals(spark, (-1, 1), (T0, 2)))
    replaced_df = table_store.read(TOTALS, {-1})
    table_store.merge(TOTALS, totals(spark, (-1, 1)), add_up)
    table_store.commit()
    table_store.replace(TOTALS, totals(spark, (T0, 3)))
    unused_folders = TableStore(spark, str(tmp_path)).unused_folders()
    assert set(map(Path, unused_folders)) == {
        get_data_folder(orphaned_df).parent,
        get_data_folder(replaced_df),
    }


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit("first")
    with pytest.raises(FileExistsError):
        second_writer.commit("second")


def test_store_loads_latest_commit(spark, tmp_path):
    for batch_id in range(21):
        table_store = TableStore(spark, str(tmp_path))
        assert table_store.has_applied(
            "batch", batch_id - 1
        ) and not table_store.has_applied("batch", batch_id)
        table_store.commit("batch", batch_id)


def test_small_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_FOLDERS_PER_PERIOD", 2)
    table_store = TableStore(spark, str(tmp_path))
    for value in range(3):
        assert_rows_equal(
            table_store.append(TOTALS, totals(spark, (T0, value))).rows, [(T0, value)]
        )
    assert (
        len({file.rpartition("/")[0] for file in table_store.read(TOTALS).inputFiles()})
        == 1
    )
    assert_rows_equal(table_store.read(TOTALS), [(T0, value) for value in range(3)])


def test_compaction_combines_small_appends_without_rewriting_large_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_FOLDERS_PER_PERIOD", 2)
    table = replace(TOTALS, combine=add_up)
    table_store = TableStore(spark, str(tmp_path))
    large_df = spark.range(T0 + 1, T0 + 50_000).select(
        col("id").alias("time_us"), col("id").alias("total")
    )
    large_files = table_store.append(table, large_df).rows.inputFiles()
    for _ in range(3):
        table_store.append(table, totals(spark, (T0, 1)))
    assert set(large_files) < set(table_store.read(table).inputFiles())
    assert_rows_equal(table_store.read_ranges(table, [(T0, T0)]), [(T0, 3)])


def test_time_range_filter_is_pushed_down_to_sorted_files(spark, tmp_path, capsys):
    times = [T0 + 7919 * step % 200 * 5 * MINUTE for step in range(200)]
    table_store = TableStore(spark, str(tmp_path))
    (file,) = table_store.append(
        TOTALS, totals(spark, *[(time, 1) for time in times]).coalesce(1)
    ).rows.inputFiles()
    assert pq.ParquetFile(urlparse(file).path).read()["time_us"].to_pylist() == sorted(
        times
    )

    ranges = store.collect_time_ranges(
        totals(spark, (T0, 1), (T0 + HOUR, 1), (2**63 - 1, 1), (None, 1)),
        "time_us",
        reach=9,
    )
    assert ranges == [
        (T0 - 9, T0 + 9),
        (T0 + HOUR - 9, T0 + HOUR + 9),
        (2**63 - 10, 2**63 - 1),
    ]
    assert_rows_equal(
        filtered_df := table_store.read_ranges(TOTALS, ranges),
        [(T0, 1), (T0 + HOUR, 1)],
    )
    filtered_df.explain()
    assert "PushedFilters: [Or(" in capsys.readouterr().out
    assert table_store.read_ranges(
        TOTALS, store.collect_time_ranges(table_store.read(TOTALS), "time_us")
    ).count() == len(times)


def test_small_input_partitions_are_written_as_one_file_per_day(spark, tmp_path):
    rows = [
        (T0 + day * DAY + offset_us, 1)
        for day in range(5)
        for offset_us in range(0, HOUR, HOUR // 40)
    ]
    write_result = TableStore(spark, str(tmp_path)).replace(
        TOTALS, totals(spark, *rows).repartition(8)
    )
    assert len(write_result.rows.inputFiles()) == 5


def test_skewed_hour_is_split_across_write_tasks(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    skewed_df = (
        spark.range(T0, T0 + 100_000, numPartitions=8)
        .toDF("time_us")
        .withColumn("total", lit(1))
    )
    assert (
        len(
            TableStore(spark, str(tmp_path))
            .replace(TOTALS, skewed_df)
            .rows.inputFiles()
        )
        >= 4
    )
