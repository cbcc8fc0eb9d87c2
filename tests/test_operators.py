"""Test segmented operators against plain Python references, using short segments to exercise segment boundaries."""

import statistics
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit

from tapemill.operators.asof import asof_join, with_previous
from tapemill.operators.components import connected_components
from tapemill.operators.medians import compute_exact_medians
from tapemill.operators.numbering import (
    ROW_NO,
    series_by_row_number,
    with_monotonic_row_number,
    with_consecutive_row_number,
)
from tapemill.operators.runs import Sessionizer
from tapemill.operators.scores import with_running_totals_and_z_score
from tapemill.operators.series import SEGMENT, Series, with_running_totals
from tapemill.operators.surroundings import through, with_bounded_window_columns
from tests.compare import assert_rows_equal
from tests.tapes import create_df, group_rows

SCHEMA = "key string, time_us bigint, value double"
SPANS = [1, 7, 10**6]


def generate_time_series_rows(seed: int, count: int = 200) -> list[tuple]:
    """Generate rows with distinct timestamps, both negative and positive. One of the keys is null."""
    rng = Random(seed)
    times = rng.sample(range(-300, 300), count)
    return [
        (rng.choice(("a", "a", "b", None)), time, float(rng.randint(-9, 9)))
        for time in times
    ]


def group_and_sort_by_time(rows: list[tuple]) -> list[list[tuple]]:
    return [
        sorted(group, key=lambda row: row[1])
        for group in group_rows(rows, lambda row: str(row[0])).values()
    ]


@pytest.mark.parametrize("span", SPANS)
def test_running_totals_include_tied_timestamps(spark, span):
    rows = generate_time_series_rows(1) + generate_time_series_rows(2)
    series_spec = Series(["key"], span=span)
    result = with_running_totals(
        create_df(spark, SCHEMA, rows),
        series_spec,
        {"total": "value"},
        final={"end": "total"},
    )
    expected = [
        (
            *row,
            sum(other[2] for other in series if other[1] <= row[1]),
            sum(other[2] for other in series),
        )
        for series in group_and_sort_by_time(rows)
        for row in series
    ]
    assert_rows_equal(result.drop(SEGMENT), expected)


@pytest.mark.parametrize("span", SPANS)
def test_z_scores_are_numerically_stable_for_large_totals(spark, span):
    rows = [*generate_time_series_rows(3), ("a", -400, 1e9)]
    expected = []
    for series in group_and_sort_by_time(rows):
        totals = list(accumulate(row[2] for row in series))
        mean, stddev = statistics.mean(totals), statistics.stdev(totals)
        expected += [
            (*row, total, (total - mean) / stddev) for row, total in zip(series, totals)
        ]
    result = with_running_totals_and_z_score(
        create_df(spark, SCHEMA, rows),
        Series(["key"], span=span),
        {"total": "value"},
        "total",
    )
    assert_rows_equal(result.drop(SEGMENT), expected)


def test_z_score_is_null_for_constant_series(spark):
    rows = [
        ("flat", 0, 0.1),
        *[("flat", time, 0.0) for time in range(1, 40)],
        ("single", 5, 2.0),
    ]
    result = with_running_totals_and_z_score(
        create_df(spark, SCHEMA, rows),
        Series(["key"], span=7),
        {"total": "value"},
        "total",
    )
    assert [z for (z,) in result.select("z").collect()] == [None] * len(rows)


@pytest.mark.parametrize("span", [12, 50])
def test_bounded_window_crosses_segment_boundary(spark, span):
    rows = generate_time_series_rows(4)
    series_spec = Series(["key"], span=span)
    window_columns = {"latest": last("time_us").over(through(series_spec, 12))}
    result = with_bounded_window_columns(
        create_df(spark, SCHEMA, rows), series_spec, window_columns, ahead=12
    )
    expected = [
        (*row, max(other[1] for other in group if other[1] <= row[1] + 12))
        for group in group_and_sort_by_time(rows)
        for row in group
    ]
    assert_rows_equal(result.drop(SEGMENT), expected)


def test_bounded_window_rejects_lookahead_longer_than_segment(spark):
    with pytest.raises(ValueError):
        with_bounded_window_columns(
            create_df(spark, SCHEMA, []), Series(["key"], span=5), {}, ahead=6
        )


@pytest.mark.parametrize("segment_rows", SPANS)
def test_asof_join_returns_latest_strictly_earlier_value_even_if_null(
    spark, segment_rows
):
    right_rows = [
        (key, time, value or None)
        for key, time, value in generate_time_series_rows(5, 60)
    ]
    left_rows = [row[:2] for row in generate_time_series_rows(6) + right_rows]

    def get_latest_value(key, time):
        earlier = [row for row in right_rows if row[0] == key and row[1] < time]
        return max(earlier, key=lambda row: row[1])[2] if earlier else None

    left_df = create_df(spark, "key string, time_us bigint", left_rows)
    result = asof_join(
        left_df, create_df(spark, SCHEMA, right_rows), ["key"], "time_us", segment_rows
    )
    assert_rows_equal(result, [(*row, get_latest_value(*row)) for row in left_rows])


@pytest.mark.parametrize("span", SPANS)
def test_finds_previous_row_across_empty_segments(spark, span):
    rows = [
        (key, time, value or None) for key, time, value in generate_time_series_rows(12)
    ]
    expected = [
        (*row, previous[2])
        for series in group_and_sort_by_time(rows)
        for row, previous in zip(series, [(None,) * 3, *series])
    ]
    result = with_previous(
        create_df(spark, SCHEMA, rows), Series(["key"], span=span), ["value"]
    )
    assert_rows_equal(result.drop(SEGMENT), expected)


@pytest.mark.parametrize("segment_rows", [2, 1000])
def test_medians_are_exact(spark, segment_rows):
    rows = [
        *generate_time_series_rows(7),
        ("even", 0, 1.0),
        ("even", 0, 2.0),
        ("single", 0, 4.0),
    ]
    values_by_key = {
        series[0][0]: [row[2] for row in series]
        for series in group_and_sort_by_time(rows)
    }
    expected = [
        (key, statistics.median(values), min(values), max(values), len(values))
        for key, values in values_by_key.items()
    ]
    assert_rows_equal(
        compute_exact_medians(
            create_df(spark, SCHEMA, rows), ["key"], "value", segment_rows
        ),
        expected,
    )


def test_consecutive_row_numbers_follow_sort_order(spark):
    rows = generate_time_series_rows(8)
    numbered, count = with_consecutive_row_number(
        create_df(spark, SCHEMA, rows).repartition(5), ["time_us"]
    )
    assert count == len(rows)
    assert_rows_equal(
        numbered.select(ROW_NO, "time_us"), enumerate(sorted(row[1] for row in rows))
    )


def test_duplicate_rows_are_split_into_segments(spark):
    duplicates = spark.range(5000, numPartitions=8).select(lit("a").alias("key"))
    segments = (
        series_by_row_number(["key"], 128)
        .cut(with_monotonic_row_number(duplicates, ["key"]))
        .groupBy(SEGMENT)
        .count()
    )
    assert tuple(segments.agg(F.max("count"), F.sum("count")).first()) == (128, 5000)


@pytest.mark.parametrize("span", [5, 16, 10**6])
def test_sessions_are_merged_across_segments(spark, span):
    rows = generate_time_series_rows(9) + generate_time_series_rows(10)
    max_gap = 4
    expected = []
    for series in group_and_sort_by_time(rows):
        starts = [
            index
            for index, row in enumerate(series)
            if index == 0 or row[1] - series[index - 1][1] > max_gap
        ]
        for start, stop in zip(starts, [*starts[1:], len(series)]):
            expected.append(
                (series[0][0], series[start][1], series[stop - 1][1], stop - start)
            )

    sessionizer = Sessionizer(["key"], max_gap, {"events": F.sum}, span)
    time = col("time_us")
    events = create_df(spark, SCHEMA, rows).withColumns(
        {"start_us": time, "end_us": time, "events": lit(1)}
    )
    sessions = sessionizer.whole(
        sessionizer.fragments(sessionizer.cells(events)), col("events") >= 3
    )
    assert_rows_equal(sessions, [session for session in expected if session[-1] >= 3])


def test_connected_components_handle_long_chains(spark):
    nodes = Random(11).sample(range(120), 120)
    chains = [nodes[:100], nodes[100:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [(500, 500)]
    expected = [(node, min(chain)) for chain in chains for node in chain] + [(500, 500)]
    assert_rows_equal(
        connected_components(create_df(spark, "node bigint, other bigint", edges)),
        expected,
    )
