"""Order-insensitive row comparisons, exact apart from a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-6


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [f"{value + 0.0:.5e}" for value in row if isinstance(value, float)],
        [v is None for v in row],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Null and NaN are distinct."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if len(actual_row) != len(expected_row)
        or not all(map(_values_match, actual_row, expected_row))
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}, such as {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, such as {mismatches[:2]}"


def assert_quantile(
    estimate: float, probability: float, values: Sequence[float]
) -> None:
    """Assert that the estimate is in ``values`` and its rank error is at most ``0.001 * len(values) + 1``."""
    min_rank = 1 + sum(value < estimate for value in values)
    max_rank = sum(value <= estimate for value in values)
    tolerance = 0.001 * len(values) + 1
    assert (
        estimate in values
        and min_rank - tolerance <= probability * len(values) <= max_rank + tolerance
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _get_normalized_types(table: pa.Table) -> dict[str, pa.DataType]:
    return {
        f.name: pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    }


def _get_normalized_rows(table: pa.Table) -> Iterable[tuple]:
    """Return rows with columns sorted by name and temporal values cast to integers.

    The cast is needed because corrupt timestamps can fall outside Python's datetime range.
    """
    columns = [table[name] for name in sorted(table.column_names)]
    columns = [
        c.cast(f"int{c.type.bit_width}") if pa.types.is_temporal(c.type) else c
        for c in columns
    ]
    return zip(*[column.to_pylist() for column in columns])


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert (
        expected.num_rows
    ), "the statement returns no rows, so the comparison would prove nothing"
    assert _get_normalized_types(actual) == _get_normalized_types(expected)
    assert_rows_equal(_get_normalized_rows(actual), _get_normalized_rows(expected))
