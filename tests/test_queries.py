"""Test every query against its reference SQL, on empty tables, and on extreme numeric values."""

import re
from pathlib import Path

import pytest

from tapemill.catalog import all_queries, load_reference_sql
from tests.compare import assert_matches_sql

QUERIES = list(all_queries().values())
QUERY_DOCS = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
    encoding="utf-8"
)


def get_documented_columns(query_name: str) -> list[str]:
    match = re.search(rf"### {query_name}\n[^#]*- Returns: ([^#]*)", QUERY_DOCS)
    return re.findall(r"\w+", match[1]) if match else []


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "query", [query for query in QUERIES if load_reference_sql(query)]
)
def test_query_matches_reference_sql(request, query, tables, result):
    assert_matches_sql(
        result, load_reference_sql(query), request.getfixturevalue(tables)
    )


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_documented_columns_and_expected_row_count(query, result):
    fixed_row_counts = {"tier_cvd_stats": 4, "tier_flow_lead_lag": 96}
    assert result.column_names == get_documented_columns(query.__name__)
    assert result.num_rows == fixed_row_counts.get(query.__name__, 0)


@pytest.mark.parametrize("tables", ["extreme_dir"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_extreme_numeric_values(result):
    result.validate()
