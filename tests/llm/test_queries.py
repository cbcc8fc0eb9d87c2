"""Test the corpus queries against their reference SQL and on empty tables."""

import pytest

from tapemill.catalog import load_reference_sql, get_module_queries
from tapemill.llm import __main__ as command_line
from tapemill.llm import queries
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import write_corpus

QUERIES = list(get_module_queries(queries).values())


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("tables", ["medium_dir"])
@pytest.mark.parametrize(
    "query", [query for query in QUERIES if load_reference_sql(query)]
)
def test_query_matches_reference_sql(query, result, medium_dir):
    assert_matches_sql(result, load_reference_sql(query), medium_dir)


@pytest.mark.parametrize("tables", ["empty_corpus"])
@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(result):
    assert result.num_rows == 0


def test_similar_documents_reports_link_counts(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(40))
    corpus_dir = write_corpus(
        tmp_path,
        documents=list(enumerate([text, text, f"{text} more", "something else"])),
    )
    links_df = queries.similar_documents(spark, corpus_dir).select(
        "doc_id", "component_id", "n_links"
    )
    assert_rows_equal(links_df, [(0, 0, 2), (1, 0, 2), (2, 0, 2), (3, 3, 0)])


def test_cli_runs_query_and_writes_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["document_licenses", small_dir, str(tmp_path)])
    output_df = spark.read.parquet(f"{tmp_path}/document_licenses.parquet")
    assert_rows_equal(output_df, queries.document_licenses(spark, small_dir))
