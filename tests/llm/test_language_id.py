"""Test language identification against known n-gram overlap and on held-out documents."""

import random

import pytest

from tapemill.llm.language_id import identify_languages, train_language_filters
from tapemill.llm.queries import document_languages
from tapemill.llm.tables import read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, add_conflicting_columns


def create_examples_df(spark, rows):
    return spark.createDataFrame(list(rows), "lang string, text string")


def generate_random_letters(rng, count):
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäöüé", k=count))


def test_corrected_popcounts_match_true_overlap_despite_high_false_positive_rate(spark):
    rng = random.Random(5)
    texts = {f"l{i}": generate_random_letters(rng, 3000) for i in range(10)} | {
        "crowded": generate_random_letters(rng, 500_000)
    }
    filters = train_language_filters(
        create_examples_df(spark, texts.items()), orders=(6,), min_share=0
    )
    assert filters.false_positive_rates[filters.languages.index("crowded")] > 0.4

    noisy_docs_df = documents(
        spark,
        enumerate(
            text[:3000] + generate_random_letters(rng, 9000) for text in texts.values()
        ),
    )
    predictions = identify_languages(noisy_docs_df, filters).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == list(texts)
    assert [row.score for row in predictions] == pytest.approx(
        [0.25] * len(texts), abs=0.03
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    held_out_df = document_languages(spark, medium_dir).filter(
        "held_out AND lang_pred <> 'und'"
    )
    predictions = held_out_df.join(docs_df, "doc_id").collect()
    assert len(predictions) > 200 and sum(
        row.lang_pred == row.lang for row in predictions
    ) >= 0.97 * len(predictions)


def test_texts_without_letters_are_undetermined_and_ties_break_by_language_frequency(
    spark,
):
    training_rows = [
        ("aa", "one"),
        ("zz", "one"),
        ("zz", "one"),
        (None, "two"),
        ("nn", None),
    ]
    filters = train_language_filters(create_examples_df(spark, training_rows))
    rows = [*make_edge_case_rows(), (1, "12 + ½ = Ⅻ?")]
    predictions_df = identify_languages(
        add_conflicting_columns(documents(spark, rows)), filters
    ).filter("score BETWEEN 0 AND 1")
    expected = [
        (doc_id, "zz" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in rows
    ]
    assert_rows_equal(predictions_df.select("doc_id", "lang_pred"), expected)


def test_empty_training_set_predicts_undetermined(spark):
    filters = train_language_filters(create_examples_df(spark, []))
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "word")]), filters),
        [(1, "word", "und", 0.0)],
    )
    assert identify_languages(documents(spark, []), filters).collect() == []
