"""Test I-Match fingerprints against term sets computed in plain Python."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, substring_index

from tapemill.llm.fingerprints import (
    build_lexicon,
    fingerprint_texts,
    fingerprint_similarity,
)
from tapemill.llm.tables import read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_random_words,
    add_conflicting_columns,
)
from tests.plans import count_operator_input_rows


def test_fingerprints_match_iff_terms_in_idf_range_match(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    texts = dict(docs_df.select("doc_id", "text").collect())
    terms_by_id = {
        doc_id: frozenset(re.findall(r"[^\W_]+", text.lower()))
        for doc_id, text in texts.items()
    }
    terms_by_text = {text: terms_by_id[doc_id] for doc_id, text in texts.items()}
    doc_frequencies = Counter(
        term for doc_terms in terms_by_text.values() for term in doc_terms
    )
    idfs = {
        term: math.log(len(terms_by_text) / count)
        for term, count in doc_frequencies.items()
        if count > 1
    }
    expected_lexicon = {term: idf for term, idf in idfs.items() if 2 <= idf <= 5}
    lexicon_df = build_lexicon(docs_df, (2.0, 5.0))
    assert_rows_equal(lexicon_df, expected_lexicon.items())

    def select_signature_terms(doc_terms):
        return (
            lexicon_terms
            if len(lexicon_terms := doc_terms.intersection(expected_lexicon))
            >= max(5, len(doc_terms) / 5)
            else doc_terms
        )

    fingerprints_df = fingerprint_texts(docs_df, lexicon_df)
    pairs = {
        (fingerprint, select_signature_terms(terms_by_id[doc_id]) or texts[doc_id])
        for doc_id, fingerprint in fingerprints_df.collect()
    }
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
        < len(texts)
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        fingerprints_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_similarity_decreases_with_fraction_of_changed_terms(spark):
    words = list(dict.fromkeys(generate_random_words(random.Random(6), 700)))[:400]
    base_words, other_words = words[:200], words[200:]
    variants = [
        base_words,
        [*reversed(base_words), "unlisted", base_words[0].upper()],
        base_words[2:] + other_words[:2],
        base_words[:120] + other_words[:80],
        other_words,
    ]
    lexicon_df = spark.createDataFrame([(word,) for word in words], "term string")
    fingerprints_df = fingerprint_texts(
        documents(spark, enumerate(map(", ".join, variants))), lexicon_df
    ).orderBy("doc_id")
    similarity_df = fingerprints_df.select(
        fingerprint_similarity("fingerprint", lit(fingerprints_df.first().fingerprint))
    )
    identical, reordered, minor_edit, major_edit, unrelated = (
        row[0] for row in similarity_df.collect()
    )
    assert 1 == identical == reordered > minor_edit > 0.5 > major_edit > unrelated == 0


def compute_similarity_to_first(spark, texts, lexicon_df):
    fingerprints_df = fingerprint_texts(
        documents(spark, enumerate(texts)), lexicon_df
    ).orderBy("doc_id")
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(
                "fingerprint", lit(fingerprints_df.first().fingerprint)
            )
        ).collect()
    ]


def test_duplicates_do_not_change_lexicon(spark):
    rng = random.Random(3)
    texts = [" ".join(generate_random_words(rng, 60)) for _ in range(100)]
    lexicon_df = build_lexicon(documents(spark, enumerate(texts + texts[:1] * 50)))
    assert_rows_equal(lexicon_df, build_lexicon(documents(spark, enumerate(texts))))


@pytest.mark.parametrize("own_words", [0, 1], ids=["copies", "near copies"])
def test_heavily_duplicated_text_remains_similar_to_its_edits(spark, own_words):
    rng = random.Random(4)
    base_words = generate_random_words(rng, 80)
    other_texts = [
        generate_random_words(rng, 80) + ["middling"] * (i < 10) for i in range(200)
    ]
    duplicates = [
        base_words + generate_random_words(rng, own_words) for _ in range(100)
    ]
    lexicon_df = build_lexicon(
        documents(spark, enumerate(map(" ".join, other_texts + duplicates)))
    )
    assert lexicon_df.where("term = 'middling'").count() == 1
    variants = [
        base_words,
        [f"{word.upper()}," for word in base_words],
        ["unlisted", *base_words[1:]],
        ["middling", *base_words[1:]],
        other_texts[0],
    ]
    _, reformatted, non_lexicon_edit, lexicon_edit, unrelated = (
        compute_similarity_to_first(spark, map(" ".join, variants), lexicon_df)
    )
    assert (
        reformatted == 1
        and min(non_lexicon_edit, lexicon_edit) > 0.7
        and unrelated < 0.1
    )


def test_similarity_is_stable_across_min_lexicon_terms_threshold(spark):
    words = list(dict.fromkeys(generate_random_words(random.Random(5), 200)))[:101]
    lexicon_df = spark.createDataFrame([(word,) for word in words[:20]], "term string")
    texts = [" ".join(words[:100]), " ".join(words[1:])]
    across_threshold, below_threshold = (
        compute_similarity_to_first(spark, texts, terms_df)[1]
        for terms_df in (lexicon_df, lexicon_df.limit(0))
    )
    assert across_threshold > 0.5 and across_threshold == pytest.approx(
        below_threshold, abs=0.1
    )


def test_edge_case_rows_get_one_fingerprint_per_distinct_row(spark):
    docs_df = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    fingerprints = fingerprint_texts(
        docs_df, build_lexicon(documents(spark, []))
    ).collect()
    assert_rows_equal(
        [(row.doc_id,) for row in fingerprints],
        [(doc_id,) for doc_id, _ in set(make_edge_case_rows())],
    )
    fingerprint_by_id = dict(fingerprints)
    assert (
        fingerprint_by_id[9001]
        == fingerprint_by_id[9003]
        != fingerprint_by_id[9005]
        != fingerprint_by_id[9007]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        fingerprint_texts(
            documents(spark, []), build_lexicon(documents(spark, make_edge_case_rows()))
        ).collect()
        == []
    )


def test_aggregation_reads_one_row_per_document_plus_non_lexicon_terms(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    words = list(dict.fromkeys(generate_random_words(random.Random(8), 300)))[:200]
    lexicon_df = spark.createDataFrame([(word,) for word in words[:190]], "term string")
    fingerprints_df = fingerprint_texts(
        documents(spark, enumerate([" ".join(words)] * 5)), lexicon_df
    )
    assert count_operator_input_rows(fingerprints_df, "ObjectHashAggregate") == 5 * (
        1 + 10
    )


@pytest.mark.parametrize("join", ["broadcast", "merge"])
def test_fingerprints_use_signature_terms_for_edge_cases_and_hash_collisions(
    spark, monkeypatch, join
):
    monkeypatch.setattr(
        "tapemill.llm.fingerprints.broadcast_if_small", lambda df: df.hint(join)
    )
    terms_by_hash = (
        spark.range(400_000).selectExpr("'term' || id AS term").groupBy(F.hash("term"))
    )
    lexicon_term, colliding_term = (
        terms_by_hash.agg(collect_set("term").alias("terms"))
        .where("size(terms) = 2")
        .first()
        .terms
    )
    common_terms = [f"common{i}" for i in range(6)]
    collision_cases = [
        [lexicon_term],
        [colliding_term],
        [lexicon_term, colliding_term],
        [colliding_term, lexicon_term],
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            " ".join(case_terms + common_terms) for case_terms in collision_cases
        ),
    ]
    terms_by_row = {
        row: set(re.findall(r"[\w\u0300-\u036f]+", (row[1] or "").lower()))
        for row in rows
    }
    vocabulary = sorted(set().union(*terms_by_row.values()))
    lexicon_terms = {*vocabulary[::2], *common_terms, lexicon_term} - {colliding_term}
    hash_by_term = dict(
        spark.createDataFrame(vocabulary, "string")
        .select("value", F.hash("value"))
        .collect()
    )

    def select_signature_hashes(doc_terms):
        lexicon_hashes, all_hashes = (
            {hash_by_term[term] for term in terms}
            for terms in (doc_terms & lexicon_terms, doc_terms)
        )
        return sorted(
            lexicon_hashes
            if len(lexicon_hashes) >= max(5, len(all_hashes) / 5)
            else all_hashes
        )

    reference_rows = [
        (doc_id, text or "", select_signature_hashes(doc_terms))
        for (doc_id, text), doc_terms in terms_by_row.items()
    ]
    expected_df = spark.createDataFrame(
        reference_rows, "doc_id long, text string, codes array<int>"
    ).selectExpr(
        "doc_id",
        "format_string('%016x', if(size(codes) > 0, xxhash64(codes), xxhash64(text)))",
    )
    lexicon_df = spark.createDataFrame(
        [(term,) for term in (*lexicon_terms, lexicon_term, None)], "term string"
    )
    fingerprints_df = fingerprint_texts(documents(spark, rows), lexicon_df)
    assert_rows_equal(
        fingerprints_df.select("doc_id", substring_index("fingerprint", "-", 1)),
        expected_df,
    )
