"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import pytest

from tapemill.llm import jaccard_join
from tapemill.llm.jaccard_join import drop_near_duplicates, near_duplicate_classes
from tapemill.llm.set_groups import open_group
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_random_words,
    add_conflicting_columns,
    words_of,
)


def shingles(text, size):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def brute_force_jaccard_clusters(rows, shingle_size, threshold):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    valid_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]

    def is_near_duplicate(i, j):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        return i != j and intersection_size >= min_similarity * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        )

    neighbors = {
        i: {j for j in valid_indices if is_near_duplicate(i, j)} for i in valid_indices
    }
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = {k for j in frontier for k in neighbors.get(j, ())} - visited
        yield doc_id, len(shingle_sets[i]), min(rows[j][0] for j in visited), len(
            neighbors.get(i, ())
        )


def generate_near_duplicate_clusters(rng):
    """Generate a large near-duplicate cluster, chains of edits, and texts that differ only in unique suffixes."""
    base_words = generate_random_words(rng, 90)
    shared_prefix = generate_random_words(rng, 40)
    texts = [apply_random_edits(rng, base_words, rng.randrange(4)) for _ in range(120)]
    for _ in range(12):
        texts.append(generate_random_words(rng, rng.randint(30, 200)))
        for _ in range(8):
            texts.append(apply_random_edits(rng, texts[-1], rng.randint(1, 3)))
    texts += [
        shared_prefix + generate_random_words(rng, rng.randrange(9)) for _ in range(40)
    ]
    for template, include_original in (
        (generate_random_words(rng, 50), True),
        (generate_random_words(rng, 50), False),
    ):
        texts += [
            template + generate_random_words(rng, suffix_length)
            for suffix_length in (4, 4, 4, 9, 9, 40, 40)
        ] + [template] * include_original
    texts += [rng.choices("ab", k=rng.randint(1, 40)) for _ in range(60)]
    texts += [
        long_text := generate_random_words(rng, 5000),
        apply_random_edits(rng, long_text, 20),
    ]
    return list(zip(rng.sample(range(5000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "size, threshold, group_load", [(3, 0.9, 2**19), (5, 0.8, 6000), (1, 0.5, 20_000)]
)
def test_clusters_and_link_counts_match_brute_force(spark, size, threshold, group_load):
    rows = generate_near_duplicate_clusters(random.Random(size)) + make_edge_case_rows()
    docs_df = add_conflicting_columns(documents(spark, rows))
    expected = list(brute_force_jaccard_clusters(rows, size, threshold))
    link_counts_df = near_duplicate_classes(
        docs_df, size, threshold, count_links=True, group_load=group_load
    )
    assert_rows_equal(link_counts_df.drop("text_hash"), expected)
    clusters_df = near_duplicate_classes(
        docs_df, size, threshold, group_load=group_load
    )
    assert_rows_equal(clusters_df.drop("text_hash"), [row[:3] for row in expected])


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    rng = random.Random(4)

    def open_group_spy(visitors, members, threshold):
        comparison_count.add(len(visitors) * len(members))
        return open_group(visitors, members, threshold)

    monkeypatch.setattr(jaccard_join, "open_group", open_group_spy)
    base_words = generate_random_words(rng, 200)
    near_duplicates_df = documents(
        spark,
        enumerate(
            " ".join(apply_random_edits(rng, base_words, rng.randint(1, 3)))
            for _ in range(5000)
        ),
    )
    assert_rows_equal(
        near_duplicate_classes(near_duplicates_df).groupBy("component_id").count(),
        [(0, 5000)],
    )
    assert 0 < comparison_count.value <= 100 * 5000


def test_similarity_threshold_is_inclusive(spark):
    first_words = generate_random_words(random.Random(1), 102)
    second_words = generate_random_words(random.Random(2), 102)
    rows = enumerate(
        map(" ".join, [first_words, first_words[:92], second_words, second_words[:91]])
    )
    clusters_df = near_duplicate_classes(
        documents(spark, rows), 3, 0.9, count_links=True
    )
    assert_rows_equal(
        clusters_df.select("doc_id", "component_id", "n_links"),
        [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0)],
    )


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs_df = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [
        9001,
        9002,
        9003,
        9004,
        9005,
        9007,
        9008,
        9009,
        9010,
        9011,
        9012,
        None,
        None,
        -(2**63),
    ]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "row"),
        [(doc_id, "extra") for doc_id in expected_ids],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
