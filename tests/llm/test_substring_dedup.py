"""Test substring deduplication against a brute-force index of all word n-grams."""

import random
from collections import Counter

import pytest

from tapemill.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_random_words,
    add_conflicting_columns,
    words_of,
)

COLUMNS = ["doc_id", "n_words", "n_removed", "kept_text", "longest_repeat"]


def windows(text, length):
    words = words_of(text)
    return [
        hash(tuple(words[start : start + length]))
        for start in range(len(words) - length + 1)
    ]


def brute_force_substring_dedup(rows, window):
    candidates = {row for row in rows if row[0] is not None}
    min_doc_ids, longest_repeats, length = {}, {}, window
    for doc_id, text in candidates:
        for ngram in windows(text, window):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    while candidates:
        counts = Counter(
            ngram for _, text in candidates for ngram in windows(text, length)
        )
        candidates = {
            row
            for row in candidates
            if any(counts[ngram] > 1 for ngram in windows(row[1], length))
        }
        longest_repeats |= dict.fromkeys(candidates, length)
        length *= 2
    for doc_id, text in rows:
        duplicate_starts = [
            i
            for i, ngram in enumerate(windows(text, window))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_words = [
            word
            for index, word in enumerate(words_of(text))
            if index not in removed_indices
        ]
        yield doc_id, len(kept_words) + len(removed_indices), len(
            removed_indices
        ), " ".join(kept_words), longest_repeats.get((doc_id, text), 0)


def generate_overlapping_documents(rng):
    """Yield documents that combine random words with slices of a few shared passages."""
    passages = [generate_random_words(rng, 70) for _ in range(5)]
    for doc_id in rng.sample(range(1000), 120):
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(50)
            words += (
                generate_random_words(rng, rng.randrange(6))
                + rng.choice(passages)[start : start + rng.randint(5, 40)]
            )
        yield doc_id, " ".join(apply_random_edits(rng, words, rng.randrange(2)))


@pytest.mark.parametrize("window, seed, block_bytes", [(13, 4, 20_000), (5, 9, 2**22)])
def test_substring_dedup_matches_brute_force(spark, window, seed, block_bytes):
    rows = [
        *generate_overlapping_documents(random.Random(window)),
        *make_edge_case_rows(),
    ]
    deduped_df = remove_repeated_passages(
        add_conflicting_columns(documents(spark, rows)), window, seed, block_bytes
    )
    assert_rows_equal(
        deduped_df.select(COLUMNS), brute_force_substring_dedup(rows, window)
    )


def test_ignores_partial_window_matches_and_merges_adjacent_spans(spark):
    a, b, c = (generate_random_words(random.Random(seed), 13) for seed in range(3))
    texts = [a[:12], a[1:], a, b, c, ["new", *b, *c, "old", *a]]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    deduped_rows = (
        remove_repeated_passages(docs_df, measure=False).orderBy("doc_id").collect()
    )
    assert [list(map(tuple, row.removed_spans)) for row in deduped_rows] == [[]] * 5 + [
        [(1, 27), (28, 41)]
    ]
    assert deduped_rows[5].kept_text == "new old"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
