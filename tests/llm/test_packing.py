"""Test tokenization against the reference tokenizer, bin completion against brute force, and packing round trips."""

import os
import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapemill.llm.bin_completion import best_fit, complete_bins, lower_bound
from tapemill.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    packing_plan,
)
from tapemill.llm.tables import read_corpus_table
from tapemill.llm.tokenizing import Encoder
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, add_conflicting_columns


@cache
def tokenizers(name="byte_bpe_50k.json"):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_token_ids_match(texts, name="byte_bpe_50k.json"):
    encoder, reference = tokenizers(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizers()[1].encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def compute_min_bin_count(lengths, capacity):
    @cache
    def solve(items):
        """Return the minimum bin count for the items and the smallest last-bin load at that count."""
        subproblems = [
            (solve(items[:i] + items[i + 1 :]), length)
            for i, length in enumerate(items)
        ]
        candidates = [
            (n, load + x) if load + x <= capacity else (n + 1, x)
            for (n, load), x in subproblems
        ]
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "'s",
    "'",
    "the",
    "é",
    "漢",
    "12",
    "!",
    "\x00",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(texts):
    assert_token_ids_match(texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_each_tokenizer_on_edge_cases(name):
    assert_token_ids_match(
        [text for _, text in make_edge_case_rows()] + [" " * 1_100_000 + "end"], name
    )


def test_bin_completion_is_optimal_and_no_worse_than_best_fit_when_truncated():
    rng, improved_count = random.Random(3), 0
    for _ in range(400):
        lengths = [
            rng.randint(rng.choice((1, 12)), rng.choice((25, 30, 60)))
            for _ in range(rng.randint(0, 11))
        ]
        min_bins, bins = compute_min_bin_count(lengths, 60), complete_bins(
            lengths, 60, steps=10**6
        )
        assert lower_bound(lengths, 60) <= min_bins == len(bins)
        assert sorted(sum(bins, ())) == sorted(lengths) and all(
            sum(items) <= 60 for items in bins
        )
        assert len(complete_bins(lengths, 60, steps=2)) <= len(best_fit(lengths, 60))
        improved_count += min_bins < len(best_fit(lengths, 60))
    assert improved_count > 5


def test_packing_round_trips_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, " the" * 63),
        (2, " the" * 64),
        (3, " the" * 127),
    ]
    pieces_df = tokenize_and_split(
        add_conflicting_columns(documents(spark, rows)), capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, shard_pieces=500)
    expected = list(expected_pieces(rows, 64))
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    unpacked = []
    for _, ids, doc_ids, offsets in assemble_sequences(packed_df).collect():
        assert len(ids) <= 4 * 64 and offsets[0] == 0
        unpacked += [
            (doc_id, ids[4 * start : 4 * end])
            for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 64])
        ]
    assert_rows_equal(unpacked, [(piece[0], piece[-1]) for piece in expected])


def test_sample_packing_is_contiguous_and_no_worse_than_best_fit(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents").select("doc_id", "text")
    plan = packing_plan(docs_df).orderBy("offset").collect()
    sequence_lengths = defaultdict(int)
    assert_rows_equal(
        [row[:5] for row in plan],
        [(*p[:4], zlib.crc32(p[4])) for p in expected_pieces(docs_df.collect(), 1024)],
    )
    for row in plan:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 1024 and len(sequence_lengths) <= len(
        best_fit([row.length for row in plan], 1024)
    )
    assert_rows_equal(packing_plan(docs_df.repartition(5)), plan)


def test_empty_input_returns_no_rows(spark):
    assert packing_plan(documents(spark, [])).collect() == []
