"""Test greedy string tiling and benchmark leak detection against brute-force reference implementations."""

import math
import random

import pytest

from tapemill.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tapemill.llm.tiling import greedy_tiles
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_random_words,
    add_conflicting_columns,
)


def reference_greedy_tiling(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def get_match_length(i, j):
        tokens_equal = [a is not None and a == b for a, b in zip(item[i:], text[j:])]
        return [*tokens_equal, False].index(False)

    while True:
        matches = [
            (i, j, get_match_length(i, j))
            for i, a in enumerate(item)
            for j, b in enumerate(text)
            if a == b
        ]
        i, j, max_length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if max_length < min_match:
            return sorted(tiles)
        item[i : i + max_length] = text[j : j + max_length] = [None] * max_length
        tiles.append((i, j, max_length))


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def test_running_karp_rabin_matches_reference_tiling():
    rng = random.Random(1)
    for _ in range(400):
        item, text = (
            rng.choices((1, 2, -3, None), (9, 9, 1, 1), k=rng.randrange(40))
            for _ in range(2)
        )
        min_match = rng.randint(1, 5)
        assert sorted(greedy_tiles(item, text, min_match)) == reference_greedy_tiling(
            item, text, min_match
        )


def test_find_leaks_matches_brute_force_tiling(spark):
    rng = random.Random(2)
    shared_prefix = generate_random_words(rng, 11)
    items = [
        shared_prefix + generate_random_words(rng, rng.randint(2, 40))
        for _ in range(14)
    ] + [generate_random_words(rng, n) for n in (3, 4, 9, 30, 60)]
    texts = []
    for _ in range(90):
        item = apply_random_edits(rng, rng.choice(items), rng.randrange(3))
        split_points = sorted(
            [0, len(item), *rng.choices(range(len(item)), k=rng.randrange(4))]
        )
        segments = [
            item[start:end] + generate_random_words(rng, rng.randrange(4))
            for start, end in zip(split_points, split_points[1:])
        ]
        texts.append(sum(rng.choices(segments, k=4), generate_random_words(rng, 5)))

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            num_covered = sum(
                tile_lengths := [
                    length for _, _, length in reference_greedy_tiling(item, text, 4)
                ]
            )
            if (
                num_covered >= max(math.ceil(len(item) / 2), min(len(item), 10))
                or max(tile_lengths, default=0) >= 13
            ):
                expected.append(
                    (
                        doc_id,
                        item_id,
                        num_covered / len(item),
                        reference_greedy_tiling(item, text, 4),
                    )
                )
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    leaks_df = find_leaks(docs_df, benchmark(spark, enumerate(map(" ".join, items))))
    assert_rows_equal(
        [(*row[:3], list(map(tuple, row.tiles))) for row in leaks_df.collect()],
        expected,
    )
    assert 30 < len({leak[0] for leak in expected}) < len(texts)


def test_single_long_match_flags_contamination_regardless_of_item_length(spark):
    rng = random.Random(4)
    short_item = generate_random_words(rng, 59)
    long_item = generate_random_words(rng, 400)
    excerpts = [
        short_item[:29],
        long_item[100:299],
        long_item[-13:],
        long_item[-12:],
        [*long_item[:12], "and", *long_item[9:21]],
    ]
    docs_df = documents(
        spark,
        enumerate(
            " ".join(
                generate_random_words(rng, 5) + excerpt + generate_random_words(rng, 5)
            )
            for excerpt in excerpts
        ),
    )
    flags_df = flag_contaminated(
        docs_df, benchmark(spark, enumerate(map(" ".join, (short_item, long_item))))
    )
    leaks_df = flags_df.filter("contaminated").select("doc_id", "item_id", "coverage")
    assert_rows_equal(leaks_df, [(0, 0, 29 / 59), (1, 1, 199 / 400), (2, 1, 13 / 400)])


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    item = generate_random_words(random.Random(3), 24)
    obfuscated_text = "“" + ", ".join(item[16:] + item[8:16] + item[:8]).upper() + "”!"
    rows = [
        *make_edge_case_rows(),
        (9012, obfuscated_text),
        (None, obfuscated_text),
        (None, obfuscated_text),
        (1, " ".join(item[:11])),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    benchmark_df = benchmark(
        spark,
        [
            (8, " ".join(item)),
            (7, " ".join(item)),
            (7, " ".join(item)),
            (5, None),
            (None, "one"),
        ],
    )
    flags_df = flag_contaminated(docs_df, benchmark_df)
    assert flags_df.count() == len(rows)
    assert_rows_equal(
        flags_df.filter("contaminated"),
        [(doc_id, True, 2, 7, 1.0) for doc_id in (9012, None, None)],
    )
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df),
        [row for row in docs_df.collect() if row.text != obfuscated_text],
    )


@pytest.mark.parametrize("texts, items", [([], ["a b c d"]), (["a b c d"], [])])
def test_empty_input_returns_no_leaks(spark, texts, items):
    flags_df = flag_contaminated(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert_rows_equal(flags_df, [(0, False, 0, None, 0.0)] * len(texts))
