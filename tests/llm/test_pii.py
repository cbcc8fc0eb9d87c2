"""Test PII detection against reference regexes, brute-force segmentation and held-out sentences.

All names, addresses, numbers and secrets in this module are synthetic.
"""

import hashlib
import random
import re
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest

from tapemill.llm.pii import (
    default_model,
    find_personal_data,
    predict_spans,
    redact_personal_data,
    train_model,
)
from tapemill.llm.pii_examples import generate_examples
from tapemill.llm.pii_patterns import Span, base_spans
from tapemill.llm.queries import personal_data
from tapemill.llm.semi_crf import Lattice, Segment, SemiCrf
from tapemill.llm.tables import read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, add_conflicting_columns


def reference_pii_spans(text):
    def reversed_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)][::-1]

    def is_luhn_valid(match):
        return (
            sum(reversed_digits(match)[::2])
            + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits(match)[1::2])
        ) % 10 == 0

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(reversed_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(reversed_digits(match)) <= 15,
        ),
    )
    matches = (
        (kind, match, is_valid)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def test_linear_time_patterns_match_reference_regexes():
    rng, detected_kinds = random.Random(9), set()
    fragments = [
        "a",
        "b.c",
        "_",
        "@",
        ".",
        "1.",
        "25.",
        "007.",
        "300",
        "4111",
        "11111",
        "+1",
        " ",
        "-",
        "(0)",
        "é",
        "٣",
    ]
    for _ in range(8000):
        text = "".join(rng.choices(fragments, k=rng.randrange(30)))
        assert list(base_spans(text)) == reference_pii_spans(text)
        detected_kinds |= {span.kind for span in base_spans(text)}
    assert len(detected_kinds) == 4


def enumerate_segmentations(lattice, start=0):
    if start == lattice.size:
        yield []
    candidates = [
        (length, label)
        for offset, length in zip(lattice.starts, lattice.lengths)
        if offset == start
        for label in (1, 2)
    ]
    for length, label in [(1, 0), *candidates] if start < lattice.size else ():
        yield from (
            [Segment(start, length, label), *rest]
            for rest in enumerate_segmentations(lattice, start + length)
        )


def score_path(model, lattice, path):
    features = dict(zip(zip(lattice.starts, lattice.lengths), lattice.features))
    emission_score = sum(
        model.weights[features[start, length], label].sum()
        for start, length, label in path
        if label
    )
    return emission_score + sum(
        model.transitions[pair]
        for pair in pairwise([0, *(segment.label for segment in path), 0])
    )


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_gradient_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = np.array(
        [
            (start, length)
            for start in range(5)
            for length in range(1, 6 - start)
            if rng.random() < 0.7
        ]
    )
    lattice = Lattice(5, *spans.T, rng.integers(1, 6, (len(spans), 2)))
    model = SemiCrf({}, rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    paths = list(enumerate_segmentations(lattice))
    best_path = max(paths, key=lambda path: score_path(model, lattice, path))
    gold_path = paths[len(paths) // 2]
    assert model.decode([lattice]) == [
        segment for segment in best_path if segment.label
    ]

    def compute_loss():
        scores = [score_path(model, lattice, path) for path in paths]
        return np.logaddexp.reduce(scores) - score_path(model, lattice, gold_path)

    gradients = model.gradient(
        [(lattice, [segment for segment in gold_path if segment.label])]
    )
    for params, gradient in zip((model.weights, model.transitions), gradients):
        for index in ((1, 1), (2, 1), (1, 2), (2, 0)):
            base_loss = compute_loss()
            params[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "Write to jo [at] example [dot] org today.",
            [("email", "jo [at] example [dot] org")],
        ),
        (
            "Ask Dr. Mira Voss or ring (212) 555-0147, thanks",
            [("name", "Mira Voss"), ("phone", "(212) 555-0147")],
        ),
        (
            "paid 4111111111111111 5500000000000004 twice",
            [("card", "4111111111111111"), ("card", "5500000000000004")],
        ),
        (
            "so +1 (212) 555-0147 192.0.2.17 then",
            [("phone", "+1 (212) 555-0147"), ("ip", "192.0.2.17")],
        ),
        (
            "Send it to 42 Quarry Hill Road before noon.",
            [("address", "42 Quarry Hill Road")],
        ),
        ("We met Jane Miller in New York.", [("name", "Jane Miller")]),
        (
            "Heute kommt Herr Özil zur Hauptstraße 12 zurück.",
            [("name", "Özil"), ("address", "Hauptstraße 12")],
        ),
        (
            "au 8 rue de la Paix ou Calle Mayor 5, merci",
            [("address", "8 rue de la Paix"), ("address", "Calle Mayor 5")],
        ),
        (
            "account DE89 3704 0044 0532 0130 00 please",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        (f'set token = "{"0a1b2c3d4e" * 4}" first', [("secret", "0a1b2c3d4e" * 4)]),
        (
            "compte FR14 2004 1010 0505 0001 3M02 606 merci",
            [("iban", "FR14 2004 1010 0505 0001 3M02 606")],
        ),
        (
            "ring 020 7946 0958 now, Tel. 030/12345678 bitte",
            [("phone", "020 7946 0958"), ("phone", "030/12345678")],
        ),
        (f"then use AKIA{'FAKE' * 4} here", [("secret", f"AKIA{'FAKE' * 4}")]),
        (
            f"the secret_key = {'/'.join(['Fak3' * 3] * 3)} is old",
            [("secret", "/".join(["Fak3" * 3] * 3))],
        ),
        (
            f"On 2024-02-27 we shipped order 4111111111111112 in commit {'0a1b2c3d4e' * 4}.",
            [],
        ),
    ],
)
def test_model_predicts_span_boundaries_and_kinds_from_context(text, expected):
    assert [
        (kind, text[start:end])
        for kind, start, end in predict_spans(text, default_model())
    ] == expected


def test_model_learns_names_without_honorifics_from_labels():
    names = ["Ōta Ünal", "Иван Петров", "Tavo Brill"] * 100
    model = train_model(
        (f"signed by {name} today", [Span("name", 10, 10 + len(name))])
        for name in names
    )
    assert list(predict_spans("signed by Żaneta Łuk today", model)) == [
        Span("name", 10, 20)
    ]


def test_held_out_exact_match_f1_exceeds_threshold():
    pairs = [
        (set(predict_spans(text, default_model())), set(spans))
        for text, spans in generate_examples(600, seed=1)
    ]
    true_positives = sum(len(predicted & gold) for predicted, gold in pairs)
    assert (
        2
        * true_positives
        / sum(len(predicted) + len(gold) for predicted, gold in pairs)
        > 0.93
    )


@pytest.mark.parametrize("block_tokens", [1, 4, 25])
def test_predictions_are_independent_of_block_size(block_tokens):
    text = " ".join(sentence for sentence, _ in generate_examples(80, seed=2))
    expected = list(predict_spans(text, default_model(), block_tokens=len(text)))
    assert len(expected) > 50
    assert list(predict_spans(text, default_model(), block_tokens)) == expected


def test_long_numeric_text_is_fully_scanned_with_bounded_memory():
    model = default_model()
    text = "1234 " * 3000 + "or ring (212) 555-0147"
    tracemalloc.start()
    try:
        *_, last_span = predict_spans(text, model)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert text[last_span.start : last_span.end] == "(212) 555-0147"
    assert peak_bytes < 15 * 2**20


def test_sample_spans_include_regex_matches_and_secrets(spark, medium_dir):
    rows = (
        personal_data(spark, medium_dir)
        .join(read_corpus_table(spark, medium_dir, "documents"), "doc_id")
        .collect()
    )
    for row in rows:
        regex_spans = [
            "{}:{}:{}".format(*span) for span in reference_pii_spans(row.text)
        ]
        secret_spans = [
            "secret:{}:{}".format(*match.span(1))
            for match in re.finditer(r'(?i)token = "(\w+)"', row.text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(regex_spans).encode()).hexdigest()
        )
        kinds = [kind for kind, _, _ in reference_pii_spans(row.text)]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert set(row.spans.split(",")) >= {*regex_spans, *secret_spans}
    assert (
        sum(
            bool(row.spans)
            and not reference_pii_spans(row.text)
            and '"' not in row.text
            for row in rows
        )
        <= 2
    )


def test_redaction_changes_only_pii_spans(spark):
    long_prefix = "é " * 50_000 + "9" * 5000 + ".1.1.1 " + "x" * 100_000 + "@ "
    pii_cases = [
        (1, "😀 a@example.com, 192.0.2.1@example.org!", "😀 <EMAIL>, <EMAIL>!"),
        (3, "bei Herr Özil klingeln", "bei Herr <NAME> klingeln"),
        (2, f"{long_prefix}is 192.0.2.1", f"{long_prefix}is <IP>"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, make_edge_case_rows() + [row[:2] for row in pii_cases])
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        make_edge_case_rows() + [row[::2] for row in pii_cases],
    )
    assert find_personal_data(docs_df).filter("size(spans) = 0").count() == len(
        make_edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
