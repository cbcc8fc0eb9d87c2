"""Test toxicity scoring on handwritten cases and held-out labels. The insults and their obfuscations are synthetic."""

import random

import pytest

from tapemill.llm.queries import document_toxicity
from tapemill.llm.tables import read_corpus_table
from tapemill.llm.toxic_terms import (
    EXCEPTIONS,
    TermMatcher,
    Deobfuscator,
    with_spaced_variants,
)
from tapemill.llm.toxicity import (
    Lexicon,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
    normalize_terms,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_random_words,
    add_conflicting_columns,
)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.mark.parametrize(
    "text, weights",
    [
        ("You IDIOT!!", [0.9]),
        ("1d10t, m0r0n and 1oser", [0.9, 0.9, 0.5]),
        ("іdіоt ｉｄｉｏｔ id​iot id!ot", [0.9] * 4),
        ("$tupid a$$hole p@thetic scum$$$", [0.5, 0.9, 0.5, 0.5]),
        ("go\n to   HELL", [0.9]),
        ("idiots, dumbasses and l0sers", [0.9, 0.9, 0.5]),
        ("you i.d.1.o.t, you J E R K", [0.9, 0.5]),
        ("J. E. R. Kent", []),
        ("an oxymoron, idiotically", []),
        ("an idiot-proof trash can", []),
        ("trash can trash", [0.3]),
    ],
)
def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(text, weights):
    matches = TermMatcher(with_spaced_variants(Lexicon().weights), EXCEPTIONS).matches(
        Deobfuscator()(text)
    )
    assert sorted(weight for weight, _ in matches) == sorted(weights)


def test_stem_matches_only_longer_words_and_each_word_counts_once():
    matcher = TermMatcher({" grum": 0.4, " grumpy ": 0.7}, ())
    assert sorted(matcher.matches(" grum grumps grumpy agrump ")) == [
        (0.4, " grum"),
        (0.7, " grumpy "),
    ]


def test_score_depends_on_weight_per_word(spark):
    lexicon = Lexicon(normalize_terms({"oaf": 1.0}), (), reject_rate=1 / 1000)
    docs_df = documents(
        spark,
        [
            (1, "oaf" + " so" * 499),
            (2, "oaf" + " so" * 1499),
            (3, "oaf oaf" + " so" * 498),
        ],
    )
    assert_rows_equal(
        score_toxicity(docs_df, lexicon).select("doc_id", "score"),
        [(1, 0.7), (2, 1 - 0.3**0.5), (3, 0.91)],
    )


def test_benign_words_in_duplicated_toxic_text_are_not_flagged(spark):
    rng = random.Random(4)
    shared_words = generate_random_words(rng, 60)
    clean = [generate_random_words(rng, 60) for _ in range(400)] + [
        [word, *generate_random_words(rng, 60)] for word in shared_words
    ]
    toxic = [
        generate_random_words(rng, 60) + rng.choices(("gronk", "snerd"), k=3)
        for _ in range(30)
    ] + [shared_words + ["gronk"] * 3] * 40
    train_df = documents(spark, enumerate(map(" ".join, clean + toxic)))
    lexicon = learn_lexicon(
        train_df, labels(spark, enumerate([0] * len(clean) + [1] * len(toxic)))
    )
    test_df = documents(
        spark,
        [
            (1, " ".join(shared_words)),
            (2, "a gr0nk and a SNERD"),
            (3, "g-r-o-n-k, s n e r d"),
        ],
    )
    assert [row.doc_id for row in drop_toxic(test_df, lexicon).collect()] == [1]


def test_rare_words_in_near_duplicates_do_not_displace_rarer_toxic_term(spark):
    rng = random.Random(5)
    shared_words = [f"x{word}" for word in generate_random_words(rng, 300)]
    clean = [generate_random_words(rng, 60) for _ in range(400)]
    toxic = [
        generate_random_words(rng, 60) + [insult] * 3
        for insult in ["gronk"] * 20 + ["snerd"] * 5
    ]
    toxic += [
        shared_words + generate_random_words(rng, 1) + ["gronk"] * 3 for _ in range(40)
    ]

    def fit_lexicon(toxic_texts, **kwargs):
        train_df = documents(spark, enumerate(map(" ".join, clean + toxic_texts)))
        return learn_lexicon(
            train_df,
            labels(spark, enumerate([0] * len(clean) + [1] * len(toxic_texts))),
            **kwargs,
        )

    lexicon = fit_lexicon(toxic, max_terms=50)
    assert {" gronk ", " snerd "} <= lexicon.weights.keys()
    assert fit_lexicon(toxic + toxic[:1] * 100) == lexicon


def test_excludes_words_in_allowlisted_phrases():
    matcher = TermMatcher({}, EXCEPTIONS)
    assert matcher.unexcused_words(
        Deobfuscator()("oaf take out the trash can trash")
    ) == ["oaf", "trash"]


def test_held_out_precision_and_recall_meet_thresholds(spark, large_dir):
    scored_df = document_toxicity(spark, large_dir).filter("held_out")
    confusion_df = (
        scored_df.join(read_corpus_table(spark, large_dir, "labels"), "doc_id")
        .groupBy("predicted", "toxic")
        .count()
    )
    counts = {
        (predicted, toxic): count for predicted, toxic, count in confusion_df.collect()
    }
    precision, recall = (
        counts[1, 1] / (counts[1, 1] + counts.get(error_key, 0))
        for error_key in ((1, 0), (0, 1))
    )
    assert precision >= 0.98 and recall >= 0.9


def test_clean_texts_score_zero_with_edge_case_rows_and_labels(spark):
    docs_df = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    labels_df = labels(
        spark,
        [
            (9001, 1),
            (9003, 1),
            (9003, 0),
            (None, 1),
            (9010, None),
            (9012, 0),
            (9012, 0),
        ],
    )
    lexicon = learn_lexicon(docs_df, labels_df)
    assert_rows_equal(
        score_toxicity(docs_df, lexicon).select("doc_id", "score"),
        [(doc_id, 0.0) for doc_id, _ in make_edge_case_rows()],
    )
    assert_rows_equal(drop_toxic(docs_df, lexicon), docs_df)


def test_empty_tables_return_seed_lexicon_and_no_rows(spark):
    assert learn_lexicon(documents(spark, []), labels(spark, [])) == Lexicon()
    assert score_toxicity(documents(spark, []), Lexicon()).collect() == []
