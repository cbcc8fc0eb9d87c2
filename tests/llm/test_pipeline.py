"""Test the pipeline on a corpus seeded with one case per stage. The insults and email address are synthetic."""

import random

import pytest

import corpus_pipeline
from tapemill.llm.tables import read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_random_words,
    add_conflicting_columns,
    write_corpus,
)

TOXIC, ITS_CLEAN_COPY, NEAR_COPY, LEAK, PRIVATE = range(200, 205)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(11)
    texts = {
        doc_id: generate_random_words(rng, 150) + ["gronk"] * 3 * (doc_id < 10)
        for doc_id in range(60)
    }
    benchmark_words = generate_random_words(rng, 30)
    shared_words = generate_random_words(rng, 150)
    texts |= {
        TOXIC: [*shared_words, "gr0nk", "GRONK", "gronk"],
        ITS_CLEAN_COPY: shared_words,
        NEAR_COPY: [*texts[20][:70], "changed", *texts[20][71:]],
        LEAK: [
            *generate_random_words(rng, 50),
            *benchmark_words[15:],
            "and",
            *benchmark_words[:15],
        ],
        PRIVATE: ["write", "to", "someone@example.com", "now"],
    }
    rows = [
        (doc_id, text := " ".join(words), "en", "web", len(text))
        for doc_id, words in texts.items()
    ] + make_edge_case_rows()
    labels = [(doc_id, 1, int(doc_id < 10)) for doc_id in range(60)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        corpus_dir,
        documents=rows,
        labels=labels,
        benchmark=[(1, " ".join(benchmark_words))],
    )


def test_each_stage_affects_only_its_target_documents(spark, corpus, tmp_path):
    docs_df = add_conflicting_columns(read_corpus_table(spark, corpus, "documents"))
    rows_by_stage = {}
    rows_by_stage["input"] = docs_df.collect()
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, docs_df, corpus).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        rows_by_stage[name] = docs_df.collect()

    def get_removed_ids(before, after):
        return {
            row.doc_id for row in set(rows_by_stage[before]) - set(rows_by_stage[after])
        }

    assert get_removed_ids("input", "toxicity") == {*range(10), TOXIC}
    assert get_removed_ids("toxicity", "near_duplicates") == {
        NEAR_COPY,
        9006,
        9012,
        2**63 - 1,
    }
    assert get_removed_ids("near_duplicates", "decontamination") == {LEAK}
    (redacted_row,) = set(rows_by_stage["pii"]) - set(rows_by_stage["decontamination"])
    assert redacted_row[:5] == (PRIVATE, "write to <EMAIL> now", "en", "web", 20)
    assert_rows_equal(
        [row[:1] for row in rows_by_stage["packing"] if row.piece == 0],
        [row[:1] for row in rows_by_stage["pii"]],
    )


def test_pipeline_packs_documents_that_pass_filters(spark, corpus):
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, corpus)
        .filter("doc_id BETWEEN 0 AND 999")
        .collect()
    }
    assert packed_ids == {*range(10, 60), ITS_CLEAN_COPY, PRIVATE}


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
