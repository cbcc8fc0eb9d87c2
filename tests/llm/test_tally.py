"""Test packed per-hash aggregation against window functions, and word hashes against reference splitting."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

from tapemill.llm.batches import spark_schema
from tapemill.llm.tally import CELLS_SCHEMA, Tally
from tapemill.llm.words import split_words
from tests.compare import assert_rows_equal
from tests.llm.corpora import words_of


@pytest.mark.parametrize(
    "tally, aggregate",
    [
        (Tally(23), F.sum),
        (Tally(23, fan_out=3), F.sum),
        (Tally(23, np.minimum, exact=True, fan_out=5), F.min),
    ],
)
def test_hash_totals_match_window_aggregation_for_any_fan_out(spark, tally, aggregate):
    def get_hashes_and_values(block):
        return block["hash"].to_numpy().view(np.uint64), block["id"].to_numpy()

    def look_up_totals(block, totals):
        return pa.table(
            [block["id"], *tally.look_up(*get_hashes_and_values(block), totals)],
            ["id", "total", "repeated"],
        )

    skewed_key = when(col("id") % 3 == 0, -1).otherwise(pmod(F.hash("id"), lit(3000)))
    df = spark.range(6000).withColumns(
        {"hash": xxhash64(skewed_key), "block": col("id") % tally.blocks}
    )
    blocks = df.groupBy("block")
    cells_df = blocks.applyInArrow(
        lambda block: tally.submit(
            block["block"][0].as_py(), *get_hashes_and_values(block)
        ),
        spark_schema(CELLS_SCHEMA),
    )
    totals_by_block = tally.settle(cells_df).groupBy("block")
    result_df = blocks.cogroup(totals_by_block).applyInArrow(
        look_up_totals, "id long, total long, repeated boolean"
    )

    hash_window = Window.partitionBy("hash")
    assert_rows_equal(
        result_df,
        df.select(
            "id", aggregate("id").over(hash_window), count("*").over(hash_window) > 1
        ),
    )
    assert cells_df.count() <= tally.blocks * tally.fan_out


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text("aaaaaab\x00é \n\x0b\x1c\xa0", max_size=60),
        min_size=1,
        max_size=6,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = list(map(words_of, texts))
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )
