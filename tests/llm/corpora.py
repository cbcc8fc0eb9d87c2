"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapemill.llm.tables import SCHEMAS

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ña zé".split()

# Column names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "block bucket row row_key text_hash family node digest score predicted toxic label term terms fingerprint host "
    "path rule verdict tokens spans licenses item_id coverage length piece start ids offset shard count n_words _"
).split()


def generate_random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate a random word sequence in which trigrams are very unlikely to repeat."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_random_words(rng, rng.choice((0, 1, 1, 2)))
    return words


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank and very long texts, extreme IDs, duplicate rows and duplicate IDs."""
    rng = random.Random(7)
    base_text, other_text, long_text = (
        " ".join(generate_random_words(rng, num_words))
        for num_words in (40, 40, 30_000)
    )
    return [
        (9001, None),
        (9002, None),
        (9003, ""),
        (9004, " \t\r\n\x0b\x0c "),
        (9005, "One"),
        (9006, "oNE"),
        (9007, "one two"),
        (9008, "É é \x00 \x1c 😀 漢字 é"),
        (9009, "x" * 50_000),
        (9010, long_text),
        (9011, "again " * 60),
        (9012, base_text),
        (9012, base_text),
        (9012, other_text),
        (None, base_text),
        (None, None),
        (-(2**63), other_text),
        (2**63 - 1, base_text.replace(" ", "\n ")),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet, leaving unspecified tables empty and missing values null."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
