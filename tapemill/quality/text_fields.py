"""Checks on raw text fields: type inference, and mismatches between text and epoch timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    struct,
    try_subtract,
    when,
)

from tapemill.functions.clock import MILLISECOND, floor_time
from tapemill.functions.evaluation import with_computed
from tapemill.functions.parsing import is_decimal, parse_integer, parse_staged_time
from tapemill.sources.tape_files import (
    TAPE_FIELDS,
    field_text,
    is_trade_line,
    split_lines,
)

# Ordered from narrowest to widest: each type can hold every value of the preceding types.
_TYPES = ("bigint", "double", "string")


def _narrowest_type(text: Column) -> Column:
    type_index = when(parse_integer(text).isNotNull(), _TYPES.index("bigint"))
    type_index = type_index.when(
        is_decimal(text) | (text == "NaN"), _TYPES.index("double")
    )
    return when(text != "", type_index.otherwise(_TYPES.index("string")))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each declared column of each file, and count its non-empty and empty values.

    A column with no values defaults to string. All files are scanned in a single pass, without sampling.
    """
    parsed_lines = split_lines(lines).withColumn(
        "fields", when(is_trade_line(), col("fields"))
    )

    def profile_column(name: str) -> Column:
        text = field_text(name)
        widest_type_index = coalesce(
            F.max(_narrowest_type(text)), lit(_TYPES.index("string"))
        )
        return struct(
            lit(name).alias("column_name"),
            get(lit(list(_TYPES)), widest_type_index).alias("inferred_type"),
            count_if(text != "").alias("value_count"),
            count_if(text == "").alias("empty_count"),
        )

    profiles = parsed_lines.groupBy("path").agg(
        array(*map(profile_column, TAPE_FIELDS)).alias("columns")
    )
    return profiles.select("path", inline("columns"))


def find_timestamp_mismatches(staged_trades: DataFrame) -> DataFrame:
    """Return staged trades whose text and epoch timestamps differ at millisecond precision or cannot both be parsed."""
    parsed = with_computed(
        staged_trades,
        {"timestamp": parse_integer("timestamp"), "text_us": parse_staged_time("time")},
    )
    epoch_us = floor_time("timestamp", MILLISECOND)
    timestamps = parsed.select(
        "exchange", "symbol", "id", "time", epoch_us.alias("epoch_us"), "text_us"
    )
    return timestamps.withColumn("diff_us", try_subtract("text_us", "epoch_us")).filter(
        "diff_us IS DISTINCT FROM 0"
    )
