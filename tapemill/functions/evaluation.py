"""Prevent Spark from evaluating an expensive expression multiple times per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_computed(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace ``columns`` at the end of the schema, evaluating each only once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it, which multiplies the
    cost of text parsing. Spark cannot push these filters through a generator, so a single-row generator emits
    the columns.
    """
    computed = struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns], inline(array(computed))
    )
