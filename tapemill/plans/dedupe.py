"""Deduplication of trades that the recorder received more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, struct

from tapemill.operators.trades import TRADE_KEYS, all_not_null
from tapemill.sources.tape_files import TAPE_FIELDS

_ARRIVAL_ORDER = ("local_timestamp", "timestamp", "price", "amount", "side")


def deduplicate_by_first_arrival(trades: DataFrame) -> DataFrame:
    """Keep the earliest-arriving row per (exchange, symbol, id), with the key's row count as ``copies``.

    Ties are broken by ascending timestamp, price, amount and side, nulls last. Rows with any null key
    cannot be matched and are kept. Using an aggregate instead of a window reduces a trade with millions
    of duplicates before the shuffle.
    """
    has_key = all_not_null(*TRADE_KEYS)
    sort_fields = [
        field
        for name in _ARRIVAL_ORDER
        for field in (isnull(name).alias(f"no_{name}"), name)
    ]
    first_arrivals = trades.filter(has_key).groupBy(*reversed(TRADE_KEYS))
    first_arrivals = first_arrivals.agg(
        F.min(struct(*sort_fields)).alias("first"), count("*").alias("copies")
    )
    deduplicated_df = first_arrivals.select(*TRADE_KEYS, "first.*", "copies").select(
        *TAPE_FIELDS, "copies"
    )
    return deduplicated_df.unionByName(
        trades.filter(~has_key).select(*TAPE_FIELDS, lit(1).alias("copies"))
    )
