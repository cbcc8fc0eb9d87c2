"""Incrementally merge late-arriving trades into a stored table of millisecond bars.

The table stores only additive aggregates (sums and counts), so a merge never has to reprocess earlier trades.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from tapemill.functions.numeric import sum_columns
from tapemill.functions.tiers import SIZE_TIERS
from tapemill.operators.bars import build_millisecond_bars
from tapemill.sources.store import Table, TableStore

BARS = Table("bars", clock="time_us")

_SUM_COLUMNS = (
    "trade_count",
    "buy_count",
    "sum_size",
    "price_sum",
    "price_count",
    "late_count",
    "on_time_size",
)


def _build_partial_bars(trades: DataFrame, late: Column) -> DataFrame:
    extra_aggs = [
        F.sum("price").alias("price_sum"),
        count("price").alias("price_count"),
        count_if(late).alias("late_count"),
        F.sum(when(~late, col("amount"))).alias("on_time_size"),
    ]
    return build_millisecond_bars(trades, extra=extra_aggs).select(
        "time_us", *_SUM_COLUMNS
    )


def _merge_partial_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy("time_us").agg(*sum_columns(*_SUM_COLUMNS))


def store_bars(on_time_trades: DataFrame, location: str) -> None:
    """Create the bar table at ``location`` from on-time trades, unless it already exists."""
    store = TableStore(on_time_trades.sparkSession, location)
    if not store.has_table(BARS):
        store.replace(BARS, _build_partial_bars(on_time_trades, late=lit(False)))
        store.commit()


def merge_late_trades(late_trades: DataFrame, location: str, delivery: str) -> bool:
    """Merge a batch of late trades into the stored bars, rewriting only the affected day partitions.

    The batch ID ``delivery`` is committed with the data, so the merge is idempotent: a replay returns False.
    """
    store = TableStore(late_trades.sparkSession, location)
    if store.has_applied(delivery):
        return False
    store.merge(
        BARS, _build_partial_bars(late_trades, late=lit(True)), _merge_partial_bars
    )
    store.commit(delivery)
    return True


def read_bars(spark: SparkSession, location: str) -> DataFrame:
    """Read the stored bars with their ``tier``, ``old_tier`` (from on-time trades only) and merge ``outcome``.

    The outcome is ``kept`` if the bar has no late trades, ``inserted`` if it has only late trades, else ``updated``.
    """
    late_count = col("late_count")
    outcome = when(late_count == 0, "kept").when(
        late_count == col("trade_count"), "inserted"
    )
    bars = TableStore(spark, location).read(BARS)
    return bars.select(
        "time_us",
        "sum_size",
        try_divide("price_sum", "price_count").alias("mean_price"),
        col("buy_count").alias("sum_side"),
        SIZE_TIERS.label("sum_size").alias("tier"),
        SIZE_TIERS.label("on_time_size").alias("old_tier"),
        outcome.otherwise("updated").alias("outcome"),
    )
