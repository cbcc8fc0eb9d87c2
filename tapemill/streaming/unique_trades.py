"""Deduplicate the trade stream, including trades redelivered hours later after a reconnect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, lit

from tapemill.operators.staging import computed_once, fits_broadcast
from tapemill.sources.store import Table, TableStore, collect_time_ranges

UNIQUE_TRADES = Table("unique_trades", clock="timestamp")

_DEDUPE_KEYS = ("exchange", "symbol", "timestamp", "id", "side", "price", "amount")


def _read_duplicate_candidates(store: TableStore, batch_keys: DataFrame) -> DataFrame:
    """Read the stored trades that may match a ``timestamp`` and ``id`` in ``batch_keys``."""
    with_timestamp = store.read_ranges(
        UNIQUE_TRADES, collect_time_ranges(batch_keys, "timestamp")
    )
    without_timestamp = store.read(UNIQUE_TRADES, {None})
    if fits_broadcast(batch_keys.select("id")):
        has_timestamp = col("timestamp").isNotNull()
        with_timestamp = with_timestamp.join(
            broadcast(batch_keys.filter(has_timestamp).select("id")), "id", "left_semi"
        )
        without_timestamp = without_timestamp.join(
            broadcast(batch_keys.filter(~has_timestamp).select("id")), "id", "left_semi"
        )
    return with_timestamp.unionByName(without_timestamp)


def add_trades(store: TableStore, trades: DataFrame) -> None:
    """Append previously unseen trades. Rows with a null ID cannot be deduplicated and are always appended.

    Duplicates differ only in arrival time, so they share an event time. The lookup therefore reads only
    the batch's event-time ranges, however long ago the original arrived. If the batch is small, as it is
    in live streaming, only stored trades with a matching ID are shuffled.

    Spark rescans the full micro-batch on every use, so its timestamps and IDs are materialized once for the lookup.
    """
    trades = trades.select(*_DEDUPE_KEYS)
    has_id = col("id").isNotNull()
    with computed_once(trades.filter(has_id).select("timestamp", "id")) as batch_keys:
        combined = trades.withColumn("seen", lit(False))
        if store.has_table(UNIQUE_TRADES):
            combined = combined.unionByName(
                _read_duplicate_candidates(store, batch_keys).withColumn(
                    "seen", lit(True)
                )
            )
        deduplicated = (
            combined.filter(has_id)
            .groupBy(*_DEDUPE_KEYS)
            .agg(bool_or("seen").alias("seen"))
        )
        store.append(
            UNIQUE_TRADES,
            deduplicated.filter(~col("seen"))
            .drop("seen")
            .unionByName(trades.filter(~has_id)),
        )


def passed_trades(store: TableStore) -> DataFrame:
    """Return all deduplicated trades written so far."""
    return store.read(UNIQUE_TRADES)
