"""Maintain each market's current order book from the live level-2 feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tapemill.book.history import LEVEL_KEYS, snapshot_time, filter_valid_updates
from tapemill.operators.trades import MARKET_KEYS
from tapemill.sources.store import Table, TableStore

LAST_WRITES = Table("last_writes")
BOOK = Table("book")


def add_updates(store: TableStore, updates: DataFrame) -> None:
    """Apply a batch of possibly out-of-order updates and overwrite the table of active price levels.

    The latest update per level wins. Removals are kept as tombstones with an amount of 0, so a late row cannot
    restore the level. Updates before a market's latest snapshot are dropped, which keeps the state proportional
    to the size of the books; the snapshot's timestamp is retained on the levels it set.
    """
    new_updates = (
        filter_valid_updates(updates)
        .withColumn("snapshot_us", snapshot_time())
        .drop("is_snapshot")
    )
    all_updates = store.read(LAST_WRITES, like=new_updates).unionByName(new_updates)
    latest = all_updates.groupBy(*reversed(LEVEL_KEYS)).agg(
        F.max(struct("timestamp", "update_id", "amount")).alias("last"),
        F.max("snapshot_us").alias("snapshot_us"),
    )
    snapshot_times = all_updates.groupBy(*MARKET_KEYS).agg(
        F.max("snapshot_us").alias("cleared_us")
    )
    current = latest.join(snapshot_times, list(MARKET_KEYS)).filter(
        "cleared_us IS NULL OR last.timestamp >= cleared_us"
    )
    levels = store.replace(
        LAST_WRITES, current.select(*LEVEL_KEYS, "last.*", "snapshot_us")
    ).rows
    store.replace(
        BOOK,
        levels.filter(col("amount") > 0).select(
            *LEVEL_KEYS, "amount", "timestamp", "update_id"
        ),
    )


def current_book(store: TableStore) -> DataFrame:
    """Return the active price levels of all markets, each with the timestamp and ID of its latest update."""
    return store.read(BOOK)
