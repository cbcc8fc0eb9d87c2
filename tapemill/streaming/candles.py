"""One-minute candles per market, updated as late trades arrive."""

from pyspark.sql import DataFrame

from tapemill.functions.clock import MINUTE
from tapemill.market.candles import (
    finalize_candles,
    merge_candles,
    build_partial_candles,
)
from tapemill.operators.trades import MARKET_KEYS
from tapemill.sources.store import Table, TableStore

CANDLES = Table("candles", clock="start_us", combine=merge_candles)


def add_trades(store: TableStore, trades: DataFrame) -> None:
    """Upsert candles by appending the batch's partial candles. Open and close follow tape order, not arrival order."""
    store.append(CANDLES, merge_candles(build_partial_candles(trades, MINUTE)))


def current_candles(store: TableStore) -> DataFrame:
    """Return the current state of all candles, including minutes that are still open."""
    candles = finalize_candles(
        merge_candles(store.read(CANDLES)), [*MARKET_KEYS, "start_us"]
    )
    return candles.withColumnRenamed("start_us", "minute_us").drop("vwap")
