"""Detect bursts of same-side trades to identify large orders that span more than one millisecond."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapemill.functions.clock import SECOND
from tapemill.functions.sides import direction
from tapemill.operators.runs import Sessionizer
from tapemill.operators.trades import MARKET_KEYS, filter_valid_trades
from tapemill.sources.store import Table, TableStore

_BURST_SESSIONIZER = Sessionizer(
    keys=[*MARKET_KEYS, "direction"],
    max_gap=SECOND - 1,
    measures={
        "trade_count": F.sum,
        "volume": F.sum,
        "low_price": F.min,
        "high_price": F.max,
    },
)

FRAGMENTS = Table(
    "burst_fragments", clock="start_us", combine=_BURST_SESSIONIZER.fragments
)


def add_trades(store: TableStore, trades: DataFrame) -> None:
    """Append this batch's burst fragments. They are merged on read, since a late trade may bridge two bursts.

    A burst is a session of trades with the same market and direction, separated by gaps of under a second.
    Stored bursts are split at hour boundaries, so an unbounded burst does not link all partitions.
    """
    trade_intervals = filter_valid_trades(trades).withColumns(
        {
            "direction": direction(),
            "start_us": col("timestamp"),
            "end_us": col("timestamp"),
            "trade_count": lit(1),
            "volume": col("amount"),
            "low_price": col("price"),
            "high_price": col("price"),
        }
    )
    store.append(
        FRAGMENTS,
        _BURST_SESSIONIZER.fragments(_BURST_SESSIONIZER.cells(trade_intervals)),
    )


def current_bursts(store: TableStore, min_trades: int = 5) -> DataFrame:
    """Return the bursts with at least ``min_trades`` trades, including those still open."""
    return _BURST_SESSIONIZER.whole(
        _BURST_SESSIONIZER.fragments(store.read(FRAGMENTS)),
        col("trade_count") >= min_trades,
    )
