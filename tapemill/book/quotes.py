"""Top-of-book reconstruction: the best bid and ask after every message."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tapemill.book.history import BID, BookHistory, segment_updates
from tapemill.operators.numbering import ROW_NO, SEGMENT_ROWS
from tapemill.operators.series import SEGMENT
from tapemill.operators.trades import MARKET_KEYS

_QUOTE_SCHEMA = (
    "exchange string, symbol string, timestamp bigint, row_no bigint, "
    "bid_price double, bid_amount double, ask_price double, ask_amount double"
)
# Sentinel row numbers: opening levels sort before a segment's updates, and the next segment's first update after them.
_BEFORE, _AFTER = -1, 2**63 - 1


def _max_covering_range_index(
    starts: np.ndarray, stops: np.ndarray, length: int
) -> np.ndarray:
    """Return the highest index of a range covering each position in ``[0, length)``, or -1 if there is none.

    Uses a reverse sparse table: each range is covered by two overlapping power-of-two blocks, and each
    block propagates its maximum to its two halves, from the widest blocks to the narrowest.
    """
    heights = np.frexp(stops - starts)[1] - 1
    max_idx = np.full(length, -1)
    for height in range(heights.max(initial=0), -1, -1):
        width = 1 << height
        max_idx[width:] = np.maximum(max_idx[width:], max_idx[:-width])
        range_idx = np.flatnonzero(heights == height)
        np.maximum.at(max_idx, starts[range_idx], range_idx)
        np.maximum.at(max_idx, stops[range_idx] - width, range_idx)
    return max_idx


def _replay_segment_quotes(segment: pa.Table) -> pa.Table:
    """Replay one segment of a market and return the best quotes after each message that ends in it."""
    segment = segment.sort_by(ROW_NO)
    columns = (ROW_NO, "timestamp", "is_bid", "price", "amount", "is_snapshot")
    row_no, time, is_bid, price, amount, is_snapshot = (
        segment[name].to_numpy() for name in columns
    )
    num_rows = len(row_no)

    # A row is active until the first snapshot row with a later timestamp, or the next update to its level.
    snapshot_idx = np.flatnonzero(is_snapshot)
    stops = np.append(snapshot_idx, num_rows)[
        np.searchsorted(time[snapshot_idx], time, side="right")
    ]
    signed_price = np.where(is_bid, price, -price)
    sort_idx = np.argsort(signed_price, kind="stable")
    repeats = np.flatnonzero(signed_price[sort_idx[:-1]] == signed_price[sort_idx[1:]])
    stops[sort_idx[repeats]] = np.minimum(
        stops[sort_idx[repeats]], sort_idx[repeats + 1]
    )

    is_message_end = (
        np.append(time[1:] != time[:-1], True)
        & (row_no != _BEFORE)
        & (row_no != _AFTER)
    )
    quotes = segment.select([*MARKET_KEYS, "timestamp", ROW_NO]).filter(is_message_end)
    for side, side_mask in (("bid", is_bid), ("ask", ~is_bid)):
        resting_idx = sort_idx[(side_mask & (amount > 0))[sort_idx]]
        best_idx = _max_covering_range_index(resting_idx, stops[resting_idx], num_rows)[
            is_message_end
        ]
        rows = np.append(resting_idx, 0)[best_idx]
        quotes = quotes.append_column(
            f"{side}_price", pa.array(price[rows], mask=best_idx < 0)
        )
        quotes = quotes.append_column(
            f"{side}_amount", pa.array(amount[rows], mask=best_idx < 0)
        )
    return quotes


def numbered_quotes(updates: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Return the best quotes after every message, with the row number of the message's last update.

    Segments are replayed in parallel. Each task receives at most ``segment_rows`` updates,
    the prior state of the levels they modify, and the best unmodified level on each side.
    """
    feed = segment_updates(updates, segment_rows)
    history = BookHistory.of(feed)
    opening_levels = history.overwritten_levels().unionByName(
        history.untouched_levels(depth=1)
    )
    lookahead_rows = history.periods.select(
        *MARKET_KEYS, SEGMENT, col("next_first_us").alias("timestamp")
    ).dropna()
    rows = feed.unionByName(
        opening_levels.withColumn(ROW_NO, lit(_BEFORE)), allowMissingColumns=True
    )
    rows = rows.unionByName(
        lookahead_rows.withColumn(ROW_NO, lit(_AFTER)), allowMissingColumns=True
    )
    rows = rows.withColumn("is_bid", col("side").eqNullSafe(BID)).drop(
        "side", "update_id"
    )
    rows = rows.fillna({"price": 0.0, "amount": 0.0, "is_snapshot": False})
    return rows.groupBy(SEGMENT, *MARKET_KEYS).applyInArrow(
        _replay_segment_quotes, _QUOTE_SCHEMA
    )


def best_quotes(updates: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Return each market's best bid and ask after every feed timestamp, with nulls for an empty side."""
    return numbered_quotes(updates, segment_rows).drop(ROW_NO)
