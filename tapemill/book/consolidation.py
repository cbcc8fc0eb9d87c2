"""Consolidated best bid and ask per asset across venues."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapemill.book.history import ASK, BID
from tapemill.book.quotes import best_quotes
from tapemill.functions.clock import MINUTE
from tapemill.operators.series import SEGMENT, Series
from tapemill.operators.surroundings import segment_with_overlap
from tapemill.operators.trades import MARKET_KEYS

_ASSET = ("base_asset", "quote_asset", "kind")
_SCHEMA = (
    "base_asset string, quote_asset string, kind string, timestamp bigint, market_count bigint, "
    "bid_price double, bid_amount double, bid_exchange string, ask_price double, ask_amount double, ask_exchange string"
)


class _BestPriceAccumulator:
    """Track one side's best price at each of ``count`` timestamps. Markets must be added in name order."""

    def __init__(self, quotes: pa.Table, side: str, count: int):
        self._quotes, self._side = quotes, side
        self._merits = quotes[f"{side}_price"].to_numpy() * (1 if side == BID else -1)
        self._amounts = quotes[f"{side}_amount"].to_numpy()
        self._best = np.full(count, -np.inf)
        self._total = np.zeros(count)
        self._row = np.full(count, -1)

    def add(self, time_idx: np.ndarray, rows: np.ndarray) -> None:
        """Merge one market's quotes. ``rows`` holds its quote's row index for each timestamp index in ``time_idx``."""
        scores = self._merits[rows]
        best_scores = self._best[time_idx]
        tied = scores == best_scores
        better = scores > best_scores
        self._total[time_idx[tied]] += self._amounts[rows[tied]]
        time_idx, rows = time_idx[better], rows[better]
        self._best[time_idx], self._total[time_idx], self._row[time_idx] = (
            scores[better],
            self._amounts[rows],
            rows,
        )

    def columns(self) -> dict[str, pa.Array]:
        """Return the price, amount and exchange columns, with nulls where no market quotes this side."""
        side = self._side
        rows = pa.array(self._row, mask=self._row < 0)
        return {
            f"{side}_price": self._quotes[f"{side}_price"].take(rows),
            f"{side}_amount": pa.array(self._total, mask=self._row < 0),
            f"{side}_exchange": self._quotes["exchange"].take(rows),
        }


def _consolidate_segment(quotes: pa.Table, span: int, max_age: int) -> pa.Table:
    """Consolidate one segment of an asset, using its markets' quotes from the segment and its lookback overlap."""
    quotes = quotes.sort_by(
        [(name, "ascending") for name in (*MARKET_KEYS, "timestamp")]
    )
    times = quotes["timestamp"].to_numpy()
    output_times = np.unique(times[times // span == quotes[SEGMENT][0].as_py()])
    accs = [
        _BestPriceAccumulator(quotes, side, len(output_times)) for side in (BID, ASK)
    ]
    counts = np.zeros(len(output_times), np.int64)
    is_new_market = pc.or_(
        *(pc.not_equal(quotes[name][1:], quotes[name][:-1]) for name in MARKET_KEYS)
    ).to_numpy()
    for start, end in pairwise([0, *(np.flatnonzero(is_new_market) + 1), len(times)]):
        rows = start + np.searchsorted(times[start:end], output_times, side="right") - 1
        fresh_idx = np.flatnonzero(
            (rows >= start) & (output_times - times[rows] <= max_age)
        )
        counts[fresh_idx] += 1
        for acc in accs:
            acc.add(fresh_idx, rows[fresh_idx])
    asset = {name: pa.repeat(quotes[name][0], len(output_times)) for name in _ASSET}
    return pa.table(
        asset
        | {"timestamp": output_times, "market_count": counts}
        | accs[0].columns()
        | accs[1].columns()
    )


def consolidate_quotes(
    updates: DataFrame, instruments: DataFrame, max_age: int = 5 * MINUTE
) -> DataFrame:
    """Return each asset's best bid and ask after every message, across markets updated within ``max_age``.

    An asset groups the listed markets with the same base asset, quote asset and kind. Each side reports the best price,
    the total amount at that price and the first exchange by name quoting it. ``crossed`` means the bid exceeds the ask.
    Each task handles one asset over a few multiples of ``max_age`` and never materializes all market-timestamp pairs.
    """
    listings = instruments.select(*MARKET_KEYS, *_ASSET).dropna()
    quotes = best_quotes(updates.join(listings, list(MARKET_KEYS), "left_semi")).join(
        listings, list(MARKET_KEYS)
    )
    series = Series(_ASSET, "timestamp", 4 * max(max_age, MINUTE))
    segments = segment_with_overlap(quotes, series, behind=max_age).groupBy(
        SEGMENT, *_ASSET
    )
    consolidated = segments.applyInArrow(
        lambda segment: _consolidate_segment(segment, series.span, max_age), _SCHEMA
    )
    return consolidated.withColumn(
        "crossed", (col("bid_price") > col("ask_price")).eqNullSafe(True)
    )
