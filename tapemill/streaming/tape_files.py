"""Incrementally ingest daily gzip files and maintain daily totals per market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapemill.functions.clock import utc_day
from tapemill.functions.numeric import sum_columns
from tapemill.functions.sides import is_buy
from tapemill.operators.trades import MARKET_KEYS, all_not_null, notional
from tapemill.sources.store import Table, TableStore
from tapemill.sources.tape_files import parse_trade_lines

TRADES = Table("trades", clock="timestamp")
DAILY_TOTALS = Table("daily_totals", clock="timestamp")


def _merge_daily_totals(rows: DataFrame) -> DataFrame:
    totals = sum_columns("trade_count", "buy_count", "volume", "notional")
    return rows.groupBy(*MARKET_KEYS, "day").agg(
        *totals, F.min("timestamp").alias("timestamp")
    )


def load_lines(store: TableStore, lines: DataFrame) -> None:
    """Parse ``lines``, append the trades with non-null market keys and timestamp, and update the daily totals."""
    appended = store.append(
        TRADES, parse_trade_lines(lines).filter(all_not_null(*MARKET_KEYS, "timestamp"))
    )
    increments = appended.rows.withColumns(
        {
            "day": utc_day("timestamp"),
            "trade_count": lit(1),
            "buy_count": is_buy().cast("int"),
            "volume": col("amount"),
            "notional": notional(),
        }
    )
    store.merge(DAILY_TOTALS, increments, _merge_daily_totals, appended.periods)


def daily_totals(store: TableStore) -> DataFrame:
    """Return trade count, buy count, volume and notional per market and UTC trade date, regardless of file name."""
    return store.read(DAILY_TOTALS).drop("timestamp")
