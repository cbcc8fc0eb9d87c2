"""Order flow imbalance alerts for sliding windows in which a market's volume is nearly all buys or all sells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    max_by,
    struct,
    try_add,
    when,
)

from tapemill.functions.clock import MINUTE, floor_time
from tapemill.functions.numeric import round_to, sum_columns
from tapemill.functions.sides import signed
from tapemill.operators.trades import MARKET_KEYS, filter_valid_trades
from tapemill.sources.store import Table, TableStore, collect_time_ranges

_WINDOW_KEYS = ["last_minute_us", *MARKET_KEYS]


def _sum_flows(rows: DataFrame, clock: str = "minute_us") -> DataFrame:
    return rows.groupBy(clock, *MARKET_KEYS).agg(
        *sum_columns("trade_count", "volume", "delta")
    )


def _latest(verdicts: DataFrame) -> DataFrame:
    aggregations = max_by("alert", "revision").alias("alert"), F.max("revision").alias(
        "revision"
    )
    return verdicts.groupBy(_WINDOW_KEYS).agg(*aggregations)


MINUTE_FLOWS = Table("minute_flows", clock="minute_us", combine=_sum_flows)
# A row with a null alert retracts the window's previous alert.
VERDICTS = Table("verdicts", clock="last_minute_us", combine=_latest)


def add_trades(
    store: TableStore,
    trades: DataFrame,
    minutes: int = 5,
    min_trades: int = 10,
    min_imbalance: float = 0.8,
) -> None:
    """Add the batch to the per-minute totals and re-evaluate the windows that contain its trades.

    Windows are ``minutes`` long and slide by one minute. They are built from per-minute totals, so each
    trade is aggregated once rather than once per window. Alerts that no longer apply are retracted.
    """
    trade_flows = filter_valid_trades(trades).withColumns(
        {
            "minute_us": floor_time("timestamp", MINUTE),
            "trade_count": lit(1),
            "volume": col("amount"),
            "delta": signed("amount"),
        }
    )
    new_flows = store.append(
        MINUTE_FLOWS, _sum_flows(trade_flows.dropna(subset="minute_us"))
    ).rows
    lookback_us = (minutes - 1) * MINUTE
    time_ranges = collect_time_ranges(new_flows, "minute_us", lookback_us)

    window_ends = explode(
        array(
            *[try_add("minute_us", lit(offset * MINUTE)) for offset in range(minutes)]
        )
    )
    windows = _sum_flows(
        store.read_ranges(MINUTE_FLOWS, time_ranges).withColumn(
            "last_minute_us", window_ends
        ),
        "last_minute_us",
    )
    affected_windows = windows.join(
        new_flows.withColumn("last_minute_us", window_ends), _WINDOW_KEYS, "left_semi"
    )
    imbalance = (col("delta") / col("volume")).alias("imbalance")
    is_alert = (col("trade_count") >= min_trades) & (
        round_to(F.abs(imbalance), 8) >= min_imbalance
    )
    alert = struct(
        (col("last_minute_us") - lookback_us).alias("start_us"),
        "trade_count",
        "volume",
        imbalance,
    )
    verdicts = affected_windows.select(
        *_WINDOW_KEYS,
        when(is_alert, alert).alias("alert"),
        lit(store.revision).alias("revision")
    )

    previously_alerted = (
        store.read_ranges(VERDICTS, time_ranges, like=verdicts)
        .groupBy(_WINDOW_KEYS)
        .count()
    )
    alert_updates = verdicts.join(previously_alerted, _WINDOW_KEYS, "left").filter(
        "alert IS NOT NULL OR count IS NOT NULL"
    )
    store.append(VERDICTS, alert_updates.drop("count"))


def standing_alerts(store: TableStore) -> DataFrame:
    """Return the active alerts, with each window's trade count, volume and signed imbalance."""
    return (
        _latest(store.read(VERDICTS))
        .filter("alert IS NOT NULL")
        .select(*MARKET_KEYS, "alert.*")
    )
