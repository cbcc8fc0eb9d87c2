"""Backfill of the stored tape with re-downloaded trades, and restatement of published values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tapemill.functions.clock import utc_day
from tapemill.functions.numeric import round_size, sum_if
from tapemill.functions.sides import is_buy
from tapemill.functions.tiers import SIZE_TIERS
from tapemill.operators.bars import build_millisecond_bars, filter_tiered_bars
from tapemill.operators.staging import broadcast_if_small, materialize
from tapemill.operators.trades import TRADE_KEYS, all_not_null
from tapemill.sources.store import Table, TableStore
from tapemill.sources.tape_files import TAPE_FIELDS

TAPE = Table("tape", clock="timestamp")
REJECTED_DELIVERIES = Table("rejected_deliveries")

_MERGE_KEYS = list(TRADE_KEYS)


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the row with the highest ``delivery_id`` per (exchange, symbol, id), dropping rows with any null key."""
    value_cols = [name for name in TAPE_FIELDS if name not in TRADE_KEYS]
    grouped = deliveries.filter(all_not_null(*TRADE_KEYS)).groupBy(
        *reversed(TRADE_KEYS)
    )
    latest_df = grouped.agg(F.max(struct("delivery_id", *value_cols)).alias("newest"))
    return latest_df.select(*TRADE_KEYS, "newest.*").select(*TAPE_FIELDS, "delivery_id")


def store_tape(trades: DataFrame, location: str) -> None:
    """Overwrite the tape at ``location`` with the recorded trades, setting ``delivery_id`` to null."""
    store = TableStore(trades.sparkSession, location)
    store.replace(
        TAPE, trades.select(*TAPE_FIELDS, lit(None).cast("long").alias("delivery_id"))
    )
    store.commit()


def read_tape(spark: SparkSession, location: str) -> DataFrame:
    """Read the stored tape. ``delivery_id`` identifies the delivery that a row came from."""
    return TableStore(spark, location).read(TAPE)


def upsert_deliveries(deliveries: DataFrame, location: str) -> None:
    """Upsert each trade's latest delivery into the tape, replacing all existing rows of that trade.

    A delivery no newer than the stored one is ignored, so batches can be replayed or arrive out of order.
    Deliveries with any null key go to ``REJECTED_DELIVERIES``. A trade may move to another day, so
    the keys of the entire tape are scanned, but only the affected days are rewritten.
    """
    store = TableStore(deliveries.sparkSession, location)
    latest_df = materialize(get_latest_deliveries(deliveries))
    existing_df = store.read(TAPE).join(
        broadcast_if_small(latest_df.select(_MERGE_KEYS)), _MERGE_KEYS, "left_semi"
    )
    existing_df = materialize(
        existing_df.groupBy(*_MERGE_KEYS, "timestamp").agg(
            F.max("delivery_id").alias("held_delivery")
        )
    )

    joined_df = latest_df.join(
        existing_df.filter(col("held_delivery").isNotNull()).drop("timestamp"),
        _MERGE_KEYS,
        "left",
    )
    is_newer = col("held_delivery").isNull() | (
        col("delivery_id") > col("held_delivery")
    )
    upserts_df = materialize(joined_df.filter(is_newer).drop("held_delivery"))
    upsert_keys_df = broadcast_if_small(upserts_df.select(_MERGE_KEYS))

    replaced_df = existing_df.join(upsert_keys_df, _MERGE_KEYS, "left_semi")
    affected_days = TAPE.periods_of(
        replaced_df.select("timestamp").union(upserts_df.select("timestamp"))
    )
    unchanged_df = store.read(TAPE, affected_days).join(
        upsert_keys_df, _MERGE_KEYS, "left_anti"
    )
    store.replace(
        TAPE,
        unchanged_df.unionByName(upserts_df).select(*TAPE_FIELDS, "delivery_id"),
        affected_days,
    )

    rejected_df = deliveries.filter(~all_not_null(*TRADE_KEYS))
    store.append(
        REJECTED_DELIVERIES,
        rejected_df.join(
            store.read(REJECTED_DELIVERIES, like=rejected_df),
            "delivery_id",
            "left_anti",
        ),
    )
    store.commit()


def restate_daily_cvd(trades: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute each tier's daily closing CVD before and after the backfill, with the difference as ``shift``.

    Every trade is flagged as belonging to the original tape, the backfilled tape or both, so one scan
    and one shuffle build the bars for both versions.
    """
    latest_df = materialize(get_latest_deliveries(deliveries))
    replaced_keys_df = broadcast_if_small(
        latest_df.select(*_MERGE_KEYS, lit(True).alias("replaced"))
    )
    recorded_df = trades.join(replaced_keys_df, _MERGE_KEYS, "left").withColumns(
        {"old": lit(True), "new": isnull("replaced")}
    )
    delivered_df = latest_df.withColumns({"old": lit(False), "new": lit(True)})
    combined_df = recorded_df.unionByName(delivered_df, allowMissingColumns=True)

    version_aggregates = [
        struct(
            lit(version).alias("tape"),
            F.sum(when(col(version), col("amount"))).alias("size"),
            count_if(col(version) & is_buy()).alias("buys"),
        ).alias(f"{version}_bar")
        for version in ("old", "new")
    ]
    bars = build_millisecond_bars(combined_df, extra=version_aggregates).select(
        "time_us", inline(array("old_bar", "new_bar"))
    )
    bars = filter_tiered_bars(bars.withColumn("tier", SIZE_TIERS.label("size")))
    delta = round_size("size") * col("buys")
    daily_df = bars.groupBy("tier", utc_day("time_us").alias("day")).agg(
        *[
            sum_if(col("tape") == version, delta).alias(f"{version}_cvd")
            for version in ("old", "new")
        ]
    )
    cumulative_window = Window.partitionBy("tier").orderBy("day")
    closing_df = daily_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("old_cvd", "new_cvd")}
    )
    return closing_df.withColumn("shift", col("new_cvd") - col("old_cvd"))
