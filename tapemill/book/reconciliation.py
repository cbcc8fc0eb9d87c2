"""Reconcile the reconstructed book against each full venue snapshot to detect lost updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, min_by, try_subtract, when

from tapemill.book.history import LEVEL_KEYS, snapshot_time, filter_valid_updates
from tapemill.functions.clock import MINUTE
from tapemill.functions.numeric import null_to_zero
from tapemill.operators.series import Series, with_running_totals
from tapemill.operators.staging import stage
from tapemill.operators.trades import MARKET_KEYS


def snapshot_differences(updates: DataFrame, span: int = 5 * MINUTE) -> DataFrame:
    """Compare the book immediately before and after each snapshot, except one that starts a market's feed.

    Levels are ``matched`` or ``changed`` if present in both, ``missing`` if only in the snapshot and ``stale`` if only
    in the prior book. ``amount_error`` sums the absolute differences; ``silence_us`` is the gap before the snapshot.

    No replay is needed: each snapshot resets the book and starts a new ``era``, so the prior book is the latest update
    per level in the previous era. ``span`` sets the time range each task processes and does not affect the result.
    """
    valid_updates = filter_valid_updates(updates)
    level_updates = valid_updates.groupBy("timestamp", *LEVEL_KEYS).agg(
        max_by("amount", "update_id").alias("amount"),
        F.max(snapshot_time()).alias("snapshot_us"),
    )
    markers = (
        valid_updates.filter("is_snapshot")
        .select(*MARKET_KEYS, "timestamp", lit(1).alias("opens"))
        .distinct()
    )
    events = level_updates.unionByName(markers, allowMissingColumns=True)
    era_events = with_running_totals(
        events, Series(MARKET_KEYS, "timestamp", span), {"era": null_to_zero("opens")}
    )
    levels = (
        era_events.filter("opens IS NULL")
        .groupBy("era", *LEVEL_KEYS)
        .agg(
            F.min("timestamp").alias("first_us"),
            min_by("amount", "timestamp").alias("first_amount"),
            F.max("timestamp").alias("last_us"),
            max_by("amount", "timestamp").alias("last_amount"),
            F.max("snapshot_us").alias("snapshot_us"),
        )
    )

    levels = stage(levels, "book-eras")
    era_keys = ["era", *MARKET_KEYS]
    snapshot_times = (
        levels.groupBy(era_keys).agg(F.max("snapshot_us").alias("timestamp")).dropna()
    )
    previous = levels.select(
        (col("era") + 1).alias("era"), *LEVEL_KEYS, "last_us", "last_amount"
    )
    joined = levels.select("era", *LEVEL_KEYS, "first_us", "first_amount").join(
        previous, ["era", *LEVEL_KEYS], "full"
    )
    old_amount = null_to_zero("last_amount")
    new_amount = when(
        col("first_us") == col("timestamp"), col("first_amount")
    ).otherwise(0.0)
    differences = (
        joined.join(snapshot_times, era_keys)
        .groupBy(*MARKET_KEYS, "timestamp")
        .agg(
            count_if((old_amount > 0) & (new_amount == old_amount)).alias(
                "matched_levels"
            ),
            count_if(
                (old_amount > 0) & (new_amount > 0) & (new_amount != old_amount)
            ).alias("changed_levels"),
            count_if((old_amount == 0) & (new_amount > 0)).alias("missing_levels"),
            count_if((old_amount > 0) & (new_amount == 0)).alias("stale_levels"),
            F.sum(F.abs(new_amount - old_amount)).alias("amount_error"),
            F.max("last_us").alias("last_us"),
        )
    )
    gap_us = try_subtract("timestamp", "last_us")
    return (
        differences.dropna(subset="last_us")
        .withColumn("silence_us", gap_us)
        .drop("last_us")
    )
