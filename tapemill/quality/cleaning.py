"""Fix the issues found by the data quality checks, producing clean trades that any other job can consume."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lower, trim, when

from tapemill.functions.sides import BUY, SELL, has_valid_side
from tapemill.operators.staging import broadcast_if_small, materialize, stage
from tapemill.operators.trades import TRADE_KEYS
from tapemill.plans.backfill import get_latest_deliveries
from tapemill.plans.dedupe import deduplicate_by_first_arrival
from tapemill.quality.prices import flag_price_outliers, with_inferred_side

log = logging.getLogger(__name__)


def _deduplicate_with_backfill(
    trades: DataFrame, backfill_trades: DataFrame
) -> DataFrame:
    latest_backfill = materialize(get_latest_deliveries(backfill_trades))
    unmatched_trades = trades.join(
        broadcast_if_small(latest_backfill.select(*TRADE_KEYS)),
        list(TRADE_KEYS),
        "left_anti",
    )
    return latest_backfill.unionByName(
        deduplicate_by_first_arrival(unmatched_trades).drop("copies"),
        allowMissingColumns=True,
    )


def clean_trades(trades: DataFrame, backfill_trades: DataFrame) -> DataFrame:
    """Return the latest version of each valid trade, with price outliers removed and sides normalized.

    ``delivery_id`` identifies the backfill row that a trade came from, if any. ``side_source`` is
    ``recorded`` for an unchanged side, ``respelled`` if case or whitespace was normalized, or ``tick_rule``
    if the side was inferred. Both it and the side are null if inference is needed but the market's price has not
    changed yet. Logs the number of invalid trades and outliers dropped.
    """
    deduplicated = stage(
        _deduplicate_with_backfill(trades, backfill_trades), "distinct-trades"
    )
    flagged = flag_price_outliers(deduplicated)
    valid_count, outlier_count = flagged.agg(count("*"), count_if("is_far_off")).first()
    log.warning(
        "dropped %d unusable trades and %d far-off prints",
        deduplicated.count() - valid_count,
        outlier_count,
    )
    inliers = flagged.filter(~col("is_far_off")).select(*deduplicated.columns)

    normalized_side = lower(trim("side"))
    inferred_side = col("inferred_side")
    is_known_side = normalized_side.isin(BUY, SELL)
    side_source = (
        when(has_valid_side(), "recorded")
        .when(is_known_side, "respelled")
        .when(inferred_side.isNotNull(), "tick_rule")
    )
    side_columns = {
        "side": when(is_known_side, normalized_side).otherwise(inferred_side),
        "side_source": side_source,
    }
    return (
        with_inferred_side(inliers)
        .withColumns(side_columns)
        .select(*inliers.columns, "side_source")
    )
