"""Liquidation classifier trained on the historical tape, which has a liquidation flag that newer tapes lack."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log, tanh

from tapemill.functions.clock import HOUR, MILLISECOND, SECOND, floor_time
from tapemill.functions.sides import direction
from tapemill.models.linear import (
    fit_logistic_regression,
    get_latest_day_start,
    bounded_log_return,
)
from tapemill.operators.numbering import (
    SEGMENT_ROWS,
    series_by_row_number,
    with_consecutive_row_number,
)
from tapemill.operators.staging import materialize
from tapemill.operators.surroundings import (
    neighbour,
    neighbour_columns,
    with_bounded_window_columns,
)
from tapemill.operators.trades import MARKET_KEYS, filter_valid_trades
from tapemill.sources.history import clean_history

_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
_CONTEXT_ROWS = 12
_CASCADE_TIME_SCALE = 5 * SECOND
_RETURN_SCALE = 10e-4


def _features() -> dict[str, Column]:
    """Build features for liquidations, which are large single fills that move the price and cluster in time.

    Some venues timestamp the fills of one order microseconds apart; these must not be mistaken for a cascade.
    """

    def relative_size(offset: int) -> Column:
        return tanh((log(neighbour("size", offset)) - col("usual_log_size")) / 3)

    trade_direction = col("direction")
    features = [relative_size(0)]
    for offset in _NEIGHBOUR_OFFSETS:
        gap_us = F.abs(neighbour("time_us", offset).cast("double") - col("time_us"))
        is_same_order = gap_us < MILLISECOND
        is_cascade_candidate = ~is_same_order & (
            neighbour("direction", offset) == trade_direction
        )
        cascade_weight = is_cascade_candidate.cast("int") * exp(
            -gap_us / _CASCADE_TIME_SCALE
        )
        price_impact = trade_direction * bounded_log_return(
            col("price"), neighbour("price", offset), _RETURN_SCALE
        )
        features += [
            is_same_order,
            cascade_weight,
            cascade_weight * relative_size(offset),
            price_impact,
        ]
    return {f"feature_{index}": feature for index, feature in enumerate(features)}


def _with_features(
    trades: DataFrame, market_keys: Sequence[str], segment_rows: int
) -> DataFrame:
    """Add features from each trade and its same-market neighbours. None depend on a flag or the asset's unit."""
    numbered, _ = with_consecutive_row_number(
        trades, [*market_keys, "time_us", "id", "direction", "price", "size"]
    )
    series = series_by_row_number(market_keys, segment_rows)
    window_cols = neighbour_columns(
        series, ["time_us", "direction", "price", "size"], _NEIGHBOUR_OFFSETS
    )
    window_cols["usual_log_size"] = avg(log("size")).over(
        series.in_segment.rowsBetween(-_CONTEXT_ROWS, _CONTEXT_ROWS)
    )
    windowed = with_bounded_window_columns(
        numbered, series, window_cols, behind=_CONTEXT_ROWS, ahead=_CONTEXT_ROWS
    )
    return windowed.select(
        *trades.columns, *[feature.alias(name) for name, feature in _features().items()]
    )


def _fit_liquidation_model(training: DataFrame) -> Column:
    features = [col(name) for name in training.columns if name.startswith("feature_")]
    return fit_logistic_regression(training, features, col("forced"), ~col("forced"))


def score_liquidations(
    history: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Score the latest day's valid trades with ``p_forced``, training on the liquidation flags of earlier days."""
    trades = materialize(
        _with_features(clean_history(history), ["market"], segment_rows)
    )
    is_latest_day = col("time_us") >= get_latest_day_start(trades, "time_us")
    p_forced = _fit_liquidation_model(trades.filter(~is_latest_day))
    return trades.filter(is_latest_day).select(
        "market", "id", "time_us", "forced", p_forced.alias("p_forced")
    )


def estimate_liquidation_flow(
    trades: DataFrame,
    history: DataFrame,
    interval_us: int = HOUR,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Estimate liquidation activity per market and interval for a tape without liquidation flags.

    The model is trained on all of ``history``. Each trade is weighted by its liquidation probability in
    ``forced_trades``, ``forced_volume`` and ``forced_delta`` (the part of ``delta`` due to liquidations).
    """
    p_forced = _fit_liquidation_model(
        materialize(_with_features(clean_history(history), ["market"], segment_rows))
    )
    tape = filter_valid_trades(trades).withColumnsRenamed(
        {"timestamp": "time_us", "amount": "size"}
    )
    tape = tape.select(
        *MARKET_KEYS, "time_us", "id", direction().alias("direction"), "price", "size"
    )
    scored = _with_features(tape, MARKET_KEYS, segment_rows).withColumn(
        "p_forced", p_forced
    )
    probability = col("p_forced")
    size = col("size")
    delta = col("direction") * col("size")
    return scored.groupBy(
        *MARKET_KEYS, floor_time("time_us", interval_us).alias("start_us")
    ).agg(
        count("*").alias("trade_count"),
        F.sum(size).alias("volume"),
        F.sum(delta).alias("delta"),
        F.sum(probability).alias("forced_trades"),
        F.sum(probability * size).alias("forced_volume"),
        F.sum(probability * delta).alias("forced_delta"),
    )
