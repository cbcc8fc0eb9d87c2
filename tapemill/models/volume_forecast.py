"""Forecast each market's volume one hour ahead."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    from_json,
    greatest,
    lit,
    log1p,
    stddev_pop,
    try_add,
)

from tapemill.functions.clock import DAY, HOUR, floor_time, period_index
from tapemill.functions.numeric import is_finite, null_to_zero
from tapemill.models.linear import fit_ridge_regression, get_latest_day_start
from tapemill.operators.staging import materialize
from tapemill.operators.trades import MARKET_KEYS, filter_valid_trades

_LEVEL_HOURS = 72
_TREND_HOURS = 6


def _fill_missing_hours(hourly: DataFrame, latest_day_start: int) -> DataFrame:
    """Zero-fill the missing hours of each day with trades, keeping only markets seen before ``latest_day_start``.

    Days without trades are skipped, so a corrupt timestamp adds one day rather than decades of empty rows.
    """
    days = [
        day
        for (day,) in hourly.select(floor_time("hour_us", DAY))
        .distinct()
        .dropna()
        .collect()
    ]
    known_markets = (
        hourly.filter(col("hour_us") < latest_day_start).select(*MARKET_KEYS).distinct()
    )
    grid = known_markets.withColumn(
        "day_us", explode(from_json(lit(str(days)), "array<bigint>"))
    )
    hours = array(*[try_add("day_us", lit(offset)) for offset in range(0, DAY, HOUR)])
    grid = (
        grid.select(*MARKET_KEYS, explode(hours).alias("hour_us"))
        .dropna()
        .join(hourly, [*MARKET_KEYS, "hour_us"], "left")
    )
    return grid.withColumn("log_volume", null_to_zero("log_volume"))


def forecast_hourly_volume(trades: DataFrame) -> DataFrame:
    """Return ``log_volume`` (log1p of the total amount) and its ``forecast`` per market and hour of the latest day.

    A single regression, pooled across markets and trained on all earlier days, predicts the deviation from a
    market's trailing mean. Features use earlier hours only: the market's own lags, plus cross-market averages
    because bursts of activity are correlated across markets.
    """
    hourly = filter_valid_trades(trades).groupBy(
        *MARKET_KEYS, floor_time("timestamp", HOUR).alias("hour_us")
    )
    hourly = materialize(hourly.agg(log1p(F.sum("amount")).alias("log_volume")))
    latest_day_start = get_latest_day_start(hourly, "hour_us") or 0

    market_window = Window.partitionBy(*MARKET_KEYS).orderBy(
        period_index("hour_us", HOUR)
    )
    trailing_window = market_window.rangeBetween(-_LEVEL_HOURS, -1)
    level = avg("log_volume").over(trailing_window)
    lag_ranges = {
        "last_hour": (-1, -1),
        "hour_before": (-2, -2),
        "trend": (-_TREND_HOURS, -1),
    }
    market_lags = {
        name: avg("log_volume").over(market_window.rangeBetween(*bounds)) - level
        for name, bounds in lag_ranges.items()
    }
    cross_market_lags = {
        f"shared_{name}": avg(name).over(Window.partitionBy("hour_us"))
        for name in market_lags
    }
    examples = _fill_missing_hours(hourly, latest_day_start)
    examples = examples.withColumns(
        market_lags
        | {"level": level, "swing": stddev_pop("log_volume").over(trailing_window)}
    )
    examples = materialize(examples.withColumns(cross_market_lags))

    features = [col(name) for name in market_lags] + [
        col(name) * col("swing") for name in cross_market_lags
    ]
    is_latest_day = col("hour_us") >= latest_day_start
    target = col("log_volume") - col("level")
    predicted_deviation = fit_ridge_regression(
        examples.filter(~is_latest_day & is_finite(target)), features, target
    )
    forecast = greatest(null_to_zero("level") + predicted_deviation, lit(0.0))
    return examples.filter(is_latest_day).select(
        *MARKET_KEYS, "hour_us", "log_volume", forecast.alias("forecast")
    )
