"""Predict from volume delta whether a market's price rises over the next interval."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lead, sqrt, struct, tanh, when

from tapemill.functions.clock import MINUTE, floor_time, utc_day
from tapemill.functions.sides import direction, signed
from tapemill.models.linear import (
    fit_logistic_regression,
    get_latest_day_start,
    bounded_log_return,
)
from tapemill.operators.staging import materialize
from tapemill.operators.trades import (
    MARKET_KEYS,
    notional,
    tape_position,
    filter_valid_trades,
)

_RETURN_SCALE = 30e-4


def _build_labelled_examples(
    trades: DataFrame, interval_us: int
) -> tuple[DataFrame, list[str]]:
    """Return per-interval features labelled with ``went_up``, along with the feature names.

    Only intervals immediately followed by another on the same day are included.
    """
    intervals = (
        filter_valid_trades(trades)
        .groupBy(floor_time("timestamp", interval_us).alias("start_us"), *MARKET_KEYS)
        .agg(
            F.max(
                struct(tape_position().alias("trade"), direction().alias("direction"))
            ).alias("last"),
            (F.sum(signed("amount")) / F.sum("amount")).alias("volume_imbalance"),
            tanh(F.sum(direction()) / sqrt(count("*")) / 3).alias("count_imbalance"),
            (F.sum(notional()) / F.sum("amount")).alias("vwap"),
        )
    )
    day_window = Window.partitionBy(*MARKET_KEYS, "day").orderBy("start_us")
    close = col("last.trade.price")
    features = {
        "volume_imbalance": col("volume_imbalance"),
        "count_imbalance": col("count_imbalance"),
        "previous_imbalance": lag("volume_imbalance").over(day_window),
        "imbalance_of_all_markets": avg("count_imbalance").over(
            Window.partitionBy("start_us")
        ),
        "last_direction": col("last.direction"),
        "close_over_vwap": bounded_log_return(close, col("vwap"), _RETURN_SCALE),
        "momentum": bounded_log_return(
            close, lag(close).over(day_window), _RETURN_SCALE
        ),
    }
    has_next_interval = (
        lead("start_us").over(day_window) - col("start_us") == interval_us
    )
    went_up = when(has_next_interval, lead(close).over(day_window) > close)
    examples = intervals.withColumn("day", utc_day("start_us")).withColumns(
        features | {"went_up": went_up}
    )
    return examples.dropna(subset="went_up").select(
        *MARKET_KEYS, "start_us", "went_up", *features
    ), list(features)


def score_price_direction(
    trades: DataFrame, interval_us: int = 5 * MINUTE
) -> DataFrame:
    """Score each interval of the latest day with ``p_up``, the probability that the next one closes higher.

    The model is trained on earlier days. Features use only signed volume and prices up to the end of the interval.
    """
    examples, feature_names = _build_labelled_examples(trades, interval_us)
    examples = materialize(examples)
    is_latest_day = col("start_us") >= get_latest_day_start(examples, "start_us")
    went_up = col("went_up")
    p_up = fit_logistic_regression(
        examples.filter(~is_latest_day),
        [col(name) for name in feature_names],
        went_up,
        ~went_up,
    )
    return examples.filter(is_latest_day).select(
        *MARKET_KEYS, "start_us", "went_up", p_up.alias("p_up")
    )
