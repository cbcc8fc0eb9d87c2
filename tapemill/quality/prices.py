"""Price-based trade checks: outlier detection and tick-rule side inference."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    sqrt,
    when,
)

from tapemill.functions.clock import MINUTE, period_index, utc_day
from tapemill.functions.numeric import approx_quantiles, null_to_zero, round_to
from tapemill.functions.sides import BUY, SELL, has_valid_side
from tapemill.operators.medians import compute_exact_medians
from tapemill.operators.numbering import (
    ROW_NO,
    SEGMENT_ROWS,
    series_by_row_number,
    with_monotonic_row_number,
)
from tapemill.operators.ranking import top_n_per_group
from tapemill.operators.series import SEGMENT
from tapemill.operators.staging import broadcast_if_small, materialize
from tapemill.operators.trades import MARKET_KEYS, filter_valid_trades

# Quantiles that bound the exact median despite the sketch's approximation error.
_MEDIAN_BOUND_QUANTILES = {"low": 0.49, "high": 0.51}


def flag_price_outliers(
    trades: DataFrame,
    tolerance: float = 0.05,
    interval_us: int = 15 * MINUTE,
    min_trades: int = 5,
) -> DataFrame:
    """Return valid trades, flagged ``is_far_off`` if the price deviates from the exact median by over ``tolerance``.

    The median is taken per market and ``interval_us`` bucket with at least ``min_trades``. It is computed, and joined
    back as ``median_price`` and ``deviation``, only for buckets whose price range is wide enough to contain an
    outlier. To avoid a full sort, approximate quantiles bound the median and only prices within the bounds are ranked.
    """
    group_keys = [*MARKET_KEYS, "interval"]
    valid_trades = filter_valid_trades(trades).withColumn(
        "interval", period_index("timestamp", interval_us)
    )
    is_suspect = (count("*") >= min_trades) & (
        F.max("price") / F.min("price") > 1 + tolerance
    )
    bounds = valid_trades.groupBy(group_keys).agg(
        is_suspect.alias("is_suspect"),
        *approx_quantiles("price", _MEDIAN_BOUND_QUANTILES)
    )
    bounds = broadcast_if_small(materialize(bounds.filter("is_suspect")))
    clamped = valid_trades.join(bounds, group_keys).withColumn(
        "price", least(greatest("price", "low"), "high")
    )
    medians = compute_exact_medians(clamped, group_keys, "price").select(
        *group_keys, col("median").alias("median_price")
    )

    deviation = col("price") / col("median_price") - 1
    outlier_columns = {
        "deviation": deviation,
        "is_far_off": null_to_zero(round_to(F.abs(deviation), 8)) > tolerance,
    }
    return (
        valid_trades.join(broadcast_if_small(materialize(medians)), group_keys, "left")
        .drop("interval")
        .withColumns(outlier_columns)
    )


def find_price_outliers(trades: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return price outliers with their market's median price and their relative deviation from it."""
    outliers = flag_price_outliers(trades, tolerance).filter("is_far_off")
    return outliers.select(
        *MARKET_KEYS, "timestamp", "id", "price", "median_price", "deviation"
    )


def _previous_distinct_price(window: WindowSpec) -> Column:
    """Return the latest earlier price that differs from the current one; the first row's ``prior_price`` can seed it."""
    previous_price = lag("price").over(window)
    price_before_change = coalesce(
        when(previous_price != col("price"), previous_price), col("prior_price")
    )
    return last(price_before_change, ignorenulls=True).over(window)


def _with_prior_price(numbered_trades: DataFrame, segment_rows: int) -> DataFrame:
    """Add ``prior_price`` to numbered trades: the market's previous distinct price, with unbounded lookback.

    The only state carried from one segment to the next is the last two distinct prices.
    """
    series = series_by_row_number(MARKET_KEYS, segment_rows)
    null_price = lit(None).cast("double")
    segmented = series.cut(numbered_trades).withColumn("prior_price", null_price)
    distinct_prices = segmented.groupBy(SEGMENT, *MARKET_KEYS, "price").agg(
        F.max(ROW_NO).alias(ROW_NO)
    )
    last_prices = top_n_per_group(
        distinct_prices, [SEGMENT, *MARKET_KEYS], [desc(ROW_NO)], 2
    ).withColumn("prior_price", null_price)
    last_prices = last_prices.withColumn(
        "prior_price",
        _previous_distinct_price(Window.partitionBy(*MARKET_KEYS).orderBy(ROW_NO)),
    )
    state_columns = ("price", "prior_price")
    final_states = series.summarize(
        last_prices, *[max_by(name, ROW_NO).alias(name) for name in state_columns]
    )
    initial_states = final_states.withColumns(
        {name: lag(name).over(series.over_segments) for name in state_columns}
    )
    return series.resume(
        segmented,
        initial_states,
        {"prior_price": _previous_distinct_price(series.in_segment)},
    )


def with_inferred_side(
    valid_trades: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Add ``prior_price`` and the tick-rule ``inferred_side``: ``buy`` if the price last moved up, ``sell`` if down."""
    numbered_trades = with_monotonic_row_number(
        valid_trades, [*MARKET_KEYS, "timestamp", "id", "price"]
    )
    price = col("price")
    prior_price = col("prior_price")
    inferred_side = when(price > prior_price, BUY).when(price < prior_price, SELL)
    return _with_prior_price(numbered_trades, segment_rows).select(
        *valid_trades.columns, prior_price, inferred_side.alias("inferred_side")
    )


def _recorded_and_inferred_sides(
    trades: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    return with_inferred_side(
        filter_valid_trades(trades).select(
            *MARKET_KEYS, "timestamp", "id", "side", "price"
        ),
        segment_rows,
    )


def infer_missing_sides(
    trades: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Return otherwise valid trades whose side is missing or invalid, with the side inferred by the tick rule."""
    return _recorded_and_inferred_sides(trades, segment_rows).filter(~has_valid_side())


def compute_tick_rule_agreement(
    trades: DataFrame, z_threshold: float = 3.0
) -> DataFrame:
    """Compute the fraction of valid recorded sides that match the tick rule, per market and day.

    Taker buys push the price up, so agreement is normally well above 50%. A feed that reports the maker's side
    instead inverts the CVD; a day is flagged ``looks_inverted`` if agreement is more than ``z_threshold``
    standard deviations below the 50% expected by chance.
    """
    comparable_trades = _recorded_and_inferred_sides(trades).filter(
        has_valid_side() & col("inferred_side").isNotNull()
    )
    trade_count = count("*")
    match_count = count_if(col("side") == col("inferred_side"))
    return comparable_trades.groupBy(
        *MARKET_KEYS, utc_day("timestamp").alias("day")
    ).agg(
        trade_count.alias("trade_count"),
        (match_count / trade_count).alias("agreement"),
        (trade_count - 2 * match_count > z_threshold * sqrt(trade_count)).alias(
            "looks_inverted"
        ),
    )
