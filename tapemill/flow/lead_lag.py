"""Lead-lag analysis of order flow: cross-correlation between tiers and autocorrelation of order direction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    explode,
    get,
    inline,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tapemill.functions.clock import DAY, MINUTE, period_index
from tapemill.functions.numeric import correlation, null_to_zero, sum_if
from tapemill.functions.tiers import SIZE_TIERS, Tiers
from tapemill.operators.bars import build_market_bars, tier_bars
from tapemill.operators.numbering import (
    SEGMENT_ROWS,
    series_by_row_number,
    with_consecutive_row_number,
)
from tapemill.operators.surroundings import (
    neighbour,
    neighbour_columns,
    with_bounded_window_columns,
)
from tapemill.operators.trades import MARKET_KEYS

_MINUTES_PER_DAY = DAY // MINUTE


def _dense_minute_flows(trades: DataFrame, tiers: Tiers) -> DataFrame:
    """Return ``flows``, a zero-filled array of tier totals, for every ``minute`` of each ``day`` with a tiered bar."""
    minute = pmod(period_index("time_us", MINUTE), lit(_MINUTES_PER_DAY))
    active_minutes = tier_bars(trades, tiers).groupBy(
        period_index("time_us", DAY).alias("day"), minute.alias("traded")
    )
    active_minutes = active_minutes.agg(
        array(*[sum_if(col("tier") == n, "flow") for n in tiers.numbers]).alias("flows")
    )

    day_window = Window.partitionBy("day").orderBy("traded")
    fill_start = null_to_zero(F.lag("traded").over(day_window) + 1)
    fill_end = when(
        lead("traded").over(day_window).isNull(), _MINUTES_PER_DAY - 1
    ).otherwise(col("traded"))
    filled = active_minutes.withColumn(
        "minutes", sequence(fill_start, fill_end)
    ).withColumn("minute", explode("minutes"))
    flows = when(col("minute") == col("traded"), col("flows"))
    return filled.select(
        "day", "minute", flows.otherwise(lit([0.0] * len(tiers.numbers))).alias("flows")
    )


def flow_correlations(
    trades: DataFrame, max_lag: int = 5, tiers: Tiers = SIZE_TIERS
) -> DataFrame:
    """Correlate the per-minute flow of every pair of tiers at lags of 0 to ``max_lag`` minutes within a day.

    Minutes without a bar count as 0. Every combination gets a row; the correlation is null unless both
    series have nonzero variance.
    """
    dimensions = {
        "lead_tier": tiers.numbers,
        "follow_tier": tiers.numbers,
        "lag_minutes": range(max_lag + 1),
    }

    def explode_combinations(df: DataFrame) -> DataFrame:
        for name, values in dimensions.items():
            df = df.withColumn(name, explode(lit(list(values))))
        return df

    day_window = Window.partitionBy("day").orderBy("minute")
    forward_flows = array(
        *[lead("flows", lag).over(day_window) for lag in dimensions["lag_minutes"]]
    )
    minutes = explode_combinations(
        _dense_minute_flows(trades, tiers).withColumn("later_flows", forward_flows)
    )
    lead_flow = element_at("flows", col("lead_tier"))
    follow_flow = element_at(get("later_flows", "lag_minutes"), col("follow_tier"))
    correlations = (
        minutes.filter(follow_flow.isNotNull())
        .groupBy(*dimensions)
        .agg(
            count("*").alias("pair_count"),
            correlation(lead_flow, follow_flow).alias("correlation"),
        )
    )
    combinations = explode_combinations(trades.sparkSession.range(1)).drop("id")
    return combinations.join(correlations, list(dimensions), "left").withColumn(
        "pair_count", null_to_zero("pair_count")
    )


def direction_autocorrelation(
    trades: DataFrame,
    lags: Sequence[int] = (1, 2, 4, 8, 16, 32, 64),
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Compute the autocorrelation of bar direction per market and lag (``lag_bars``).

    Large orders are split into many child orders, so the autocorrelation decays slowly (Lillo and
    Farmer). The higher it is, the further the CVD drifts without any new trading decision.
    """
    directions = build_market_bars(trades).select(*MARKET_KEYS, "time_us", "direction")
    numbered, _ = with_consecutive_row_number(directions, [*MARKET_KEYS, "time_us"])
    series = series_by_row_number(MARKET_KEYS, segment_rows)
    with_leads = with_bounded_window_columns(
        numbered,
        series,
        neighbour_columns(series, ["direction"], lags),
        ahead=max(lags),
    )

    def aggregate_lag(lag: int) -> Column:
        forward_direction = neighbour("direction", lag)
        return struct(
            lit(lag).alias("lag_bars"),
            count(forward_direction).alias("pair_count"),
            correlation(col("direction"), forward_direction).alias("correlation"),
        )

    return (
        with_leads.groupBy(*MARKET_KEYS)
        .agg(array(*map(aggregate_lag, lags)).alias("lags"))
        .select(*MARKET_KEYS, inline("lags"))
    )
