"""Recent order flow metrics with no look-ahead: a trailing z-score and an exponentially decayed CVD."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    sqrt,
    struct,
    try_add,
    try_divide,
    var_pop,
    when,
)

from tapemill.functions.clock import HOUR, MINUTE
from tapemill.functions.numeric import null_to_zero
from tapemill.operators.bars import tier_bars
from tapemill.operators.series import (
    SEGMENT,
    PartitionStrategy,
    Series,
    with_running_totals,
)

MIN_DEVIATION = 1e-6

_HALF_LIVES_PER_SEGMENT = 6
# After this many half-lives, even the largest double underflows to 0.
_HALF_LIVES_TO_ZERO = 2100


def _moments(prefix: str, level: Column, window: WindowSpec) -> dict[str, Column]:
    count = F.count(level).over(window)
    return {
        f"{prefix}_count": count,
        f"{prefix}_mean": null_to_zero(avg(level).over(window)),
        f"{prefix}_squares": null_to_zero(var_pop(level).over(window)) * count,
    }


def trailing_zscore(trades: DataFrame, width: int = HOUR) -> DataFrame:
    """Compute each tier's signed CVD and its z-score over a trailing window of ``width``, both bounds inclusive.

    Spark re-aggregates a sliding frame for every row, which is quadratic in the bars per window. With segments
    as long as the window, each window is instead a prefix (head) of the bar's segment plus a suffix (tail) of
    the previous one. Every bar is therefore duplicated one ``width`` later: a forward pass computes the moments
    of all prefixes, and a backward pass those of all suffixes. Both measure the CVD relative to the segment start
    to avoid precision loss on large totals. A task holds every bar twice in each of two sorts, so the segments
    are spread over all shuffle partitions.
    """
    is_copy, flow = col("is_echo"), col("flow")
    duplicated = tier_bars(trades).select(
        "tier", "time_us", "flow", explode(lit([False, True])).alias("is_echo")
    )
    duplicated = duplicated.withColumn(
        "time_us", try_add("time_us", is_copy.cast("long") * width)
    )
    series = Series(["tier"], span=width, placement=PartitionStrategy.SPREAD)
    bars = with_running_totals(
        duplicated.filter(col("time_us").isNotNull()),
        series,
        {"cvd": when(~is_copy, flow)},
    )

    forward_window = series.in_segment
    bars = bars.withColumn(
        "level", when(~is_copy, F.sum(when(~is_copy, flow)).over(forward_window))
    )
    bars = bars.withColumns(_moments("head", col("level"), forward_window))
    backward_window = Window.partitionBy(SEGMENT, "tier").orderBy(desc("time_us"))
    remaining_flow = F.sum(when(is_copy, flow)).over(
        backward_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bars = bars.withColumn("echo_level", when(is_copy, -null_to_zero(remaining_flow)))
    bars = bars.withColumns(_moments("tail", col("echo_level"), backward_window))

    count = col("head_count") + col("tail_count")
    mean_diff = col("tail_mean") - col("head_mean")
    tail_weight = col("tail_count") / count
    sum_squares = (
        col("head_squares")
        + col("tail_squares")
        + mean_diff * mean_diff * col("head_count") * tail_weight
    )
    stddev = sqrt(try_divide(sum_squares, count - 1))
    z = when(
        stddev >= MIN_DEVIATION,
        (col("level") - col("head_mean") - mean_diff * tail_weight) / stddev,
    )
    return bars.filter(~is_copy).select(
        "tier", "time_us", "cvd", count.alias("window_bars"), z.alias("z")
    )


def decaying_cvd(trades: DataFrame, half_life: int = 10 * MINUTE) -> DataFrame:
    """Compute each tier's running sum of flow at every bar, decayed exponentially with the given ``half_life``.

    Within a segment, flows are rescaled to their equivalent value at the segment start, which turns the
    recurrence into a plain running sum. Segments span only a few half-lives to prevent overflow.
    """
    series = Series(["tier"], span=_HALF_LIVES_PER_SEGMENT * half_life)
    scale_factor = F.pow(2.0, pmod("time_us", lit(series.span)) / half_life)
    bars = series.cut(tier_bars(trades).select("tier", "time_us", "flow"))
    bars = bars.withColumn("at_start", col("flow") * scale_factor)

    def add_decayed(acc: Column, prior_segment: Column) -> Column:
        elapsed_half_lives = (
            col(SEGMENT) - prior_segment[SEGMENT]
        ) * _HALF_LIVES_PER_SEGMENT
        return acc + prior_segment["at_start"] * F.pow(0.5, elapsed_half_lives)

    lookback_window = series.over_segments.rangeBetween(
        -_HALF_LIVES_TO_ZERO // _HALF_LIVES_PER_SEGMENT, -1
    )
    summaries = series.summarize(bars, F.sum("at_start").alias("at_start"))
    summaries = summaries.withColumn(
        "earlier", collect_list(struct(SEGMENT, "at_start")).over(lookback_window)
    )
    segment_offsets = summaries.select(
        SEGMENT, "tier", aggregate("earlier", lit(0.0), add_decayed).alias("at_start")
    )
    decayed = series.resume(
        bars,
        segment_offsets,
        {"decayed_cvd": F.sum("at_start").over(series.in_segment) / scale_factor},
    )
    return decayed.select("tier", "time_us", "flow", "decayed_cvd")
