"""Mean, standard deviation and z-score of a running total, without shuffling its series into one task.

Within a segment, the running total is the segment's local running total plus a constant offset. Statistics
are therefore computed per segment, then shifted and merged with the pairwise update of Chan, Golub and
LeVeque, which avoids the precision loss of the naive sum-of-squares formula.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, first, last, sqrt, try_divide, var_pop, when

from tapemill.functions.numeric import as_column, null_to_zero, sum_columns
from tapemill.operators.series import Series

# Besides the sum of the values, segment statistics include the row count and the running total's
# mean, sum of squared deviations from that mean, minimum and maximum.
MOMENT_COLUMNS = ("row_count", "level_mean", "level_squares", "level_low", "level_high")
# The mean and standard deviation used to compute z-scores.
SCALE_COLUMNS = ("level_mean", "level_deviation")


def compute_segment_stats(
    df: DataFrame, series: Series, value_col: str, *extra_aggregates: Column
) -> DataFrame:
    """Compute statistics per segment of a segmented DataFrame, starting each running total of ``value_col`` at 0."""
    local_totals_df = df.withColumn("_level", F.sum(value_col).over(series.in_segment))
    return series.summarize(
        local_totals_df,
        F.sum(value_col).alias(value_col),
        F.count("*").alias("row_count"),
        avg("_level").alias("level_mean"),
        (var_pop("_level") * F.count("*")).alias("level_squares"),
        F.min("_level").alias("level_low"),
        F.max("_level").alias("level_high"),
        *extra_aggregates,
    )


def apply_segment_offsets(
    stats_df: DataFrame, series: Series, value_col: str
) -> DataFrame:
    """Add each segment's opening and closing totals, and shift its mean, min and max by the opening total."""
    offsets_df = stats_df.withColumn(
        "level_open", null_to_zero(F.sum(value_col).over(series.earlier_segments))
    )
    return offsets_df.withColumns(
        {
            name: col("level_open") + col(name)
            for name in ("level_mean", "level_low", "level_high")
        }
        | {"level_close": col("level_open") + col(value_col)}
    )


def accumulate_segment_stats(
    stats_df: DataFrame, series: Series, value_col: str
) -> DataFrame:
    """Convert per-segment moments to cumulative moments, from the start of the series through each segment.

    ``level_deviation`` is the sample standard deviation: null for a single row, and exactly 0 for a
    constant running total.
    """
    count = col("row_count")
    mean = col("level_mean")
    prior_window = series.earlier_segments
    cumulative_window = series.over_segments
    prior_count = F.sum(count).over(prior_window)
    delta = mean - F.sum(count * mean).over(prior_window) / prior_count
    between_sum_squares = null_to_zero(
        delta * delta * count * prior_count / (count + prior_count)
    )
    shifted_df = apply_segment_offsets(stats_df, series, value_col).withColumn(
        "_between", between_sum_squares
    )
    cumulative_df = shifted_df.withColumns(
        {
            "row_count": F.sum(count).over(cumulative_window),
            "level_mean": F.sum(count * mean).over(cumulative_window)
            / F.sum(count).over(cumulative_window),
            "level_squares": F.sum(col("level_squares") + col("_between")).over(
                cumulative_window
            ),
            "level_low": F.min("level_low").over(cumulative_window),
            "level_high": F.max("level_high").over(cumulative_window),
        }
    )
    is_constant = col("level_high") - col("level_low") == 0
    stddev = when(is_constant, 0.0).otherwise(
        sqrt(try_divide("level_squares", count - 1))
    )
    return cumulative_df.withColumn("level_deviation", when(count > 1, stddev)).drop(
        "_between"
    )


def z_score(value: Column | str) -> Column:
    """Standardize ``value`` by ``level_mean`` and ``level_deviation``; return null if the latter is zero or null."""
    return try_divide(as_column(value) - col("level_mean"), "level_deviation")


def scale_columns_over(window: WindowSpec) -> dict[str, Column]:
    """Return ``level_mean`` and ``level_deviation`` from the last row of cumulative statistics in ``window``."""
    return {name: last(name).over(window) for name in SCALE_COLUMNS}


def compute_offsets_and_scale(
    stats_df: DataFrame, series: Series, totals: Collection[str], window: WindowSpec
) -> DataFrame:
    """Compute each segment's opening ``totals``, and its series' mean and standard deviation through ``window``.

    ``stats_df`` holds cumulative moments and each segment's sum of every total; ``window`` is applied to it.
    """
    opening_totals = {
        name: F.sum(name).over(series.earlier_segments) for name in totals
    }
    return stats_df.withColumns(opening_totals | scale_columns_over(window))


def apply_offsets_and_scale(
    df: DataFrame,
    series: Series,
    seed_df: DataFrame,
    totals: Collection[str],
    scored_col: str,
) -> DataFrame:
    """Convert the ``totals`` columns to running totals and add ``z``, the z-score of ``scored_col``."""
    running_totals = {name: F.sum(name).over(series.in_segment) for name in totals}
    scale = {name: first(name).over(series.in_segment) for name in SCALE_COLUMNS}
    return (
        series.resume(df, seed_df, running_totals | scale)
        .withColumn("z", z_score(scored_col))
        .drop(*SCALE_COLUMNS)
    )


def with_running_totals_and_z_score(
    df: DataFrame, series: Series, totals: Mapping[str, Column | str], scored_col: str
) -> DataFrame:
    """Add running ``totals`` and ``z``, the z-score of the total ``scored_col`` over its entire series.

    The segment statistics and the final pass both need sorted segments, so they share one shuffle.
    """
    df = series.gather(series.cut(df)).withColumns(
        {name: as_column(value) for name, value in totals.items()}
    )
    other_sums = sum_columns(*[name for name in totals if name != scored_col])
    stats_df = compute_segment_stats(
        df, series, scored_col, *other_sums, *series.fillers(df, list(totals))
    )
    seed_df = compute_offsets_and_scale(
        accumulate_segment_stats(stats_df, series, scored_col),
        series,
        totals,
        series.all_segments,
    )
    return apply_offsets_and_scale(
        df, series, series.gather(seed_df), totals, scored_col
    )
