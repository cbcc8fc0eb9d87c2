"""Equal-volume slices per market and day, and their order flow imbalance (VPIN)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, when

from tapemill.functions.clock import utc_day, integer_divide
from tapemill.functions.numeric import SIZE_DECIMALS, sum_if
from tapemill.functions.sides import is_buy
from tapemill.operators.bars import build_market_bars
from tapemill.operators.series import Series, with_running_totals
from tapemill.operators.trades import MARKET_KEYS, MARKET_DAY_KEYS

# Scale amounts by this power of two so that summing them as doubles cannot overflow.
_DOWNSCALE_FACTOR = 2.0**-64


def volume_slices(trades: DataFrame, slices: int = 50) -> DataFrame:
    """Split each market's day into ``slices`` equal-volume slices and compute the buy share of each.

    Trades in the same millisecond all go to the slice where they start, so a large bar may skip slice numbers.
    Amounts are summed as decimals because floating-point error could move a bar across a slice boundary. If a day's
    total overflows the decimal type, which requires a corrupt amount near 1e27, that day falls back to doubles.
    """
    precision = 37 - len(str(slices))
    decimal_type = f"decimal({precision}, {SIZE_DECIMALS})"
    extra_aggs = [
        F.sum(col("amount").try_cast(decimal_type)).alias("exact_size"),
        F.sum(col("amount") * _DOWNSCALE_FACTOR).alias("rough_size"),
        F.min("timestamp").alias("first_us"),
        F.max("timestamp").alias("last_us"),
        sum_if(is_buy(), "amount").alias("bought"),
    ]
    bars = build_market_bars(trades, extra_aggs).withColumn("day", utc_day("time_us"))
    totals = {"so_far": "exact_size", "rough_so_far": "rough_size"}
    bars = with_running_totals(
        bars,
        Series(MARKET_DAY_KEYS),
        totals,
        final={"whole": "so_far", "rough_whole": "rough_so_far"},
    )
    cum_size, bar_size, day_total = (
        col(name).try_cast(decimal_type) for name in ("so_far", "exact_size", "whole")
    )
    overflows = (
        col("rough_whole")
        > 0.99 * 10.0 ** (precision - SIZE_DECIMALS) * _DOWNSCALE_FACTOR
    )
    slice_no = when(
        overflows,
        floor(slices * (col("rough_so_far") - col("rough_size")) / col("rough_whole")),
    )
    slice_no = slice_no.when(
        day_total > 0,
        integer_divide(
            (cum_size - bar_size).try_cast(decimal_type) * slices, day_total
        ),
    ).otherwise(0)
    return bars.groupBy(
        *MARKET_DAY_KEYS, least(slice_no, lit(slices - 1)).cast("int").alias("slice_no")
    ).agg(
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.sum("sum_size").alias("volume"),
        (F.sum("sum_size_usd") / F.sum("sum_size")).alias("vwap"),
        (F.sum("bought") / F.sum("sum_size")).alias("buy_share"),
    )


def compute_vpin(trades: DataFrame, slices: int = 50) -> DataFrame:
    """Compute ``vpin`` per slice: absolute order imbalance divided by volume over the market's trailing ``slices``.

    This is the flow toxicity measure of Easley, López de Prado and O'Hara, using the recorded trade sides. It is
    near 1 when every slice is all buys or all sells, even if the net change in CVD is zero.
    """
    window = (
        Window.partitionBy(*MARKET_KEYS)
        .orderBy("first_us")
        .rowsBetween(1 - slices, Window.currentRow)
    )
    imbalance = F.abs(2 * col("buy_share") - 1) * col("volume")
    return volume_slices(trades, slices).select(
        *MARKET_DAY_KEYS,
        "slice_no",
        "last_us",
        count("*").over(window).alias("window_slices"),
        (F.sum(imbalance).over(window) / F.sum("volume").over(window)).alias("vpin"),
    )
