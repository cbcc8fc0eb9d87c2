"""Gap detection: missing trade IDs, and periods in which an exchange has no trades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    stack,
    struct,
    try_subtract,
    when,
)

from tapemill.functions.clock import MINUTE, exceeds_time_gap, period_index
from tapemill.functions.numeric import sum_if
from tapemill.operators.numbering import (
    SEGMENT_ROWS,
    series_by_row_number,
    with_monotonic_row_number,
)
from tapemill.operators.series import with_running_totals
from tapemill.operators.staging import broadcast_if_small, materialize
from tapemill.operators.trades import MARKET_KEYS, TRADE_KEYS, all_not_null

_WORD_BITS = 6


def _build_id_bitmaps(trades: DataFrame, backfill_trades: DataFrame) -> DataFrame:
    """Build bitmaps of existing (``held``) and backfilled (``supplied``) IDs per market and 64-ID ``word``."""
    empty_bitmap = lit(0).cast("long")
    id_mask = call_function(
        "shiftleft", lit(1).cast("long"), col("id").bitwiseAND(63).cast("int")
    )

    def select_bitmaps(
        df: DataFrame, existing_bits: Column, backfill_bits: Column
    ) -> DataFrame:
        word_index = shiftright("id", _WORD_BITS).alias("word")
        keyed_df = df.filter(all_not_null(*TRADE_KEYS))
        return keyed_df.select(
            *MARKET_KEYS,
            word_index,
            existing_bits.alias("held"),
            backfill_bits.alias("supplied"),
        )

    combined = select_bitmaps(trades, id_mask, empty_bitmap).union(
        select_bitmaps(backfill_trades, empty_bitmap, id_mask)
    )
    return combined.groupBy("word", *MARKET_KEYS).agg(
        *[bit_or(name).alias(name) for name in ("held", "supplied")]
    )


def find_missing_id_ranges(
    trades: DataFrame, backfill_trades: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Find the ID ranges missing between each market's trades, and count the IDs that ``backfill_trades`` recover.

    IDs are sequential, so they are shuffled as bitmaps, 64 per row. Only recovered IDs and the boundaries of
    each run of existing IDs are unpacked. A range is never exploded into rows, so it can span
    billions of IDs.
    """
    existing_bits = col("held")
    bitmaps = with_running_totals(
        with_monotonic_row_number(
            _build_id_bitmaps(trades, backfill_trades), [*MARKET_KEYS, "word"]
        ),
        series_by_row_number(MARKET_KEYS, segment_rows),
        {"held_through": bit_count(existing_bits)},
    )
    bitmaps = bitmaps.withColumns(
        {
            "starts": existing_bits.bitwiseAND(
                bitwise_not(shiftleft(existing_bits, 1))
            ),
            "ends": existing_bits.bitwiseAND(
                bitwise_not(shiftrightunsigned(existing_bits, 1))
            ),
            "recovered": col("supplied").bitwiseAND(bitwise_not(existing_bits)),
        }
    )
    role_structs = [
        struct(lit(r).alias("role"), col(r).alias("bits"))
        for r in ("starts", "ends", "recovered")
    ]
    markers = bitmaps.select("*", inline(array(*role_structs))).filter(col("bits") != 0)
    markers = markers.withColumn("bit", explode(lit(list(range(64))))).filter(
        bit_get("bits", "bit") == 1
    )

    # Key each gap by the number of existing IDs below it, which groups its two boundaries with its recovered IDs.
    preceding_count = col("held_through") - bit_count(
        call_function("shiftrightunsigned", existing_bits, col("bit"))
    )
    trade_id = shiftleft("word", _WORD_BITS) + col("bit")
    role = col("role")
    gaps = markers.groupBy(
        (preceding_count + (role == "ends").cast("int")).alias("gap"), *MARKET_KEYS
    ).agg(
        F.max(when(role == "ends", trade_id)).alias("below"),
        F.max(when(role == "starts", trade_id)).alias("above"),
        count_if(role == "recovered").alias("recovered_count"),
    )
    return gaps.filter(exceeds_time_gap("above", "below", 1)).select(
        *MARKET_KEYS,
        (col("below") + 1).alias("first_missing"),
        (col("above") - 1).alias("last_missing"),
        try_subtract(col("above") - 1, "below").alias("missing_count"),
        "recovered_count",
    )


def find_exchange_time_gaps(
    trades: DataFrame, threshold_us: int = 5 * MINUTE, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Find gaps longer than ``threshold_us`` microseconds between consecutive trades on an exchange.

    ``other_trades`` counts trades on other exchanges strictly inside the gap: a high count suggests an outage, a low
    one a quiet market. No gap fits inside a time bucket of the threshold's width, so trades are pre-aggregated into
    such buckets, and only buckets containing a gap boundary are counted at microsecond granularity.
    """
    trade_times = trades.filter(all_not_null("exchange", "timestamp")).select(
        "exchange", "timestamp", period_index("timestamp", threshold_us).alias("cell")
    )
    buckets = trade_times.groupBy("cell", "exchange").agg(
        F.min("timestamp").alias("end_us"), F.max("timestamp").alias("last_us")
    )
    candidate_gaps = buckets.withColumn(
        "start_us", lag("last_us").over(Window.partitionBy("exchange").orderBy("cell"))
    )
    gap_keys = ["exchange", "start_us", "end_us"]
    gaps = materialize(
        candidate_gaps.filter(
            exceeds_time_gap("end_us", "start_us", threshold_us)
        ).select(gap_keys)
    )

    boundaries = gaps.select(
        "*",
        stack(lit(2), "start_us", lit(-1), col("end_us") - 1, lit(1)).alias(
            "timestamp", "sign"
        ),
    )
    boundary_buckets = boundaries.select(
        period_index("timestamp", threshold_us).alias("cell"),
        lit(True).alias("at_edge"),
    )
    flagged = trade_times.join(
        broadcast_if_small(boundary_buckets.distinct()), "cell", "left"
    )
    counts = flagged.groupBy("cell", when(col("at_edge"), col("timestamp"))).agg(
        F.min("timestamp").alias("timestamp"), count("*").alias("trades")
    )
    timeline = counts.select("timestamp", "trades").unionByName(
        boundaries, allowMissingColumns=True
    )
    # Count rows have a null sign, so they sort before boundary rows with the same timestamp.
    numbered = with_monotonic_row_number(timeline, ["timestamp", "sign"])
    running_counts = with_running_totals(
        numbered, series_by_row_number([], segment_rows), {"trades_so_far": "trades"}
    )
    count_in_gap = sum_if(
        col("trades_so_far").isNotNull(), col("sign") * col("trades_so_far")
    )
    return (
        running_counts.filter(col("sign").isNotNull())
        .groupBy(gap_keys)
        .agg(count_in_gap.alias("other_trades"))
    )
