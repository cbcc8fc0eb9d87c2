"""Inventory the daily files to find missing days and trades stored in the wrong file."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    lag,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from tapemill.functions.clock import utc_day
from tapemill.functions.evaluation import with_computed
from tapemill.functions.numeric import sum_if, sum_columns
from tapemill.functions.parsing import DATE, parse_integer
from tapemill.sources.tape_files import field_text, is_trade_line, split_lines

# Daily files are named <exchange>_trades_<date>_<market type>.csv.gz.
_FILE_NAME_PATTERN = rf"([^/]+)_trades_({DATE})_[^/]*\z"


def _extract_file_name_part(group_index: int) -> Column:
    return nullif(regexp_extract("path", _FILE_NAME_PATTERN, group_index), lit(""))


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """Count each file's lines, trades, and trades that do not match the ``exchange`` or ``day`` in its name.

    A job that processes each file separately attributes mismatched trades to the wrong day or exchange.
    ``days_missing_before`` is the number of days without a file since the previous one whose path differs
    only in the date. Exchange and day are null if the file name does not match the expected pattern.
    """
    timestamp = when(is_trade_line(), parse_integer(field_text("timestamp")))
    parsed_lines = with_computed(split_lines(lines), {"timestamp": timestamp})
    trade_exchange = when(
        col("timestamp").isNotNull() & (field_text("exchange") != ""),
        field_text("exchange"),
    )
    counts = parsed_lines.groupBy(
        "path", trade_exchange.alias("venue"), utc_day("timestamp").alias("traded_on")
    ).agg(count("*").alias("line_count"), count("timestamp").alias("trade_count"))
    counts_with_metadata = counts.withColumns(
        {
            "exchange": _extract_file_name_part(1),
            "day": _extract_file_name_part(2).try_cast("date"),
        }
    )
    file_stats = counts_with_metadata.groupBy("path", "exchange", "day").agg(
        *sum_columns("line_count", "trade_count"),
        sum_if(col("traded_on") != col("day"), "trade_count").alias("other_day_trades"),
        sum_if(col("venue") != col("exchange"), "trade_count").alias(
            "other_venue_trades"
        ),
    )
    feed_window = Window.partitionBy(regexp_replace("path", DATE, "")).orderBy(
        "day", "path"
    )
    missing_days = datediff("day", lag("day").over(feed_window)) - 1
    return file_stats.withColumn("days_missing_before", greatest(missing_days, lit(0)))
