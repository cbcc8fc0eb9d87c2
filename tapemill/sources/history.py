"""The legacy tape schema: string columns, ``size`` for the amount, ISO timestamps and a liquidation flag."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapemill.functions.clock import MILLISECOND, floor_time
from tapemill.functions.evaluation import with_computed
from tapemill.functions.parsing import parse_finite, parse_flag, parse_iso_time
from tapemill.functions.sides import direction, is_buy


def _with_parsed_columns(history: DataFrame) -> DataFrame:
    numeric_columns = {name: parse_finite(name) for name in ("price", "size")}
    return with_computed(
        history,
        numeric_columns
        | {"time_us": parse_iso_time("time"), "forced": parse_flag("liquidation")},
    )


def to_typed_history(history: DataFrame) -> DataFrame:
    """Convert every row to a typed trade: millisecond time, buy flag, numeric values, notional and boolean flag."""
    return _with_parsed_columns(history).select(
        "id",
        "market",
        floor_time("time_us", MILLISECOND).alias("time_us"),
        is_buy().cast("int").alias("side"),
        "price",
        "size",
        (col("price") * col("size")).alias("size_usd"),
        col("forced").alias("liquidation"),
    )


def clean_history(history: DataFrame) -> DataFrame:
    """Deduplicate rows from overlapping pages and keep trades with a market, a timestamp and a positive size.

    ``time_us`` keeps microsecond precision, and ``forced`` is null where the flag cannot be parsed.
    """
    valid_trades = (
        _with_parsed_columns(history.distinct())
        .dropna(subset=["market", "time_us"])
        .filter(col("size") > 0)
    )
    return valid_trades.select(
        "market",
        "id",
        "time_us",
        direction().alias("direction"),
        "price",
        "size",
        "forced",
    )
