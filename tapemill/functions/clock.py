"""Arithmetic on timestamps stored as epoch microseconds.

All functions use integer arithmetic in UTC, so results do not depend on the session time zone, and
invalid timestamps (negative, zero or close to the 64-bit limits) never raise an error.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    sequence,
    try_add,
    try_subtract,
    when,
)

from tapemill.functions.numeric import as_column

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def day_start(day: date) -> int:
    """Return the start of a UTC day in epoch microseconds."""
    return (day - date(1970, 1, 1)).days * DAY


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or decimals without floating-point error, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def period_index(micros: Column | str, width: int) -> Column:
    """Return the index of the timestamp's epoch-aligned period of ``width``; negative timestamps also round down."""
    micros = as_column(micros)
    return integer_divide(micros, width) - (micros % width < 0).cast("long")


def floor_time(micros: Column | str, width: int) -> Column:
    """Floor the timestamp to the start of its epoch-aligned period of ``width``; null if below the 64-bit range."""
    micros = as_column(micros)
    return try_subtract(micros, pmod(micros, lit(width)))


def utc_day(micros: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_index(micros, DAY).cast("int"))


def hour_of_day(micros: Column | str) -> Column:
    """Return the UTC hour of the timestamp, from 0 to 23."""
    return pmod(period_index(micros, HOUR), lit(24)).cast("int")


def exceeds_time_gap(end_us: Column | str, start_us: Column | str, gap: int) -> Column:
    """Check whether ``end_us`` is more than ``gap`` (non-negative) after ``start_us``; false if either is null."""
    return coalesce(
        as_column(end_us) > try_add(as_column(start_us), lit(gap)), lit(False)
    )


def minutes_of_day(day_us: Column | str) -> Column:
    """Return an array of the start timestamps of all 1440 minutes in the day beginning at ``day_us``."""
    day_us = as_column(day_us)
    return sequence(
        day_us, try_add(day_us, lit(DAY - MINUTE)), lit(MINUTE).cast("long")
    )


def millisecond_text(micros: Column | str) -> Column:
    """Format the timestamp as UTC ``yyyy-MM-dd HH:mm:ss.SSS``, rounding down; null outside the years 1 to 9999."""
    micros = as_column(micros)

    def format_field(unit: int, parent_unit: int, length: int) -> Column:
        return lpad(
            integer_divide(pmod(micros, lit(parent_unit)), unit).cast("string"),
            length,
            "0",
        )

    time_of_day = concat_ws(
        ":",
        format_field(HOUR, DAY, 2),
        format_field(MINUTE, HOUR, 2),
        format_field(SECOND, MINUTE, 2),
    )
    formatted = concat(
        utc_day(micros).cast("string"),
        lit(" "),
        time_of_day,
        lit("."),
        format_field(MILLISECOND, SECOND, 3),
    )
    return when(
        micros.between(day_start(date.min), day_start(date.max) + DAY - 1), formatted
    )
