"""Strict string parsers for numbers, booleans and timestamps. Malformed input returns null instead of raising.

Spark's casts accept values that are invalid in a trade tape (``1d``, ``0x1p3``, tabs, dates without a time), so
each parser validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    rpad,
    substring,
    trim,
    unix_micros,
    when,
)

from tapemill.functions.clock import MILLISECOND, integer_divide
from tapemill.functions.numeric import as_column, is_finite

DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NOT_FINITE = r"(?i:nan|[+-]?inf(?:inity)?)"
_WALL_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Accepted boolean literals, in lowercase.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _matches_with_padding(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def is_decimal(text: Column | str) -> Column:
    """Check whether the text is a decimal number, allowing a sign, an exponent and surrounding spaces."""
    return _matches_with_padding(as_column(text), _DECIMAL)


def parse_integer(text: Column | str) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces."""
    text = as_column(text)
    return when(_matches_with_padding(text, _INTEGER), text.try_cast("long"))


def parse_finite(text: Column | str) -> Column:
    """Parse a decimal number as a finite double."""
    number = as_column(text).try_cast("double")
    return when(is_decimal(text) & is_finite(number), number)


def parse_double(text: Column | str) -> Column:
    """Parse a decimal number, NaN or infinity as a double."""
    text = as_column(text)
    return when(
        _matches_with_padding(text, f"{_DECIMAL}|{_NOT_FINITE}"),
        text.try_cast("double"),
    )


def parse_flag(text: Column | str) -> Column:
    """Parse a boolean, ignoring case and surrounding spaces."""
    normalized = lower(trim(as_column(text)))
    return when(normalized.isin(*TRUE_WORDS), True).when(
        normalized.isin(*FALSE_WORDS), False
    )


def parse_iso_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff]``, followed by ``Z`` or an offset, into epoch microseconds."""
    text = as_column(text)
    pattern = (
        rf"\A{DATE}T{_WALL_TIME}(?:\.[0-9]{{1,6}})?(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})\z"
    )
    return when(text.rlike(pattern), unix_micros(text.try_cast("timestamp")))


def parse_staged_time(text: Column | str) -> Column:
    """Parse a staged tape's UTC timestamp, ``yyyy-MM-dd HH:mm:ss[.fraction]``, into epoch microseconds.

    The fraction is rounded half up to milliseconds separately and never carries into the seconds:
    ``07.1235`` gives ``07.124`` and ``59.9996`` gives ``59.000``. Published series were built this way;
    the text time audit reports the affected trades.
    """
    text = as_column(text)
    whole_second = unix_micros(
        concat(substring(text, 1, 19), lit("Z")).try_cast("timestamp")
    )
    ten_thousandths = rpad(substring(text, 21, 4), 4, "0").try_cast("long")
    milliseconds = integer_divide(ten_thousandths + 5, 10) % 1000
    pattern = rf"\A{DATE} {_WALL_TIME}(?:\.[0-9]++)?\z"
    return when(text.rlike(pattern), whole_second + milliseconds * MILLISECOND)
