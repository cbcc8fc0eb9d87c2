"""Edge case tests for column expressions. The malformed strings are synthetic."""

import math

import pytest
from pyspark.sql.functions import col, unix_date

from tapemill.functions import clock, parsing
from tapemill.functions.clock import DAY, HOUR, MILLISECOND, SECOND
from tapemill.functions.numeric import round_to
from tapemill.functions.tiers import DOLLAR_TIERS, SIZE_TIERS, Tiers
from tests.compare import assert_rows_equal
from tests.tapes import T0, create_df

LEAST, GREATEST = -(2**63), 2**63 - 1


def check(spark, data_type, column_fn, cases):
    df = create_df(spark, f"number bigint, value {data_type}", enumerate(cases))
    assert_rows_equal(
        df.select("number", column_fn(col("value"))), enumerate(cases.values())
    )


def test_floor_time_rounds_negatives_down_without_overflow(spark):
    cases = {
        0: 0,
        999: 0,
        1000: 1000,
        -1: -1000,
        -1000: -1000,
        GREATEST: GREATEST - 807,
        LEAST: None,
        None: None,
    }
    check(spark, "bigint", lambda ts: clock.floor_time(ts, MILLISECOND), cases)


def test_days_and_hours_are_in_utc(spark):
    check(
        spark,
        "bigint",
        lambda ts: unix_date(clock.utc_day(ts)),
        {-1: -1, 0: 0, DAY - 1: 0, DAY: 1},
    )
    check(spark, "bigint", clock.hour_of_day, {-1: 23, T0: 0, T0 + 13 * HOUR: 13})


def test_millisecond_text_supports_years_1_to_9999(spark):
    cases = {
        -1: "1969-12-31 23:59:59.999",
        T0 + 7_010_999: "2022-01-02 00:00:07.010",
        -62_135_596_800 * SECOND: "0001-01-01 00:00:00.000",
        -62_135_596_800 * SECOND - 1: None,
        253_402_300_800 * SECOND - 1: "9999-12-31 23:59:59.999",
        253_402_300_800 * SECOND: None,
        LEAST: None,
    }
    check(spark, "bigint", clock.millisecond_text, cases)


def test_integers_are_parsed_strictly(spark):
    valid_cases = {" +12 ": 12, "-0": 0, "007": 7, str(LEAST): LEAST}
    invalid_inputs = [
        "",
        " ",
        "1.0",
        "1e3",
        "\t4",
        "4\n",
        "٣",
        "1 2",
        str(GREATEST + 1),
        None,
    ]
    check(
        spark,
        "string",
        parsing.parse_integer,
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_finite_numbers_are_parsed_strictly(spark):
    valid_cases = {" 1.5 ": 1.5, ".5": 0.5, "5.": 5.0, "-2E-1": -0.2}
    invalid_inputs = [
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "$12.5",
        "1,25",
        ".",
        "e5",
        "",
    ]
    check(
        spark,
        "string",
        parsing.parse_finite,
        valid_cases | dict.fromkeys(invalid_inputs),
    )
    check(
        spark,
        "string",
        parsing.parse_double,
        valid_cases | {"NaN": math.nan, "-inf": -math.inf, "x": None},
    )


def test_parse_flag_ignores_case_and_padding(spark):
    check(
        spark,
        "string",
        parsing.parse_flag,
        {" TRUE ": True, "y": True, "0": False, "No": False, "n/a": None},
    )


def test_parse_iso_time_normalizes_offsets_to_utc(spark):
    valid_cases = {
        "2022-01-02T00:00:00Z": T0,
        "2022-01-02T05:30:00.5+05:30": T0 + 500_000,
        "2022-01-01T19:00:00-05:00": T0,
    }
    invalid_inputs = [
        "2022-01-02T00:00:00",
        "2022-01-02T25:00:00Z",
        "2022-02-30T00:00:00Z",
        "2022-01-02T00:00:00+25:00",
        "",
    ]
    check(
        spark,
        "string",
        parsing.parse_iso_time,
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_staged_time_rounds_fractional_seconds_without_carry(spark):
    milliseconds = {
        "07": 7000,
        "07.1": 7100,
        "07.1235": 7124,
        "07.123499": 7123,
        "07.0004": 7000,
        "59.9996": 59_000,
    }
    valid_cases = {
        f"2022-01-02 00:00:{text}": T0 + value * MILLISECOND
        for text, value in milliseconds.items()
    }
    invalid_inputs = [
        "",
        "NaT",
        "2022-01-02",
        "02/01/2022 00:00:00",
        "2022-02-30 00:00:00",
        "2022-01-02 24:00:00",
        None,
    ]
    check(
        spark,
        "string",
        parsing.parse_staged_time,
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_round_to_rounds_half_away_from_zero_and_preserves_large_values(spark):
    cases = {
        0.125: 0.13,
        -0.125: -0.13,
        0.124: 0.12,
        1e300: 1e300,
        math.inf: math.inf,
        math.nan: math.nan,
        None: None,
    }
    check(spark, "double", lambda value: round_to(value, 2), cases)


def test_size_tiers_exclude_exactly_ten(spark):
    almost_one = 0.7 + 0.2 + 0.1
    assert almost_one < 1
    cases = {
        -3.0: 1,
        0.99999999: 1,
        almost_one: 2,
        5.0: 3,
        10.0: None,
        10.00000001: 4,
        math.nan: 4,
        None: None,
    }
    check(spark, "double", SIZE_TIERS.label, cases)


def test_dollar_tiers_are_contiguous(spark):
    check(
        spark,
        "double",
        DOLLAR_TIERS.label,
        {999.0: 1, 1000.0: 2, 9999.0: 3, 10_000.0: 4},
    )


@pytest.mark.parametrize("bounds", [(), (5.0, 1.0), (1.0, 1.0)])
def test_tier_bounds_must_be_strictly_increasing(bounds):
    with pytest.raises(ValueError):
        Tiers(bounds)
