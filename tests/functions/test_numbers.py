"""Tests for casts, time functions and array medians."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, TimestampNTZType

from firstlight.functions.arrays import array_median
from firstlight.functions.casts import to_number, format_timestamp
from firstlight.functions.clock import (
    parse_epoch_seconds,
    format_epoch_seconds,
    has_plausible_event_time,
    count_whole_periods,
)
from tests.support.compare import evaluate
from tests.support.tables import make_df, midnight_timestamp

TEXT_FIELD = StructField("raw", StringType())


def test_to_number_returns_null_for_invalid_strings(spark):
    float_cases = {
        " 12 ": 12.0,
        "1e3": 1000.0,
        "NaN": None,
        "7d": None,
        "": None,
        "n/a": None,
    }
    assert (
        evaluate(spark, to_number(TEXT_FIELD, "float"), "raw string", float_cases)
        == float_cases
    )
    int_cases = {
        " 2 ": 2,
        "-1": -1,
        "1.5": None,
        "true": None,
        "9" * 20: None,
        None: None,
    }
    assert (
        evaluate(spark, to_number(TEXT_FIELD, "int"), "raw string", int_cases)
        == int_cases
    )


def test_to_number_casts_booleans_to_integers(spark):
    expected = {True: 1, False: 0, None: None}
    field = StructField("raw", BooleanType())
    assert evaluate(spark, to_number(field, "int"), "raw boolean", expected) == expected


def test_format_timestamp_truncates_fractional_seconds(spark):
    expected = {
        datetime(2017, 2, 7, 1, 2, 3, 999_999): "2017-02-07 01:02:03",
        None: None,
    }
    field = StructField("raw", TimestampNTZType())
    assert (
        evaluate(spark, format_timestamp(field), "raw timestamp_ntz", expected)
        == expected
    )


def test_format_epoch_seconds_uses_utc_and_returns_null_on_overflow(spark):
    expected = {
        1487160064.0: "2017-02-15 12:01:04",
        0.0: "1970-01-01 00:00:00",
        2.0**70: None,
    }
    assert (
        evaluate(spark, format_epoch_seconds("raw"), "raw float", expected) == expected
    )


def test_parse_epoch_seconds_rejects_invalid_dates_and_other_formats(spark):
    invalid = [
        "0000-00-00 00:00:00",
        "2017-02-30 00:00:00",
        "2017-02-15T12:00:00",
        "2017-02-15",
        "",
    ]
    expected = {"2017-02-15 12:00:00": 1487160000, **dict.fromkeys(invalid)}
    assert (
        evaluate(spark, parse_epoch_seconds("raw"), "raw string", expected) == expected
    )


def test_count_whole_periods_matches_floor_division(spark):
    expected = {
        value: value // 3600
        for value in (-(2**63), -3601, -1, 0, 3599, 3600, 2**63 - 1)
    }
    assert (
        evaluate(spark, count_whole_periods(F.col("raw"), 3600), "raw bigint", expected)
        == expected
    )


def test_plausible_event_time_boundaries(spark):
    start = midnight_timestamp("2017-02-10")
    event_times = [
        start - 7 * 86400 - 1,
        start - 7 * 86400,
        start + 86399,
        start + 86400,
        None,
    ]
    reports = make_df(
        spark, "pt string, up_time bigint", [("2017-02-10", ts) for ts in event_times]
    )
    assert [
        row.up_time for row in reports.where(has_plausible_event_time(7)).collect()
    ] == event_times[1:3]


def test_array_median(spark):
    df = make_df(
        spark, "raw array<bigint>", [([],), ([5],), ([9, 0, 2],), ([4, 1, 9, 1],)]
    )
    assert [row[0] for row in df.select(array_median("raw")).collect()] == [
        None,
        5,
        2,
        2.5,
    ]
