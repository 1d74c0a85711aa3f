"""Tests for raw field parsing and timestamp arithmetic."""

from datetime import date, datetime, timedelta

from newstide.functions import times
from newstide.functions.parsing import clock_time, decimal_number, whole_number
from tests.frames import evaluate_expression

# This local time does not exist in the session time zone because it falls in the daylight saving gap.
DST_GAP_TIMESTAMP = datetime(2016, 3, 13, 2, 30, 0, 1)
PRE_EPOCH_TIMESTAMP = datetime(1969, 12, 31, 23, 59, 59, 999_999)


def test_integer_parsing(spark):
    valid_cases = {
        "12": 12,
        "+12": 12,
        "-1.00": -1,
        "1e+05": 100_000,
        "1200E-2": 12,
        "5.020000003e+09": 5_020_000_003,
        "0e99": 0,
        "9007199254740993.0": 2**53 + 1,
        "-9223372036854775808": -(2**63),
    }
    invalid_inputs = [
        "",
        ".",
        "-",
        "e5",
        "NA",
        "2.5",
        "1.2k",
        "1e-1",
        "1e19",
        "0x1F",
        "١٢",
        None,
    ]
    invalid_inputs += [
        "9223372036854775808",
        f"1.{'0' * 40}1",
        "1e99999999999999999999",
    ]
    assert evaluate_expression(spark, whole_number("value"), valid_cases) == list(
        valid_cases.values()
    )
    assert set(evaluate_expression(spark, whole_number("value"), invalid_inputs)) == {
        None
    }


def test_decimal_parsing(spark):
    inputs = ["-0.25", ".5", "2e-3", "0,25", "NaN", "Infinity", "1e999", "1d", "0x1p3"]
    assert evaluate_expression(spark, decimal_number("value"), inputs) == [
        -0.25,
        0.5,
        0.002,
        *[None] * 6,
    ]


def test_timestamp_parsing(spark):
    inputs = [
        "2016-03-13 02:30:00",
        "2016-02-30 10:00:00",
        "2016-01-01 24:00:00",
        "2016-01-01",
    ]
    inputs += ["2016-1-1 10:00:00", "2016-01-01T10:00:00", "2016-01-01 10:00:60"]
    assert evaluate_expression(spark, clock_time("value"), inputs) == [
        datetime(2016, 3, 13, 2, 30),
        *[None] * 6,
    ]


def test_calendar_fields_ignore_session_time_zone(spark):
    def evaluate(expression):
        return evaluate_expression(
            spark,
            expression,
            [DST_GAP_TIMESTAMP, datetime(2024, 1, 5), None],
            "timestamp_ntz",
        )

    assert evaluate(times.publish_hour("value")) == [2, 0, None]
    assert evaluate(times.publish_weekday("value")) == [7, 5, None]
    assert evaluate(times.weekday_name(times.publish_weekday("value"))) == [
        "Sunday",
        "Friday",
        None,
    ]
    assert evaluate(times.publish_month("value")) == [
        date(2016, 3, 1),
        date(2024, 1, 1),
        None,
    ]


def test_time_buckets_are_exact_before_and_after_epoch(spark):
    timestamps = [DST_GAP_TIMESTAMP, PRE_EPOCH_TIMESTAMP]
    bucket_width = timedelta(minutes=20)
    expected_micros = [
        times.to_micros(timestamp - datetime(1970, 1, 1)) for timestamp in timestamps
    ]
    assert (
        evaluate_expression(
            spark, times.epoch_micros("value"), timestamps, "timestamp_ntz"
        )
        == expected_micros
    )
    bucket_start = times.time_bucket_start(
        times.time_bucket("value", bucket_width), bucket_width
    )
    expected_starts = [datetime(2016, 3, 13, 2, 20), datetime(1969, 12, 31, 23, 40)]
    assert (
        evaluate_expression(spark, bucket_start, timestamps, "timestamp_ntz")
        == expected_starts
    )
