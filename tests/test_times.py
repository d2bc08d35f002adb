"""Tests for parsing and arithmetic on dates and timezone-naive timestamps."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from candlelake.functions import times


def evaluate(spark, expression, inputs, input_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {input_type}")
    return dict(df.select("x", expression).collect())


def test_trading_session_bounds_are_inclusive_at_microsecond_precision(spark):
    sessions = {
        "08:59:59.999999": "AFTER_HOURS",
        "09:00:00": "MORNING",
        "11:30:00": "MORNING",
        "11:30:00.000001": "AFTER_HOURS",
        "13:00:00": "AFTERNOON",
        "14:44:59.999999": "AFTERNOON",
        "14:45:00": "ATC",
        "15:00:00": "ATC",
        "15:00:00.000001": "AFTER_HOURS",
    }
    expected = {
        datetime.fromisoformat(f"2024-03-10 {time_of_day}"): name
        for time_of_day, name in sessions.items()
    }
    expected[None] = None
    assert (
        evaluate(spark, times.trading_session("x"), expected, "timestamp_ntz")
        == expected
    )


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (
            times.read_time,
            {
                "2024-02-29": datetime(2024, 2, 29),
                "2024-03-10T02:30:00.25": datetime(2024, 3, 10, 2, 30, 0, 250_000),
                **dict.fromkeys(
                    ["2023-02-29", "2024-1-1", "2024", "2024-01-01 25:00:00", "now", ""]
                ),
                **dict.fromkeys(
                    ["2024-01-01T10:00:00Z", "2024-01-01 10:00", "2024-01-01\n"]
                ),
            },
        ),
        (
            times.read_day_first_time,
            {
                "1/2/2024": datetime(2024, 2, 1),
                "10/03/2024 02:30:00": datetime(2024, 3, 10, 2, 30),
                **dict.fromkeys(["31/2/2024", "2/13/2024", "2024-01-01", "1/2/24"]),
            },
        ),
        (
            times.read_epoch_or_time,
            {
                "1704067200": datetime(2024, 1, 1),
                "2024-01-02": datetime(2024, 1, 2),
                **dict.fromkeys(["1704067200.5", "9" * 18]),
            },
        ),
    ],
)
def test_timestamps_are_parsed_strictly(spark, read, expected):
    assert evaluate(spark, read(col("x")), expected) == expected


def test_timestamps_in_session_timezone_dst_gap_are_not_shifted(spark):
    gap_time = datetime(2024, 3, 10, 2, 44, 59, 999_999)
    floored = times.from_instant(
        times.to_instant(times.floor_time("x", timedelta(minutes=15)))
    )
    assert evaluate(spark, floored, [gap_time], "timestamp_ntz") == {
        gap_time: datetime(2024, 3, 10, 2, 30)
    }


def test_weekdays_between_matches_numpy_busday_count(spark):
    monday = date(2024, 1, 1)
    date_ranges = [
        (monday + timedelta(a), monday + timedelta(a + b))
        for a in range(7)
        for b in range(16)
    ]
    df = spark.createDataFrame(date_ranges, "first date, last date")
    for start_date, end_date, count in df.select(
        "*", times.weekdays_between("first", "last")
    ).collect():
        assert count == np.busday_count(start_date, end_date + timedelta(1))
