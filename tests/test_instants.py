from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from flagpost.functions.instants import (
    format_instant,
    parse_timestamp,
    utc_day,
    utc_hour,
    utc_week,
)
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

VALID_TIMESTAMPS = [
    "2024-03-01T09:05:00Z",
    "2024-03-01t09:05:00z",
    "2024-03-01T09:05:00.25Z",
    "2024-03-01T09:05:00.123456789012Z",
    "2024-03-01T00:05:00+05:30",
    "2024-02-29T23:05:00.5-08:00",
    "2024-03-01T09:05:00-00:30",
    "2024-03-01T09:05:00+23:59",
    "1500-01-01T00:00:00Z",
]
INVALID_TIMESTAMPS = [
    *[
        "",
        "3 days ago",
        "now",
        "2024-03-01",
        "2024-03-01T09:05:00",
        "2024-03-01 09:05:00Z",
        "2024-3-1T9:05:00Z",
    ],
    *[
        "2023-02-29T09:05:00Z",
        "2024-13-01T09:05:00Z",
        "2024-03-01T24:00:00Z",
        "2024-03-01T09:05:00+24:00",
    ],
    *[
        "2024-03-01T09:05:00+0530",
        "2024-03-01T09:05:00.Z",
        " 2024-03-01T09:05:00Z",
        "2024-03-01T09:05:00Z\n",
        None,
    ],
]


def test_parse_timestamp_accepts_only_rfc_3339(spark):
    input_df = spark.createDataFrame(
        [(value,) for value in VALID_TIMESTAMPS + INVALID_TIMESTAMPS], "text string"
    )
    expected = {
        value: datetime.fromisoformat(value.upper()) for value in VALID_TIMESTAMPS
    } | dict.fromkeys(INVALID_TIMESTAMPS)
    assert (
        dict(
            collect_sorted_rows(input_df.select("text", parse_timestamp(F.col("text"))))
        )
        == expected
    )


def test_leap_second_rolls_over_to_next_second(spark):
    expected = {
        "2016-12-31T23:59:60Z": datetime(2017, 1, 1, tzinfo=UTC),
        "2015-06-30T15:59:60.5-08:00": datetime(
            2015, 7, 1, microsecond=500_000, tzinfo=UTC
        ),
        **dict.fromkeys(
            [
                "2016-12-30T23:59:60Z",
                "2016-12-31T23:59:60+01:00",
                "2016-12-31T23:59:61Z",
            ]
        ),
    }
    input_df = spark.createDataFrame([(value,) for value in expected], "text string")
    assert (
        dict(
            collect_sorted_rows(input_df.select("text", parse_timestamp(F.col("text"))))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("instant", "monday"),
    [
        (datetime(2024, 3, 10, 2, 30, 0, 999999, UTC), date(2024, 3, 4)),
        (datetime(2024, 3, 11, tzinfo=UTC), date(2024, 3, 11)),
        (datetime(2024, 11, 3, 4, 45, tzinfo=UTC), date(2024, 10, 28)),
        (datetime(1969, 12, 31, 23, 59, 59, 500000, UTC), date(1969, 12, 29)),
    ],
)
def test_truncation_and_formatting_use_utc(spark, instant, monday):
    result_df = spark.range(1).select(
        [func(F.lit(instant)) for func in (utc_hour, utc_day, utc_week, format_instant)]
    )
    expected_hour = instant.replace(minute=0, second=0, microsecond=0)
    assert collect_sorted_rows(result_df) == [
        (expected_hour, instant.date(), monday, instant.strftime("%Y-%m-%dT%H:%M:%SZ"))
    ]
