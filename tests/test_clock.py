"""Tests that wall-clock arithmetic is independent of the session time zone."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.types import DateType, IntegerType, StringType

from meterproof.days import Days
from meterproof.frames import create_small_df
from meterproof.functions import clock
from meterproof.functions.day_keys import lookup_day_key, parse_day_key
from tests.support import collect_sorted_rows, settings

EPOCH = datetime(1970, 1, 1)
TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    EPOCH,
    # DST transitions in New York: the first time does not exist and the second is ambiguous.
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 11, 1, 1, 30),
    datetime(9999, 12, 31, 23, 59, 59, 999_999),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_micros_round_trip_is_time_zone_independent(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        # Force a shuffle so that Spark cannot evaluate the expressions at planning time.
        timestamps_df = create_small_df(
            spark, zip(TIMESTAMPS), "moment timestamp_ntz"
        ).repartition(2)
        micros = clock.to_micros("moment")
        converted = timestamps_df.select(
            micros, clock.from_micros(micros), clock.timestamp_to_date("moment")
        ).toArrow()
    assert sorted(tuple(row.values()) for row in converted.to_pylist()) == [
        ((timestamp - EPOCH) // timedelta(microseconds=1), timestamp, timestamp.date())
        for timestamp in TIMESTAMPS
    ]


@pytest.mark.parametrize(
    "key_type, keys",
    [
        (StringType(), ["20260517", "20260519", None]),
        (IntegerType(), [20260517, 20260519, None]),
        (DateType(), [date(2026, 5, 17), date(2026, 5, 19), None]),
    ],
)
def test_day_key_parsing_and_lookup_within_date_range(spark, key_type, keys):
    keys_df = create_small_df(spark, zip(keys), f"key {key_type.simpleString()}")
    days = Days.between("20260517", "20260518")
    result_df = keys_df.select(
        parse_day_key("key", key_type), lookup_day_key("key", key_type, days)
    )
    assert collect_sorted_rows(result_df) == [
        (None, None),
        (days.first, days.first),
        (date(2026, 5, 19), None),
    ]
