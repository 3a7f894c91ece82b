"""Property-based tests that check results on generated tables against brute-force counts."""

from collections import defaultdict
from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterproof.days import Days, day_key
from meterproof.functions import clock
from meterproof.operators import bitmaps, counts, readings
from meterproof.rules import DEFAULT_RULES, Rules
from meterproof.sources.schemas import HES
from tests.support import (
    SUCCESS,
    make_timestamp,
    meter,
    collect_sorted_rows,
    make_hes_rows,
    sources,
    table,
)

DAYS = Days.between("19691231", "19700102")
ARRIVAL_TIME = datetime(2026, 1, 1)
property_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

meter_numbers = st.sampled_from(["A", "a", "", "unknown", None])
non_null_timestamps = st.builds(
    lambda quarter, micros: make_timestamp(DAYS.first)
    + timedelta(minutes=15 * quarter, microseconds=micros),
    st.sampled_from([0, 1, 47, 48, 95, 96, 97, 191, 192, 288]),
    st.sampled_from([0, 0, 1, -1]),
)
nullable_timestamps = st.none() | non_null_timestamps
outcomes = st.sampled_from(
    [SUCCESS, SUCCESS, SUCCESS, ("Success", None), ("Failed", SUCCESS[1])]
)
keys = st.sampled_from([*map(day_key, DAYS), "19700103", "1970011", None])
hes_rows = st.lists(
    st.builds(
        lambda meter_id, ts, outcome: (meter_id, ts, *outcome, 1, ARRIVAL_TIME),
        meter_numbers,
        nullable_timestamps,
        outcomes,
    ),
    min_size=20,
)
mdm_rows = st.lists(
    st.tuples(
        meter_numbers, keys, nullable_timestamps, st.just(1), st.just(ARRIVAL_TIME)
    ),
    min_size=20,
)


def compute_brute_force_result(
    active_meters: set, hes: list, mdm: list, rules: Rules
) -> list[tuple]:
    days_by_key = {day_key(day): day for day in DAYS}
    hes_times = defaultdict(set)
    mdm_times = defaultdict(set)
    for meter_id, ts, *outcome, _, _ in hes:
        if (
            meter_id in active_meters
            and ts
            and tuple(outcome) == SUCCESS
            and ts.date() in DAYS
        ):
            hes_times[ts.date(), meter_id].add(ts)
    for meter_id, key, ts, _, _ in mdm:
        if meter_id in active_meters and key in days_by_key:
            mdm_times[days_by_key[key], meter_id].update(
                [ts] if ts or rules.count_null_time else []
            )
    result = []
    for key in sorted({*hes_times, *mdm_times}):
        hes_count, mdm_count = (
            len(times[key]) if key in times else None
            for times in (hes_times, mdm_times)
        )
        result.append(
            (
                *key,
                hes_count,
                mdm_count,
                hes_count is not None and mdm_count in (0, 1, 3),
            )
        )
    return result


@property_test_settings
@given(hes=hes_rows, mdm=mdm_rows, count_null_time=st.booleans())
def test_counts_match_brute_force_with_duplicate_rows(spark, hes, mdm, count_null_time):
    rules = Rules(complete_counts=(2, 4), count_null_time=count_null_time)
    duplicated_inputs = sources(
        spark,
        map(meter, ["A", "a", "", "A", None]),
        hes + hes[::-2],
        mdm[::-1] + mdm[:9],
    )
    expected = compute_brute_force_result({"A", "a", ""}, hes, mdm, rules)
    assert (
        collect_sorted_rows(
            counts.compute_meter_day_counts(duplicated_inputs, rules, DAYS)
        )
        == expected
    )


@settings(property_test_settings, max_examples=3)
@given(hes=hes_rows, mdm=mdm_rows)
def test_full_range_counts_equal_union_of_subset_counts(spark, hes, mdm):
    inputs = sources(spark, map(meter, ["A", "a", ""]), hes, mdm)
    middle_day = Days([date(1970, 1, 1)])
    full_result, *subset_results = (
        collect_sorted_rows(
            counts.compute_meter_day_counts(inputs, DEFAULT_RULES, days)
        )
        for days in (DAYS, middle_day, DAYS - middle_day)
    )
    assert full_result == sorted(
        subset_results[0] + subset_results[1], key=lambda row: row[:2]
    )


@property_test_settings
@given(moments=st.lists(st.datetimes(), min_size=30))
def test_timestamps_round_trip_through_bitmaps(spark, moments):
    bitmaps_df = bitmaps.build_hes_bitmaps(
        table(spark, HES, make_hes_rows("A", moments, arrived=ARRIVAL_TIME)),
        DEFAULT_RULES,
    )
    decoded_df = bitmaps.explode_bitmaps(bitmaps_df, F.col("hes_bits")).select(
        clock.from_micros("micros"), "read_date"
    )
    assert sorted(tuple(row.values()) for row in decoded_df.toArrow().to_pylist()) == [
        (ts, ts.date()) for ts in sorted(set(moments))
    ]


@property_test_settings
@given(
    copies=st.lists(
        st.tuples(
            non_null_timestamps,
            st.sampled_from(
                [
                    datetime.min,
                    ARRIVAL_TIME,
                    ARRIVAL_TIME + timedelta(microseconds=1),
                    datetime.max,
                ]
            ),
            st.sampled_from([None, -(2**31), -1, 0, 2**31 - 1]),
        ),
        min_size=60,
    )
)
def test_compacted_readings_match_brute_force(spark, copies):
    versions_by_time = defaultdict(list)
    for ts, received_at, energy in copies:
        versions_by_time[ts].append((received_at, energy is not None, energy))
    hes_df = table(
        spark,
        HES,
        [
            ("A", ts, *SUCCESS, energy, received_at)
            for ts, received_at, energy in copies
        ],
    )
    compacted_rows = (
        readings.compact_readings(hes_df, DEFAULT_RULES).toArrow().to_pylist()
    )
    assert sorted(tuple(row.values()) for row in compacted_rows) == [
        ("A", ts, ts.date(), max(versions)[2], min(versions)[0], len(versions))
        for ts, versions in sorted(versions_by_time.items())
    ]
