"""Test meter-day counts and the flag rule against hand-computed values for each case."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from meterproof.days import ONE_DAY, Days
from meterproof.operators import counts, exceptions
from meterproof.rules import DEFAULT_RULES, Rules
from meterproof.sources.tables import Sources
from tests.support import (
    make_timestamp,
    make_mdm_rows,
    meter,
    collect_sorted_rows,
    make_hes_rows,
    sources,
    make_interval_times,
)

DAY = date(2024, 1, 17)
NEXT_DAY = DAY + ONE_DAY
BOTH_DAYS = Days.between(DAY, NEXT_DAY)

# Baseline reading counts for the first day: (HES, MDM).
READING_COUNTS = {
    "M01": (48, 48),
    "M02": (96, 96),
    "M03": (48, 47),
    "M04": (96, 49),
    "M05": (96, 95),
    "M06": (96, 97),
    "M07": (48, 1),
    "M08": (48, 0),
    "M09": (0, 10),
    "M10": (96, 48),
    "M11": (10, 10),
    "M12": (48, 24),
    "M13": (48, 10),
    "M14": (48, 10),
    "M15": (48, 10),
    "M16": (48, 10),
    "M17": (0, 10),
    "M18": (0, 10),
    "M19": (48, 24),
    "M20": (48, 47),
    "M21": (48, 48),
    "M22": (48, 0),
    "M23": (1, 10),
    "M24": (48, 47),
    "M25": (48, 48),
    "M26": (0, 10),
    "M27": (0, 0),
    None: (48, 10),
}

# Per meter-day: hes_cnt, blp_cnt and rn.
EXPECTED = {
    (DAY, "M01"): (48, 48, None),  # complete at 30-minute intervals
    (DAY, "M02"): (96, 96, None),  # complete at 15-minute intervals
    (DAY, "M03"): (48, 47, 1),
    (DAY, "M04"): (96, 49, 2),
    (DAY, "M05"): (96, 95, 3),
    (DAY, "M06"): (96, 97, None),  # counts above 96 are not flagged
    (DAY, "M07"): (48, 1, 4),  # active despite a later install date
    (DAY, "M08"): (48, None, None),  # no MDM rows to validate
    (DAY, "M09"): (None, 10, None),  # no HES readings
    (DAY, "M10"): (96, 48, None),  # HES and MDM counts are not compared
    (DAY, "M11"): (10, 10, 5),
    (DAY, "M12"): (48, 24, 6),  # every row is duplicated
    (DAY, "M17"): (None, 10, None),  # status matching is case-sensitive
    (DAY, "M18"): (None, 10, None),  # status message does not match
    (DAY, "M19"): (48, 24, 7),  # duplicate registry entry
    (DAY, "M20"): (48, 47, 8),  # plus two rows with null timestamps
    (DAY, "M21"): (48, 48, None),  # plus one row with a null timestamp
    (DAY, "M22"): (48, 0, 9),  # the only MDM row has a null timestamp
    (DAY, "M23"): (2, 10, 10),  # timestamps on either side of both day boundaries
    (DAY, "M24"): (48, 48, None),  # the next midnight is booked to this day
    (DAY, "M25"): (48, 49, 11),  # a timestamp one second off the interval grid
    (DAY, "M26"): (None, 10, None),  # HES readings on the next day only
    (NEXT_DAY, "M23"): (1, None, None),
    (NEXT_DAY, "M26"): (48, None, None),
    (NEXT_DAY, "M27"): (48, 10, 1),  # row numbers restart each day
}


@pytest.fixture(scope="module")
def cases(spark) -> Sources:
    overrides = {
        "M07": {"installed": date(2025, 1, 1)},
        "M13": {"status": 0},
        "M14": {"installed": None},
        "M15": {"kind": "other"},
    }
    registry = [
        meter(meter_id, **overrides.get(meter_id, {}))
        for meter_id in [*READING_COUNTS, "M19"]
        if meter_id != "M16"
    ]
    hes, mdm = [], []
    for meter_id, (hes_count, mdm_count) in [
        *READING_COUNTS.items(),
        ("M12", READING_COUNTS["M12"]),
    ]:
        hes += make_hes_rows(meter_id, make_interval_times(DAY, hes_count))
        mdm += make_mdm_rows(meter_id, DAY, make_interval_times(DAY, mdm_count))
    hes += make_hes_rows(
        "M17", make_interval_times(DAY, 48), ("success", "Successfully Completed")
    )
    hes += make_hes_rows("M18", make_interval_times(DAY, 48), ("Success", "Partial"))
    hes += make_hes_rows(
        "M23",
        [
            make_timestamp(DAY, seconds=-1),
            make_timestamp(NEXT_DAY, microseconds=-1),
            make_timestamp(NEXT_DAY),
        ],
    )
    hes += make_hes_rows("M26", make_interval_times(NEXT_DAY, 48)) + make_hes_rows(
        "M27", make_interval_times(NEXT_DAY, 48)
    )
    mdm += (
        make_mdm_rows("M20", DAY, [None, None])
        + make_mdm_rows("M21", DAY, [None])
        + make_mdm_rows("M22", DAY, [None])
    )
    mdm += make_mdm_rows("M24", DAY, [make_timestamp(NEXT_DAY)]) + make_mdm_rows(
        "M25", DAY, [make_timestamp(DAY, seconds=1)]
    )
    mdm += make_mdm_rows("M27", NEXT_DAY, make_interval_times(NEXT_DAY, 10))
    return sources(spark, registry, hes, mdm)


def evaluate_flag_rule(inputs: Sources, scratch, rules: Rules = DEFAULT_RULES) -> dict:
    meter_days_df = scratch.keep(
        counts.compute_meter_day_counts(inputs, rules, BOTH_DAYS)
    )
    row_numbers = {
        (row.read_date, row.mtr_number): row.rn
        for row in exceptions.with_daily_row_number(
            meter_days_df.filter("flagged")
        ).collect()
    }
    return {
        (day, meter_id): (hes_count, mdm_count, row_numbers.get((day, meter_id)))
        for day, meter_id, hes_count, mdm_count, _ in meter_days_df.collect()
    }


def test_counts_and_flags_match_expected_for_all_cases(cases, scratch):
    assert evaluate_flag_rule(cases, scratch) == EXPECTED


def test_null_timestamps_count_as_one_reading_when_enabled(cases, scratch):
    overrides = {
        (DAY, "M20"): (48, 48, None),
        (DAY, "M21"): (48, 49, 8),
        (DAY, "M22"): (48, 1, 9),
    }
    assert (
        evaluate_flag_rule(cases, scratch, Rules(count_null_time=True))
        == EXPECTED | overrides
    )


@pytest.mark.parametrize("days", [BOTH_DAYS, None])
@pytest.mark.parametrize(
    "column, expression",
    [
        ("lp_date", "CAST(lp_date AS INT)"),
        ("lp_date", "to_date(lp_date, 'yyyyMMdd')"),
        ("lp_time", "CAST(lp_time AS STRING)"),
    ],
)
def test_counts_are_consistent_across_mdm_column_types(cases, column, expression, days):
    mdm_df = cases.mdm.withColumn(column, F.expr(expression))
    expected = sorted(
        (*key, count) for key, (_, count, _) in EXPECTED.items() if count is not None
    )
    assert (
        collect_sorted_rows(
            counts.compute_mdm_daily_counts(cases.registry, mdm_df, DEFAULT_RULES, days)
        )
        == expected
    )


def test_numeric_meter_numbers_sort_numerically(spark, scratch):
    meter_ids = ["10", "9", "100"]
    inputs = sources(
        spark,
        map(meter, meter_ids),
        [
            row
            for meter_id in meter_ids
            for row in make_hes_rows(meter_id, [make_timestamp(DAY)])
        ],
        [
            row
            for meter_id in meter_ids
            for row in make_mdm_rows(meter_id, DAY, [make_timestamp(DAY)])
        ],
    )
    numeric_inputs = Sources(
        inputs.registry.withColumn("mtr_number", F.col("mtr_number").cast("long")),
        inputs.hes.withColumn("meter_number", F.col("meter_number").cast("long")),
        inputs.mdm.withColumn("mtr_number", F.col("mtr_number").cast("long")),
    )
    assert evaluate_flag_rule(numeric_inputs, scratch) == {
        (DAY, 9): (1, 1, 1),
        (DAY, 10): (1, 1, 2),
        (DAY, 100): (1, 1, 3),
    }


def test_meters_are_filtered_by_entry_type(cases, scratch):
    assert evaluate_flag_rule(cases, scratch, Rules(entry_type="other")) == {
        (DAY, "M15"): (48, 10, 1)
    }


def test_custom_complete_counts_change_band_boundaries(cases):
    rules = Rules(complete_counts=(24, 48))
    incomplete_df = exceptions.find_incomplete_meter_days(
        counts.compute_mdm_daily_counts(cases.registry, cases.mdm, rules), rules
    )
    assert set(collect_sorted_rows(incomplete_df, "blp_cnt", "band", "short_by")) == {
        (0, "under_24", 24),
        (1, "under_24", 23),
        (10, "under_24", 14),
        (47, "25_to_47", 1),
    }


@pytest.mark.parametrize("day", [date(2026, 3, 8), date(2026, 11, 1)])
def test_dst_transition_does_not_affect_daily_counts(spark, day):
    inputs = sources(
        spark,
        [meter("A")],
        make_hes_rows("A", make_interval_times(day, 96, 15)),
        make_mdm_rows("A", day, make_interval_times(day, 96, 15)),
    )
    assert collect_sorted_rows(
        counts.compute_meter_day_counts(inputs, DEFAULT_RULES, Days([day]))
    ) == [(day, "A", 96, 96, False)]
