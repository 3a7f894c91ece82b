"""Test the diagnostic reports for incorrect flags and bad input against hand-computed values."""

from datetime import date, timedelta

import pytest

from meterproof.days import ONE_DAY, Days
from meterproof.operators import clocks, deliveries, energy, hindsight, reconciliation
from meterproof.rules import DEFAULT_RULES as RULES
from meterproof.sources.schemas import FILES
from tests.support import (
    make_timestamp,
    make_mdm_rows,
    meter,
    collect_sorted_rows,
    make_hes_rows,
    sources,
    table,
    make_interval_times,
)

DAY = date(2026, 5, 17)
NEXT_DAY = DAY + ONE_DAY
HALF_HOURS = make_interval_times(DAY, 48, 30)


def test_misbooked_intervals_are_distinguished_from_missing_intervals(spark):
    midnight, *rest = HALF_HOURS
    mdm = make_mdm_rows("misbooked", DAY - ONE_DAY, [midnight]) + make_mdm_rows(
        "misbooked", DAY, rest
    )
    mdm += make_mdm_rows("both", DAY - ONE_DAY, [midnight]) + make_mdm_rows(
        "both", DAY, rest[:40]
    )
    mdm += make_mdm_rows("short", DAY, rest)
    meter_ids = ["misbooked", "both", "short"]
    inputs = sources(
        spark,
        map(meter, meter_ids),
        [row for meter_id in meter_ids for row in make_hes_rows(meter_id, rest)],
        mdm,
    )
    assert collect_sorted_rows(
        reconciliation.misbooked_exceptions(inputs, RULES, Days([DAY]))
    ) == [
        (DAY, "both", 40, 41, False),
        (DAY, "misbooked", 47, 48, True),
    ]


def test_longer_wait_resolves_false_positives_and_false_negatives(spark):
    *earlier_times, last_time = HALF_HOURS
    mdm = make_mdm_rows("clears", DAY, earlier_times, arrived=make_timestamp(DAY, 23))
    mdm += make_mdm_rows(
        "clears", DAY, [last_time], arrived=make_timestamp(NEXT_DAY, 3)
    )
    mdm += make_mdm_rows(
        "late and short", DAY, earlier_times, arrived=make_timestamp(NEXT_DAY, 5)
    )
    hes = make_hes_rows("clears", HALF_HOURS) + make_hes_rows(
        "late and short", HALF_HOURS
    )
    inputs = sources(spark, map(meter, ["clears", "late and short"]), hes, mdm)
    # The cutoff is exclusive: a row arriving exactly at run time is not included in that run.
    assert collect_sorted_rows(
        hindsight.evaluate_flags_by_wait(
            inputs, RULES, Days([DAY, NEXT_DAY]), wait_hours=[3, 4, 6]
        )
    ) == [
        (DAY, 3, 1, 1, 1),
        (DAY, 4, 0, 0, 1),
        (DAY, 6, 1, 0, 0),
        *((NEXT_DAY, wait, 0, 0, 0) for wait in (3, 4, 6)),
    ]
    with pytest.raises(ValueError, match="whole hours"):
        hindsight.evaluate_flags_by_wait(inputs, RULES, Days([DAY]), wait_hours=[-1])


def test_clock_jumps_are_detected_only_beyond_thresholds(spark):
    now = make_timestamp(DAY)
    reset_time = make_timestamp(date(2000, 1, 1))
    within_limits = [now + timedelta(days=1), now - timedelta(days=90)]
    hes = make_hes_rows(
        "A", [reset_time, reset_time, *within_limits], arrived=now
    ) + make_hes_rows("A", [reset_time], arrived=make_timestamp(NEXT_DAY))
    hes += make_hes_rows(
        "A", [make_timestamp(NEXT_DAY, 1)], ("Failed", None), arrived=now
    ) + make_hes_rows("unknown", [reset_time], arrived=now)
    inputs = sources(spark, [meter("A", vendor=7)], hes)
    assert collect_sorted_rows(
        clocks.clock_jumps(inputs.registry, inputs.hes, RULES)
    ) == [("A", "behind", 1, reset_time, reset_time, now, make_timestamp(NEXT_DAY), 7)]


def test_energy_spike_requires_low_values_in_both_adjacent_slots(spark):
    series = {
        "spike": [100, 500, 80],
        "step": [100, 500, 500],
        "idle": [1, 100, 1],
        "gap": [100, 500, None, 100],
    }
    mdm = [
        row
        for meter_id, values in series.items()
        for ts, value in zip(HALF_HOURS, values)
        for row in make_mdm_rows(meter_id, DAY, [ts], energy=value)
    ]
    inputs = sources(spark, map(meter, series), mdm=mdm)
    spikes_df = energy.energy_spikes(
        energy.get_latest_slot_values(inputs.registry, inputs.mdm, RULES)
    )
    assert collect_sorted_rows(spikes_df) == [("spike", HALF_HOURS[1], 500, 90.0)]


def test_duplicate_file_is_attributed_to_its_sender(spark):
    # Synthetic delivery with one valid line and one truncated line.
    body = (
        f"{deliveries.HEADER}\nA,{DAY} 00:00:00,5,Success,Successfully Completed\nA,20"
    )
    files = [
        (3, make_timestamp(DAY), 1, body),
        (1, make_timestamp(NEXT_DAY), None, body),
        (2, make_timestamp(NEXT_DAY), None, None),
        (4, make_timestamp(NEXT_DAY), 1, ""),
    ]
    assert collect_sorted_rows(
        deliveries.summarize_delivery_quality(table(spark, FILES, files))
    ) == [
        (DAY, 1, 1, 0, 0, 2, 1),
        (NEXT_DAY, None, 2, 1, 1, 2, 1),
        (NEXT_DAY, 1, 1, 1, 0, 0, 0),
    ]
