"""Tests for daily totals, late corrections, swap overlaps and commissioning, with hand-calculated expected values."""

import random
from datetime import date

import pytest

from meterproof.days import ONE_DAY, Days
from meterproof.operators import billing, contact
from meterproof.operators.counts import compute_meter_day_counts
from meterproof.operators.registry import build_meter_profiles
from meterproof.plans import reports, settlement
from meterproof.rules import DEFAULT_RULES as RULES
from tests.support import (
    make_timestamp,
    make_mdm_rows,
    meter,
    collect_sorted_rows,
    make_hes_rows,
    sources,
    make_interval_times,
    write_tables,
)

DAY = date(2026, 5, 17)
EVE, NEXT = DAY - ONE_DAY, DAY + ONE_DAY
HALF_HOURS = make_interval_times(DAY, 48, 30)


def test_day_with_only_short_gaps_is_billable(spark):
    mdm = make_mdm_rows("whole", DAY, HALF_HOURS * 2) + make_mdm_rows(
        "long gap", DAY, HALF_HOURS[:9] + HALF_HOURS[14:]
    )
    mdm += make_mdm_rows(
        "midnight", EVE, [make_timestamp(EVE, 23.5)], energy=0
    ) + make_mdm_rows("midnight", DAY, HALF_HOURS[1:])
    mdm += make_mdm_rows("midnight", DAY, HALF_HOURS[:1], energy=-1)
    inputs = sources(
        spark, map(meter, ["whole", "long gap", "midnight", "mute"]), mdm=mdm
    )
    assert collect_sorted_rows(
        billing.compute_daily_totals(inputs.registry, inputs.mdm, RULES, Days([DAY]))
    ) == [
        (DAY, "long gap", 43, 0, 4_300, 0.0, 5, "incomplete", 4_300),
        (DAY, "midnight", 47, 1, 4_700, 50.0, 0, "estimated", 4_750),
        (DAY, "mute", 0, 0, 0, 0.0, 48, "incomplete", 0),
        (DAY, "whole", 48, 0, 4_800, 0.0, 0, "measured", 4_800),
    ]


def test_only_changes_at_or_after_cutoff_need_adjustment(spark):
    lowered, resent, restored, corrected_before_cutoff, added = HALF_HOURS[:5]
    mdm = make_mdm_rows("A", DAY, [lowered, resent, restored, corrected_before_cutoff])
    mdm += make_mdm_rows(
        "A",
        DAY,
        [corrected_before_cutoff],
        energy=1,
        arrived=make_timestamp(NEXT, 6, microseconds=-1),
    )
    mdm += make_mdm_rows(
        "A", DAY, [lowered, restored, added], energy=30, arrived=make_timestamp(NEXT, 6)
    )
    mdm += make_mdm_rows("A", DAY, [resent, restored], arrived=make_timestamp(NEXT, 7))
    mdm += make_mdm_rows(
        "A", DAY, [lowered], energy=None, arrived=make_timestamp(NEXT, 8)
    )
    inputs = sources(spark, [meter("A")], mdm=mdm)
    corrections_df = billing.late_corrections(
        inputs.registry, inputs.mdm, RULES, Days([DAY])
    )
    assert collect_sorted_rows(corrections_df) == [(DAY, "A", 1, 1, 301, 261, -70 + 30)]


def test_adjustment_equals_final_total_minus_cutoff_total(spark):
    rng = random.Random(1)
    meter_numbers = [f"M{number}" for number in range(40)]
    mdm = make_mdm_rows("as estimated", DAY, HALF_HOURS[:5] + HALF_HOURS[7:])
    mdm += make_mdm_rows(
        "as estimated", DAY, HALF_HOURS[5:7], arrived=make_timestamp(NEXT, 9)
    )
    for number in meter_numbers:
        for _ in range(rng.choice([5, 40, 150])):
            timestamp = make_timestamp(
                DAY,
                minutes=15 * rng.randrange(-14, 110),
                seconds=rng.choice([0, 0, 7, -1]),
            )
            arrival_time = make_timestamp(NEXT, rng.choice([2, 2, 2, 6, 40]))
            mdm += make_mdm_rows(
                number,
                rng.choice([DAY, DAY, EVE]),
                [timestamp],
                rng.randrange(-1, 300),
                arrival_time,
            )
    registry = [
        meter(number, interval=rng.choice([15, 30])) for number in meter_numbers
    ]
    inputs = sources(spark, [*registry, meter("as estimated")], mdm=mdm)
    days = Days([DAY])
    cutoff_totals, final_totals = (
        dict(
            collect_sorted_rows(
                billing.compute_daily_totals(
                    inputs.registry, snapshot.mdm, RULES, days
                ),
                "mtr_number",
                "total_wh",
            )
        )
        for snapshot in (inputs.arrived(before=make_timestamp(NEXT, 6)), inputs)
    )
    adjustments = dict(
        collect_sorted_rows(
            billing.late_corrections(inputs.registry, inputs.mdm, RULES, days),
            "mtr_number",
            "change_wh",
        )
    )
    assert {
        number: cutoff_totals[number] + adjustments.get(number, 0)
        for number in cutoff_totals
    } == pytest.approx(final_totals)
    assert len(adjustments) > 30 and "as estimated" not in adjustments


def test_commissioning_detects_completion_after_install_date_range(spark, tmp_path):
    tables = {
        "meter_master": [meter("A", installed=EVE)],
        "mdm_readings": make_mdm_rows("A", NEXT, make_interval_times(NEXT, 48)),
    }
    progress_df = reports.commissioning_progress(
        spark, write_tables(tmp_path, tables), days=Days([EVE])
    )
    assert collect_sorted_rows(progress_df, "first_complete_on", "stage") == [
        (NEXT, "complete")
    ]


def test_settlement_rerun_overwrites_estimates_for_requested_days_only(spark, tmp_path):
    register_rows = [
        (1, "A", make_timestamp(DAY), 1_000, make_timestamp(DAY, 1)),
        (2, "A", make_timestamp(DAY, 48), 10_600, make_timestamp(DAY, 49)),
    ]
    tables = {"meter_master": [meter("A")], "register_readings": register_rows}
    out_dir = str(tmp_path / "out")
    for days, mdm in [
        (Days([DAY, NEXT]), []),
        (Days([DAY]), make_mdm_rows("A", DAY, HALF_HOURS[1:], energy=2)),
    ]:
        data_dir = write_tables(tmp_path, tables | {"mdm_readings": mdm})
        settlement.settle_intervals_to_register(
            spark, data_dir, days=days, out_dir=out_dir
        )
    counts_df = (
        spark.read.parquet(f"{out_dir}/settled_intervals")
        .groupBy("read_date", "basis", "settled_wh")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        (DAY, "measured", 2, 47),
        (DAY, "register", 194, 1),
        (NEXT, "register", 100, 48),
    ]


def test_clean_meter_swap_is_not_reported_as_overlap(spark):
    registry = [meter("clean", replaces="old"), *[meter("early", replaces="old")] * 2]
    registry.append(meter("old", status=0, replaces="old"))
    mdm = make_mdm_rows("old", DAY, HALF_HOURS[:20]) + make_mdm_rows(
        "clean", DAY, HALF_HOURS[20:]
    )
    mdm += make_mdm_rows(
        "early", DAY, [*HALF_HOURS[19:], make_timestamp(DAY, seconds=7), None]
    )
    inputs = sources(spark, registry, mdm=mdm)
    assert collect_sorted_rows(billing.swap_overlaps(inputs.registry, inputs.mdm)) == [
        (DAY, "early", "old", 2)
    ]


def test_commissioning_progress_is_tracked_from_install_date(spark):
    registry = [
        meter(name, installed=DAY) for name in ("done", "partial", "stuck", "bench")
    ] + [meter("old")]
    hes = [
        row
        for name in ("done", "partial", "stuck", "old")
        for row in make_hes_rows(name, HALF_HOURS)
    ]
    mdm = make_mdm_rows("done", DAY, HALF_HOURS[30:]) + make_mdm_rows(
        "done", NEXT, make_interval_times(NEXT, 48)
    )
    mdm += make_mdm_rows(
        "partial", NEXT, make_interval_times(NEXT, 47)
    ) + make_mdm_rows("stuck", DAY, [None])
    inputs = sources(
        spark, registry, hes + make_hes_rows("bench", [make_timestamp(EVE)]), mdm
    )
    days = Days.between(EVE, NEXT)
    profiles_df = build_meter_profiles(inputs.registry, RULES)
    counts_df = compute_meter_day_counts(inputs, RULES, days)
    assert collect_sorted_rows(
        contact.compute_commissioning_progress(profiles_df, counts_df, days).drop(
            "hes_vendor_id"
        )
    ) == [
        ("bench", DAY, None, None, None, "silent"),
        ("done", DAY, DAY, DAY, NEXT, "complete"),
        ("partial", DAY, DAY, NEXT, None, "downstream"),
        ("stuck", DAY, DAY, None, None, "upstream"),
    ]
