"""Billing impact of incomplete and revised data: daily totals, late corrections and overlapping intervals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.frames import METER_DAY_KEYS
from meterproof.functions import clock
from meterproof.functions.bits import bitmap_intersection
from meterproof.functions.day_keys import date_in_days
from meterproof.operators import bitmaps, energy, feeds, hindsight
from meterproof.operators.registry import build_meter_profiles
from meterproof.operators.skew import splittable_join
from meterproof.operators.trends import densify_meter_days
from meterproof.rules import Rules

# Totals are multiples of 1/60 Wh, so any smaller difference is rounding error.
_ROUNDING_TOLERANCE_WH = 0.001


def compute_daily_totals(
    registry_df: DataFrame, mdm_df: DataFrame, rules: Rules, days: Days
) -> DataFrame:
    """Compute each active meter's total energy and billing completeness grade for each of ``days``.

    The ``grade`` is ``measured`` if every slot has a value, ``estimated`` if interpolating short gaps (see
    ``energy.fill_short_gaps``) completes the day, and otherwise ``incomplete``.
    """
    # Include adjacent days so that gaps at midnight can be interpolated.
    totals_df = (
        energy.interpolate_slot_values(
            energy.get_latest_slot_values(
                registry_df, mdm_df, rules, days.with_neighbours()
            )
        )
        .groupBy(clock.timestamp_to_date("slot_start").alias("read_date"), "mtr_number")
        .agg(
            F.count("energy_wh").alias("measured_slots"),
            F.count("estimate_wh").alias("estimated_slots"),
            F.sum("energy_wh").alias("measured_wh"),
            F.sum("estimate_wh").alias("estimated_wh"),
        )
    )
    missing_slots = F.col("quota") - F.col("measured_slots") - F.col("estimated_slots")
    grade = F.when(missing_slots > 0, "incomplete").when(
        F.col("estimated_slots") > 0, "estimated"
    )
    return (
        densify_meter_days(build_meter_profiles(registry_df, rules), totals_df, days)
        .fillna(0)
        .select(
            *totals_df.columns,
            missing_slots.alias("missing_slots"),
            grade.otherwise("measured").alias("grade"),
        )
        .withColumn("total_wh", F.col("measured_wh") + F.col("estimated_wh"))
    )


def late_corrections(
    registry_df: DataFrame,
    mdm_df: DataFrame,
    rules: Rules,
    days: Days,
    cutoff_time: timedelta = hindsight.CHECK_TIME,
) -> DataFrame:
    """Find active meter-days whose billed energy changed after ``cutoff_time`` on the following day.

    ``closed_wh`` is the ``total_wh`` from ``compute_daily_totals`` as of the cutoff, including estimates, and
    ``change_wh`` is the adjustment needed for a bill issued then. Slots count as ``corrected`` if they had a
    different value at the cutoff, and as ``added`` if they had none.
    """
    # Rows near midnight are also assigned to the adjacent day, where they may be needed for interpolation.
    event_micros = clock.to_micros("lp_time")
    margin_micros = (energy.MAX_GAP_SLOTS + 1) * 2 * clock.QUARTER_HOUR
    affected_dates = F.array_distinct(
        F.array(
            clock.micros_to_date(event_micros - margin_micros),
            clock.micros_to_date(event_micros + margin_micros),
        )
    )
    is_before_cutoff = clock.to_micros("loaded_at") < hindsight.after_day_end(
        cutoff_time
    )
    snapshots_df = (
        mdm_df.withColumn("read_date", F.explode(affected_dates))
        .filter(date_in_days("read_date", days))
        .withColumn(
            "at_closing",
            F.explode(
                F.when(is_before_cutoff, F.lit([True, False])).otherwise(F.lit([False]))
            ),
        )
    )
    snapshot_keys = ["read_date", "at_closing"]
    slots_df = energy.interpolate_slot_values(
        energy.get_latest_slot_values(
            registry_df, snapshots_df, rules, days.with_neighbours(), snapshot_keys
        ),
        by=snapshot_keys,
    )
    billed_wh = F.coalesce(F.col("energy_wh").cast("double"), "estimate_wh")
    is_cutoff_snapshot = F.col("at_closing")
    measures = {
        "closed_value": F.when(is_cutoff_snapshot, F.col("energy_wh")),
        "final_value": F.when(~is_cutoff_snapshot, F.col("energy_wh")),
        "closed_wh": F.when(is_cutoff_snapshot, billed_wh),
        "total_wh": F.when(~is_cutoff_snapshot, billed_wh),
    }
    return (
        slots_df.filter(clock.timestamp_to_date("slot_start") == F.col("read_date"))
        .groupBy(*METER_DAY_KEYS, "slot_start")
        .agg(*(F.max(measure).alias(name) for name, measure in measures.items()))
        .groupBy(*METER_DAY_KEYS)
        .agg(
            F.count_if(F.col("closed_value") != F.col("final_value")).alias(
                "corrected"
            ),
            (F.count("final_value") - F.count("closed_value")).alias("added"),
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("closed_wh", "total_wh")
            ),
        )
        .withColumn("change_wh", F.col("total_wh") - F.col("closed_wh"))
        .filter(F.abs("change_wh") > _ROUNDING_TOLERANCE_WH)
    )


def swap_overlaps(
    registry_df: DataFrame, mdm_df: DataFrame, days: Days | None = None
) -> DataFrame:
    """Find days on which a meter and one it replaced both have intervals in the same ``quarter_hours``.

    An overlap means the old meter was never removed or the replacement link is wrong, and the site may be
    double-billed. All registry rows are included, whether active or not.
    """
    replacements_df = registry_df.select("mtr_number", "replaces_mtr_number").filter(
        "mtr_number != replaces_mtr_number"
    )
    new_bitmaps_df = bitmaps.merge(
        bitmaps.encode_quarter_hours(feeds.select_mdm_by_time(mdm_df, days), "new_bits")
    )
    old_bitmaps_df = new_bitmaps_df.withColumnsRenamed(
        {"mtr_number": "replaces_mtr_number", "new_bits": "old_bits"}
    )
    joined_df = splittable_join(
        replacements_df.distinct(), new_bitmaps_df, ["mtr_number"]
    )
    return (
        splittable_join(
            joined_df, old_bitmaps_df, ["replaces_mtr_number", "read_date", "anchor"]
        )
        .groupBy(*METER_DAY_KEYS, "replaces_mtr_number")
        .agg(
            F.sum(F.bit_count(bitmap_intersection("new_bits", "old_bits"))).alias(
                "quarter_hours"
            )
        )
        .filter(F.col("quarter_hours") > 0)
    )
