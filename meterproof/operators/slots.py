"""Slot-level completeness and timeliness checks based on each meter's 15- or 30-minute interval."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.frames import METER_DAY_KEYS, union_all
from meterproof.functions import clock
from meterproof.functions.bits import (
    all_slots_mask,
    filled_slots_mask,
    holds,
    bitmap_difference,
)
from meterproof.functions.day_keys import explode_days
from meterproof.functions.predicates import is_flagged, is_successful
from meterproof.operators import bitmaps, counts, feeds
from meterproof.operators.bitmaps import BITMAP_KEY
from meterproof.operators.registry import build_meter_profiles
from meterproof.rules import Rules
from meterproof.sources.tables import Sources

_HALF_DAY_OFFSETS = {"am": 0, "pm": clock.HALF_DAY}


def _build_meter_day_slots(
    merged: DataFrame, registry: DataFrame, rules: Rules, *bitmap_cols: str
) -> DataFrame:
    """Return active meter-days that have both counts, with a filled-slot mask per bitmap column and half day."""
    half_day_offset = clock.floor_to("anchor", clock.HALF_DAY) - clock.day_start_micros(
        "read_date"
    )
    half_day_bitmaps = {
        f"{name}_{half}": F.when(half_day_offset == offset, F.col(name))
        for name in bitmap_cols
        for half, offset in _HALF_DAY_OFFSETS.items()
    }
    return (
        merged.groupBy(*METER_DAY_KEYS)
        .agg(
            counts.count_hes_readings().alias("hes_cnt"),
            counts.count_mdm_intervals(rules).alias("blp_cnt"),
            *(
                F.bit_or(bitmap).alias(name)
                for name, bitmap in half_day_bitmaps.items()
            ),
        )
        .filter(F.col("hes_cnt").isNotNull() & F.col("blp_cnt").isNotNull())
        .join(build_meter_profiles(registry, rules), "mtr_number")
        .withColumns(
            {
                name: filled_slots_mask(name, F.col("slot_minutes"))
                for name in half_day_bitmaps
            }
        )
    )


def _count_filled_slots(*bitmap_cols: str) -> Column:
    """Count the slots in a day that are filled in any of ``bitmap_cols``."""
    am, pm = (
        F.expr(" | ".join(f"{name}_{half}" for name in bitmap_cols))
        for half in _HALF_DAY_OFFSETS
    )
    return (F.bit_count(am) + F.bit_count(pm)).cast("long")


def classify_exception_causes(sources: Sources, rules: Rules, days: Days) -> DataFrame:
    """Count each flagged meter-day's slots by the furthest pipeline stage their reading reached."""
    attempts = feeds.select_hes_attempts(sources.hes, days)
    hes_bitmaps = bitmaps.encode_timestamps(
        attempts, "tried_bits", hes_bits=is_successful(rules)
    )
    merged = union_all(
        bitmaps.merge(hes_bitmaps), bitmaps.build_mdm_bitmaps(sources.mdm, days)
    )
    loaded_count = _count_filled_slots("mdm_bits")
    collected_count = _count_filled_slots("mdm_bits", "hes_bits")
    attempted_count = _count_filled_slots("mdm_bits", "tried_bits")
    return (
        _build_meter_day_slots(
            merged, sources.registry, rules, "mdm_bits", "hes_bits", "tried_bits"
        )
        .filter(is_flagged(rules))
        .select(
            *METER_DAY_KEYS,
            loaded_count.alias("in_mdm"),
            (collected_count - loaded_count).alias("lost_in_transfer"),
            (attempted_count - collected_count).alias("failed_upstream"),
            (F.col("quota") - attempted_count).alias("never_sent"),
        )
    )


def find_interval_aware_exceptions(
    sources: Sources, rules: Rules, days: Days | None = None
) -> DataFrame:
    """Find meter-days where the fixed rule ``missed`` an empty slot or raised a ``false_alarm``."""
    merged = bitmaps.build_combined_bitmaps(sources, rules, days)
    filled_count = _count_filled_slots("mdm_bits")
    return (
        _build_meter_day_slots(merged, sources.registry, rules, "mdm_bits")
        .filter(is_flagged(rules) == (filled_count == F.col("quota")))
        .select(
            *METER_DAY_KEYS,
            "blp_cnt",
            F.col("quota").cast("long").alias("expected_slots"),
            filled_count.alias("filled_slots"),
            F.when(is_flagged(rules), "false_alarm")
            .otherwise("missed")
            .alias("verdict"),
        )
    )


def gap_windows(sources: Sources, rules: Rules, days: Days) -> DataFrame:
    """Find each active meter's runs of consecutive empty downstream slots, including across midnight."""
    quarter_hour_bitmaps = bitmaps.merge(
        bitmaps.encode_quarter_hours(
            feeds.select_hes_successes(sources.hes, rules, days), "hes_bits"
        ),
        bitmaps.encode_quarter_hours(
            feeds.select_mdm_by_time(sources.mdm, days), "mdm_bits"
        ),
    )
    anchors = F.array(
        *(
            clock.day_start_micros("read_date") + offset
            for offset in _HALF_DAY_OFFSETS.values()
        )
    )
    half_days = (
        build_meter_profiles(sources.registry, rules)
        .select("mtr_number", "slot_minutes", explode_days(days).alias("read_date"))
        .withColumn("anchor", F.explode(anchors))
        .join(quarter_hour_bitmaps, BITMAP_KEY, "left")
    )
    minutes = F.col("slot_minutes")
    slot_start = F.col("micros")
    slot_length = minutes.cast("long") * clock.MINUTE
    empty_slots = bitmaps.explode_bitmaps(
        half_days,
        bitmap_difference(
            all_slots_mask(minutes), filled_slots_mask("mdm_bits", minutes)
        ),
    )
    in_hes = holds(filled_slots_mask("hes_bits", minutes), "micros")
    # Gaps and islands: start time minus row number * slot length is constant across consecutive slots.
    gap_id = (
        slot_start
        - F.row_number().over(Window.partitionBy("mtr_number").orderBy(slot_start))
        * slot_length
    )
    return (
        empty_slots.select("mtr_number", minutes, slot_start, in_hes.alias("in_hes"))
        .withColumn("run", gap_id)
        .groupBy("mtr_number", "run")
        .agg(
            clock.from_micros(F.min(slot_start)).alias("gap_start"),
            clock.from_micros(F.max(slot_start + slot_length)).alias("gap_end"),
            F.count("*").alias("slots"),
            F.count_if("in_hes").alias("slots_in_hes"),
        )
        .drop("run")
    )


def compute_availability_by_deadline(
    registry: DataFrame,
    mdm: DataFrame,
    rules: Rules,
    days: Days,
    deadline_hours: Sequence[int] = (8, 24, 72),
) -> DataFrame:
    """Count expected slots and slots loaded within each deadline, per day and vendor.

    Latency is measured from the slot start, so it depends on the meter's slot length. Both lengths are
    evaluated so that rows can be aggregated into bitmaps before the registry join.
    """

    def loaded_within(hours: int) -> Callable[[int], Column]:
        loaded_micros = F.col("loaded_micros")
        return (
            lambda minutes: loaded_micros
            - clock.floor_to("micros", minutes * clock.MINUTE)
            <= hours * clock.HOUR
        )

    predicates = {f"within_{hours}h": loaded_within(hours) for hours in deadline_hours}
    predicates["ever_loaded"] = lambda minutes: F.lit(True)
    intervals = feeds.select_mdm_by_time(mdm, days).withColumn(
        "loaded_micros", clock.to_micros("loaded_at")
    )
    bitmap_conditions = {
        f"{name}_{minutes}_bits": predicate(minutes)
        for name, predicate in predicates.items()
        for minutes in (15, 30)
    }
    profiles = build_meter_profiles(registry, rules)

    def count_matching_slots(name: str) -> Column:
        minutes = F.col("slot_minutes")
        bitmap = F.when(minutes == 15, F.col(f"{name}_15_bits")).otherwise(
            F.col(f"{name}_30_bits")
        )
        return F.bit_count(filled_slots_mask(bitmap, minutes)).alias(name)

    loaded_bitmaps = bitmaps.merge(
        bitmaps.encode_quarter_hours(intervals, **bitmap_conditions)
    ).join(profiles, "mtr_number")
    expected_counts = profiles.groupBy("hes_vendor_id").agg(
        F.sum("quota").alias("expected_slots")
    )
    return (
        union_all(
            expected_counts.withColumn("read_date", explode_days(days)),
            loaded_bitmaps.select(
                "read_date", "hes_vendor_id", *map(count_matching_slots, predicates)
            ),
        )
        .groupBy("read_date", "hes_vendor_id")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ["expected_slots", *predicates]
            )
        )
    )
