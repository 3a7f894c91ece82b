"""Reconciliation of the upstream and downstream systems by counts, individual readings and energy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.frames import METER_DAY_KEYS, union_all
from meterproof.functions import clock
from meterproof.functions.predicates import is_failed, is_flagged, is_incomplete
from meterproof.operators import bitmaps, counts, feeds
from meterproof.operators.blocks import aggregate_by_reading
from meterproof.operators.readings import version
from meterproof.operators.registry import get_active_meters, get_meter_vendors
from meterproof.operators.skew import join_lookup
from meterproof.rules import Rules
from meterproof.sources.tables import Sources


def compare_counts(meter_days: DataFrame) -> DataFrame:
    """Compare each meter-day's upstream and downstream counts, which the flag rule does not do."""
    hes_count = F.col("hes_cnt")
    mdm_count = F.col("blp_cnt")
    verdict = (
        F.when(mdm_count.isNull(), "hes_only")
        .when(hes_count.isNull(), "mdm_only")
        .when(mdm_count < hes_count, "mdm_short")
        .when(mdm_count > hes_count, "mdm_over")
        .otherwise("equal")
    )
    difference = F.zeroifnull(hes_count) - F.zeroifnull(mdm_count)
    return meter_days.select(
        *METER_DAY_KEYS,
        hes_count,
        mdm_count,
        verdict.alias("verdict"),
        difference.alias("difference"),
        "flagged",
    )


def build_count_pair_histogram(meter_days: DataFrame) -> DataFrame:
    """Count meter-days and distinct meters for each combination of upstream and downstream counts."""
    histogram = meter_days.groupBy("hes_cnt", "blp_cnt").agg(
        F.count("*").alias("meter_days"), F.count_distinct("mtr_number").alias("meters")
    )
    return histogram.withColumn(
        "share", F.col("meter_days") / histogram.agg(F.sum("meter_days")).scalar()
    )


def misbooked_exceptions(sources: Sources, rules: Rules, days: Days) -> DataFrame:
    """Return flagged meter-days whose downstream count by timestamp, ``timed_cnt``, differs from that by day key.

    Booking midnight to the previous day, or a malformed day key, makes a day look incomplete although
    no data was lost. A day that is complete by timestamp is ``explained``, and needs its keys corrected
    rather than a resend.
    """
    bitmaps_by_time = bitmaps.merge(
        bitmaps.encode_timestamps(
            feeds.select_mdm_by_time(sources.mdm, days), "timed_bits"
        )
    )
    count_by_time = F.col("timed_cnt")
    mismatches = (
        union_all(bitmaps.build_combined_bitmaps(sources, rules, days), bitmaps_by_time)
        .groupBy(*METER_DAY_KEYS)
        .agg(
            counts.count_hes_readings().alias("hes_cnt"),
            counts.count_mdm_intervals(rules).alias("blp_cnt"),
            F.zeroifnull(F.sum(F.bit_count("timed_bits"))).alias("timed_cnt"),
        )
        .filter(is_flagged(rules) & (count_by_time != F.col("blp_cnt")))
        .select(
            *METER_DAY_KEYS,
            "blp_cnt",
            count_by_time,
            (~is_incomplete(count_by_time, rules)).alias("explained"),
        )
    )
    return counts.filter_active_meters(mismatches, sources.registry, rules)


def find_readings_to_resend(sources: Sources, rules: Rules, days: Days) -> DataFrame:
    """Return active meters' upstream readings that are not booked downstream under the date of their timestamp."""
    hes_bitmaps = bitmaps.build_hes_bitmaps(
        sources.hes, rules, days, by=["received_at"]
    )
    missing_readings = (
        bitmaps.find_new_timestamps(
            hes_bitmaps, bitmaps.build_mdm_bitmaps(sources.mdm, days)
        )
        .groupBy(*METER_DAY_KEYS, "micros")
        .agg(F.min("received_at").alias("first_received_at"))
    )
    return join_lookup(
        missing_readings, get_meter_vendors(sources.registry, rules), ["mtr_number"]
    ).select(
        "mtr_number",
        clock.from_micros("micros").alias("meter_time"),
        "read_date",
        "hes_vendor_id",
        "first_received_at",
    )


def find_orphan_intervals(
    sources: Sources, rules: Rules, days: Days | None = None
) -> DataFrame:
    """Return active meters' downstream intervals that have no matching successful upstream reading."""
    mdm_encoded = bitmaps.encode_timestamps(
        feeds.select_mdm_by_time(sources.mdm, days), "mdm_bits", by=["loaded_at"]
    )
    unmatched = bitmaps.find_new_timestamps(
        bitmaps.merge(mdm_encoded), bitmaps.build_hes_bitmaps(sources.hes, rules, days)
    )
    failures = feeds.select_hes_attempts(
        sources.hes.filter(is_failed(rules)), days
    ).select("mtr_number", "micros")
    orphans = (
        union_all(unmatched, failures.withColumn("failure", F.lit(True)))
        .groupBy("mtr_number", clock.from_micros("micros").alias("lp_time"))
        .agg(
            F.count("failure").alias("failed_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
        .filter(F.col("first_loaded_at").isNotNull())
    )
    return join_lookup(
        orphans, get_active_meters(sources.registry, rules), ["mtr_number"]
    )


def find_energy_mismatches(
    sources: Sources, rules: Rules, days: Days | None = None
) -> DataFrame:
    """Return meter-days on which the latest energy of any reading differs between the two systems."""
    reading_cols = ["mtr_number", "micros", "energy_wh"]
    versioned_readings = union_all(
        feeds.select_hes_successes(sources.hes, rules, days).select(
            *reading_cols, version("received_at").alias("sent")
        ),
        feeds.select_mdm_by_time(sources.mdm, days).select(
            *reading_cols, version("loaded_at").alias("loaded")
        ),
    ).filter(F.col("energy_wh").isNotNull())
    meter_days = (
        aggregate_by_reading(
            versioned_readings,
            hes_wh="max_by(energy_wh, sent)",
            mdm_wh="max_by(energy_wh, loaded)",
        )
        .withColumn("apart", F.abs(F.col("hes_wh").cast("long") - F.col("mdm_wh")))
        .filter(F.col("apart").isNotNull())
        .groupBy(clock.micros_to_date("micros").alias("read_date"), "mtr_number")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(F.col("apart") > 0).alias("differing"),
            F.sum("hes_wh").alias("hes_wh"),
            F.sum("mdm_wh").alias("mdm_wh"),
            F.max("apart").alias("largest_difference_wh"),
        )
    )
    return counts.filter_active_meters(
        meter_days.filter(F.col("differing") > 0), sources.registry, rules
    )
