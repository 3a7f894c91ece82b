"""Collection quality metrics: observed reading intervals, duplicates, failures and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.folders import Scratch
from meterproof.frames import METER_DAY_KEYS, union_all
from meterproof.functions import clock
from meterproof.functions.bits import holds, bitmap_intersection
from meterproof.functions.predicates import is_failed, is_successful
from meterproof.operators import bitmaps, feeds
from meterproof.operators.bitmaps import BITMAP_KEY
from meterproof.operators.blocks import aggregate_by_reading
from meterproof.operators.registry import build_meter_profiles, get_meter_vendors
from meterproof.operators.skew import join_lookup, splittable_join, with_group_total
from meterproof.rules import Rules
from meterproof.sources.tables import Sources


def infer_reading_intervals(
    registry: DataFrame,
    hes: DataFrame,
    rules: Rules,
    scratch: Scratch,
    days: Days | None = None,
) -> DataFrame:
    """Compare each active meter's most frequent reading interval, in whole minutes, with its declared one."""
    minutes = clock.floor_div(
        F.col("later") - F.col("earlier") + clock.MINUTE // 2, clock.MINUTE
    )
    return (
        bitmaps.pair_consecutive_timestamps(
            scratch.keep(bitmaps.build_hes_bitmaps(hes, rules, days))
        )
        .groupBy("mtr_number", minutes.alias("minutes"))
        .count()
        .groupBy("mtr_number")
        .agg(
            F.min_by("minutes", F.struct(-F.col("count"), "minutes")).alias(
                "observed_minutes"
            ),
            (F.max("count") / F.sum("count")).alias("support"),
        )
        .join(
            build_meter_profiles(registry, rules).select(
                "mtr_number", "declared_minutes"
            ),
            "mtr_number",
        )
        .withColumn(
            "agrees", F.col("observed_minutes").eqNullSafe(F.col("declared_minutes"))
        )
    )


def resend_rates(sources: Sources, rules: Rules, days: Days | None = None) -> DataFrame:
    """Count duplicated readings, and those with conflicting energy values, per system, vendor and day."""
    reading_cols = ["mtr_number", "micros", "energy_wh"]
    combined = union_all(
        feeds.select_hes_successes(sources.hes, rules, days).selectExpr(
            "'hes' AS source_system", *reading_cols
        ),
        feeds.select_mdm_by_time(sources.mdm, days).selectExpr(
            "'mdm' AS source_system", *reading_cols
        ),
    )
    aggregations = {
        "row_count": F.sum("copies"),
        "readings": F.count("*"),
        "repeated": F.count_if(F.col("copies") > 1),
        "conflicting": F.count_if(F.col("low") < F.col("high")),
    }
    return (
        aggregate_by_reading(
            combined,
            "source_system",
            copies="count(*)",
            low="min(energy_wh)",
            high="max(energy_wh)",
        )
        .groupBy(
            "source_system",
            "mtr_number",
            clock.micros_to_date("micros").alias("read_date"),
        )
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        .join(get_meter_vendors(sources.registry, rules), "mtr_number")
        .groupBy("source_system", "hes_vendor_id", "read_date")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )


def failure_reasons(registry: DataFrame, hes: DataFrame, rules: Rules) -> DataFrame:
    """Summarize active meters' failed HES rows by vendor, status and message pattern.

    The pattern is the message's first line with each run of digits replaced by ``#``.
    """
    reason_cols = ["status", "message_pattern"]
    pattern = F.regexp_replace(
        F.substring_index("status_message", "\n", 1), "[0-9]+", "#"
    )
    meter_counts = (
        hes.filter(is_failed(rules))
        .groupBy(
            F.col("meter_number").alias("mtr_number"),
            "status",
            pattern.alias("message_pattern"),
        )
        .count()
    )
    reason_counts = (
        join_lookup(meter_counts, get_meter_vendors(registry, rules), ["mtr_number"])
        .groupBy("hes_vendor_id", *reason_cols)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("meters"))
    )
    return (
        with_group_total(
            reason_counts,
            ["hes_vendor_id"],
            reason_cols,
            "vendor_rows",
            F.col("row_count"),
        )
        .withColumn("share", F.col("row_count") / F.col("vendor_rows"))
        .drop("vendor_rows")
    )


def _find_readings_with_failures(attempts: DataFrame, rules: Rules) -> DataFrame:
    """Return readings with a failed attempt, with ``first_failure`` and ``first_success`` arrival times.

    Failures are rare, so they are identified first and the other readings stay encoded as bitmaps.
    """
    failed_bitmaps = bitmaps.merge(
        bitmaps.encode_timestamps(attempts.filter(is_failed(rules)), "troubled_bits")
    )
    outcomes = {"success_bits": is_successful(rules), "failure_bits": is_failed(rules)}
    deliveries = bitmaps.merge(
        bitmaps.encode_timestamps(
            attempts, "tried_bits", by=["received_at"], **outcomes
        )
    )
    joined = splittable_join(deliveries, failed_bitmaps, BITMAP_KEY)
    received_micros = clock.to_micros("received_at")
    return (
        bitmaps.explode_bitmaps(
            joined, bitmap_intersection("tried_bits", "troubled_bits")
        )
        .groupBy(*METER_DAY_KEYS, "micros")
        .agg(
            F.min(F.when(holds("success_bits", "micros"), received_micros)).alias(
                "first_success"
            ),
            F.min(F.when(holds("failure_bits", "micros"), received_micros)).alias(
                "first_failure"
            ),
        )
    )


def retry_recovery(
    registry: DataFrame, hes: DataFrame, rules: Rules, days: Days | None = None
) -> DataFrame:
    """Summarize first-attempt failures, recovered readings and mean recovery time per day and vendor."""
    recovery_seconds = (F.col("first_success") - F.col("first_failure")) / clock.SECOND
    return (
        _find_readings_with_failures(feeds.select_hes_attempts(hes, days), rules)
        .filter(recovery_seconds.isNull() | (recovery_seconds > 0))
        .groupBy(*METER_DAY_KEYS)
        .agg(
            F.count("*").alias("failed_first"),
            F.count("first_success").alias("recovered"),
            F.sum(recovery_seconds).alias("waited"),
        )
        .join(get_meter_vendors(registry, rules), "mtr_number")
        .groupBy("read_date", "hes_vendor_id")
        .agg(
            F.sum("failed_first").alias("failed_first"),
            F.sum("recovered").alias("recovered"),
            F.try_divide(F.sum("waited"), F.sum("recovered")).alias(
                "mean_recovery_seconds"
            ),
        )
    )
