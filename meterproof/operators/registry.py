"""Meter registry queries: active meters, their settings and data quality checks."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.frames import union_all
from meterproof.functions.predicates import is_installed, is_in_service, is_active
from meterproof.rules import Rules
from meterproof.sources.tables import Sources


def _filter_active_rows(registry: DataFrame, rules: Rules) -> DataFrame:
    return registry.filter(F.col("mtr_number").isNotNull() & is_active(rules))


def get_active_meters(registry: DataFrame, rules: Rules) -> DataFrame:
    """Return the distinct numbers of the meters that are live, installed and of the configured entry type."""
    return _filter_active_rows(registry, rules).select("mtr_number").distinct()


def build_meter_profiles(registry: DataFrame, rules: Rules) -> DataFrame:
    """Build one row per active meter, resolving conflicts between its active registry rows.

    ``hes_vendor_id``, ``declared_minutes`` and ``installed_on`` take the minimum value. If any row
    declares a 15-minute interval, the meter gets ``slot_minutes`` 15 and a daily ``quota`` of 96;
    otherwise it gets 30 and 48.
    """
    is_quarter_hourly = F.bool_or(F.col("interval_minutes") == 15)
    return (
        _filter_active_rows(registry, rules)
        .groupBy("mtr_number")
        .agg(
            F.min("hes_vendor_id").alias("hes_vendor_id"),
            F.min("interval_minutes").alias("declared_minutes"),
            F.min("mtr_installed_date").alias("installed_on"),
            F.when(is_quarter_hourly, 15).otherwise(30).alias("slot_minutes"),
            F.when(is_quarter_hourly, 96).otherwise(48).alias("quota"),
        )
    )


def get_meter_vendors(registry: DataFrame, rules: Rules) -> DataFrame:
    """Return each active meter and its head-end vendor, which may be null."""
    return build_meter_profiles(registry, rules).select("mtr_number", "hes_vendor_id")


def find_registry_conflicts(registry: DataFrame, rules: Rules) -> DataFrame:
    """Return duplicate meter numbers and whether their rows disagree on eligibility."""
    versions = (
        registry.filter(F.col("mtr_number").isNotNull())
        .groupBy(*registry.columns)
        .count()
    )
    return (
        versions.groupBy("mtr_number")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
            F.sum(F.when(is_active(rules), F.col("count")).otherwise(0)).alias(
                "active_rows"
            ),
        )
        .filter(F.col("row_count") > 1)
        .withColumn(
            "eligibility_split", F.col("active_rows").between(1, F.col("row_count") - 1)
        )
    )


def find_ineligible_reporting_meters(sources: Sources, rules: Rules) -> DataFrame:
    """Return meter numbers that report readings but aren't active, with the reason and a probable match.

    ``probable_meter`` is set when exactly one active meter has the same number after trimming spaces
    and lowercasing ASCII letters.
    """
    reporting_meters = (
        union_all(
            sources.hes.select(
                F.col("meter_number").alias("mtr_number"), F.lit(True).alias("upstream")
            ),
            sources.mdm.select("mtr_number", F.lit(False).alias("upstream")),
        )
        .filter(F.col("mtr_number").isNotNull())
        .groupBy("mtr_number")
        .agg(
            F.count_if("upstream").alias("hes_rows"),
            F.count_if(~F.col("upstream")).alias("mdm_rows"),
        )
    )
    meter_statuses = sources.registry.groupBy("mtr_number").agg(
        F.when(F.bool_or(is_active(rules)), "active")
        .when(F.bool_or(is_in_service(rules) & is_installed()), "other_type")
        .when(F.bool_or(is_in_service(rules)), "not_installed")
        .otherwise("not_live")
        .alias("standing")
    )
    normalized_number = F.translate(
        F.trim("mtr_number"), string.ascii_uppercase, string.ascii_lowercase
    )
    probable_matches = (
        get_active_meters(sources.registry, rules)
        .groupBy(normalized_number.alias("spelling"))
        .agg(F.when(F.count("*") == 1, F.min("mtr_number")).alias("probable_meter"))
    )
    return (
        reporting_meters.join(meter_statuses, "mtr_number", "left")
        .withColumns(
            {
                "reason": F.coalesce("standing", F.lit("unregistered")),
                "spelling": normalized_number,
            }
        )
        .filter(F.col("reason") != "active")
        .join(probable_matches, "spelling", "left")
        .select("mtr_number", "reason", "hes_rows", "mdm_rows", "probable_meter")
    )
