"""Scorecards and work lists per head-end vendor. Meters with an unknown vendor form a separate group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.frames import METER_DAY_KEYS, join_null_safe
from meterproof.functions.day_keys import format_day_key
from meterproof.operators.trends import densify_meter_days

VENDOR_DAY = ["hes_vendor_id", "read_date"]


def aggregate_all_grains(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Cube by vendor and day, labelling each ``grain`` as ``vendor_day``, ``vendor``, ``day`` or ``total``."""
    grain = F.get(
        F.lit(["vendor_day", "vendor", "day", "total"]), F.grouping_id().cast("int")
    )
    totals = df.cube(*VENDOR_DAY).agg(*agg_exprs, grain.alias("grain"))
    return totals.select("grain", *totals.columns[:-1])


def build_scorecard(
    profiles: DataFrame, meter_days: DataFrame, vendors: DataFrame, days: Days
) -> DataFrame:
    """Count active meter-days at each grain: in total, with a count in each system, and flagged."""
    totals = aggregate_all_grains(
        densify_meter_days(profiles, meter_days, days),
        F.count("*").alias("meter_days"),
        F.count("hes_cnt").alias("with_hes"),
        F.count("blp_cnt").alias("with_mdm"),
        F.count_if("flagged").alias("flagged_days"),
        F.count_distinct(F.when(F.col("flagged"), F.col("mtr_number"))).alias(
            "flagged_meters"
        ),
    )
    with_vendor_names = totals.join(vendors, "hes_vendor_id", "left")
    return with_vendor_names.select(
        "grain", *VENDOR_DAY, "vendor_name", *totals.columns[3:]
    )


def rank_worst_meters(
    profiles: DataFrame, mdm_counts: DataFrame, days: Days, top_n: int = 20
) -> DataFrame:
    """Return each vendor's ``top_n`` meters by number of intervals missing downstream.

    Spark applies the ``top_n`` limit within each task before the shuffle, so no single task receives
    all of a large vendor's meters.
    """
    count = F.zeroifnull("blp_cnt")
    quota = F.col("quota")
    rank_window = Window.partitionBy("hes_vendor_id").orderBy(
        F.desc("missing_intervals"), "mtr_number"
    )
    rank = F.row_number().over(rank_window)
    return (
        profiles.join(mdm_counts, "mtr_number", "left")
        .groupBy("mtr_number", "hes_vendor_id", "quota")
        .agg(
            (quota * len(days) - F.sum(F.least(count, quota))).alias(
                "missing_intervals"
            ),
            (len(days) - F.count_if(count >= quota)).alias("short_days"),
        )
        .filter(F.col("missing_intervals") > 0)
        .select(
            "hes_vendor_id",
            rank.alias("place"),
            "mtr_number",
            "missing_intervals",
            "short_days",
        )
        .filter(F.col("place") <= top_n)
    )


def draw_audit_sample(
    profiles: DataFrame, meter_days: DataFrame, per_stratum: int = 5
) -> DataFrame:
    """Draw a sample of flagged meters stratified by vendor and day, with sampling weights.

    Selecting the rows with the lowest SHA-256 of ``<yyyyMMdd>:<meter number>`` makes the sample
    reproducible. As in ``rank_worst_meters``, the limit is applied before the shuffle.
    """
    flagged = (
        meter_days.filter("flagged")
        .join(profiles, "mtr_number")
        .select(*METER_DAY_KEYS, "hes_vendor_id")
    )
    sample_hash = F.sha2(
        F.concat_ws(":", format_day_key("read_date"), "mtr_number"), 256
    )
    rank = F.row_number().over(Window.partitionBy(*VENDOR_DAY).orderBy(sample_hash))
    sample = (
        flagged.withColumn("place", rank)
        .filter(F.col("place") <= per_stratum)
        .drop("place")
    )
    stratum_sizes = flagged.groupBy(*VENDOR_DAY).agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return join_null_safe(sample, stratum_sizes, VENDOR_DAY).withColumn(
        "weight", weight
    )
