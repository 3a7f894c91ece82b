"""Apply the flag rule to daily counts to build the exception list and related reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.frames import METER_DAY_KEYS
from meterproof.functions.day_keys import explode_days, format_day_key
from meterproof.functions.predicates import is_flagged, is_incomplete
from meterproof.operators import counts
from meterproof.operators.skew import with_row_number
from meterproof.rules import Rules
from meterproof.sources.tables import Sources


def find_flagged_meter_days(
    hes_counts: DataFrame, mdm_counts: DataFrame, rules: Rules
) -> DataFrame:
    """Find meter-days that have HES readings and an incomplete MDM count."""
    incomplete = mdm_counts.filter(is_incomplete(F.col("blp_cnt"), rules))
    return incomplete.join(hes_counts, METER_DAY_KEYS, "left_semi").select(
        *METER_DAY_KEYS
    )


def with_daily_row_number(
    flagged: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Add ``rn`` to a materialized meter-day table, numbering each day's meters from 1 in code point order.

    The table's size determines how many tasks sort each day. Pass ``row_count``, if known, to skip the count.
    """
    row_count = flagged.count() if row_count is None else row_count
    return with_row_number(flagged, "read_date", "mtr_number", "rn", row_count)


def find_incomplete_meter_days(mdm_counts: DataFrame, rules: Rules) -> DataFrame:
    """Return incomplete MDM counts, each with its band and its shortfall from the next complete count."""
    mdm_count = F.col("blp_cnt")
    complete_counts = sorted(set(rules.complete_counts))
    bands = [f"under_{complete_counts[0]}"] + [
        f"{low + 1}_to_{high - 1}"
        for low, high in zip(complete_counts, complete_counts[1:])
    ]
    return mdm_counts.filter(is_incomplete(mdm_count, rules)).select(
        *METER_DAY_KEYS,
        mdm_count,
        F.coalesce(
            *(
                F.when(mdm_count < expected, band)
                for expected, band in zip(complete_counts, bands)
            )
        ).alias("band"),
        F.coalesce(
            *(
                F.when(mdm_count < expected, expected - mdm_count)
                for expected in complete_counts
            )
        ).alias("short_by"),
    )


def find_null_time_differences(
    sources: Sources, rules: Rules, days: Days | None = None
) -> DataFrame:
    """Find meter-days whose flag depends on whether rows with a null timestamp count as a reading."""
    flagged_without_nulls = is_flagged(rules)
    flagged_with_nulls = is_flagged(rules, mdm_count="blp_cnt_with_null")
    differences = (
        counts.build_countable_bitmaps(sources, rules, days)
        .groupBy(*METER_DAY_KEYS)
        .agg(
            counts.count_hes_readings().alias("hes_cnt"),
            counts.count_mdm_intervals(replace(rules, count_null_time=False)).alias(
                "blp_cnt"
            ),
            counts.count_mdm_intervals(replace(rules, count_null_time=True)).alias(
                "blp_cnt_with_null"
            ),
        )
        .filter(flagged_without_nulls != flagged_with_nulls)
        .withColumn(
            "flagged_when",
            F.when(flagged_without_nulls, "null_ignored").otherwise("null_counted"),
        )
        .drop("hes_cnt")
    )
    return counts.filter_active_meters(differences, sources.registry, rules)


def build_run_calendar(spark: SparkSession, days: Days) -> DataFrame:
    """Return one row per day, with its ``yyyyMMdd`` key and day-of-month slot number."""
    calendar = spark.range(1, numPartitions=1).select(
        explode_days(days).alias("read_date")
    )
    return calendar.select(
        "read_date",
        format_day_key("read_date").alias("day_key"),
        F.dayofmonth("read_date").alias("slot_number"),
    )


def count_rows_per_day(meter_days: DataFrame) -> DataFrame:
    """Count the HES, MDM and exception output rows for each day that has data."""
    return meter_days.groupBy("read_date").agg(
        F.count("hes_cnt").alias("hes_rows"),
        F.count("blp_cnt").alias("mdm_rows"),
        F.count_if("flagged").alias("exception_rows"),
    )


def run_summary(
    meter_days: DataFrame, active_meters: DataFrame, days: Days
) -> DataFrame:
    """Return the active meter count and each output's row count for every day, including empty days."""
    return (
        build_run_calendar(meter_days.sparkSession, days)
        .withColumn("active_meters", active_meters.agg(F.count("*")).scalar())
        .join(count_rows_per_day(meter_days), "read_date", "left")
        .fillna(0, ["hes_rows", "mdm_rows", "exception_rows"])
    )
