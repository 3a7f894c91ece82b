"""Day-over-day meter trends. Inputs have one row per meter-day, so there is no skew by meter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.frames import METER_DAY_KEYS
from meterproof.functions.day_keys import date_in_days, explode_days
from meterproof.operators.exceptions import build_run_calendar


def find_exception_streaks(meter_days: DataFrame, min_days: int = 2) -> DataFrame:
    """Find each meter's streaks of consecutive flagged days, which need a site visit rather than a resend."""
    row_number = F.row_number().over(
        Window.partitionBy("mtr_number").orderBy("read_date")
    )
    return (
        meter_days.filter("flagged")
        .withColumn("streak", F.unix_date("read_date") - row_number)
        .groupBy("mtr_number", "streak")
        .agg(
            F.min("read_date").alias("first_date"),
            F.max("read_date").alias("last_date"),
            F.count("*").alias("day_count"),
            F.min("blp_cnt").alias("lowest_blp_cnt"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("streak")
    )


def exception_turnover(meter_days: DataFrame, days: Days) -> DataFrame:
    """Count day-over-day transitions in flag status. ``meter_days`` must also cover each previous day.

    A meter that is no longer flagged is ``recovered`` if it has both counts and ``vanished`` otherwise.
    """
    is_current_day = F.col("days_on") == 0
    has_both_counts = F.col("hes_cnt").isNotNull() & F.col("blp_cnt").isNotNull()
    daily_status = (
        meter_days.withColumn(
            "days_on", F.explode(F.sequence(F.lit(0), F.col("flagged").cast("int")))
        )
        .groupBy(F.date_add("read_date", "days_on").alias("read_date"), "mtr_number")
        .agg(
            F.bool_or(is_current_day & F.col("flagged")).alias("is_flagged"),
            F.bool_or(is_current_day & has_both_counts).alias("is_counted"),
            F.bool_or(~is_current_day).alias("was_flagged"),
        )
    )
    is_flagged = F.col("is_flagged")
    was_flagged = F.col("was_flagged")
    transitions = daily_status.groupBy("read_date").agg(
        F.count_if(is_flagged & ~was_flagged).alias("newly_flagged"),
        F.count_if(is_flagged & was_flagged).alias("still_flagged"),
        F.count_if(was_flagged & ~is_flagged & F.col("is_counted")).alias("recovered"),
        F.count_if(was_flagged & ~F.col("is_counted")).alias("vanished"),
    )
    calendar = build_run_calendar(meter_days.sparkSession, days).select("read_date")
    return calendar.join(transitions, "read_date", "left").fillna(0)


def pivot_daily_counts(meter_days: DataFrame, days: Days) -> DataFrame:
    """Pivot downstream counts to one column per day of the month, for meters flagged at least once."""
    day_columns = {
        f"day{day.day}": F.when(F.col("read_date") == day, F.col("blp_cnt"))
        for day in days
    }
    if len(day_columns) < len(days):
        raise ValueError(f"{days} repeats a day of the month")
    return (
        meter_days.groupBy("mtr_number")
        .agg(
            *(F.max(count).alias(name) for name, count in day_columns.items()),
            F.count_if("flagged").alias("flagged_days"),
        )
        .filter(F.col("flagged_days") > 0)
    )


def densify_meter_days(profiles: DataFrame, counts: DataFrame, days: Days) -> DataFrame:
    """Return one row per meter in ``profiles`` and day in ``days``, with nulls for missing counts."""
    return profiles.withColumn("read_date", explode_days(days)).join(
        counts, METER_DAY_KEYS, "left"
    )


def compute_rolling_completeness(
    profiles: DataFrame, mdm_counts: DataFrame, days: Days, window_days: int = 7
) -> DataFrame:
    """Compute each active meter's share of expected intervals loaded over the trailing ``window_days``.

    ``mdm_counts`` must cover ``days.with_previous(window_days - 1)``. Missing counts are treated as zero.
    """
    capped_count = F.least(F.zeroifnull("blp_cnt"), F.col("quota"))
    meter_window = Window.partitionBy("mtr_number").orderBy(F.unix_date("read_date"))
    rolling_window = meter_window.rangeBetween(1 - window_days, 0)
    return (
        densify_meter_days(profiles, mdm_counts, days.with_previous(window_days - 1))
        .withColumn("intervals", F.sum(capped_count).over(rolling_window))
        .withColumn(
            "full_days", F.count_if(capped_count == F.col("quota")).over(rolling_window)
        )
        .filter(date_in_days("read_date", days))
        .select(
            *METER_DAY_KEYS,
            "intervals",
            "full_days",
            (F.col("intervals") / (F.col("quota") * window_days)).alias("completeness"),
        )
    )
