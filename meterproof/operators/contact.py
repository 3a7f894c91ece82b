"""Find meters that stopped reporting or never reported. They have no counts, so the flag rule misses them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.days import ONE_DAY, Days
from meterproof.frames import METER_DAY_KEYS, union_all
from meterproof.functions.clock import micros_to_date, timestamp_literal
from meterproof.functions.day_keys import date_in_days, explode_days
from meterproof.operators import bitmaps, feeds
from meterproof.operators.registry import get_active_meters, build_meter_profiles
from meterproof.rules import Rules
from meterproof.sources.tables import Sources


def silent_meter_days(sources: Sources, rules: Rules, days: Days) -> DataFrame:
    """Find days on which an active, already installed meter has no row of any kind in either system."""
    attempts = feeds.select_hes_attempts(sources.hes).filter(
        F.col("meter_time") < timestamp_literal(days.last + ONE_DAY)
    )
    read_date = F.col("read_date")
    activity = (
        attempts.select(micros_to_date("micros").alias("read_date"), "mtr_number")
        .union(bitmaps.build_mdm_bitmaps(sources.mdm).select(*METER_DAY_KEYS))
        .groupBy("mtr_number")
        .agg(
            F.max(F.when(read_date < days.first, read_date)).alias("seen_earlier"),
            F.collect_set(
                F.when(read_date.between(days.first, days.last), read_date)
            ).alias("seen_in_range"),
        )
    )
    last_seen_in_range = F.array_max(
        F.filter("seen_in_range", lambda seen_date: seen_date < read_date)
    )
    return (
        build_meter_profiles(sources.registry, rules)
        .join(activity, "mtr_number", "left")
        .withColumn("read_date", explode_days(days))
        .filter(
            (read_date >= F.col("installed_on"))
            & ~F.array_contains("seen_in_range", read_date).eqNullSafe(True)
        )
        .select(
            *METER_DAY_KEYS,
            F.coalesce(last_seen_in_range, "seen_earlier").alias("last_seen_on"),
        )
    )


def get_last_contact(
    sources: Sources,
    rules: Rules,
    cutoff: datetime,
    max_inactivity: timedelta = timedelta(hours=24),
    max_mdm_lag: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return each active meter's last reading time before ``cutoff`` in each system, and its contact status.

    The ``standing`` column is ``never`` or ``silent`` if the meter isn't reporting, ``mdm_behind`` if the
    MDM feed is lagging, and otherwise ``current``.
    """
    hes_readings = feeds.select_hes_successes(sources.hes, rules).filter(
        F.col("meter_time") < timestamp_literal(cutoff)
    )
    mdm_readings = sources.mdm.filter(F.col("lp_time") < timestamp_literal(cutoff))
    latest = (
        union_all(
            hes_readings.select("mtr_number", "meter_time"),
            mdm_readings.select("mtr_number", "lp_time"),
        )
        .groupBy("mtr_number")
        .agg(
            F.max("meter_time").alias("last_hes_time"),
            F.max("lp_time").alias("last_mdm_time"),
        )
    )
    last_hes_time = F.col("last_hes_time")
    last_mdm_time = F.col("last_mdm_time")
    status = (
        F.when(last_hes_time.isNull(), "never")
        .when(last_hes_time < timestamp_literal(cutoff - max_inactivity), "silent")
        .when(
            last_mdm_time.isNull()
            | (last_hes_time - last_mdm_time > F.lit(max_mdm_lag)),
            "mdm_behind",
        )
        .otherwise("current")
    )
    return (
        get_active_meters(sources.registry, rules)
        .join(latest, "mtr_number", "left")
        .withColumn("standing", status)
    )


def compute_commissioning_progress(
    profiles: DataFrame, meter_days: DataFrame, days: Days
) -> DataFrame:
    """Report progress towards a first complete day for each active meter installed during ``days``.

    The ``stage`` reached is ``complete``, ``downstream``, ``upstream`` or ``silent``. Readings dated before
    the installation, such as those from a test bench, are ignored.
    """

    def first_date_where(condition: Column) -> Column:
        return F.min(
            F.when(
                condition & (F.col("read_date") >= F.col("installed_on")),
                F.col("read_date"),
            )
        )

    milestones = {
        "upstream": first_date_where(F.col("hes_cnt") > 0),
        "downstream": first_date_where(F.col("blp_cnt") > 0),
        "complete": first_date_where(F.col("blp_cnt") >= F.col("quota")),
    }
    reached_stages = (
        F.when(day.isNotNull(), name) for name, day in reversed(milestones.items())
    )
    return (
        profiles.filter(date_in_days("installed_on", days))
        .join(meter_days, "mtr_number", "left")
        .groupBy("mtr_number", "hes_vendor_id", "installed_on")
        .agg(
            *(day.alias(f"first_{name}_on") for name, day in milestones.items()),
            F.coalesce(*reached_stages, F.lit("silent")).alias("stage"),
        )
    )
