"""Count distinct HES and MDM readings per meter and day.

Readings are aggregated to meter-days before the registry join. Its large side then has one row per meter
and day, so the join needs no broadcast and no meter can become a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from meterproof.days import Days
from meterproof.frames import METER_DAY_KEYS, union_all
from meterproof.functions.predicates import is_flagged
from meterproof.operators import bitmaps, feeds
from meterproof.operators.registry import get_active_meters
from meterproof.rules import Rules
from meterproof.sources.tables import Sources


def count_hes_readings(bitmap_col: str = "hes_bits") -> Column:
    """Aggregate merged bitmaps to the number of HES readings, or null if there are none."""
    return F.sum(F.bit_count(bitmap_col))


def count_mdm_intervals(rules: Rules, bitmap_col: str = "mdm_bits") -> Column:
    """Aggregate merged bitmaps to the number of MDM intervals, or null if there are no MDM rows."""
    interval_count = F.bit_count(bitmap_col)
    if rules.count_null_time:
        interval_count += F.col("anchor").isNull().cast("int")
    return F.sum(interval_count)


def aggregate_by_meter_day(merged: DataFrame, rules: Rules, *by: str) -> DataFrame:
    """Aggregate merged bitmaps to ``hes_cnt``, ``blp_cnt`` and ``flagged`` per meter-day."""
    return (
        merged.groupBy(*METER_DAY_KEYS, *by)
        .agg(
            count_hes_readings().alias("hes_cnt"),
            count_mdm_intervals(rules).alias("blp_cnt"),
        )
        .withColumn("flagged", is_flagged(rules))
    )


def _get_countable_intervals(mdm: DataFrame, days: Days | None) -> DataFrame:
    if isinstance(mdm.schema["lp_time"].dataType, TimestampNTZType):
        return bitmaps.build_mdm_bitmaps(mdm, days)
    # Some systems identify intervals by label ("00:15", or a number). Each distinct label counts as one bit.
    has_label = F.col("lp_time").isNotNull()
    return (
        feeds.select_mdm_by_booking_date(mdm, days)
        .select("lp_date", "mtr_number", "lp_time")
        .distinct()
        .select(
            feeds.parse_booking_date(mdm).alias("read_date"),
            "mtr_number",
            F.when(has_label, 0).alias("anchor"),
            has_label.cast("long").alias("mdm_bits"),
        )
        .filter(F.col("read_date").isNotNull())
    )


def build_countable_bitmaps(
    sources: Sources, rules: Rules, days: Days | None = None
) -> DataFrame:
    """Like ``bitmaps.build_combined_bitmaps``, but also accepts labelled intervals, which can only be counted."""
    return union_all(
        bitmaps.build_hes_bitmaps(sources.hes, rules, days),
        _get_countable_intervals(sources.mdm, days),
    )


def filter_active_meters(
    meter_days: DataFrame, registry: DataFrame, rules: Rules
) -> DataFrame:
    """Filter to active meters. Intended for tables with few rows per meter."""
    return meter_days.join(get_active_meters(registry, rules), "mtr_number").select(
        *meter_days.columns
    )


def compute_hes_daily_counts(
    registry: DataFrame, hes: DataFrame, rules: Rules, days: Days | None = None
) -> DataFrame:
    """Count distinct successful reading timestamps per active meter and timestamp date as ``hes_cnt``."""
    daily_counts = (
        bitmaps.build_hes_bitmaps(hes, rules, days)
        .groupBy(*METER_DAY_KEYS)
        .agg(count_hes_readings().alias("hes_cnt"))
    )
    return filter_active_meters(daily_counts, registry, rules)


def compute_mdm_daily_counts(
    registry: DataFrame, mdm: DataFrame, rules: Rules, days: Days | None = None
) -> DataFrame:
    """Count distinct interval times per active meter and booking date as ``blp_cnt``."""
    daily_counts = (
        _get_countable_intervals(mdm, days)
        .groupBy(*METER_DAY_KEYS)
        .agg(count_mdm_intervals(rules).alias("blp_cnt"))
    )
    return filter_active_meters(daily_counts, registry, rules)


def compute_meter_day_counts(
    sources: Sources, rules: Rules, days: Days | None = None
) -> DataFrame:
    """Compute the HES count, MDM count and flag for every active meter-day that has either count.

    A count is null where its system has no row. Each source is scanned once, regardless of how many days
    are requested; without ``days`` the full history is counted.
    """
    daily_counts = aggregate_by_meter_day(
        build_countable_bitmaps(sources, rules, days), rules
    )
    return filter_active_meters(daily_counts, sources.registry, rules)
