"""Point-in-time queries that use row arrival times to reconstruct what an earlier run would have seen.

Each cutoff gets its own bitmap columns, so multiple cutoffs need a single pass and no extra shuffles.
A cutoff is an expression in microseconds and may refer to ``read_date``. Cutoffs are exclusive: a row
that arrives exactly at the cutoff is not visible to that run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.days import ONE_DAY, Days
from meterproof.frames import METER_DAY_KEYS, union_all
from meterproof.functions import clock
from meterproof.functions.predicates import is_flagged
from meterproof.operators import bitmaps, counts, feeds
from meterproof.operators.bitmaps import BITMAP_KEY
from meterproof.operators.exceptions import build_run_calendar
from meterproof.rules import Rules
from meterproof.sources.tables import Sources

# The time of day at which the previous day is usually checked.
CHECK_TIME = timedelta(hours=6)


def after_day_end(wait: timedelta) -> Column:
    """Return the end of ``read_date`` plus ``wait``, in microseconds."""
    return clock.day_start_micros("read_date") + clock.duration_to_micros(
        ONE_DAY + wait
    )


def build_bitmaps_as_of(
    sources: Sources, rules: Rules, days: Days | None, cutoffs: Mapping[str, Column]
) -> DataFrame:
    """Like ``bitmaps.build_combined_bitmaps``, plus ``<name>_hes_bits`` and ``<name>_mdm_bits`` per named cutoff."""

    def merge_as_of(df: DataFrame, bits_col: str, arrival_col: str) -> DataFrame:
        arrival_micros = clock.to_micros(arrival_col)
        bits = F.col(bits_col)
        as_of_bits = (
            F.when(arrival_micros < cutoff, bits).alias(f"{name}_{bits_col}")
            for name, cutoff in cutoffs.items()
        )
        return bitmaps.merge(df.select(*BITMAP_KEY, bits_col, *as_of_bits))

    hes_encoded = bitmaps.encode_hes_rows(sources.hes, rules, days, by=["received_at"])
    mdm_encoded = bitmaps.encode_mdm_rows(sources.mdm, days, by=["loaded_at"])
    mdm_with_date = mdm_encoded.withColumn(
        "read_date", feeds.parse_booking_date(mdm_encoded, days)
    )
    return union_all(
        merge_as_of(hes_encoded, "hes_bits", "received_at"),
        merge_as_of(mdm_with_date, "mdm_bits", "loaded_at"),
    )


def _compute_flags_as_of(
    sources: Sources, rules: Rules, days: Days, cutoffs: Mapping[object, Column]
) -> DataFrame:
    """Return the active meter-days that are flagged at any cutoff or on the final data.

    ``cutoffs`` maps each run label to its cutoff. ``flagged_by`` is an array of the labels of the runs that
    flag the meter-day, and ``in_the_end`` is the flag once all rows have arrived.
    """
    run_names = {label: f"run{index}" for index, label in enumerate(cutoffs)}

    def build_flag(prefix: str = "") -> Column:
        hes_count = counts.count_hes_readings(f"{prefix}hes_bits")
        mdm_count = counts.count_mdm_intervals(rules, f"{prefix}mdm_bits")
        return is_flagged(rules, hes_count, mdm_count)

    labels = F.array(
        *(
            F.when(build_flag(f"{name}_"), F.lit(label))
            for label, name in run_names.items()
        )
    )
    ever_flagged = (
        build_bitmaps_as_of(
            sources,
            rules,
            days,
            {run_names[label]: cutoff for label, cutoff in cutoffs.items()},
        )
        .groupBy(*METER_DAY_KEYS)
        .agg(
            F.array_compact(labels).alias("flagged_by"),
            build_flag().alias("in_the_end"),
        )
        .filter("size(flagged_by) > 0 OR in_the_end")
    )
    return counts.filter_active_meters(ever_flagged, sources.registry, rules)


def find_flagged_by_checks(
    sources: Sources,
    days: Days,
    check_dates: Days,
    rules: Rules,
    check_time: timedelta = CHECK_TIME,
) -> DataFrame:
    """Return the meter-days flagged on any of ``check_dates``, with those dates as ``flagged_on``.

    Each check runs at ``check_time`` and evaluates only days that have ended, using rows stored before it.
    """
    cutoffs = {
        check_date: clock.to_micros(
            clock.timestamp_literal(datetime.combine(check_date, time()) + check_time)
        )
        for check_date in check_dates
    }
    checks_after_day_end = F.filter(
        "flagged_by", lambda check_date: check_date > F.col("read_date")
    )
    return (
        _compute_flags_as_of(sources, rules, days, cutoffs)
        .select(*METER_DAY_KEYS, checks_after_day_end.alias("flagged_on"))
        .filter(F.size("flagged_on") > 0)
    )


def evaluate_flags_by_wait(
    sources: Sources,
    rules: Rules,
    days: Days,
    wait_hours: Sequence[int] = (0, 6, 12, 24, 48, 72),
) -> DataFrame:
    """Measure how accurate each day's exception list would have been if run ``wait_hours`` after the day ended.

    ``flagged`` counts the meters flagged at the cutoff, and ``cleared_later`` the subset not flagged on the
    final data. ``flagged_later`` counts those flagged only on the final data, mostly because nothing had
    arrived by the cutoff. Returns one row per day and wait, even if all three counts are 0.
    """
    if not wait_hours or min(wait_hours) < 0:
        raise ValueError(f"waits must be whole hours from 0 up, got {wait_hours!r}")
    cutoffs = {hours: after_day_end(timedelta(hours=hours)) for hours in wait_hours}
    calendar = build_run_calendar(sources.spark, days).select("read_date")
    cutoff_flag = F.array_contains("flagged_by", F.col("wait_hours"))
    final_flag = F.col("in_the_end")
    return (
        union_all(_compute_flags_as_of(sources, rules, days, cutoffs), calendar)
        .withColumn("wait_hours", F.explode(F.lit(list(cutoffs))))
        .groupBy("read_date", "wait_hours")
        .agg(
            F.count_if(cutoff_flag).alias("flagged"),
            F.count_if(cutoff_flag & ~final_flag).alias("cleared_later"),
            F.count_if(~cutoff_flag & final_flag).alias("flagged_later"),
        )
    )
