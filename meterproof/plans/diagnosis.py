"""Plans that identify missing data and diagnose its root causes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterproof.days import Days
from meterproof.folders import Scratch
from meterproof.operators import (
    billing,
    clocks,
    contact,
    energy,
    reconciliation,
    registry,
    sites,
    slots,
)
from meterproof.operators.counts import compute_meter_day_counts
from meterproof.operators.exceptions import with_daily_row_number
from meterproof.operators.registry_history import find_flagged_as_of_day
from meterproof.plans.defaults import DEFAULT_RUN_DAYS, resolve_output_folder
from meterproof.rules import DEFAULT_RULES, Rules
from meterproof.sinks.resend_export import ResendExport
from meterproof.sources.schemas import CHANGES, HES, MDM, REGISTRY
from meterproof.sources.tables import Sources, read_table

_DEFAULT_CUTOFF = datetime(2026, 5, 25)


def count_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile upstream and downstream counts for every meter-day, including those in only one system.

    The flag rule misses days that lost all readings, or exactly 48 of 96. The ``verdict`` column reports
    both cases.
    """
    return reconciliation.compare_counts(
        compute_meter_day_counts(Sources.from_folder(spark, data_dir), rules, days)
    )


def missing_interval_resend_list(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Export, per vendor and day, the readings that arrived upstream but not downstream.

    Writes a folder of CSV files, overwriting the previous export. Returns one row per exported reading.
    """
    export = ResendExport(resolve_output_folder(spark, out_dir))
    export.replace(
        reconciliation.find_readings_to_resend(
            Sources.from_folder(spark, data_dir), rules, days
        )
    )
    return export.read()


def unsourced_mdm_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find downstream intervals without an upstream reading, such as estimates and manual uploads.

    Returns one row per meter and timestamp. ``failed_rows`` counts failed upstream collection attempts.
    """
    return reconciliation.find_orphan_intervals(
        Sources.from_folder(spark, data_dir), rules, days
    )


def energy_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find meter-days whose energy values differ between the two systems.

    Only readings present in both systems are compared, using the latest version from each.
    """
    return reconciliation.find_energy_mismatches(
        Sources.from_folder(spark, data_dir), rules, days
    )


def clock_offset_match(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Distinguish meter clock drift from data loss by matching readings to the nearest interval.

    Returns one row per meter-day with ``shifted`` readings, including their mean offset.
    """
    return clocks.detect_clock_offsets(
        Sources.from_folder(spark, data_dir), rules, Scratch(spark)
    )


def clock_jumps(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find meters whose clock jumped so far that their readings fall outside the validated days."""
    meters = read_table(spark, data_dir, REGISTRY)
    hes = read_table(spark, data_dir, HES)
    return clocks.clock_jumps(meters, hes, rules)


def misbooked_exceptions(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Identify flagged meter-days that are complete but have intervals assigned to the wrong day."""
    return reconciliation.misbooked_exceptions(
        Sources.from_folder(spark, data_dir), rules, days
    )


def gap_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List the time windows to request again, and how much of each is available upstream.

    Returns one row per meter and run of empty downstream slots, from ``gap_start`` to ``gap_end`` (exclusive).
    """
    return slots.gap_windows(Sources.from_folder(spark, data_dir), rules, days)


def exception_causes(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count each flagged meter-day's intervals that were lost, failed upstream or were never sent.

    Each slot is counted once, under the furthest pipeline stage its reading reached.
    """
    return slots.classify_exception_causes(
        Sources.from_folder(spark, data_dir), rules, days
    )


def interval_aware_exceptions(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find meter-days where the fixed rule disagrees with a check based on the meter's interval length.

    A 15-minute meter with 48 readings is ``missed``; a complete day with an extra timestamp is a
    ``false_alarm``.
    """
    return slots.find_interval_aware_exceptions(
        Sources.from_folder(spark, data_dir), rules, days
    )


def fill_short_gaps(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Interpolate energy values for short downstream gaps from the adjacent intervals.

    Returns one row per missing slot, for gaps of up to four slots.
    """
    meters = read_table(spark, data_dir, REGISTRY)
    mdm = read_table(spark, data_dir, MDM)
    return energy.fill_short_gaps(energy.get_latest_slot_values(meters, mdm, rules))


def energy_spikes(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find single downstream intervals whose energy is far above both neighbours, before they are billed."""
    meters = read_table(spark, data_dir, REGISTRY)
    mdm = read_table(spark, data_dir, MDM)
    return energy.energy_spikes(energy.get_latest_slot_values(meters, mdm, rules))


def late_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List the meter-days whose energy changed after the day closed, so that their bills can be adjusted."""
    meters = read_table(spark, data_dir, REGISTRY)
    mdm = read_table(spark, data_dir, MDM)
    return billing.late_corrections(meters, mdm, rules, days)


def swap_overlaps(
    spark: SparkSession, data_dir: str, *, days: Days | None = None
) -> DataFrame:
    """Find days on which a meter and its predecessor both report, which risks double billing a site."""
    meters = read_table(spark, data_dir, REGISTRY)
    mdm = read_table(spark, data_dir, MDM)
    return billing.swap_overlaps(meters, mdm, days)


def exceptions_as_of_day(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List and number each day's flagged meters using a point-in-time view of the registry.

    Validation uses the current registry, so rerunning a past day drops meters that have since been retired.
    """
    sources = Sources.from_folder(spark, data_dir)
    changes = read_table(spark, data_dir, CHANGES)
    return with_daily_row_number(
        Scratch(spark).keep(find_flagged_as_of_day(sources, changes, rules, days))
    )


def silent_meter_days(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List the days on which an installed, active meter has no data in either system.

    These days have no counts, so they are never flagged. ``last_seen_on`` shows when the meter last reported.
    """
    return contact.silent_meter_days(Sources.from_folder(spark, data_dir), rules, days)


def meter_last_contact(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = _DEFAULT_CUTOFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each active meter's latest reading per system, to distinguish silent meters from feed lag.

    ``standing`` is the status as of ``cutoff``: ``never``, ``silent``, ``mdm_behind`` or ``current``.
    """
    return contact.get_last_contact(Sources.from_folder(spark, data_dir), rules, cutoff)


def ineligible_reporting_meters(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the meter numbers whose readings are excluded from validation, with the reason.

    Returns one row per number. For a likely typo, ``probable_meter`` is the matching active meter.
    """
    return registry.find_ineligible_reporting_meters(
        Sources.from_folder(spark, data_dir), rules
    )


def registry_conflicts(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate meter numbers in the registry.

    ``eligibility_split`` marks those that are validated only because one of their conflicting rows
    is eligible.
    """
    return registry.find_registry_conflicts(
        read_table(spark, data_dir, REGISTRY), rules
    )


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each meter back to the original meter at its site, and detect cycles.

    Returns one row per registered meter, with the ``hops`` back to its ``first_meter``. Both are null
    when ``looped`` is true.
    """
    return sites.replacement_chains(
        read_table(spark, data_dir, REGISTRY), Scratch(spark)
    )


def exceptions_explained_by_swaps(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Identify flagged meter-days that are complete once the old and new meters' readings are combined.

    On the day of a swap each meter has only some of the readings, so both get flagged.
    """
    sources = Sources.from_folder(spark, data_dir)
    return sites.find_exceptions_explained_by_swaps(
        sources, rules, Scratch(spark), days
    )


def shared_outage_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Group meters with repeated simultaneous outages, which suggest a shared communication link.

    Returns one row per grouped meter. Each group is identified by its smallest meter number.
    """
    meters = read_table(spark, data_dir, REGISTRY)
    hes = read_table(spark, data_dir, HES)
    return sites.shared_outage_groups(meters, hes, rules, Scratch(spark), days)
