"""Meter fleet and vendor reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterproof.days import Days
from meterproof.folders import Scratch
from meterproof.operators import (
    billing,
    collection,
    contact,
    deliveries,
    hindsight,
    reconciliation,
    sketches,
    slots,
    transfer,
    trends,
    vendors,
)
from meterproof.operators.counts import (
    compute_mdm_daily_counts,
    compute_meter_day_counts,
)
from meterproof.operators.registry import build_meter_profiles
from meterproof.plans.defaults import (
    DEFAULT_MONTH,
    DEFAULT_RUN_DAYS,
    resolve_output_folder,
)
from meterproof.rules import DEFAULT_RULES, Rules
from meterproof.sinks.parquet import DatePartitionedTable
from meterproof.sources.schemas import FILES, HES, MDM, REGISTRY, VENDORS
from meterproof.sources.tables import Sources, read_table

_ROLLING_WINDOW_END_DAYS = Days.between("20260520", "20260525")


def vendor_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count reporting and flagged meters per vendor and day, with subtotals and a grand total.

    ``grain`` identifies the aggregation level, since a null vendor can also mean meters with no vendor.
    """
    sources = Sources.from_folder(spark, data_dir)
    profiles = build_meter_profiles(sources.registry, rules)
    counts = compute_meter_day_counts(sources, rules, days)
    return vendors.build_scorecard(
        profiles, counts, read_table(spark, data_dir, VENDORS), days
    )


def worst_meters_per_vendor(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank each vendor's top 20 meters by missing intervals, for follow-up by field crews.

    Each meter is compared with its own expected count. A day with no rows counts as entirely missing.
    """
    registry = read_table(spark, data_dir, REGISTRY)
    mdm = read_table(spark, data_dir, MDM)
    counts = compute_mdm_daily_counts(registry, mdm, rules, days)
    return vendors.rank_worst_meters(
        build_meter_profiles(registry, rules), counts, days
    )


def exception_audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Draw a reproducible sample of flagged meters, stratified by vendor and day.

    Samples up to five meters per stratum. ``weight`` is the number of flagged meters each one represents.
    """
    sources = Sources.from_folder(spark, data_dir)
    counts = compute_meter_day_counts(sources, rules, days)
    return vendors.draw_audit_sample(
        build_meter_profiles(sources.registry, rules), counts
    )


def exception_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find meters that are flagged on consecutive days.

    One row per streak. These meters need a site visit rather than a resend.
    """
    return trends.find_exception_streaks(
        compute_meter_day_counts(Sources.from_folder(spark, data_dir), rules, days)
    )


def exception_turnover(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count each day's new, continuing, recovered and vanished exceptions.

    A drop in exceptions can mean that meters stopped reporting rather than recovered.
    """
    counts = compute_meter_day_counts(
        Sources.from_folder(spark, data_dir), rules, days.with_previous(1)
    )
    return trends.exception_turnover(counts, days)


def count_pair_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a histogram of meter-days by upstream and downstream count, to check the thresholds."""
    counts = compute_meter_day_counts(Sources.from_folder(spark, data_dir), rules, days)
    return reconciliation.build_count_pair_histogram(counts)


def meter_count_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Pivot the daily downstream counts of every flagged meter.

    One row per meter and one column per day of the month, null where the meter has no count.
    """
    return trends.pivot_daily_counts(
        compute_meter_day_counts(Sources.from_folder(spark, data_dir), rules, days),
        days,
    )


def rolling_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = _ROLLING_WINDOW_END_DAYS,
    window_days: int = 7,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each meter's downstream completeness over a rolling window.

    One row per active meter and day. ``completeness`` ranges from 0 to 1 and covers the ``window_days``
    ending on that day.
    """
    registry = read_table(spark, data_dir, REGISTRY)
    mdm = read_table(spark, data_dir, MDM)
    counts = compute_mdm_daily_counts(
        registry, mdm, rules, days.with_previous(window_days - 1)
    )
    return trends.compute_rolling_completeness(
        build_meter_profiles(registry, rules), counts, days, window_days
    )


def availability_by_deadline(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the intervals available downstream within 8, 24 and 72 hours, per vendor and day.

    Latency is measured from the slot start. ``expected_slots`` includes meters that sent no data.
    """
    registry = read_table(spark, data_dir, REGISTRY)
    mdm = read_table(spark, data_dir, MDM)
    return slots.compute_availability_by_deadline(registry, mdm, rules, days)


def daily_energy_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum energy per meter-day and classify it for billing as measured, estimated or incomplete."""
    registry = read_table(spark, data_dir, REGISTRY)
    mdm = read_table(spark, data_dir, MDM)
    return billing.compute_daily_totals(registry, mdm, rules, days)


def commissioning_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_MONTH,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Track newly installed meters to their first complete day, to find stalled installations.

    ``days`` filters by installation date. Readings are tracked with no end date.
    """
    sources = Sources.from_folder(spark, data_dir).dated_from(days.first)
    profiles = build_meter_profiles(sources.registry, rules)
    counts = compute_meter_day_counts(sources, rules)
    return contact.compute_commissioning_progress(profiles, counts, days)


def flags_by_wait(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count false positive and false negative flags by wait time after end of day, to help schedule runs."""
    return hindsight.evaluate_flags_by_wait(
        Sources.from_folder(spark, data_dir), rules, days
    )


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor's empty files, duplicate files and malformed lines, for follow-up with the vendor."""
    return deliveries.summarize_delivery_quality(read_table(spark, data_dir, FILES))


def observed_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Infer each meter's actual reading interval and compare it with the registry's.

    Expected counts and slots depend on the declared interval, so a wrong value distorts other reports.
    """
    registry = read_table(spark, data_dir, REGISTRY)
    hes = read_table(spark, data_dir, HES)
    return collection.infer_reading_intervals(
        registry, hes, rules, Scratch(spark), days
    )


def resend_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Measure how often readings are duplicated and how often the duplicates conflict.

    One row per system, vendor and day.
    """
    return collection.resend_rates(Sources.from_folder(spark, data_dir), rules, days)


def failure_reasons(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group the rejected upstream rows by vendor, status and message pattern.

    ``share`` is the fraction of the vendor's rejected rows with that reason.
    """
    registry = read_table(spark, data_dir, REGISTRY)
    hes = read_table(spark, data_dir, HES)
    return collection.failure_reasons(registry, hes, rules)


def retry_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Measure how many initially failed readings were collected later, and their time to recovery.

    One row per day and vendor.
    """
    registry = read_table(spark, data_dir, REGISTRY)
    hes = read_table(spark, data_dir, HES)
    return collection.retry_recovery(registry, hes, rules, days)


def transfer_lag_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute exact percentiles of the upstream-to-downstream transfer lag.

    One row per day and vendor. Only readings present in both systems are included.
    """
    return transfer.compute_lag_percentiles(
        Sources.from_folder(spark, data_dir), rules, Scratch(spark), days
    )


def transfer_loss_by_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the hourly share of lost readings, to detect vendor-wide incidents.

    One row per vendor and hour. An incident shows as a ``loss_share`` far above the vendor's
    ``usual_share``.
    """
    return transfer.compute_loss_by_hour(
        Sources.from_folder(spark, data_dir), rules, days
    )


def lost_reading_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find meter-days with readings lost in transfer, scanning the full history by default."""
    return transfer.count_lost_readings(
        Sources.from_folder(spark, data_dir), rules, days
    )


def approx_reporting_meters(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a sketch per vendor and day, then estimate distinct reporting meters from the stored sketches.

    One row per vendor and day, plus subtotals. Estimates are typically within 1% of the exact count.
    """
    sketch_table = DatePartitionedTable(
        resolve_output_folder(spark, out_dir) / "meter_sketches",
        "hes_vendor_id bigint, read_date date, sketch binary",
    )
    registry = read_table(spark, data_dir, REGISTRY)
    hes = read_table(spark, data_dir, HES)
    sketch_table.overwrite(sketches.build_meter_sketches(registry, hes, rules))
    return sketches.estimate_reporting_meters(sketch_table.read())


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles for each system, to decide when a day can be validated.

    One row per system, hour of the day and percentile (50, 90 and 99).
    """
    hes = read_table(spark, data_dir, HES)
    mdm = read_table(spark, data_dir, MDM)
    return sketches.estimate_arrival_delay_quantiles(hes, mdm)


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter meter numbers in the upstream feed, such as a factory default shared by many devices.

    One row per arrival date and meter number that accounts for about 1% or more of that day's rows.
    """
    return sketches.find_heavy_senders(read_table(spark, data_dir, HES))
