"""Entry points for the full validation job and its individual steps."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterproof.days import Days
from meterproof.folders import Scratch
from meterproof.jobs import run_requests, validation
from meterproof.operators import counts, exceptions, registry
from meterproof.plans.defaults import (
    DEFAULT_MONTH,
    DEFAULT_RUN_DAYS,
    resolve_output_folder,
)
from meterproof.rules import DEFAULT_RULES, Rules
from meterproof.sinks.targets import (
    EXCEPTIONS,
    HES_COUNTS,
    MDM_COUNTS,
    DatedTables,
    SlotFolders,
)
from meterproof.sources.schemas import HES, MDM, REGISTRY, REQUESTS
from meterproof.sources.tables import Sources, read_table

log = logging.getLogger(__name__)

_MONTHLY_RUNS = (
    Days.between("20260416", "20260418"),
    DEFAULT_RUN_DAYS,
    Days(["20260623"]),
)
_DAILY_RULES = Rules(count_null_time=True)


def validate_date_range(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate a date range, write three date-partitioned tables and return their joined contents.

    One row per active meter-day with an upstream or downstream count. ``rn`` is set only on flagged rows.
    """
    target = DatedTables(resolve_output_folder(spark, out_dir))
    validation.validate_range(Sources.from_folder(spark, data_dir), days, target, rules)
    return target.read_all(days)


def validate_single_day(
    spark: SparkSession,
    data_dir: str,
    *,
    day: str | date = DEFAULT_RUN_DAYS.first,
    rules: Rules = _DAILY_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite one day's three slot tables. By default, rows with a null timestamp count as one reading.

    Returns the three tables joined, one row per meter.
    """
    target = SlotFolders(resolve_output_folder(spark, out_dir))
    validation.validate_day(Sources.from_folder(spark, data_dir), day, target, rules)
    return target.read_all(Days([day])).drop("read_date")


def publish_day_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[Days] = _MONTHLY_RUNS,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish several date ranges in order to the day-of-month slots, and return the final slot contents.

    One row per ``slot_table`` and meter. A later run overwrites the slots for its days, even if it has no
    rows for them.
    """
    sources = Sources.from_folder(spark, data_dir)
    target = SlotFolders(resolve_output_folder(spark, out_dir))
    for days in runs:
        target.check(days)
    for days in runs:
        validation.validate_range(sources, days, target, rules)
    return target.contents()


def process_run_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Check operator requests, run validation for the accepted ones and return the full request log.

    One row per request, with its ``verdict`` and, if accepted, each output's row count for the requested
    days.
    """
    folder = resolve_output_folder(spark, out_dir)
    request_log = run_requests.get_request_log(folder)
    requests = read_table(spark, data_dir, REQUESTS)
    sources = Sources.from_folder(spark, data_dir)
    run_requests.process_requests(
        requests, sources, DatedTables(folder), request_log, rules
    )
    return request_log.read().drop(request_log.day_column)


def active_meters(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the meters that are live, installed and of the configured entry type."""
    active = Scratch(spark).keep(
        registry.get_active_meters(read_table(spark, data_dir, REGISTRY), rules)
    )
    log.info("%d meters are active", active.count())
    return active


def hes_daily_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return the count of distinct successful upstream readings per active meter and day."""
    target = DatedTables(resolve_output_folder(spark, out_dir))
    meters = read_table(spark, data_dir, REGISTRY)
    hes = read_table(spark, data_dir, HES)
    validation.publish_output(
        HES_COUNTS,
        counts.compute_hes_daily_counts(meters, hes, rules, days),
        days,
        target,
    )
    return target.read(HES_COUNTS, days)


def mdm_daily_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return the count of distinct downstream intervals per active meter and day."""
    target = DatedTables(resolve_output_folder(spark, out_dir))
    meters = read_table(spark, data_dir, REGISTRY)
    mdm = read_table(spark, data_dir, MDM)
    validation.publish_output(
        MDM_COUNTS,
        counts.compute_mdm_daily_counts(meters, mdm, rules, days),
        days,
        target,
    )
    return target.read(MDM_COUNTS, days)


def exception_list(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Write both count tables, then build the numbered list of flagged meters from the stored counts.

    ``rn`` restarts at 1 each day and is ordered by meter number, in code point order.
    """
    target = DatedTables(resolve_output_folder(spark, out_dir))
    validation.publish_counts(Sources.from_folder(spark, data_dir), days, target, rules)
    validation.publish_exceptions(days, target, rules)
    return target.read(EXCEPTIONS, days)


def incomplete_meter_days(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List every incomplete downstream meter-day, whether or not the meter reported upstream.

    ``band`` identifies the complete counts that bracket ``blp_cnt``; ``short_by`` is the gap to the next one.
    """
    meters = read_table(spark, data_dir, REGISTRY)
    mdm = read_table(spark, data_dir, MDM)
    return exceptions.find_incomplete_meter_days(
        counts.compute_mdm_daily_counts(meters, mdm, rules, days), rules
    )


def run_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_MONTH,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report each output's row count per day, including days with no rows."""
    sources = Sources.from_folder(spark, data_dir)
    active = registry.get_active_meters(sources.registry, rules)
    return exceptions.run_summary(
        counts.compute_meter_day_counts(sources, rules, days), active, days
    )


def null_time_rule_differences(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find the meter-days whose flag depends on ``Rules.count_null_time``.

    Each row has the downstream count under both rules, and ``flagged_when`` names the rule that flags it.
    """
    return exceptions.find_null_time_differences(
        Sources.from_folder(spark, data_dir), rules, days
    )
