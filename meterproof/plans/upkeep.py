"""Load the feeds and keep derived tables in sync with them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.days import Days, parse_day
from meterproof.jobs import loading
from meterproof.jobs.archiving import UpstreamStore
from meterproof.jobs.incremental import CountStore
from meterproof.jobs.ledger import ExceptionLedger
from meterproof.jobs.nightly import run_nightly
from meterproof.jobs.repair import RepairStore
from meterproof.operators.registry_history import build_active_periods
from meterproof.plans.defaults import DEFAULT_RUN_DAYS, resolve_output_folder
from meterproof.rules import DEFAULT_RULES, Rules
from meterproof.sinks.parquet import ParquetTable
from meterproof.sinks.targets import DatedTables
from meterproof.sources.schemas import CHANGES, FILES, HES, MDM, REGISTRY
from meterproof.sources.tables import Sources, read_table

_INITIAL_COUNT_CUTOFF = datetime(2026, 5, 24)
_MORNING_CHECKS = (Days.between("20260518", "20260526"), Days(["20260527"]))


def nightly_load_and_validate(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Load deliveries, apply registry changes and validate; return the published flagged meter-days."""
    folder = resolve_output_folder(spark, out_dir)
    target = DatedTables(folder)
    files = read_table(spark, data_dir, FILES)
    changes = read_table(spark, data_dir, CHANGES)
    run_nightly(
        Sources.from_folder(spark, data_dir),
        files,
        changes,
        days,
        folder,
        target,
        rules,
    )
    return target.read_all(days).filter(F.col("rn").isNotNull())


def load_hes_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the delivered CSV files and return every stored line with its validation result.

    Valid lines are parsed into typed fields. Rejected lines are quarantined with their raw text.
    """
    store = loading.DeliveryStore(resolve_output_folder(spark, out_dir))
    store.load(read_table(spark, data_dir, FILES))
    return store.lines()


def archive_transferred_hes_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    day: str | date = "20260522",
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Archive fully transferred meter-days before ``day`` from a stored copy of the upstream table.

    The copy is created on the first run. One row per meter number and date, with each store's row count.
    """
    store = UpstreamStore(resolve_output_folder(spark, out_dir))
    cutoff = parse_day(day)
    if not store.kept.stored_days():
        store.copy_from(read_table(spark, data_dir, HES))
    store.archive_before(cutoff, read_table(spark, data_dir, MDM), rules)
    return store.contents(cutoff)


def compact_hes_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return the deduplicated upstream feed, excluding failed attempts.

    One row per meter number and timestamp, with the latest energy value, the first arrival time and the
    number of ``copies``.
    """
    return loading.compact_hes(
        read_table(spark, data_dir, HES), resolve_output_folder(spark, out_dir), rules
    ).read()


def screen_mdm_rows(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Split downstream rows into valid and invalid, and count them by load date and validation result."""
    registry = read_table(spark, data_dir, REGISTRY)
    mdm = read_table(spark, data_dir, MDM)
    return loading.screen_mdm(registry, mdm, resolve_output_folder(spark, out_dir))


def merge_meter_changes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write and return the registry with its change feed applied.

    ``change_id`` identifies the change that produced a row, and is null for rows from the snapshot.
    """
    registry = read_table(spark, data_dir, REGISTRY)
    changes = read_table(spark, data_dir, CHANGES)
    return loading.update_registry(
        registry, changes, resolve_output_folder(spark, out_dir)
    ).read()


def meter_active_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return the periods in which each meter was eligible for validation.

    One row per meter and period. A null ``active_from`` or ``active_to`` means the period is open-ended.
    """
    periods_table = ParquetTable(
        resolve_output_folder(spark, out_dir) / "active_periods",
        "mtr_number string, period_no int, active_from timestamp_ntz, active_to timestamp_ntz",
    )
    registry = read_table(spark, data_dir, REGISTRY)
    changes = read_table(spark, data_dir, CHANGES)
    periods_table.overwrite(build_active_periods(registry, changes, rules))
    return periods_table.read()


def refresh_touched_meter_days(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = _INITIAL_COUNT_CUTOFF,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh stored counts and return the meter-days changed by arrivals from ``since`` on.

    Each row has the before and after counts and flag, to help decide whether to republish a day.
    """
    sources = Sources.from_folder(spark, data_dir)
    store = CountStore(resolve_output_folder(spark, out_dir))
    store.refresh(sources, rules, until=since)
    return store.refresh(sources, rules)


def exception_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    checks: Sequence[Days] = _MORNING_CHECKS,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge morning checks into the ledger, one batch of check dates at a time, and return the ledger.

    One row per meter-day that was ever flagged. ``still_open`` is false if late data resolved the exception.
    """
    sources = Sources.from_folder(spark, data_dir)
    ledger = ExceptionLedger(resolve_output_folder(spark, out_dir))
    for check_dates in checks:
        ledger.record(sources, days, check_dates, rules)
    return ledger.read()


def repair_mdm_from_hes(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill a copy of the downstream table from upstream, and report on each flagged meter-day.

    A meter-day that is ``still_flagged`` afterwards can't be repaired from the available upstream data.
    """
    sources = Sources.from_folder(spark, data_dir)
    store = RepairStore(resolve_output_folder(spark, out_dir))
    store.copy_from(sources.mdm)
    return store.repair(sources.registry, sources.hes, days, rules)
