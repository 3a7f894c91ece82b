"""Entry point for the end-to-end nightly pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterproof.days import Days
from meterproof.folders import Folder
from meterproof.frames import run_concurrently
from meterproof.jobs.loading import DeliveryStore, update_registry
from meterproof.jobs.validation import DayReport, RunLog, validate_each_day
from meterproof.rules import Rules
from meterproof.sinks.targets import Target
from meterproof.sources.tables import Sources


def run_nightly(
    sources: Sources,
    files: DataFrame,
    changes: DataFrame,
    days: Days,
    folder: Folder,
    target: Target,
    rules: Rules,
) -> list[DayReport]:
    """Load new deliveries and registry changes into ``folder``, then validate ``days`` using the updated data.

    Validation doesn't use energy, so a delivered line is counted even if its energy can't be parsed.
    A failed day doesn't block the others: all outcomes are stored, and ``DaysFailed`` is raised at the end.
    """
    target.check(days)
    deliveries = DeliveryStore(folder)
    registry, _ = run_concurrently(
        sources.spark,
        lambda: update_registry(sources.registry, changes, folder),
        lambda: deliveries.load(files, require_energy=False),
    )
    updated_sources = Sources(
        registry.read(), deliveries.added_to(sources.hes, days), sources.mdm
    )
    return validate_each_day(
        updated_sources, days, target, rules, RunLog(folder), at_once=True
    )
