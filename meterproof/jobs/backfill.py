"""Validate a long date range in batches, so that an interrupted run can be resumed."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.folders import Folder
from meterproof.frames import create_small_df
from meterproof.jobs.validation import (
    DayReport,
    DaysFailed,
    RunLog,
    require_success,
    validate_each_day,
)
from meterproof.rules import Rules
from meterproof.sinks.parquet import ParquetTable
from meterproof.sinks.targets import Target
from meterproof.sources.tables import Sources

log = logging.getLogger(__name__)


class BackfillProgress:
    """Persistent backfill state: the attempts started and the days each one completed."""

    def __init__(self, folder: Folder) -> None:
        self.spark = folder.spark
        self.attempts = ParquetTable(
            folder / "backfill_attempts", "attempt int, days_left int"
        )
        self.finished = ParquetTable(
            folder / "backfill_days", "read_date date, attempt int"
        )
        self.outcomes = RunLog(folder)

    def finished_days(self) -> Days:
        return Days(self.finished.read().agg(F.collect_set("read_date")).first()[0])

    def begin(self, days_left: int) -> int:
        """Record a new attempt and return its number."""
        attempt = (self.attempts.read().agg(F.max("attempt")).first()[0] or 0) + 1
        self.attempts.append(
            create_small_df(self.spark, [(attempt, days_left)], self.attempts.schema)
        )
        return attempt

    def finish(self, days: Days, attempt: int) -> None:
        finished_df = create_small_df(
            self.spark, [(day, attempt) for day in days], self.finished.schema
        )
        self.finished.append(finished_df.coalesce(1))


def backfill(
    sources: Sources,
    days: Days,
    target: Target,
    progress: BackfillProgress,
    rules: Rules,
    days_per_step: int = 7,
) -> list[DayReport]:
    """Validate the ``days`` not yet marked as finished in ``progress`` and return their reports.

    A day is marked as finished only after all its outputs are written, even if they are empty. To resume, call
    again with the same arguments: finished days are skipped, and partially written ones are overwritten.
    A failed day does not block the others. It stays unfinished, and ``DaysFailed`` is raised at the end.
    """
    target.check(days)
    batches = (days - progress.finished_days()).chunks(days_per_step)
    if not batches:
        log.info("nothing is left to do in %s", days)
        return []
    attempt = progress.begin(sum(map(len, batches)))
    reports: list[DayReport] = []
    for batch in batches:
        log.info("attempt %d: validating %s", attempt, batch)
        try:
            reports += validate_each_day(
                sources, batch, target, rules, progress.outcomes, at_once=True
            )
        except DaysFailed as error:
            reports += error.reports
            batch -= error.days
        progress.finish(batch, attempt)
    return require_success(reports)
