"""Process operator requests to validate a date range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.folders import Folder, Scratch
from meterproof.frames import create_small_df
from meterproof.functions.day_keys import parse_day_key
from meterproof.jobs.validation import (
    FAILED,
    DaysFailed,
    RunLog,
    require_success,
    validate_each_day,
)
from meterproof.rules import Rules
from meterproof.sinks.parquet import DatePartitionedTable
from meterproof.sinks.targets import DatedTables
from meterproof.sources.tables import Sources

_MAX_DAYS_IN_MONTH = 31
_ROW_COUNT_COLUMNS = ["hes_rows", "mdm_rows", "exception_rows"]


def get_request_log(folder: Folder) -> DatePartitionedTable:
    """Return the log table, which has one row per processed request and is partitioned by request date."""
    return DatePartitionedTable(
        folder / "request_log",
        "request_id bigint, verdict string, day_count int, hes_rows bigint, mdm_rows bigint,"
        " exception_rows bigint, requested_on date",
        day_column="requested_on",
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Assign each request a ``verdict`` and, if it is ``accepted``, an array of its ``days``.

    The other verdicts are ``bad_date``, ``reversed`` and ``slot_clash``. The last means that the range
    would use the same day-of-month slot twice.
    """
    start, end = F.col("first_day"), F.col("last_day")
    days = F.sequence(start, end)
    slots = F.array_distinct(F.transform(days, lambda day: F.dayofmonth(day)))
    verdict = (
        F.when(start.isNull() | end.isNull(), "bad_date")
        .when(start > end, "reversed")
        .when(F.datediff(end, start) >= _MAX_DAYS_IN_MONTH, "slot_clash")
        .when(F.size(slots) < F.size(days), "slot_clash")
        .otherwise("accepted")
    )
    return (
        requests.select(
            "request_id",
            F.col("requested_at").cast("date").alias("requested_on"),
            parse_day_key("start_date").alias("first_day"),
            parse_day_key("end_date").alias("last_day"),
        )
        .withColumn("verdict", verdict)
        .withColumn("days", F.when(F.col("verdict") == "accepted", days))
    )


def process_requests(
    requests: DataFrame,
    sources: Sources,
    target: DatedTables,
    request_log: DatePartitionedTable,
    rules: Rules,
) -> None:
    """Run validation for the accepted requests and upsert a row for every request into ``request_log``.

    Overlapping requests share the work: each day is computed and published once, in a single pass. The
    target is keyed by full date, because requests for different months may share day-of-month slots.
    A failed day doesn't block the others. Its requests are logged as ``days_failed``, and ``DaysFailed``
    is raised at the end.
    """
    with Scratch(sources.spark) as scratch:
        request_days = scratch.keep(
            validate_requests(requests).withColumn("read_date", F.explode_outer("days"))
        )
        days = Days(request_days.agg(F.collect_set("read_date")).first()[0])
        try:
            reports = validate_each_day(
                sources, days, target, rules, RunLog(target.folder), at_once=True
            )
        except DaysFailed as exc:
            reports = exc.reports
        daily_stats = create_small_df(
            sources.spark,
            [
                (
                    report.read_date,
                    report.outcome,
                    report.hes_rows,
                    report.mdm_rows,
                    report.exception_rows,
                )
                for report in reports
            ],
            "read_date date, outcome string, hes_rows bigint, mdm_rows bigint, exception_rows bigint",
        )
        log_entries = (
            request_days.join(daily_stats, "read_date", "left")
            .groupBy(
                "request_id",
                "requested_on",
                "verdict",
                F.array_size("days").alias("day_count"),
            )
            .agg(
                F.bool_or(F.col("outcome") == FAILED).alias("failed"),
                *(F.sum(name).alias(name) for name in _ROW_COUNT_COLUMNS),
            )
            .withColumn(
                "verdict",
                F.when(F.col("failed"), "days_failed").otherwise(F.col("verdict")),
            )
        )
        request_log.upsert(log_entries, ["request_id"])
    require_success(reports)
