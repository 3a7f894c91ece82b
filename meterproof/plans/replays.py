"""Plans that replay stored tables through the streaming jobs. For live feeds, see ``StreamJob.start``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterproof.plans.defaults import resolve_output_folder
from meterproof.rules import DEFAULT_RULES, Rules
from meterproof.sources.schemas import FILES, REGISTRY
from meterproof.sources.tables import read_table
from meterproof.streaming.alerts import (
    FailureRateJob,
    MeterSilenceJob,
    OverdueTransferJob,
)
from meterproof.streaming.counts import ExceptionListJob, HesDailyCountsJob
from meterproof.streaming.downstream_days import DayClosingJob, DayCompletionJob
from meterproof.streaming.intake import FileIngestionJob
from meterproof.streaming.replay import replay


def _replay_job(
    job_type: type, spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    job = job_type(
        resolve_output_folder(spark, None), read_table(spark, data_dir, REGISTRY), rules
    )
    return replay(
        job, *(read_table(spark, data_dir, table_spec) for table_spec in job.feeds)
    )


def stream_hes_file_intake(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Ingest delivered files in arrival order and store the deduplicated successful readings."""
    return replay(
        FileIngestionJob(resolve_output_folder(spark, None), rules),
        read_table(spark, data_dir, FILES),
    )


def stream_hes_daily_counts(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Incrementally update the upstream daily counts as readings arrive."""
    return _replay_job(HesDailyCountsJob, spark, data_dir, rules)


def stream_exception_list(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Incrementally update the list of flagged meter-days from both feeds."""
    return _replay_job(ExceptionListJob, spark, data_dir, rules)


def stream_close_mdm_days(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Finalize each day's downstream counts the next morning, and route late-arriving rows separately.

    Returns one row per meter-day, with the final ``blp_cnt`` and the number of ``late_rows``.
    """
    return _replay_job(DayClosingJob, spark, data_dir, rules)


def stream_day_completion(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Emit a single event when a meter-day becomes complete downstream.

    ``completed_at`` is the load time at which the expected interval count was reached, so billing can
    start without waiting for the next morning.
    """
    return _replay_job(DayCompletionJob, spark, data_dir, rules)


def stream_overdue_transfers(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Raise an alert for each reading that is not loaded downstream within six hours."""
    return _replay_job(OverdueTransferJob, spark, data_dir, rules)


def stream_meter_silences(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Raise an alert when a meter sends no readings for over eighteen hours, and record when it resumes.

    Returns one row per silent period. ``resumed_at`` is null until the meter reports again.
    """
    return _replay_job(MeterSilenceJob, spark, data_dir, rules)


def stream_failure_rate_windows(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Monitor each vendor's upstream failure rate over a one-hour sliding window.

    Returns one row per vendor and window. Windows are based on arrival time and slide every 15 minutes.
    """
    return _replay_job(FailureRateJob, spark, data_dir, rules)
