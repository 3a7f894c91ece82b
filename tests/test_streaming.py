"""Tests for streaming jobs: stored output after each micro-batch and idempotent batch replay."""

import os
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from meterproof.days import ONE_DAY
from meterproof.folders import Folder
from meterproof.rules import DEFAULT_RULES as RULES
from meterproof.sinks.buckets import BucketedTable
from meterproof.sources.schemas import HES, REGISTRY
from meterproof.streaming.alerts import (
    FailureRateJob,
    MeterSilenceJob,
    OverdueTransferJob,
)
from meterproof.streaming.counts import ExceptionListJob, HesDailyCountsJob
from meterproof.streaming.downstream_days import DayClosingJob, DayCompletionJob
from meterproof.streaming.intake import FileIngestionJob, CsvFileIngestionJob
from tests.support import (
    make_timestamp,
    get_file_mtimes,
    make_mdm_rows,
    meter,
    collect_sorted_rows,
    make_hes_rows,
    table,
    make_interval_times,
    write_rows,
)

DAY = date(2026, 3, 8)
NEXT_DAY = DAY + ONE_DAY
FAILURE = ("Failed", None)


def backdate_file(path, months):
    os.utime(path, (time.time() - months * 31 * 86_400,) * 2)


class StreamingHarness:
    """Lands one batch at a time and processes each with a new job instance that relies only on persisted state."""

    def __init__(self, spark, tmp_path, job_class):
        registry_df = table(
            spark,
            REGISTRY,
            [meter("A"), meter("B", vendor=None), meter("off", status=0)],
        )
        job_args = (RULES,) if job_class is FileIngestionJob else (registry_df, RULES)
        self.new_job = lambda: job_class(
            Folder(spark, str(tmp_path / "job")), *job_args
        )
        self.landing = {
            tmp_path / table_spec.name: table_spec for table_spec in job_class.feeds
        }
        self.batches = 0
        for path in self.landing:
            path.mkdir()

    def land(self, *rows_per_feed):
        self.batches += 1
        for (path, table_spec), rows in zip(self.landing.items(), rows_per_feed):
            if rows:
                write_rows(path / f"{self.batches}.parquet", table_spec, rows)

    def feed(self, *rows_per_feed, crash=False):
        """Land and process one batch, then return the job's sorted output.

        With ``crash``, the job first fails after writing the batch but before Spark commits it, forcing a replay.
        """
        self.land(*rows_per_feed)
        if crash:
            failing_job = self.new_job()
            original_process = failing_job.process

            def process_then_fail(batch_df, batch_id):
                original_process(batch_df, batch_id)
                raise InterruptedError("stopped on purpose")

            failing_job.process = process_then_fail
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                failing_job.start(*map(str, self.landing)).awaitTermination()
        job = self.new_job()
        job.start(*map(str, self.landing)).awaitTermination()
        return collect_sorted_rows(job.read())

    def finish(self):
        job = self.new_job()
        job.finish()
        return collect_sorted_rows(job.read())


@pytest.fixture
def rig(spark, tmp_path):
    return lambda job_class: StreamingHarness(spark, tmp_path, job_class)


def test_ingestion_deduplicates_readings(rig):
    # Synthetic delivery data.
    first_line, second_line = (
        f"A,{DAY} 02:{minute}:00,?,Success,Successfully Completed"
        for minute in (15, 30)
    )
    harness = rig(FileIngestionJob)
    expected_rows = [("A", make_timestamp(DAY, 2.25), make_timestamp(NEXT_DAY))]
    file_rows = [
        (1, make_timestamp(NEXT_DAY), 1, f"garbage\n{first_line}\n{first_line}"),
        (2, make_timestamp(NEXT_DAY), 1, None),
    ]
    assert harness.feed(file_rows, crash=True) == expected_rows
    assert harness.feed(
        [(3, make_timestamp(NEXT_DAY, 999), 1, f"{first_line}\r\n{second_line}")]
    ) == [
        *expected_rows,
        ("A", make_timestamp(DAY, 2.5), make_timestamp(NEXT_DAY, 999)),
    ]


def test_ingests_new_csv_files_regardless_of_modification_time(spark, folder, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "vendor").mkdir(parents=True)
    # Synthetic delivery data; the second file is deliberately corrupted.
    first_line, second_line = (
        f"A,{DAY} 02:{minute}:00,5,Success,Successfully Completed\n"
        for minute in (15, 30)
    )
    deliveries = {
        "1.csv": first_line.encode(),
        "vendor/2.csv": b"\xff\x00\n" + (first_line + second_line).encode(),
    }
    for file_count, (name, content) in enumerate(deliveries.items(), 1):
        (landing_dir / name).write_bytes(content)
        backdate_file(landing_dir / name, months=file_count)
        job = CsvFileIngestionJob(folder, RULES)
        job.start(str(landing_dir)).awaitTermination()
        assert (
            collect_sorted_rows(job.read(), "meter_time")
            == [(make_timestamp(DAY, 2.25),), (make_timestamp(DAY, 2.5),)][:file_count]
        )


def test_future_event_time_does_not_drop_other_readings_as_late(rig):
    future_date = date(2036, 1, 1)
    harness = rig(HesDailyCountsJob)
    first_batch = make_hes_rows(
        "A",
        [*make_interval_times(DAY, 2), make_timestamp(future_date)],
        arrived=make_timestamp(DAY, 1),
    ) + make_hes_rows("off", [make_timestamp(DAY)])
    assert harness.feed(first_batch) == [(DAY, "A", 2), (future_date, "A", 1)]
    assert harness.feed(
        make_hes_rows(
            "A", make_interval_times(DAY, 3), arrived=make_timestamp(DAY, 999)
        ),
        crash=True,
    ) == [
        (DAY, "A", 3),
        (future_date, "A", 1),
    ]


def test_ingesting_month_old_file_reads_and_rewrites_only_affected_bucket(
    rig, tmp_path, monkeypatch
):
    harness = rig(HesDailyCountsJob)
    scanned_buckets = set()
    original_read = BucketedTable.read
    harness.feed(
        [
            row
            for meter_number in "ABCDEFGH"
            for row in make_hes_rows(meter_number, make_interval_times(DAY, 2))
        ]
    )
    mtimes_before = get_file_mtimes(str(tmp_path / "job"))
    late_file = tmp_path / HES.name / "late.parquet"
    write_rows(late_file, HES, make_hes_rows("A", [make_timestamp(DAY, 9)]))
    backdate_file(late_file, months=1)

    def spy_read(bucketed_table, parts=None):
        df = original_read(bucketed_table, parts)
        scanned_buckets.update(
            path.split("/")[-2] for path in df.inputFiles() if parts is not None
        )
        return df

    monkeypatch.setattr(BucketedTable, "read", spy_read)
    assert harness.feed() == [(DAY, "A", 3), (DAY, "B", 2)]
    changed_buckets = {
        path.split("/")[-2]
        for path, _ in mtimes_before.items()
        ^ get_file_mtimes(str(tmp_path / "job")).items()
    }
    assert len(scanned_buckets) == 1 and changed_buckets == scanned_buckets < {
        path.split("/")[-2] for path in mtimes_before
    }


def test_query_stays_active_with_processing_time_trigger(rig):
    harness = rig(HesDailyCountsJob)
    job = harness.new_job()
    harness.land(make_hes_rows("A", make_interval_times(DAY, 2)))
    query = job.start(*map(str, harness.landing), every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and collect_sorted_rows(job.read()) == [(DAY, "A", 2)]
    finally:
        query.stop()


def test_exception_is_opened_resolved_and_reopened(rig):
    harness = rig(ExceptionListJob)
    timestamps = make_interval_times(DAY, 49)
    assert harness.feed([], make_mdm_rows("A", DAY, timestamps[:47])) == []
    assert harness.feed(make_hes_rows("A", timestamps[:1]), []) == [(DAY, "A", 1, 47)]
    assert harness.feed([], make_mdm_rows("A", DAY, timestamps[:48]), crash=True) == []
    assert harness.feed(
        make_hes_rows("A", timestamps), make_mdm_rows("A", DAY, timestamps[48:])
    ) == [(DAY, "A", 49, 49)]


def test_day_completion_is_emitted_once_by_completing_batch(rig):
    harness = rig(DayCompletionJob)
    timestamps = make_interval_times(DAY, 96)
    assert (
        harness.feed(
            make_mdm_rows(
                "A", DAY, [*timestamps[:46], None], arrived=make_timestamp(NEXT_DAY)
            )
        )
        == []
    )
    completing_batch = [
        row
        for hour in (1, 2, 3, 4)
        for row in make_mdm_rows(
            "A", DAY, timestamps[: 45 + hour], arrived=make_timestamp(NEXT_DAY, hour)
        )
    ]
    assert harness.feed(completing_batch, crash=True) == [
        (DAY, "A", 48, make_timestamp(NEXT_DAY, 3))
    ]
    assert harness.feed(
        make_mdm_rows("A", DAY, timestamps, arrived=make_timestamp(NEXT_DAY, 9))
    ) == [(DAY, "A", 48, make_timestamp(NEXT_DAY, 3))]


def test_closed_day_is_immutable(rig):
    harness = rig(DayClosingJob)
    assert (
        harness.feed(
            make_mdm_rows(
                "A",
                DAY,
                make_interval_times(DAY, 2),
                arrived=make_timestamp(NEXT_DAY, 6, microseconds=-1),
            )
        )
        == []
    )
    assert harness.feed(
        make_mdm_rows(
            "A",
            NEXT_DAY,
            [make_timestamp(NEXT_DAY)],
            arrived=make_timestamp(NEXT_DAY, 6),
        )
    ) == [(DAY, "A", 2, 0)]
    closed_mtimes = get_file_mtimes(harness.new_job().closed.folder.path)
    late_rows = make_mdm_rows(
        "A", DAY, make_interval_times(DAY, 3), arrived=make_timestamp(NEXT_DAY, 6)
    )
    late_rows += make_mdm_rows("B", DAY, [None], arrived=make_timestamp(NEXT_DAY, 7))
    assert harness.feed(late_rows, crash=True) == [(DAY, "A", 2, 3), (DAY, "B", 0, 1)]
    assert harness.finish() == [
        (DAY, "A", 2, 3),
        (DAY, "B", 0, 1),
        (NEXT_DAY, "A", 1, 0),
    ]
    assert (
        closed_mtimes
        and closed_mtimes.items()
        <= get_file_mtimes(harness.new_job().closed.folder.path).items()
    )


def test_on_time_row_processed_after_day_closes_counts_as_late(rig):
    harness = rig(DayClosingJob)
    first_batch = make_mdm_rows("A", DAY, make_interval_times(DAY, 2)) + make_mdm_rows(
        "A", NEXT_DAY, [make_timestamp(NEXT_DAY)], arrived=make_timestamp(NEXT_DAY, 6)
    )
    assert harness.feed(first_batch, crash=True) == [(DAY, "A", 2, 0)]
    out_of_order_rows = make_mdm_rows(
        "B", DAY, make_interval_times(DAY, 5), arrived=make_timestamp(NEXT_DAY, 5.75)
    )
    assert harness.feed(out_of_order_rows, crash=True) == [
        (DAY, "A", 2, 0),
        (DAY, "B", 0, 5),
    ]


def test_stalled_downstream_feed_is_reported_once_and_backlog_processed_on_resume(
    rig, tmp_path
):
    harness = rig(OverdueTransferJob)
    timestamps = make_interval_times(DAY, 3)
    assert (
        harness.feed(
            make_hes_rows("A", timestamps[:1]),
            make_mdm_rows("B", DAY, timestamps[:1], arrived=make_timestamp(DAY, 2)),
        )
        == []
    )
    assert (
        harness.feed(
            make_hes_rows("A", timestamps[1:2], arrived=make_timestamp(DAY, 9)),
            [],
            crash=True,
        )
        == []
    )
    pending_mtimes = get_file_mtimes(str(tmp_path / "job" / "undecided"))
    assert (
        harness.feed(
            make_hes_rows("A", timestamps[2:], arrived=make_timestamp(DAY, 99)),
            [],
            crash=True,
        )
        == []
    )
    assert get_file_mtimes(str(tmp_path / "job" / "undecided")) == pending_mtimes
    assert collect_sorted_rows(harness.new_job().stalls.read()) == [
        (make_timestamp(DAY, 2), make_timestamp(DAY, 9), DAY)
    ]
    catch_up_rows = make_mdm_rows(
        "A", DAY, timestamps[1:2], arrived=make_timestamp(DAY, 10)
    ) + make_mdm_rows("A", DAY, timestamps, arrived=make_timestamp(DAY, 200))
    assert harness.feed([], catch_up_rows) == [
        ("A", timestamps[0], make_timestamp(DAY, 1)),
        ("A", timestamps[2], make_timestamp(DAY, 99)),
    ]


def test_reads_only_due_backlog_batches_when_downstream_feed_lags(rig, tmp_path):
    harness = rig(OverdueTransferJob)
    timestamps = make_interval_times(DAY, 5)

    def run_batch(index, received_hour, mdm_meter_number, loaded_hour, crash=False):
        hes_rows = make_hes_rows(
            "A", [timestamps[index]], arrived=make_timestamp(DAY, received_hour)
        )
        return harness.feed(
            hes_rows,
            make_mdm_rows(
                mdm_meter_number,
                DAY,
                timestamps[1:2],
                arrived=make_timestamp(DAY, loaded_hour),
            ),
            crash=crash,
        )

    assert (
        run_batch(0, 20, "B", 1)
        == run_batch(1, 30, "B", 2)
        == run_batch(2, 40, "A", 3)
        == []
    )
    assert harness.new_job().undecided.latest().count() == 1
    expected_alerts = [("A", timestamps[0], make_timestamp(DAY, 20))]
    assert (
        run_batch(3, 50, "B", 37, crash=True)
        == run_batch(4, 60, "B", 46)
        == expected_alerts
    )
    assert len(list((tmp_path / "job" / "backlog").iterdir())) == 3
    assert harness.finish() == expected_alerts + [
        ("A", timestamps[index], make_timestamp(DAY, 20 + 10 * index))
        for index in (2, 3, 4)
    ]


def test_row_three_days_late_is_counted_in_all_four_sliding_windows(rig):
    harness = rig(FailureRateJob)
    harness.feed(
        make_hes_rows("A", [make_timestamp(DAY)], arrived=make_timestamp(DAY, 82))
    )
    windows = harness.feed(
        make_hes_rows(
            "B", [make_timestamp(DAY)], FAILURE, arrived=make_timestamp(DAY, 10)
        )
    )
    assert windows[:4] == [
        (None, make_timestamp(DAY, 9 + quarter / 4), 1, 1, 1.0)
        for quarter in range(1, 5)
    ]


def test_overdue_reading_raises_one_alert_after_deadline(rig):
    harness = rig(OverdueTransferJob)
    early_ts, on_time_ts, overdue_ts, unrelated_ts, last_ts = make_interval_times(
        DAY, 5
    )

    def make_mdm_load(timestamp, loaded_hour):
        return make_mdm_rows(
            "A", DAY, [timestamp], arrived=make_timestamp(DAY, loaded_hour)
        )

    hes_rows = make_hes_rows(
        "A", [on_time_ts, overdue_ts], arrived=make_timestamp(DAY, 1)
    )
    hes_rows += make_hes_rows("off", [early_ts], arrived=make_timestamp(DAY, 1))
    assert (
        harness.feed(
            hes_rows, make_mdm_load(early_ts, 0) + make_mdm_load(unrelated_ts, 7)
        )
        == []
    )
    expected_alerts = [("A", overdue_ts, make_timestamp(DAY, 1))]
    assert (
        harness.feed(
            [],
            make_mdm_load(on_time_ts, 7) + make_mdm_load(unrelated_ts, 8),
            crash=True,
        )
        == expected_alerts
    )
    assert (
        harness.feed(
            make_hes_rows(
                "A", [early_ts, overdue_ts, last_ts], arrived=make_timestamp(DAY, 50)
            ),
            make_mdm_load(overdue_ts, 9),
        )
        == expected_alerts
    )
    for _ in range(2):
        assert harness.finish() == [
            *expected_alerts,
            ("A", last_ts, make_timestamp(DAY, 50)),
        ]


def test_detects_late_load_when_downstream_feed_is_ahead(rig):
    harness, (overdue_ts, on_time_ts) = rig(OverdueTransferJob), make_interval_times(
        DAY, 2
    )
    assert (
        harness.feed(
            [],
            make_mdm_rows(
                "A", DAY, [overdue_ts, on_time_ts], arrived=make_timestamp(DAY, 20)
            ),
        )
        == []
    )
    hes_rows = make_hes_rows(
        "A", [overdue_ts], arrived=make_timestamp(DAY, 1)
    ) + make_hes_rows("A", [on_time_ts], arrived=make_timestamp(DAY, 14))
    assert harness.feed(hes_rows, []) == [("A", overdue_ts, make_timestamp(DAY, 1))]


def test_silent_meter_is_reported_before_it_reconnects(rig):
    harness = rig(MeterSilenceJob)

    def make_read_attempt(meter_number, received_at, *outcome):
        return make_hes_rows(
            meter_number, [make_timestamp(DAY)], *outcome, arrived=received_at
        )

    assert (
        harness.feed(
            make_read_attempt("A", make_timestamp(DAY))
            + make_read_attempt("off", make_timestamp(DAY, 18))
        )
        == []
    )
    failed_rows = make_read_attempt(
        "A", make_timestamp(DAY, 18, microseconds=1), FAILURE
    )
    assert harness.feed(failed_rows, crash=True) == [("A", make_timestamp(DAY), None)]
    reconnect_rows = make_read_attempt(
        "A", make_timestamp(DAY, 30)
    ) + make_read_attempt("A", make_timestamp(DAY, 48))
    assert harness.feed(reconnect_rows, crash=True) == [
        ("A", make_timestamp(DAY), make_timestamp(DAY, 30))
    ]


def test_partial_window_is_written_and_updated_incrementally(rig):
    harness = rig(FailureRateJob)
    window_starts = [make_timestamp(DAY, 1.75 + quarter / 4) for quarter in range(5)]
    assert harness.feed(
        make_hes_rows(
            "B", [make_timestamp(DAY)], FAILURE, arrived=make_timestamp(DAY, 2.5)
        )
    ) == [(None, start, 1, 1, 1.0) for start in window_starts[:4]]
    assert harness.feed(
        make_hes_rows("B", [make_timestamp(DAY)], arrived=make_timestamp(DAY, 2.75)),
        crash=True,
    ) == [
        (None, window_starts[0], 1, 1, 1.0),
        *((None, start, 2, 1, 0.5) for start in window_starts[1:4]),
        (None, window_starts[4], 1, 0, 0.0),
    ]
