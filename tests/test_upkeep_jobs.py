"""Tests for loading and maintenance jobs: stored output and idempotent reruns."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterproof.days import ONE_DAY, Days
from meterproof.jobs import loading
from meterproof.jobs.archiving import UpstreamStore
from meterproof.jobs.incremental import CountStore, ReadingBitmapStore
from meterproof.jobs.ledger import ExceptionLedger
from meterproof.jobs.repair import RepairStore
from meterproof.operators import bitmaps, readings, reconciliation
from meterproof.operators.deliveries import HEADER
from meterproof.rules import DEFAULT_RULES as RULES
from meterproof.sinks.buckets import get_or_init_bucket_count
from meterproof.sinks.resend_export import ResendExport
from meterproof.sources.schemas import CHANGES, FILES, HES, MDM, REGISTRY
from tests.support import (
    DEFAULT_INSTALL_DATE,
    make_timestamp,
    get_file_mtimes,
    make_mdm_rows,
    meter,
    collect_sorted_rows,
    make_hes_rows,
    sources,
    table,
    make_interval_times,
)

DAY = date(2026, 5, 17)
NEXT_DAY = DAY + ONE_DAY
# Synthetic delivery with one valid line, one invalid energy value and one truncated line.
CSV_CONTENT = (
    f"{HEADER}\r\n"
    f"A,{DAY} 00:00:00,5,Success,Successfully Completed\r\n"
    "\r\n"
    f"A,{DAY} 00:30:00,x,Success,Successfully Completed\n"
    "A,20"
)


def stop(*_):
    raise InterruptedError


def test_loads_file_once_and_quarantines_malformed_lines(spark, folder):
    store = loading.DeliveryStore(folder)
    assert (
        store.load(table(spark, FILES, [(1, make_timestamp(NEXT_DAY), 1, CSV_CONTENT)]))
        == 3
    )
    mtimes_before = get_file_mtimes(folder.path)
    assert (
        store.load(table(spark, FILES, [(1, make_timestamp(NEXT_DAY), 1, CSV_CONTENT)]))
        == 0
    )
    assert get_file_mtimes(folder.path) == mtimes_before
    assert (
        store.load(
            table(
                spark,
                FILES,
                [
                    (1, make_timestamp(NEXT_DAY), 1, CSV_CONTENT),
                    (2, make_timestamp(NEXT_DAY), 1, CSV_CONTENT),
                ],
            )
        )
        == 3
    )
    readings_df = store.readings.read(Days([DAY]))
    assert collect_sorted_rows(readings_df, "file_id", "line_no", "energy_wh") == [
        (1, 2, 5),
        (2, 2, 5),
    ]
    assert collect_sorted_rows(
        store.quarantine.read().filter("file_id = 1"), "line_no", "verdict", "raw_line"
    ) == [
        (4, "bad_energy", f"A,{DAY} 00:30:00,x,Success,Successfully Completed"),
        (5, "field_count", "A,20"),
    ]


def test_interrupted_load_resumes_without_duplicates(spark, folder, monkeypatch):
    files_df = table(spark, FILES, [(1, make_timestamp(NEXT_DAY), 1, CSV_CONTENT)])
    failing_store = loading.DeliveryStore(folder)
    monkeypatch.setattr(failing_store.quarantine, "append", stop)
    with pytest.raises(InterruptedError):
        failing_store.load(files_df)
    store = loading.DeliveryStore(folder)
    store.load(files_df)
    assert collect_sorted_rows(store.lines(), "line_no", "verdict") == [
        (2, "loaded"),
        (4, "bad_energy"),
        (5, "field_count"),
    ]


def test_compaction_is_idempotent_and_validates_row_count(spark, folder, monkeypatch):
    hes_df = table(
        spark,
        HES,
        make_hes_rows("A", [make_timestamp(DAY)] * 2, energy=9)
        + make_hes_rows(
            "A", [make_timestamp(DAY)], energy=None, arrived=make_timestamp(NEXT_DAY)
        ),
    )
    for _ in range(2):
        assert collect_sorted_rows(
            loading.compact_hes(hes_df, folder, RULES).read()
        ) == [("A", make_timestamp(DAY), DAY, None, make_timestamp(DAY, 1), 3)]
    original_compact = readings.compact_readings
    monkeypatch.setattr(
        readings,
        "compact_readings",
        lambda df, rules: original_compact(df.distinct(), rules),
    )
    with pytest.raises(loading.RowCountMismatchError):
        loading.compact_hes(hes_df, folder, RULES)


def test_stale_or_replayed_load_does_not_overwrite_rows(spark, folder):
    newer_rows = make_mdm_rows(
        "A",
        DAY,
        [make_timestamp(DAY), None, None],
        energy=1,
        arrived=make_timestamp(NEXT_DAY, 9),
    )
    newer_rows += make_mdm_rows("A", NEXT_DAY, [make_timestamp(NEXT_DAY)])
    older_rows = make_mdm_rows(
        "A",
        DAY,
        [make_timestamp(DAY), make_timestamp(DAY, 1)],
        energy=2,
        arrived=make_timestamp(NEXT_DAY, 3),
    )
    store = loading.IntervalStore(folder)
    store.merge(table(spark, MDM, newer_rows))
    mtimes_before = get_file_mtimes(folder.path)
    store.merge(table(spark, MDM, newer_rows))
    assert get_file_mtimes(folder.path) == mtimes_before
    next_day_mtimes = get_file_mtimes(
        (store.intervals.folder / f"time_date={NEXT_DAY}").path
    )
    store.merge(table(spark, MDM, older_rows))
    assert collect_sorted_rows(store.read(), "lp_time", "energy_wh") == [
        (make_timestamp(DAY), 1),
        (make_timestamp(DAY, 1), 2),
        (make_timestamp(NEXT_DAY), 100),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "lp_time", "copies") == [
        (None, 2)
    ]
    assert (
        next_day_mtimes
        and get_file_mtimes((store.intervals.folder / f"time_date={NEXT_DAY}").path)
        == next_day_mtimes
    )


def test_late_row_rewrites_one_bucket_and_replay_is_noop(spark, folder):
    get_or_init_bucket_count(folder, 6)
    initial_rows = [
        row
        for index in range(60)
        for row in make_mdm_rows(f"M{index}", DAY, make_interval_times(DAY, 2))
    ]
    store = loading.IntervalStore(folder)
    store.merge(table(spark, MDM, initial_rows))
    mtimes_before = get_file_mtimes(store.intervals.folder.path)
    store.merge(table(spark, MDM, initial_rows))
    assert (
        len(mtimes_before) == 6
        and get_file_mtimes(store.intervals.folder.path) == mtimes_before
    )
    store.merge(
        table(
            spark,
            MDM,
            initial_rows
            + make_mdm_rows(
                "M7",
                DAY,
                [make_timestamp(DAY)],
                energy=1,
                arrived=make_timestamp(NEXT_DAY, 9),
            ),
        )
    )
    assert (
        len(
            mtimes_before.items() - get_file_mtimes(store.intervals.folder.path).items()
        )
        == 1
    )
    assert (
        collect_sorted_rows(store.read().filter("energy_wh = 1"), "mtr_number")
        == [("M7",)]
        and store.read().count() == 120
    )
    with pytest.raises(ValueError, match="6 buckets"):
        get_or_init_bucket_count(folder, 7)


def test_interrupted_archiving_resumes_without_data_loss_or_duplicates(
    spark, folder, monkeypatch
):
    timestamps = make_interval_times(DAY, 49)
    archivable_rows = make_hes_rows("done", timestamps[:48] * 2) + make_hes_rows(
        "done", timestamps[48:], ("Failed", None)
    )
    retained_rows = (
        make_hes_rows("short", timestamps[:5])
        + make_hes_rows("ahead", timestamps)
        + make_hes_rows("done", [make_timestamp(NEXT_DAY)])
        + make_hes_rows(None, [make_timestamp(DAY)])
    )
    mdm_df = table(
        spark,
        MDM,
        [
            row
            for meter_number in ("done", "ahead")
            for row in make_mdm_rows(meter_number, DAY, timestamps[:48])
        ],
    )
    store = UpstreamStore(folder)
    store.copy_from(table(spark, HES, archivable_rows + retained_rows))
    with monkeypatch.context() as patch, pytest.raises(loading.RowCountMismatchError):
        patch.setattr(store.archive, "append", lambda df: None)
        store.archive_before(NEXT_DAY, mdm_df, RULES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.kept, "replace", stop)
        store.archive_before(NEXT_DAY, mdm_df, RULES)
    assert [store.archive_before(NEXT_DAY, mdm_df, RULES) for _ in range(2)] == [97, 0]
    assert collect_sorted_rows(
        store.archive.read(), *HES.columns
    ) == collect_sorted_rows(table(spark, HES, archivable_rows))
    assert collect_sorted_rows(store.kept.read(), *HES.columns) == collect_sorted_rows(
        table(spark, HES, retained_rows)
    )


def test_screening_quarantines_rows_unchanged(spark, folder):
    invalid_rows = [
        ("A ", "20260517", make_timestamp(DAY), -1, make_timestamp(NEXT_DAY)),
        ("A", "20260517 ", None, None, make_timestamp(NEXT_DAY)),
    ]
    mdm_df = table(
        spark, MDM, make_mdm_rows("A", DAY, [make_timestamp(DAY)] * 2) + invalid_rows
    )
    loading.screen_mdm(
        table(spark, REGISTRY, [meter("A"), meter("A", status=0)]), mdm_df, folder
    )
    assert (
        spark.read.parquet(
            f"{folder.path}/screened_intervals/lot=clean/day={DAY}"
        ).count()
        == 2
    )
    quarantine_df = spark.read.parquet(
        f"{folder.path}/screened_intervals/lot=quarantine"
    )
    assert collect_sorted_rows(quarantine_df, *MDM.columns, "verdict") == [
        (*invalid_rows[1], "bad_day_key"),
        (*invalid_rows[0], "unknown_meter"),
    ]


def test_applying_change_feed_is_idempotent(spark, folder):
    changes_df = table(
        spark,
        CHANGES,
        [
            (1, make_timestamp(DAY), "delete", "A", None, None, None),
            (2, make_timestamp(DAY), "upsert", "C", 1, DEFAULT_INSTALL_DATE, "smart"),
            (3, make_timestamp(DAY), "touch", "B", 0, None, None),
            (4, make_timestamp(DAY), "upsert", None, 1, None, None),
        ],
    )
    registry_df = table(spark, REGISTRY, [meter("A"), meter("B")])
    for _ in range(2):
        registry_df = loading.update_registry(registry_df, changes_df, folder).read()
        assert collect_sorted_rows(
            registry_df, "mtr_number", "record_status", "change_id"
        ) == [("B", 1, None), ("C", 1, 2)]
    rejected_df = spark.read.parquet(f"{folder.path}/rejected_changes")
    assert collect_sorted_rows(rejected_df, "change_id", "verdict") == [
        (3, "unknown_type"),
        (4, "no_meter"),
    ]


def test_incremental_refresh_writes_only_changes_from_new_rows(
    spark, folder, monkeypatch
):
    late_arrival_ts = make_timestamp(NEXT_DAY, 72)
    hes_rows = (
        make_hes_rows("A", make_interval_times(DAY, 48))
        + make_hes_rows("B", make_interval_times(DAY, 48))
        + make_hes_rows("A", make_interval_times(NEXT_DAY, 3))
    )
    mdm_rows = make_mdm_rows("A", DAY, make_interval_times(DAY, 47)) + make_mdm_rows(
        "A", DAY, make_interval_times(DAY, 48), arrived=late_arrival_ts
    )
    source_tables = sources(
        spark,
        [meter("A"), meter("B")],
        hes_rows
        + make_hes_rows("B", make_interval_times(DAY, 2), arrived=late_arrival_ts),
        mdm_rows,
    )
    store = CountStore(folder)
    store.refresh(source_tables, RULES, until=late_arrival_ts)
    assert store.covered_until() == late_arrival_ts
    next_day_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(folder.path).items()
        if str(NEXT_DAY) in path
    }

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.seen, "append", stop)
        store.refresh(source_tables, RULES)
    assert collect_sorted_rows(store.refresh(source_tables, RULES)) == [
        (DAY, "A", 48, 47, True, 48, 48, False)
    ]
    assert collect_sorted_rows(store.counts.read()) == [
        (DAY, "A", 48, 48, False),
        (DAY, "B", 48, None, False),
        (NEXT_DAY, "A", 3, None, False),
    ]
    refreshed_mtimes = get_file_mtimes(folder.path)
    assert next_day_mtimes and next_day_mtimes.items() <= refreshed_mtimes.items()
    assert (
        store.refresh(source_tables, RULES).isEmpty()
        and get_file_mtimes(folder.path) == refreshed_mtimes
    )


def test_bitmap_store_size_stays_bounded_across_appends(spark, folder):
    store = ReadingBitmapStore(folder, most_appends=2)
    timestamps = make_interval_times(DAY, 5, 30)

    def build_bitmaps(meter_times):
        return bitmaps.build_hes_bitmaps(
            table(spark, HES, make_hes_rows("A", meter_times)), RULES
        )

    partitions = store.parts_in(
        build_bitmaps([make_timestamp(DAY), make_timestamp(NEXT_DAY)])
    )
    store.remember(build_bitmaps([make_timestamp(NEXT_DAY)]), partitions)
    next_day_mtimes = get_file_mtimes(store.folder.path)
    for timestamp in timestamps:
        store.remember(build_bitmaps([timestamp]), partitions)
        assert store.by_day.read(Days([DAY])).count() <= 2
    assert collect_sorted_rows(store.read().drop("mdm_bits")) == collect_sorted_rows(
        build_bitmaps([*timestamps, make_timestamp(NEXT_DAY)])
    )
    assert next_day_mtimes.items() <= get_file_mtimes(store.folder.path).items()


def test_ledger_records_checks_spanning_multiple_batches(spark, folder):
    check_dates = Days.between(DAY, DAY + 40 * ONE_DAY)
    hes_rows = make_hes_rows("A", [make_timestamp(DAY)])
    mdm_rows = make_mdm_rows(
        "A", DAY, [make_timestamp(DAY)], arrived=make_timestamp(DAY, 2)
    )
    source_tables = sources(spark, [meter("A")], hes_rows, mdm_rows)
    ledger = ExceptionLedger(folder)
    ledger.record(source_tables, Days([DAY]), check_dates, RULES)
    assert collect_sorted_rows(ledger.read()) == [
        (DAY, "A", NEXT_DAY, check_dates.last, 40, True)
    ]


def test_ledger_handles_out_of_order_and_duplicate_checks(spark, folder):
    check_dates = list(Days.between(NEXT_DAY, NEXT_DAY + 2 * ONE_DAY))
    timestamps = make_interval_times(DAY, 49)
    mdm_rows = make_mdm_rows("A", DAY, timestamps[:47]) + make_mdm_rows(
        "B", DAY, timestamps[:47]
    )
    # The cutoff is exclusive: a row loaded at exactly 06:00 misses that morning's check.
    mdm_rows += [
        row
        for meter_number in "AB"
        for row in make_mdm_rows(
            meter_number,
            DAY,
            timestamps[47:48],
            arrived=make_timestamp(check_dates[0], 6),
        )
    ]
    mdm_rows += make_mdm_rows(
        "A", DAY, timestamps[48:], arrived=make_timestamp(check_dates[2], 5)
    )
    source_tables = sources(
        spark,
        [meter("A"), meter("B")],
        make_hes_rows("A", timestamps) + make_hes_rows("B", timestamps),
        mdm_rows,
    )
    ledger = ExceptionLedger(folder)
    for check_date in (check_dates[2], check_dates[0], check_dates[1], check_dates[0]):
        ledger.record(source_tables, Days([DAY]), Days([check_date]), RULES)
    assert collect_sorted_rows(ledger.read()) == [
        (DAY, "A", check_dates[0], check_dates[2], 2, True),
        (DAY, "B", check_dates[0], check_dates[0], 1, False),
    ]


def test_repairs_are_flagged_and_inserted_once(spark, folder):
    hes_rows = (
        make_hes_rows("A", make_interval_times(DAY, 48), energy=7)
        + make_hes_rows("B", make_interval_times(DAY, 5), energy=8)
        + make_hes_rows("C", make_interval_times(DAY, 96))
    )
    mdm_rows = make_mdm_rows("A", DAY, make_interval_times(DAY, 47)) + make_mdm_rows(
        "B", DAY, make_interval_times(DAY, 4)
    )
    mdm_rows += make_mdm_rows("C", DAY, make_interval_times(DAY, 48))
    source_tables = sources(
        spark,
        map(meter, "ABC"),
        hes_rows,
        [*mdm_rows, ("A", "17.5.", None, None, make_timestamp(NEXT_DAY))],
    )
    store = RepairStore(folder)
    store.copy_from(source_tables.mdm)
    mtimes_before = get_file_mtimes(store.rows.folder.path)
    repair_args = (source_tables.registry, source_tables.hes, Days([DAY]), RULES)
    assert collect_sorted_rows(store.repair(*repair_args)) == [
        (DAY, "A", 47, 1, 48, False),
        (DAY, "B", 4, 1, 5, True),
    ]
    assert collect_sorted_rows(store.repair(*repair_args)) == [
        (DAY, "B", 5, 0, 5, True)
    ]
    assert collect_sorted_rows(
        store.rows.read().filter("is_repair"),
        "mtr_number",
        "lp_date",
        "lp_time",
        "energy_wh",
    ) == [
        ("A", "20260517", make_timestamp(DAY, minutes=470), 7),
        ("B", "20260517", make_timestamp(DAY, minutes=40), 8),
    ]
    assert collect_sorted_rows(
        store.rows.read().filter("NOT is_repair"), *MDM.columns
    ) == collect_sorted_rows(source_tables.mdm)
    assert mtimes_before.items() <= get_file_mtimes(store.rows.folder.path).items()


def test_date_typed_key_is_normalized_to_string_on_write(spark, folder):
    mdm_df = table(
        spark, MDM, make_mdm_rows("A", DAY, [make_timestamp(DAY)])
    ).withColumn("lp_date", F.lit(DAY))
    RepairStore(folder).copy_from(mdm_df)
    loading.IntervalStore(folder).merge(mdm_df)
    loading.screen_mdm(table(spark, REGISTRY, [meter("A")]), mdm_df, folder)
    for table_name in ("repaired_intervals", "current_intervals", "screened_intervals"):
        assert collect_sorted_rows(
            spark.read.parquet((folder / table_name).path), "lp_date"
        ) == [("20260517",)]


def test_resend_export_overwrites_previous_export(spark, folder):
    hes_rows = make_hes_rows(
        " 007",
        [make_timestamp(DAY), make_timestamp(NEXT_DAY, microseconds=5)],
        arrived=make_timestamp(NEXT_DAY, 1),
    )
    source_tables = sources(spark, [meter(" 007", vendor=4)], hes_rows)
    export = ResendExport(folder)
    for day in (DAY, NEXT_DAY):
        export.replace(
            reconciliation.find_readings_to_resend(source_tables, RULES, Days([day]))
        )
    (relative_path,) = get_file_mtimes(export.folder.path)
    assert relative_path.startswith(f"hes_vendor_id=4/read_date={NEXT_DAY}/")
    assert Path(export.folder.path, relative_path).read_text().splitlines() == [
        '"mtr_number","meter_time","first_received_at"',
        f'" 007","{NEXT_DAY} 00:00:00.000005","{NEXT_DAY} 01:00:00.000000"',
    ]
