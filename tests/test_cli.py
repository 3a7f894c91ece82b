from datetime import date

import pytest

from meterproof.cli import main
from meterproof.days import Days
from meterproof.jobs.backfill import BackfillProgress
from meterproof.jobs.incremental import CountStore
from meterproof.jobs.ledger import ExceptionLedger
from meterproof.jobs.loading import DeliveryStore, IntervalStore
from meterproof.plans.catalog import PLANS
from meterproof.sources.schemas import HES
from tests.support import (
    make_mdm_rows,
    meter,
    collect_sorted_rows,
    make_hes_rows,
    make_interval_times,
    write_rows,
    write_tables,
)

DAY = date(2026, 7, 4)
HES_ROWS = make_hes_rows("A", make_interval_times(DAY, 48))


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    tables = {
        "meter_master": [meter("A", kind="ours")],
        "hes_readings": HES_ROWS,
        "mdm_readings": make_mdm_rows("A", DAY, [*make_interval_times(DAY, 47), None]),
    }
    return write_tables(tmp_path_factory.mktemp("source"), tables)


@pytest.fixture
def run(spark, source, folder):
    common_args = f"--source {source} --target {folder.path} --entry-type ours"
    return lambda command: main(f"{command} {common_args}".split())


@pytest.mark.parametrize(
    "command", ["validate", "nightly", "backfill", "run validate_date_range"]
)
def test_missing_entry_type_fails_without_writing_output(
    source, folder, caplog, command
):
    assert (
        main(
            f"{command} --source {source} --target {folder.path} --start 20260704".split()
        )
        == 2
    )
    assert "--entry-type" in caplog.text and not folder.exists()


def test_missing_source_table_is_named_in_error(spark, folder, tmp_path, caplog):
    assert (
        main(
            f"validate --source {tmp_path} --target {folder.path} --start 20260704 --entry-type a".split()
        )
        == 2
    )
    assert "meter_master" in caplog.text and not folder.exists()


@pytest.mark.parametrize(
    "command",
    [
        "validate --start 2026-07-04",
        "validate --start 20260705 --end 20260704",
        "validate --start 20260704 --end 20260804 --layout slots",
        "run registry_conflicts --start 20260704",
    ],
)
def test_invalid_arguments_fail_without_writing_output(run, folder, command):
    assert run(command) == 2 and not folder.exists()


def test_maintenance_commands(run, source, folder):
    assert run("backfill --start 20260703 --end 20260704") == 0
    assert BackfillProgress(folder).finished_days() == Days.between("20260703", DAY)
    assert run("refresh") == 0
    assert collect_sorted_rows(CountStore(folder).counts.read()) == [
        (DAY, "A", 48, 47, True)
    ]
    assert run("morning-check --start 20260704 --on 20260705") == 0
    assert collect_sorted_rows(
        ExceptionLedger(folder).read(), "mtr_number", "still_open"
    ) == [("A", True)]
    assert (
        main(
            [
                "merge-load",
                "--load",
                f"{source}/mdm_readings.parquet",
                "--target",
                folder.path,
            ]
        )
        == 0
    )
    assert IntervalStore(folder).read().count() == 47


def test_load_csv_ingests_each_file_once(spark, folder, tmp_path):
    (tmp_path / "landing").mkdir()
    for name in ("1.csv", "2.csv"):
        # Synthetic delivery with one valid line and one truncated line.
        (tmp_path / "landing" / name).write_text(f"A,{DAY} 00:00:00,5,Failed,\nA,20")
        assert (
            main(
                f"load-csv --landing {tmp_path}/landing --target {folder.path}".split()
            )
            == 0
        )
    lines = collect_sorted_rows(DeliveryStore(folder).lines(), "line_no", "verdict")
    assert lines == [(1, "loaded")] * 2 + [(2, "field_count")] * 2


def test_load_csv_ingests_reused_file_name_only_when_content_changes(
    spark, folder, tmp_path
):
    (tmp_path / "landing").mkdir()
    for energy in (5, 6, 6):
        # Synthetic deliveries.
        (tmp_path / "landing" / "export.csv").write_text(
            f"A,{DAY} 00:00:00,{energy},Failed,"
        )
        assert (
            main(
                f"load-csv --landing {tmp_path}/landing --target {folder.path}".split()
            )
            == 0
        )
    assert collect_sorted_rows(DeliveryStore(folder).lines(), "energy_wh") == [
        (5,),
        (6,),
    ]


def test_stream_ingests_files_from_landing_directory(spark, source, folder, tmp_path):
    (tmp_path / "landing").mkdir()
    write_rows(tmp_path / "landing" / "1.parquet", HES, HES_ROWS)
    command = f"stream hes-counts --landing {tmp_path}/landing --target {folder.path} --entry-type ours"
    assert main(command.split()) == 2
    assert main(f"{command} --registry {source}/meter_master.parquet".split()) == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder.path}/hes_counts").drop("meter_bucket")
    ) == [("A", 48, DAY)]


def test_plans_can_be_listed_and_run(spark, source, tmp_path, capsys):
    assert main(["plans"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )
    command = (
        f"run count_reconciliation --source {source} --start 20260704 --entry-type ours"
    )
    assert main(f"{command} --save {tmp_path}/saved".split()) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/saved")) == [
        (DAY, "A", 48, 47, "mdm_short", 1, True)
    ]
