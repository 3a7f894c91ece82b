"""Tests for archiving a meter-day that is too large for a single task."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterproof import frames
from meterproof.days import ONE_DAY, Days
from meterproof.jobs.archiving import UpstreamStore
from meterproof.jobs.loading import RowCountMismatchError
from meterproof.rules import DEFAULT_RULES as RULES
from meterproof.sources.schemas import HES, MDM
from tests.support import (
    get_file_mtimes,
    make_mdm_rows,
    get_physical_plan,
    collect_sorted_rows,
    make_hes_rows,
    table,
    make_interval_times,
)

DAY = date(2026, 5, 17)
NEXT_DAY = DAY + ONE_DAY
READING_TIMES = make_interval_times(DAY, 48)
DUPLICATE_HES_ROWS = make_hes_rows("A", READING_TIMES * 5) + make_hes_rows(
    "A", READING_TIMES * 3, ("Failed", None), energy=None
)


def test_large_meter_day_is_copied_and_archived_across_multiple_tasks(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 50)
    store = UpstreamStore(folder)
    store.copy_from(table(spark, HES, DUPLICATE_HES_ROWS).coalesce(1))

    def get_max_rows_per_file(stored_table):
        path = stored_table.folder.path
        return max(
            pq.read_metadata(Path(path, name)).num_rows
            for name in get_file_mtimes(path)
        )

    assert get_max_rows_per_file(store.kept) <= 100
    assert store.archive_before(
        NEXT_DAY, table(spark, MDM, make_mdm_rows("A", DAY, READING_TIMES)), RULES
    ) == len(DUPLICATE_HES_ROWS)
    assert get_max_rows_per_file(store.archive) <= 100 and store.kept.read().isEmpty()
    assert collect_sorted_rows(
        store.archive.read(), *HES.columns
    ) == collect_sorted_rows(table(spark, HES, DUPLICATE_HES_ROWS))


def test_archive_verification_counts_duplicates_and_uses_range_partitioning(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 200)
    store = UpstreamStore(folder)
    mdm_df = table(spark, MDM, make_mdm_rows("A", DAY, READING_TIMES))
    store.copy_from(table(spark, HES, DUPLICATE_HES_ROWS))
    store.archive.append(store.kept.read().distinct())
    plan = get_physical_plan(store._unarchived(store.kept.read(), Days([DAY])))
    assert "rangepartitioning" in plan and "hashpartitioning" not in plan
    with monkeypatch.context() as patch, pytest.raises(
        RowCountMismatchError, match="288 rows"
    ):
        patch.setattr(store.archive, "append", lambda df: None)
        store.archive_before(NEXT_DAY, mdm_df, RULES)
    assert store.archive_before(NEXT_DAY, mdm_df, RULES) == len(DUPLICATE_HES_ROWS)
    assert collect_sorted_rows(
        store.archive.read(), *HES.columns
    ) == collect_sorted_rows(table(spark, HES, DUPLICATE_HES_ROWS))
