"""Test version precedence and processing cost when merging MDM loads."""

from datetime import date

import pytest

from meterproof import frames
from meterproof.days import ONE_DAY, day_key
from meterproof.jobs.loading import IntervalStore
from meterproof.operators import readings
from meterproof.sources.schemas import MDM
from tests.support import (
    make_timestamp,
    get_file_mtimes,
    make_mdm_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
    make_interval_times,
)

DAY = date(2026, 5, 17)
NEXT_DAY = DAY + ONE_DAY


def test_merge_recomputes_only_changed_partitions_in_one_shuffle(
    spark, folder, monkeypatch
):
    initial_rows = make_mdm_rows(
        "A", DAY, make_interval_times(DAY, 40)
    ) + make_mdm_rows("A", NEXT_DAY, make_interval_times(NEXT_DAY, 3))
    store = IntervalStore(folder)
    merge_stats = []
    original_current_intervals = readings.current_intervals
    store.merge(table(spark, MDM, initial_rows))

    def spy_current_intervals(*args, **kwargs):
        result_df = original_current_intervals(*args, **kwargs)
        merge_stats.append(
            (result_df.count(), get_physical_plan(result_df).count(") Exchange"))
        )
        return result_df

    monkeypatch.setattr(readings, "current_intervals", spy_current_intervals)
    store.merge(table(spark, MDM, initial_rows))
    store.merge(
        table(
            spark,
            MDM,
            make_mdm_rows(
                "A",
                DAY,
                make_interval_times(DAY, 40),
                energy=500,
                arrived=make_timestamp(NEXT_DAY, 1),
            ),
        )
    )
    assert merge_stats == []
    store.merge(
        table(
            spark,
            MDM,
            initial_rows
            + make_mdm_rows("A", NEXT_DAY, [make_timestamp(NEXT_DAY)], energy=101),
        )
    )
    assert merge_stats == [(3, 1)]
    assert collect_sorted_rows(store.read().groupBy("energy_wh").count()) == [
        (100, 42),
        (101, 1),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_merge_result_is_independent_of_load_order_and_partitioning(
    spark, folder, monkeypatch, order
):
    early = make_timestamp(NEXT_DAY, 2)
    late = make_timestamp(NEXT_DAY, 2, microseconds=1)
    versions_by_meter = {
        "later": [(9, early), (None, late), (8, early)],
        "tied": [(None, late), (-5, late), (-7, late)],
        "undated": [(3, None), (1, early), (4, None)],
    }
    loads = [
        [
            (meter_id, day_key(DAY), make_timestamp(DAY), *versions[index])
            for meter_id, versions in versions_by_meter.items()
        ]
        for index in order
    ]
    loads[-1] += [
        ("never dated", "no day", make_timestamp(NEXT_DAY), 6, None),
        (None, None, None, 7, None),
    ]
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 2)
    store = IntervalStore(folder)
    for load in loads:
        store.merge(table(spark, MDM, load))
    assert collect_sorted_rows(
        store.read(), "mtr_number", "energy_wh", "loaded_at"
    ) == [
        ("later", None, late),
        ("never dated", None, None),
        ("tied", -5, late),
        ("undated", 1, early),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "energy_wh", "copies") == [
        (7, 1)
    ]
    mtimes_before = get_file_mtimes(folder.path)
    store.merge(table(spark, MDM, loads[-1]))
    assert get_file_mtimes(folder.path) == mtimes_before
