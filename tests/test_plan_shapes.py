"""Test the physical plan properties required to run at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.operators import bitmaps, transfer
from meterproof.operators.counts import compute_meter_day_counts
from meterproof.operators.deliveries import parse_deliveries
from meterproof.plans import sql
from meterproof.plans.catalog import PLANS
from meterproof.plans.defaults import DEFAULT_RUN_DAYS
from meterproof.rules import DEFAULT_RULES as RULES
from meterproof.sources.schemas import FILES, HES
from meterproof.sources.tables import Sources, read_table
from meterproof.streaming.replay import select_batch
from tests.support import (
    assert_matches_sql,
    make_timestamp,
    make_mdm_rows,
    meter,
    get_physical_plan,
    collect_sorted_rows,
    make_hes_rows,
    settings,
    sources,
)

TABLES = ["meter_master", "hes_readings", "mdm_readings"]
REPORTS = [name for name, plan in PLANS.items() if plan.__module__.endswith(".reports")]
REPORTS += [
    "clock_offset_match",
    "gap_windows",
    "silent_meter_days",
    "unsourced_mdm_intervals",
    "run_summary",
    "misbooked_exceptions",
    "clock_jumps",
    "energy_spikes",
    "late_corrections",
    "swap_overlaps",
]


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        block
        for block in plan.split("\n\n")
        if "Scan parquet" in block and f"{table}.parquet" in block
    ]


@pytest.mark.parametrize(
    "days", [Days(["20260517"]), Days.between("20260101", "20261231")]
)
def test_each_source_is_scanned_once_regardless_of_date_range(spark, fleet_dir, days):
    plan = get_physical_plan(
        compute_meter_day_counts(Sources.from_folder(spark, fleet_dir), RULES, days)
    )
    assert [len(find_table_scans(plan, table)) for table in TABLES] == [1, 1, 1]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, fleet_dir):
    plan = get_physical_plan(
        compute_meter_day_counts(
            Sources.from_folder(spark, fleet_dir), RULES, DEFAULT_RUN_DAYS
        )
    )
    (registry_scan,), (hes_scan,), (mdm_scan,) = (
        find_table_scans(plan, table) for table in TABLES
    )
    for pushed_filter in (
        "EqualTo(status,Success)",
        "GreaterThanOrEqual(meter_time,2026-05-17",
        "LessThan(meter_time,2026-05-25",
    ):
        assert pushed_filter in hes_scan
    assert (
        "In(lp_date, [20260517," in mdm_scan
        and "EqualTo(mtr_entry_type,smart)" in registry_scan
    )
    assert not re.search("energy_wh|received_at|loaded_at|hes_vendor_id", plan)


def test_replay_pushes_down_batch_time_bounds(spark, fleet_dir):
    batch_df = select_batch(
        read_table(spark, fleet_dir, HES),
        HES,
        (make_timestamp(date(2026, 5, 17)), make_timestamp(date(2026, 5, 20))),
    )
    assert (
        "GreaterThanOrEqual(received_at,2026-05-17T00:00), LessThan(received_at,2026-05-20"
        in get_physical_plan(batch_df)
    )


def test_lags_within_one_minute_are_distributed_across_partitions(spark, scratch):
    day = date(2026, 5, 17)
    timestamps = [make_timestamp(day, seconds=step) for step in range(1, 3001)]
    mdm = [
        row
        for ts in timestamps
        for row in make_mdm_rows(
            "A",
            day,
            [ts],
            arrived=make_timestamp(day) + (ts - make_timestamp(day)) / 1000,
        )
    ]
    inputs = sources(
        spark,
        [meter("A")],
        make_hes_rows("A", timestamps, arrived=make_timestamp(day)),
        mdm,
    )
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        partition_counts_df = (
            transfer.build_lag_histogram(inputs, RULES)
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(collect_sorted_rows(partition_counts_df, "count")) < (1000,)
        assert collect_sorted_rows(
            transfer.compute_lag_percentiles(inputs, RULES, scratch)
        ) == [(day, 1, 3000, 1.5, 2.85, 2.97, 3.0)]


@pytest.mark.parametrize("name", ["repair_mdm_from_hes", "transfer_lag_percentiles"])
def test_results_match_sql_with_broadcast_disabled(spark, odd_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            assert_matches_sql(
                PLANS[name](spark, odd_dir), sql.build_statement(name), odd_dir
            )
            > 0
        )


def test_bitmap_encoding_reduces_row_count_before_shuffle(spark, fleet_dir):
    mdm_df = Sources.from_folder(spark, fleet_dir).mdm
    assert bitmaps.build_mdm_bitmaps(mdm_df).count() < mdm_df.count() / 20


def test_delivery_lines_are_split_once_despite_downstream_filters(spark, fleet_dir):
    lines_df = parse_deliveries(read_table(spark, fleet_dir, FILES))
    assert (
        get_physical_plan(bitmaps.build_hes_bitmaps(lines_df, RULES)).count(
            "split(raw_line"
        )
        == 1
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_forced_broadcasts(
    spark, fleet_dir, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(PLANS[name](spark, fleet_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|BroadcastExchange", plan
    )


@pytest.mark.parametrize("name", ["worst_meters_per_vendor", "exception_audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, fleet_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(PLANS[name](spark, fleet_dir)),
    )
