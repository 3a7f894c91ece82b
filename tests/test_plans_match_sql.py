"""Test every deterministic plan against its reference SQL query."""

import os
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from meterproof.days import Days
from meterproof.plans import sql
from meterproof.plans.catalog import PLANS
from tests.support import assert_matches_sql

REALISTIC_FLEET_PLANS = [
    "validate_date_range",
    "nightly_load_and_validate",
    "clock_offset_match",
    "gap_windows",
    "replacement_chains",
    "shared_outage_groups",
    "transfer_lag_percentiles",
    "worst_meters_per_vendor",
]
EMPTY_INPUT_PLANS = [
    "validate_date_range",
    "process_run_requests",
    "run_summary",
    "load_hes_files",
    "compact_hes_readings",
    "screen_mdm_rows",
    "refresh_touched_meter_days",
    "repair_mdm_from_hes",
    "missing_interval_resend_list",
    "exception_turnover",
    "vendor_scorecard",
    "shared_outage_groups",
    "stream_overdue_transfers",
    "archive_transferred_hes_rows",
    "settle_intervals_to_register",
]
# Output date column for each plan that processes the full history unless `days` is passed.
DATE_COLUMN_BY_PLAN = {
    "count_reconciliation": "read_date",
    "energy_reconciliation": "read_date",
    "lost_reading_screen": "read_date",
    "resend_rates": "read_date",
    "retry_recovery": "read_date",
    "swap_overlaps": "read_date",
    "transfer_lag_percentiles": "read_date",
    "unsourced_mdm_intervals": "lp_time::DATE",
}
SELECTED_DAYS = Days(["20260417", "20260518", "20260519"])


class PlanCase(NamedTuple):
    plan: str
    tables: str
    some_days: bool = False

    def __str__(self) -> str:
        return f"{self.plan}-{self.tables}{'-some_days' * self.some_days}"


CASES = [
    *(PlanCase(name, "odd_dir") for name in sql.names()),
    *(PlanCase(name, "fleet_dir") for name in REALISTIC_FLEET_PLANS),
    *(PlanCase(name, "empty_dir") for name in EMPTY_INPUT_PLANS),
    *(PlanCase(name, "odd_dir", some_days=True) for name in DATE_COLUMN_BY_PLAN),
]


def compare(spark, case: PlanCase, data_dir: str) -> int:
    statement = sql.build_statement(case.plan)
    options = {}
    if case.some_days:
        dates = ", ".join(f"DATE '{day}'" for day in SELECTED_DAYS)
        statement = f"{statement} WHERE {DATE_COLUMN_BY_PLAN[case.plan]} IN ({dates})"
        options = {"days": SELECTED_DAYS}
    return assert_matches_sql(
        PLANS[case.plan](spark, data_dir, **options), statement, data_dir
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a plan on tiny tables barely uses one core."""
    selected_cases = (
        item.callspec.params["case"]
        for item in request.session.items
        if item.parent is request.node
    )
    runnable_cases = (
        case
        for case in selected_cases
        if case.tables != "fleet_dir" or os.environ.get("TEST_DATA_DIR")
    )
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(compare, spark, case, request.getfixturevalue(case.tables))
        for case in runnable_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=str)
def test_plan_matches_reference_sql(request, comparisons, case):
    request.getfixturevalue(case.tables)
    row_count = comparisons[case].result()
    assert row_count > 0 or case.tables == "empty_dir"
