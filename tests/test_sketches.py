"""Test sketch estimates against exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from meterproof.functions.clock import timestamp_literal
from meterproof.operators import sketches
from meterproof.plans import reports, sql
from meterproof.rules import DEFAULT_RULES
from tests.support import DEFAULT_INSTALL_DATE, SUCCESS, collect_sorted_rows, run_sql


@pytest.fixture(params=["odd_dir", "fleet_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(query: str, data_dir: str) -> dict:
    rows = (
        list(row.values())
        for row in run_sql(sql.with_definitions(query), data_dir).to_pylist()
    )
    return {tuple(row[:-1]): row[-1] for row in rows}


def test_reporting_meter_estimates_are_within_tolerance_at_every_grain(spark, data_dir):
    exact_counts = query_exact_results(
        """SELECT ['vendor_day', 'vendor', 'day', 'total'][grouping(hes_vendor_id, read_date) + 1],
                  hes_vendor_id, read_date, count(DISTINCT mtr_number)
           FROM readings GROUP BY CUBE (hes_vendor_id, read_date) HAVING count(*) > 0""",
        data_dir,
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(reports.approx_reporting_meters(spark, data_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_sketch_size_and_error_are_bounded_for_large_fleet(spark):
    meters_df = spark.range(200_000).select(
        F.col("id").cast("string").alias("mtr_number")
    )
    registry_values = {
        "record_status": 1,
        "mtr_installed_date": DEFAULT_INSTALL_DATE,
        "mtr_entry_type": "smart",
        "hes_vendor_id": 1,
        "interval_minutes": 30,
    }
    reading_columns = {
        "meter_time": timestamp_literal(date(2026, 5, 1)),
        "status": F.lit(SUCCESS[0]),
        "status_message": F.lit(SUCCESS[1]),
    }
    registry_df = meters_df.withColumns(
        {name: F.lit(value) for name, value in registry_values.items()}
    )
    sketches_df = sketches.build_meter_sketches(
        registry_df,
        meters_df.toDF("meter_number").withColumns(reading_columns),
        DEFAULT_RULES,
    )
    assert len(sketches_df.first().sketch) < 17_000
    merged_estimate_df = sketches.estimate_reporting_meters(
        sketches_df.union(sketches_df)
    ).filter("grain = 'total'")
    assert merged_estimate_df.first().meters == pytest.approx(200_000, rel=0.03)


def test_delay_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    delays_by_group = query_exact_results(
        """SELECT name, hour(taken), list_sort(list((epoch_us(stored) - epoch_us(taken)) / 1e6))
           FROM (SELECT 'hes' AS name, meter_time AS taken, received_at AS stored FROM hes
                 UNION ALL SELECT 'mdm', lp_time, loaded_at FROM mdm)
           WHERE taken IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimates = collect_sorted_rows(
        reports.approx_arrival_delay_quantiles(spark, data_dir)
    )
    assert [row[:3] for row in estimates] == [
        (*group, percentile)
        for group in sorted(delays_by_group)
        for percentile in (50, 90, 99)
    ]
    for system, hour, percentile, row_count, estimate in estimates:
        delays = delays_by_group[system, hour]
        assert row_count == len(delays)
        assert 100 * bisect_left(delays, estimate) / row_count <= percentile + 0.2
        assert 100 * bisect_right(delays, estimate) / row_count >= percentile - 0.2


def test_daily_heavy_senders_are_detected_within_error_bounds(spark, data_dir):
    exact_counts = query_exact_results(
        "SELECT received_at::DATE, mtr_number, count(*) FROM hes WHERE mtr_number IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    daily_totals = query_exact_results(
        "SELECT received_at::DATE, count(mtr_number) FROM hes GROUP BY ALL", data_dir
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(reports.approx_heavy_senders(spark, data_dir))
    }
    assert {
        key
        for key, row_count in exact_counts.items()
        if row_count >= 0.01 * daily_totals[key[:1]]
    } <= estimates.keys()
    for key, (estimate, daily_total) in estimates.items():
        assert daily_total == daily_totals[key[:1]]
        assert (
            exact_counts[key]
            >= 0.005 * daily_total
            >= abs(estimate - exact_counts[key])
        )


def test_heavy_sender_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    meter_id_col = (
        F.when(bucket < 10, "heavy")
        .when(bucket < 14, "light")
        .otherwise(F.col("id").cast("string"))
    )
    hes_df = spark.range(400_000, numPartitions=8).select(
        meter_id_col.alias("meter_number"),
        timestamp_literal(date(2026, 5, 1)).alias("received_at"),
    )
    ((_, meter_id, estimate, daily_total),) = collect_sorted_rows(
        sketches.find_heavy_senders(hes_df)
    )
    assert (meter_id, daily_total) == ("heavy", 400_000) and estimate == pytest.approx(
        4_000, abs=400
    )
