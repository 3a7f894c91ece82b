"""Test that the skew-resistant operators return the same results as their standard equivalents."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from meterproof.frames import create_small_df
from meterproof.operators import bitmaps, skew
from meterproof.plans import sql
from meterproof.plans.catalog import PLANS
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize("rows_per_range", [7, 500, 1_000_000])
def test_rows_are_numbered_in_code_point_order_across_ranges(spark, rows_per_range):
    rng = random.Random(3)
    keys = {
        "".join(rng.choices("01Mm é～\U0001f50c", k=rng.randrange(7)))
        for _ in range(3_000)
    }
    groups = {1: sorted(keys), 2: sorted(keys)[::50], 3: ["alone"]}
    expected = [
        (group, key, row_number)
        for group, members in groups.items()
        for row_number, key in enumerate(members, 1)
    ]
    df = create_small_df(
        spark, rng.sample(expected, len(expected)), "day int, key string"
    )
    assert (
        collect_sorted_rows(
            skew.with_row_number(
                df, "day", "key", "place", len(expected), rows_per_range
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "limit, strategy", [("1m", "BroadcastHashJoin"), ("100b", "salt"), ("-1", "salt")]
)
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_broadcasts_only_within_threshold(spark, limit, strategy, how):
    key = F.when(F.col("id") > 0, F.greatest(F.col("id") - 400, F.lit(0)))
    skewed_df = spark.range(600, numPartitions=20).select("id", key.alias("key"))
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), F.lit("some text").alias("value")
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        joined_df = skew.join_lookup(skewed_df, lookup_df, ["key"], how)
        assert strategy in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key", how)
        )


def test_salted_join_distributes_hot_key_across_all_partitions(spark):
    skewed_df = spark.range(32_000, numPartitions=32).select(
        (F.col("id") * 0).alias("key")
    )
    with settings(
        spark, {BROADCAST_THRESHOLD_KEY: "-1", "spark.sql.adaptive.enabled": "false"}
    ):
        partition_sizes = (
            skew.join_lookup(skewed_df, spark.range(5).toDF("key"), ["key"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        len(partition_sizes) == 4 and max(size for _, size in partition_sizes) <= 16_000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_aqe_splits_skewed_join_between_aggregations_on_join_key(spark, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000).alias("key")
    skewed_df = spark.range(90_000, numPartitions=12).select("id", key)
    lookup_df = (
        skewed_df.filter("key < 900").groupBy("key").agg(F.min("id").alias("least"))
    )
    skew_join_conf = {
        BROADCAST_THRESHOLD_KEY: "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.sum(F.col("id") - F.col("least")))

    with settings(spark, skew_join_conf):
        baseline_df = aggregate_by_key(skewed_df.join(lookup_df, "key", how))
        split_df = aggregate_by_key(
            skew.splittable_join(skewed_df, lookup_df, ["key"], how)
        )
        assert collect_sorted_rows(split_df) == collect_sorted_rows(baseline_df)
        assert "skew=true" in get_physical_plan(
            split_df
        ) and "skew=true" not in get_physical_plan(baseline_df)


def test_group_totals_include_null_group(spark):
    rows = [
        (group, member)
        for group, size in [("big", 5_000), (None, 3), ("", 1)]
        for member in range(size)
    ]
    totals_df = skew.with_group_total(
        create_small_df(spark, rows, "name string, member int"),
        ["name"],
        ["member"],
        "size",
        F.lit(1),
    )
    assert Counter(collect_sorted_rows(totals_df, "name", "size")) == {
        ("big", 5_000): 5_000,
        (None, 3): 3,
        ("", 1): 1,
    }


def test_consecutive_timestamps_are_paired_within_and_across_minutes(spark):
    rng = random.Random(5)
    series = {
        "flood": sorted({rng.randrange(-300, 300) * 500_000 for _ in range(400)}),
        "steady": [step * 900_000_000 for step in range(-3, 9)],
        "single": [7],
    }
    df = create_small_df(
        spark,
        [(meter_id, micros) for meter_id in series for micros in series[meter_id]],
        "mtr_number string, micros bigint",
    )
    bitmaps_df = bitmaps.merge(bitmaps.encode_timestamps(df, "hes_bits"))
    assert collect_sorted_rows(
        bitmaps.pair_consecutive_timestamps(bitmaps_df)
    ) == sorted(
        (meter_id, *pair) for meter_id in series for pair in pairwise(series[meter_id])
    )


@pytest.mark.parametrize(
    "name",
    [
        "validate_date_range",
        "failure_reasons",
        "repair_mdm_from_hes",
        "screen_mdm_rows",
        "stream_failure_rate_windows",
    ],
)
def test_results_match_sql_with_broadcast_disabled(spark, odd_dir, name):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        assert_matches_sql(
            PLANS[name](spark, odd_dir), sql.build_statement(name), odd_dir
        )
