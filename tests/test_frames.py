from threading import Barrier

import pytest

from meterproof.frames import (
    join_null_safe,
    run_concurrently,
    create_small_df,
    union_all,
)
from tests.support import collect_sorted_rows


def test_union_fills_missing_columns_with_nulls(spark):
    first_df = create_small_df(spark, [(1, "x")], "id int, a string")
    second_df = create_small_df(spark, [("y", 2)], "b string, id int")
    assert collect_sorted_rows(union_all(first_df, second_df)) == [
        (1, "x", None),
        (2, None, "y"),
    ]


def test_null_safe_join_matches_null_keys(spark):
    sizes_df = create_small_df(
        spark, [(None, 1), ("", 2), ("a", 3)], "key string, size int"
    )
    names_df = create_small_df(
        spark, [(None, "unknown"), ("", "empty")], "key string, name string"
    )
    assert collect_sorted_rows(join_null_safe(sizes_df, names_df, ["key"])) == [
        (None, 1, "unknown"),
        ("", 2, "empty"),
    ]


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def wait_and_get_property() -> str:
        barrier.wait()
        return sc.getLocalProperty("meterproof.caller")

    sc.setLocalProperty("meterproof.caller", "this test")
    assert run_concurrently(spark, wait_and_get_property, wait_and_get_property) == [
        "this test",
        "this test",
    ]


def test_action_error_is_raised_after_other_actions_complete(spark):
    results = []

    def fail() -> None:
        raise PermissionError

    with pytest.raises(PermissionError):
        run_concurrently(
            spark, fail, lambda: results.append(spark.range(3).count()), at_once=1
        )
    assert results == [3]
