"""Skew-resistant joins, aggregations and row numbering for data with hot keys.

A factory-default meter number can account for a third of all readings, and a single day or vendor has
too many rows for one task. Plain joins and windows would shuffle each such key into a single partition.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterproof.frames import join_null_safe

_LOOKUP_SALT_BUCKETS = 16
_GROUP_TOTAL_SHARDS = 1024
_ROWS_PER_RANGE = 250_000
_BYTES_PER_FIELD = 16


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _can_broadcast(table: DataFrame) -> bool:
    threshold = _get_broadcast_threshold(table.sparkSession)
    if threshold <= 0:
        return False
    strings = F.concat_ws(
        "", *(name for name, dtype in table.dtypes if dtype == "string")
    )
    size_bytes = table.agg(
        F.sum(F.octet_length(strings) + _BYTES_PER_FIELD * len(table.columns))
    ).first()[0]
    return (size_bytes or 0) <= threshold


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` that has one row per key.

    The table is broadcast only if its estimated size is within the session's broadcast threshold.
    Otherwise it is replicated for a salted join. Salting by input partition ID spreads even identical
    rows and gives a retried task the same salt. Adaptive query execution (AQE) splits any partitions
    that are still too large. ``how`` must be ``inner`` or a ``left`` join type.
    """
    if _can_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    replicated = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_LOOKUP_SALT_BUCKETS - 1)))
    )
    salted = rows.withColumn("salt", F.spark_partition_id() % _LOOKUP_SALT_BUCKETS)
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def splittable_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a ``table`` too large for ``join_lookup`` to replicate, letting AQE split skewed partitions.

    Spark optimizes a skewed join only if both sides come directly from a shuffle and no later step relies
    on its partitioning, so a table that was just aggregated by ``keys`` would prevent it. Adding a hash
    of the keys as an extra join key forces a dedicated shuffle.
    """
    hashed_rows, hashed_table = (
        df.withColumn("key_hash", F.hash(*keys)) for df in (rows, table)
    )
    return hashed_rows.join(hashed_table, ["key_hash", *keys], how).drop("key_hash")


def with_group_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    shard_cols: Sequence[str],
    output_col: str,
    value: Column,
    agg_func: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Add ``output_col`` with the sum (or minimum, or maximum) of ``value`` over each row's group.

    Each group is sharded by a hash of ``shard_cols``, which should distinguish its rows. Only the partial
    aggregates are shuffled to a single task, and the result is joined back per shard.
    """
    sharded = rows.withColumn(
        "shard", F.pmod(F.xxhash64(*shard_cols), F.lit(_GROUP_TOTAL_SHARDS))
    )
    totals = (
        sharded.groupBy(*group_cols, "shard")
        .agg(agg_func(value).alias(output_col))
        .withColumn(
            output_col,
            agg_func(F.col(output_col)).over(Window.partitionBy(*group_cols)),
        )
    )
    return join_null_safe(sharded, totals, [*group_cols, "shard"]).drop("shard")


def _find_range_index(key: Column, bounds: list) -> Column:
    """Return how many of the ascending ``bounds`` are at most ``key``, using binary search."""
    bounds_array = F.lit(bounds)
    strides = F.lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(bounds_array, index + stride) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def with_row_number(
    rows: DataFrame,
    group_col: str,
    sort_col: str,
    output_col: str,
    row_count: int,
    rows_per_range: int = _ROWS_PER_RANGE,
) -> DataFrame:
    """Number each group's rows from 1 by ascending ``sort_col``, without sorting a large group in one task.

    Sampled sort keys split the ``row_count`` input rows into ranges of about ``rows_per_range`` rows.
    Ranges are numbered in parallel, then offset by the row count of the preceding ranges. The sample
    affects only partition balance, never the result. ``rows`` is scanned up to three times, so pass a
    materialized DataFrame. ``group_col`` and ``sort_col`` must not contain nulls.
    """
    num_bounds = row_count // rows_per_range
    if not num_bounds:
        return rows.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(group_col).orderBy(sort_col))
            .cast("long"),
        )
    sample = (
        rows.select(group_col, sort_col)
        .orderBy(F.xxhash64(group_col, sort_col))
        .limit(num_bounds)
        .collect()
    )
    ranged = rows.withColumn(
        "key_range",
        _find_range_index(F.col(sort_col), sorted({row[sort_col] for row in sample})),
    )
    running_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("key_range")
    )
    offsets = (
        ranged.groupBy(group_col, "key_range")
        .count()
        .select(
            group_col,
            "key_range",
            (running_count - F.col("count")).alias("rows_before"),
        )
    )
    range_row_number = F.row_number().over(
        Window.partitionBy(group_col, "key_range").orderBy(sort_col)
    )
    numbered = ranged.join(offsets, [group_col, "key_range"]).withColumn(
        output_col, F.col("rows_before") + range_row_number
    )
    return numbered.select(*rows.columns, output_col)
