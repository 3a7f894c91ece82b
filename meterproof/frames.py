"""DataFrame utilities shared by all layers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Key columns of every daily result.
METER_DAY_KEYS = ["read_date", "mtr_number"]

ROWS_PER_TASK = 500_000
_DEFAULT_SHUFFLE_PARTITIONS = 200


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so that null keys match for groups such as "no known vendor"."""
    renamed_df = other_df.withColumnsRenamed({key: f"other_{key}" for key in keys})
    join_conditions = [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in keys]
    return rows.join(renamed_df, join_conditions, how).drop(
        *(f"other_{key}" for key in keys)
    )


def repartition_by_key_range(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition ``rows`` by ``keys``, so that grouping by those keys needs no further shuffle.

    Readings are ten times larger in task memory than in a shuffle, so partitions are sized by row count (about
    ``ROWS_PER_TASK``), not bytes. The partition count is capped at ``spark.sql.shuffle.partitions`` or Spark's
    default of 200, whichever is higher. ``rows`` is counted and sampled first, so pass a materialized table.
    """
    max_partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _DEFAULT_SHUFFLE_PARTITIONS,
    )
    return rows.repartitionByRange(
        min(rows.count() // ROWS_PER_TASK + 1, max_partitions), *keys
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as run log entries, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_once: int = 8
) -> list:
    """Run independent Spark actions concurrently, so that the cluster does not sit idle between them.

    Returns their results in input order. All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
