"""Column expressions and join helpers shared by the corpus operators. Everything runs in the JVM."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# At most about 50 MB as a hash table, for rows with an id and a few numeric columns.
_MAX_BROADCAST_ROWS = 1_000_000


def coalesce_text(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative numbers.

    Each pass doubles the range that an element covers. Appending to an array instead would take
    quadratic time on a text with a very large number of matches.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return let(values, scan)


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing any existing columns with the same names.

    The struct is wrapped in a generator so that downstream filters reuse it instead of recomputing it.
    """
    temp_col = field_names[0]
    exploded = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    return exploded.withColumns({name: F.col(temp_col)[name] for name in field_names})


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by ``group_col``, an integer below ``n_groups``, partitioning groups round-robin instead of by hash."""
    n_partitions = min(
        n_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(n_partitions, group_col).groupBy(group_col)


def sample_by_hash(df: DataFrame, key: str, n_rows: int, sample_size: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` of ``n_rows`` rows, ordered by a hash of their unique ``key``.

    A pre-filter passes only slightly more rows than needed, which keeps the sort small.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64(key), 12) / 2**52
    return (
        df.filter(
            hash_fraction * n_rows < sample_size + 4 * math.sqrt(sample_size) + 16
        )
        .orderBy(hash_fraction)
        .limit(sample_size)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table of ids and fixed-width values if it is small enough.

    Triggers a count. Tables of up to a million rows are broadcast, which avoids shuffling the texts.
    For larger tables, or if the session disables broadcast joins, the join shuffles both sides by id.
    """
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        F.broadcast(df)
        if broadcast_enabled and df.count() <= _MAX_BROADCAST_ROWS
        else df
    )
