"""Aggregate duplicate rows per reading, for values that a bitmap can't represent, such as energy.

Duplicates are rare, so grouping by meter and timestamp would shuffle nearly every row and spread a
meter-day over as many partitions as it has readings. Readings are therefore grouped into blocks. Like a
bitmap, a block has an ``anchor`` and covers timestamps at whole quarter-hour offsets from it, but it stores
a cell of aggregates for each. This shuffles several times fewer rows, and colocates adjacent readings
for a later aggregation by meter-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.functions.clock import QUARTER_HOUR

# Two hours. Wider blocks gain little and raise the cost of off-grid timestamps, which get their own block.
BLOCK_WIDTH = 8


def aggregate_by_block(
    df: DataFrame, *by: str, gather: bool = False, **aggregations: str
) -> DataFrame:
    """Aggregate to one row per meter, ``by`` group and ``anchor``, with an array of ``BLOCK_WIDTH`` ``cells``.

    Each value in ``aggregations`` is a single SQL aggregate function call. A cell is a struct of those
    aggregates over the rows whose ``micros`` matches its timestamp, or null if there are none.

    During partial aggregation, a scan task holds every block of its input split and spills if there are many.
    ``gather`` repartitions the rows by block first, which is cheaper when cells are wider than rows.
    """

    def build_cell_sql(index: int) -> str:
        filter_clause = f"FILTER (WHERE place = {index})"
        fields = ", ".join(
            f"'{name}', {agg_expr} {filter_clause}"
            for name, agg_expr in aggregations.items()
        )
        return f"IF(bit_get(bit_or(shiftleft(1, place)), {index}) = 1, named_struct({fields}), NULL)"

    block_offset = f"pmod(micros, {BLOCK_WIDTH * QUARTER_HOUR})"
    indexed = df.withColumn("place", F.expr(f"int({block_offset} div {QUARTER_HOUR})"))
    indexed = indexed.withColumn("anchor", F.expr(f"micros - place * {QUARTER_HOUR}L"))
    key_cols = ["mtr_number", *by, "anchor"]
    cells = F.expr(
        f"array({', '.join(map(build_cell_sql, range(BLOCK_WIDTH)))}) AS cells"
    )
    return (
        (indexed.repartition(*key_cols) if gather else indexed)
        .groupBy(*key_cols)
        .agg(cells)
    )


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Return one row per non-null cell, with its ``micros``, its aggregates and the block's other columns."""
    passthrough_cols = blocks.drop("anchor", "cells").columns
    return (
        blocks.select(
            *passthrough_cols, "anchor", F.posexplode("cells").alias("place", "cell")
        )
        .filter("cell IS NOT NULL")
        .selectExpr(
            *passthrough_cols, f"anchor + place * {QUARTER_HOUR}L AS micros", "cell.*"
        )
    )


def aggregate_by_reading(df: DataFrame, *by: str, **aggregations: str) -> DataFrame:
    """Apply the SQL ``aggregations`` per reading, equivalent to ``df.groupBy("mtr_number", *by, "micros")``."""
    return explode_blocks(aggregate_by_block(df, *by, **aggregations))
