"""Encode reading timestamps as bitmaps (see ``meterproof.functions.bits``) and decode them back to rows.

A bitmap table has the columns in ``BITMAP_KEY`` and one or more bitmap columns, such as ``hes_bits``
and ``mdm_bits``. A bitmap column is null where its system has no row for the key.

The ``encode_*`` functions return one single-bit bitmap per row and don't shuffle, so they also work on
streaming DataFrames. ``merge`` aggregates those to one bitmap per key, mostly on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.frames import METER_DAY_KEYS, union_all
from meterproof.functions.bits import (
    BITMAP_WIDTH,
    bitmap_anchor,
    time_bit_mask,
    coalesce_bitmap,
    bitmap_difference,
)
from meterproof.functions.clock import (
    MINUTE,
    QUARTER_HOUR,
    micros_to_date,
    floor_to,
    to_micros,
)
from meterproof.operators import feeds
from meterproof.operators.skew import splittable_join
from meterproof.rules import Rules
from meterproof.sources.tables import Sources

BITMAP_KEY = [*METER_DAY_KEYS, "anchor"]


def encode_timestamps(
    df: DataFrame, *bitmap_cols: str, by: Sequence[str] = (), **conditions: Column
) -> DataFrame:
    """Encode each row's ``micros`` as a single bit, keyed by its date. The ``by`` columns are preserved.

    The bit is always set in each of ``bitmap_cols``, and in each column of ``conditions`` whose
    condition the row meets.
    """
    bit_mask = time_bit_mask("micros")
    return df.select(
        micros_to_date("micros").alias("read_date"),
        "mtr_number",
        bitmap_anchor("micros").alias("anchor"),
        *by,
        *(bit_mask.alias(name) for name in bitmap_cols),
        *(
            F.when(condition, bit_mask).alias(name)
            for name, condition in conditions.items()
        ),
    )


def encode_hes_rows(
    hes: DataFrame, rules: Rules, days: Days | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Encode successful HES readings as ``hes_bits``."""
    return encode_timestamps(
        feeds.select_hes_successes(hes, rules, days), "hes_bits", by=by
    )


def encode_quarter_hours(
    df: DataFrame, *bitmap_cols: str, **conditions: Column
) -> DataFrame:
    """Encode timestamps floored to the quarter hour. After merging, a meter has one bitmap per half day."""
    return encode_timestamps(
        feeds.floor_to_quarter_hour(df), *bitmap_cols, **conditions
    )


def encode_mdm_rows(
    mdm: DataFrame, days: Days | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Encode MDM intervals as ``mdm_bits``, keyed by the raw ``lp_date`` instead of ``read_date``.

    A row with a null timestamp has a null anchor and no bits set.
    """
    df = feeds.select_mdm_by_booking_date(mdm, days).withColumn(
        "micros", to_micros("lp_time")
    )
    anchor = bitmap_anchor("micros").alias("anchor")
    bit_mask = coalesce_bitmap(time_bit_mask("micros")).alias("mdm_bits")
    return df.select("lp_date", "mtr_number", anchor, *by, bit_mask)


def _get_bitmap_columns(bitmaps: DataFrame) -> list[str]:
    return [name for name in bitmaps.columns if name.endswith("_bits")]


def merge(*bitmaps: DataFrame) -> DataFrame:
    """Merge bitmap tables into one row per key with bitwise OR, grouping by all columns not named ``*_bits``."""
    combined = union_all(*bitmaps)
    bitmap_cols = _get_bitmap_columns(combined)
    key_cols = [name for name in combined.columns if name not in bitmap_cols]
    return combined.groupBy(*key_cols).agg(
        *(F.expr(f"bit_or({name}) AS {name}") for name in bitmap_cols)
    )


def with_booking_date(merged: DataFrame) -> DataFrame:
    """Parse ``lp_date`` in merged ``encode_mdm_rows`` output into ``read_date``, dropping malformed keys."""
    # Referencing the merged bits prevents predicate pushdown below the aggregation, so keys are parsed
    # once per bitmap rather than once per row.
    read_date = F.when(F.col("mdm_bits").isNotNull(), feeds.parse_booking_date(merged))
    if "read_date" in merged.columns:
        read_date = read_date.otherwise(F.col("read_date"))
    return (
        merged.withColumn("read_date", read_date)
        .drop("lp_date")
        .filter("read_date IS NOT NULL")
    )


def build_hes_bitmaps(
    hes: DataFrame, rules: Rules, days: Days | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Build merged ``hes_bits`` from successful HES readings, keyed by timestamp date."""
    return merge(encode_hes_rows(hes, rules, days, by))


def build_mdm_bitmaps(
    mdm: DataFrame, days: Days | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Build merged ``mdm_bits`` from MDM intervals, keyed by booking date."""
    return with_booking_date(merge(encode_mdm_rows(mdm, days, by)))


def build_combined_bitmaps(
    sources: Sources, rules: Rules, days: Days | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the union of the HES and MDM bitmaps."""
    return union_all(
        build_hes_bitmaps(sources.hes, rules, days, by),
        build_mdm_bitmaps(sources.mdm, days, by),
    )


def match_bitmaps_by_time(
    sources: Sources, rules: Rules, days: Days | None = None
) -> DataFrame:
    """Align ``hes_bits`` and ``mdm_bits`` by timestamp date, ignoring the booking date."""
    mdm_bitmaps = encode_timestamps(
        feeds.select_mdm_by_time(sources.mdm, days), "mdm_bits"
    )
    return merge(encode_hes_rows(sources.hes, rules, days), mdm_bitmaps)


def explode_bitmaps(bitmaps: DataFrame, bits: Column) -> DataFrame:
    """Return one row per set bit in ``bits``, with its decoded timestamp as ``micros``."""
    return (
        bitmaps.withColumn("chosen", bits)
        .filter("chosen != 0")
        .withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.lit(BITMAP_WIDTH - 1)))
        )
        .filter("bit_get(chosen, position) = 1")
        .withColumn(
            "micros", F.col("anchor") + F.col("position").cast("long") * QUARTER_HOUR
        )
        .drop("chosen", "position")
    )


def find_new_timestamps(deliveries: DataFrame, known: DataFrame) -> DataFrame:
    """Decode the timestamps in ``deliveries`` that are missing from the merged bitmaps ``known``.

    Each input has one bitmap column. ``deliveries`` may have many rows per key, typically one per arrival
    time. Only the difference is exploded into rows, so readings present in both tables are never shuffled
    individually.
    """
    (delivered_col,), (known_col,) = _get_bitmap_columns(
        deliveries
    ), _get_bitmap_columns(known)
    joined = splittable_join(
        deliveries, known.withColumnRenamed(known_col, "known_bits"), BITMAP_KEY, "left"
    )
    return explode_bitmaps(joined, bitmap_difference(delivered_col, "known_bits")).drop(
        "anchor", delivered_col, "known_bits"
    )


def pair_consecutive_timestamps(merged: DataFrame) -> DataFrame:
    """Pair each meter's consecutive timestamps in a materialized bitmap table as ``earlier`` and ``later``.

    Timestamps that aren't minute-aligned are paired within their minute, then collapsed into a single range
    in the meter's sequence. This bounds skew: a meter's sequence has at most two rows per minute, however
    often it reports. Most timestamps are minute-aligned and stay encoded until after the shuffle by meter.
    """
    (bitmap_col,) = _get_bitmap_columns(merged)
    micros = F.col("micros")
    is_minute_aligned = F.col("anchor") % MINUTE == 0
    unaligned = explode_bitmaps(
        merged.filter(~is_minute_aligned), F.col(bitmap_col)
    ).withColumn("minute", floor_to(micros, MINUTE))
    ranges = unaligned.groupBy("mtr_number", "minute").agg(
        F.min(micros).alias("anchor"),
        F.lit(1).alias(bitmap_col),
        (F.max(micros) - F.min(micros)).alias("length"),
    )
    sequences = explode_bitmaps(
        union_all(merged.filter(is_minute_aligned), ranges).repartition("mtr_number"),
        F.col(bitmap_col),
    )

    def pair_with_previous(
        df: DataFrame, end_micros: Column, *partition_cols: str
    ) -> DataFrame:
        earlier = F.lag(end_micros).over(
            Window.partitionBy(*partition_cols).orderBy(micros)
        )
        return df.select(
            "mtr_number", earlier.alias("earlier"), micros.alias("later")
        ).dropna()

    sequence_pairs = pair_with_previous(
        sequences, micros + F.zeroifnull("length"), "mtr_number"
    )
    return sequence_pairs.union(
        pair_with_previous(unaligned, micros, "minute", "mtr_number")
    )
