"""Detect meter clock errors, where readings appear missing but are recorded under another timestamp."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterproof.folders import Scratch
from meterproof.frames import METER_DAY_KEYS, union_all
from meterproof.functions import clock
from meterproof.functions.bits import bitmap_intersection, bitmap_difference
from meterproof.operators import bitmaps, counts, feeds
from meterproof.operators.registry import get_meter_vendors
from meterproof.operators.skew import splittable_join
from meterproof.rules import Rules
from meterproof.sources.tables import Sources


def _find_nearby_intervals(
    readings: DataFrame, matched: DataFrame, tolerance: int
) -> DataFrame:
    """Return the MDM intervals whose quarter hour is within ``tolerance`` microseconds of any of ``readings``."""
    micros, step = F.col("micros"), clock.QUARTER_HOUR
    search_range = F.sequence(
        clock.floor_to(micros - tolerance, step), micros + tolerance, F.lit(step)
    )
    quarter_hours = readings.select(
        "mtr_number", F.explode(search_range).alias("micros")
    )
    nearby_bitmaps = bitmaps.merge(
        bitmaps.encode_timestamps(quarter_hours, "near_bits")
    ).withColumnRenamed("anchor", "half_day")
    mdm_bitmaps = matched.filter("mdm_bits != 0").withColumn(
        "half_day", clock.floor_to("anchor", clock.HALF_DAY)
    )
    joined = splittable_join(mdm_bitmaps, nearby_bitmaps, [*METER_DAY_KEYS, "half_day"])
    return bitmaps.explode_bitmaps(joined, bitmap_intersection("mdm_bits", "near_bits"))


def _with_nearest_offset(
    readings: DataFrame, intervals: DataFrame, tolerance: int
) -> DataFrame:
    """Compute each reading's ``offset`` from the meter's nearest interval within ``tolerance``, or null.

    Timestamps are grouped into buckets twice as wide as the tolerance, and each interval is replicated to
    the two buckets it can match in. Sorting per bucket avoids a range join and a sort of the whole meter.
    """
    micros = F.col("micros")
    bucket_width = 2 * tolerance
    buckets = F.array(
        clock.floor_to(micros - tolerance, bucket_width),
        clock.floor_to(micros + tolerance, bucket_width),
    )
    combined = union_all(
        readings.select(
            "mtr_number", micros, clock.floor_to(micros, bucket_width).alias("span")
        ),
        intervals.select(
            "mtr_number",
            micros,
            F.explode(buckets).alias("span"),
            micros.alias("interval_at"),
        ),
    )
    window = Window.partitionBy("span", "mtr_number")
    time_since_previous = micros - F.max("interval_at").over(window.orderBy(micros))
    time_to_next = F.min("interval_at").over(window.orderBy(micros.desc())) - micros
    min_distance = F.least("behind", "ahead")
    offset = F.when(min_distance == F.col("behind"), min_distance).otherwise(
        -min_distance
    )
    return (
        combined.withColumns({"behind": time_since_previous, "ahead": time_to_next})
        .filter(F.col("interval_at").isNull())
        .select(
            clock.micros_to_date(micros).alias("read_date"),
            "mtr_number",
            F.when(min_distance <= tolerance, offset).alias("offset"),
        )
    )


def detect_clock_offsets(
    sources: Sources,
    rules: Rules,
    scratch: Scratch,
    tolerance: timedelta = timedelta(seconds=450),
) -> DataFrame:
    """Find meter-days with readings that reached the MDM under a slightly different timestamp.

    These ``shifted`` readings indicate clock drift, while ``unmatched`` ones indicate data loss. Exact
    matches are counted on the bitmaps; only the remaining readings and their nearby intervals are sorted.
    """
    matched = scratch.keep(bitmaps.match_bitmaps_by_time(sources, rules))
    exact_counts = matched.select(
        *METER_DAY_KEYS,
        F.bit_count(bitmap_intersection("hes_bits", "mdm_bits")).alias("exact"),
    )
    hes_only = bitmaps.explode_bitmaps(
        matched, bitmap_difference("hes_bits", "mdm_bits")
    )
    tolerance_micros = clock.duration_to_micros(tolerance)
    meter_days = (
        union_all(
            exact_counts,
            _with_nearest_offset(
                hes_only,
                _find_nearby_intervals(hes_only, matched, tolerance_micros),
                tolerance_micros,
            ),
        )
        .groupBy(*METER_DAY_KEYS)
        .agg(
            F.sum("exact").alias("same_time"),
            F.count("offset").alias("shifted"),
            F.count_if(F.col("exact").isNull() & F.col("offset").isNull()).alias(
                "unmatched"
            ),
            (F.avg("offset") / clock.SECOND).alias("mean_offset_seconds"),
        )
    )
    return counts.filter_active_meters(
        meter_days.filter(F.col("shifted") > 0), sources.registry, rules
    )


def clock_jumps(
    registry: DataFrame,
    hes: DataFrame,
    rules: Rules,
    max_lead: timedelta = timedelta(days=1),
    max_lag: timedelta = timedelta(days=90),
) -> DataFrame:
    """Find active meters with successful rows stamped over ``max_lead`` after or ``max_lag`` before arrival.

    These clocks were reset or set incorrectly. Their readings count towards days that are never validated, and
    appear only as gaps in the actual days. Returns one row per meter and ``direction``.
    """
    offset = F.col("micros") - clock.to_micros("received_at")
    direction = F.when(offset > clock.duration_to_micros(max_lead), "ahead").when(
        offset < -clock.duration_to_micros(max_lag), "behind"
    )
    return (
        feeds.select_hes_successes(hes, rules)
        .withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
        .groupBy("mtr_number", "direction")
        .agg(
            F.count_distinct("micros").alias("readings"),
            F.min("meter_time").alias("earliest_meter_time"),
            F.max("meter_time").alias("latest_meter_time"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .join(get_meter_vendors(registry, rules), "mtr_number")
    )
