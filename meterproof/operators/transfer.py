"""Lag and loss metrics for readings transferred from the upstream to the downstream system."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.frames import METER_DAY_KEYS, join_null_safe, union_all
from meterproof.functions import clock
from meterproof.functions.bits import count_bits_in_hour, bitmap_difference
from meterproof.operators import bitmaps, feeds
from meterproof.operators.blocks import aggregate_by_block, explode_blocks
from meterproof.operators.counts import filter_active_meters
from meterproof.operators.registry import get_meter_vendors
from meterproof.operators.skew import join_lookup
from meterproof.rules import Rules
from meterproof.sources.tables import Sources

_VENDOR_DAY = ["read_date", "hes_vendor_id"]
_BIN_WIDTHS = (clock.MINUTE, clock.SECOND // 100, 1)


def build_lag_histogram(
    sources: Sources, rules: Rules, days: Days | None = None
) -> DataFrame:
    """Count readings by day, vendor and ``lag`` from first upstream receipt to first downstream load."""
    arrivals = union_all(
        feeds.select_hes_successes(sources.hes, rules, days).select(
            "mtr_number", "micros", "received_at"
        ),
        feeds.select_mdm_by_time(sources.mdm, days).select(
            "mtr_number", "micros", "loaded_at"
        ),
    )
    blocks = aggregate_by_block(
        arrivals, received="min(received_at)", loaded="min(loaded_at)"
    )
    return (
        explode_blocks(
            join_lookup(
                blocks, get_meter_vendors(sources.registry, rules), ["mtr_number"]
            )
        )
        .withColumns(
            {
                "read_date": clock.micros_to_date("micros"),
                "lag": clock.elapsed_micros("received", "loaded"),
            }
        )
        .filter(F.col("lag").isNotNull())
        .groupBy(*_VENDOR_DAY, "lag")
        .count()
    )


def _bin_lags(lags: DataFrame, keys: Sequence[str], bin_width: int) -> DataFrame:
    """Count ``lags`` per bin and add ``before``, the total count of preceding bins with the same ``keys``."""
    bin_counts = lags.groupBy(
        *keys, clock.floor_to("lag", bin_width).alias("start")
    ).agg(F.sum("count").alias("count"))
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("start"))
    return bin_counts.withColumn("before", running_count - F.col("count"))


def compute_lag_percentiles(
    sources: Sources,
    rules: Rules,
    scratch: Scratch,
    days: Days | None = None,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute exact nearest-rank percentiles of transfer lag per day and vendor.

    To avoid a full sort, lags are binned by minute to locate each target rank, then by hundredth of a
    second within that minute, and finally by microsecond. Regardless of skew, the two refinement steps
    send at most 10,000 counts to one task.
    """
    histogram = scratch.keep(build_lag_histogram(sources, rules, days))
    percentile_keys = [*_VENDOR_DAY, "readings", "percent"]
    rank_in_bin = F.col("rank") - F.col("before")

    def select_target_bins(bins: DataFrame) -> DataFrame:
        return bins.filter(rank_in_bin.between(1, F.col("count"))).select(
            *percentile_keys, "start", rank_in_bin.alias("rank")
        )

    target_bins = select_target_bins(
        _bin_lags(histogram, _VENDOR_DAY, _BIN_WIDTHS[0])
        .withColumn("readings", F.sum("count").over(Window.partitionBy(*_VENDOR_DAY)))
        .withColumn("percent", F.explode(F.lit(sorted({*percentiles, 100}))))
        .withColumn("rank", F.expr("greatest((readings * percent + 99) div 100, 1)"))
    )
    for coarse_width, fine_width in pairwise(_BIN_WIDTHS):
        binned = histogram.withColumn("start", clock.floor_to("lag", coarse_width))
        target_bins = select_target_bins(
            _bin_lags(
                join_null_safe(binned, target_bins, [*_VENDOR_DAY, "start"]),
                [*percentile_keys, "rank"],
                fine_width,
            )
        )

    def get_lag_seconds(percentile: int) -> Column:
        return (
            F.min(F.when(F.col("percent") == percentile, F.col("start"))) / clock.SECOND
        )

    return target_bins.groupBy(*_VENDOR_DAY, "readings").agg(
        *(
            get_lag_seconds(percentile).alias(f"p{percentile}_seconds")
            for percentile in percentiles
        ),
        get_lag_seconds(100).alias("max_seconds"),
    )


def _build_loss_bitmaps(sources: Sources, rules: Rules, days: Days | None) -> DataFrame:
    with_hes = bitmaps.match_bitmaps_by_time(sources, rules, days).filter(
        F.col("hes_bits").isNotNull()
    )
    return with_hes.withColumn("lost_bits", bitmap_difference("hes_bits", "mdm_bits"))


def compute_loss_by_hour(
    sources: Sources, rules: Rules, days: Days | None = None
) -> DataFrame:
    """Compute each vendor's hourly reading loss rate and its median rate across all hours."""
    hour = F.col("hour")
    hour_start = clock.floor_to("anchor", clock.HALF_DAY) + hour * clock.HOUR
    return (
        join_lookup(
            _build_loss_bitmaps(sources, rules, days),
            get_meter_vendors(sources.registry, rules),
            ["mtr_number"],
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .filter(count_bits_in_hour(F.col("hes_bits"), hour) > 0)
        .groupBy("hes_vendor_id", hour_start.alias("hour_start"))
        .agg(
            F.sum(count_bits_in_hour(F.col("hes_bits"), hour)).alias("readings"),
            F.sum(count_bits_in_hour(F.col("lost_bits"), hour)).alias("lost"),
        )
        .withColumn("hour_start", clock.from_micros("hour_start"))
        .withColumn("loss_share", F.col("lost") / F.col("readings"))
        .withColumn(
            "usual_share",
            F.median("loss_share").over(Window.partitionBy("hes_vendor_id")),
        )
    )


def count_lost_readings(
    sources: Sources, rules: Rules, days: Days | None = None
) -> DataFrame:
    """Count each active meter-day's upstream readings with no matching downstream timestamp, as ``lost_found``.

    Only bitmaps are shuffled, about two per meter-day and system, so the full history can be checked
    cheaply and without missing losses as a probabilistic filter would.
    """
    lost_counts = (
        _build_loss_bitmaps(sources, rules, days)
        .filter(F.col("lost_bits") != 0)
        .groupBy(*METER_DAY_KEYS)
        .agg(F.sum(F.bit_count("lost_bits")).alias("lost_found"))
    )
    return filter_active_meters(lost_counts, sources.registry, rules)
