"""Approximate aggregations over the full history, using mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.functions import clock
from meterproof.operators import feeds
from meterproof.operators.registry import get_meter_vendors
from meterproof.operators.vendors import VENDOR_DAY, aggregate_all_grains
from meterproof.rules import Rules

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch has a count error below 3.5 / counters of all rows. With 40 counters per
# possible heavy sender, the error is under a tenth of the heavy-sender threshold.
_COUNTERS_PER_SENDER = 40


def build_meter_sketches(
    registry: DataFrame, hes: DataFrame, rules: Rules, days: Days | None = None
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the reporting active meters for each vendor and day."""
    return (
        feeds.select_hes_successes(hes, rules, days)
        .select(clock.micros_to_date("micros").alias("read_date"), "mtr_number")
        .distinct()
        .join(get_meter_vendors(registry, rules), "mtr_number")
        .groupBy(*VENDOR_DAY)
        .agg(
            F.hll_sketch_agg(F.xxhash64("mtr_number"), _HLL_PRECISION_BITS).alias(
                "sketch"
            )
        )
    )


def estimate_reporting_meters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct meters at every grain from any subset of the ``build_meter_sketches`` output."""
    return aggregate_all_grains(
        sketches, F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("meters")
    )


def estimate_arrival_delay_quantiles(
    hes: DataFrame, mdm: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the delay from reading time to arrival, per system and reading hour of day."""

    def compute_delays(
        source_system: str, df: DataFrame, time_col: str, arrival_col: str
    ) -> DataFrame:
        return (
            df.filter(F.col(time_col).isNotNull())
            .withColumn("micros", clock.to_micros(time_col))
            .select(
                F.lit(source_system).alias("source_system"),
                F.pmod(clock.floor_div("micros", clock.HOUR), F.lit(24))
                .cast("int")
                .alias("hour_of_day"),
                ((clock.to_micros(arrival_col) - F.col("micros")) / clock.SECOND).alias(
                    "delay"
                ),
            )
        )

    quantiles = F.percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    )
    return (
        compute_delays("hes", hes, "meter_time", "received_at")
        .union(compute_delays("mdm", mdm, "lp_time", "loaded_at"))
        .groupBy("source_system", "hour_of_day")
        .agg(F.count("*").alias("row_count"), quantiles.alias("quantiles"))
        .select("*", exploded_quantiles.alias("percentile", "delay_seconds"))
        .select(
            "source_system", "hour_of_day", "percentile", "row_count", "delay_seconds"
        )
    )


def find_heavy_senders(hes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: meters that sent roughly ``min_share`` or more of an arrival date's upstream rows.

    Every meter with at least that share is reported, and none with less than half of it.
    """
    max_heavy_senders = math.ceil(1 / min_share)
    top_k = F.expr(
        f"approx_top_k(meter_number, {2 * max_heavy_senders}, {_COUNTERS_PER_SENDER * max_heavy_senders})"
    )
    return (
        hes.filter(F.col("meter_number").isNotNull())
        .groupBy(clock.timestamp_to_date("received_at").alias("arrival_date"))
        .agg(top_k.alias("top"), F.count("*").alias("day_rows"))
        .select(
            "arrival_date",
            F.inline("top").alias("meter_number", "estimated_rows"),
            "day_rows",
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("day_rows"))
    )
