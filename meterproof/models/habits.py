"""Score meter-days against each meter's own baseline to detect anomalies that the fixed rule misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.frames import METER_DAY_KEYS, union_all
from meterproof.functions import clock
from meterproof.functions.predicates import is_flagged, is_successful
from meterproof.operators import bitmaps, counts, feeds
from meterproof.operators.bitmaps import BITMAP_KEY
from meterproof.rules import Rules
from meterproof.sources.tables import Sources

# Minimum scale for each meter-day feature. Without a floor, a meter with zero variance would get an
# infinite anomaly score on its first missing reading.
FEATURE_SCALE_FLOORS = {
    "hes_cnt": 2.0,
    "blp_cnt": 2.0,
    "failure_share": 0.04,
    "resend_share": 0.06,
    "delivery_hours": 1.0,
    "loading_hours": 1.0,
}
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def build_reporting_features(
    sources: Sources, rules: Rules, days: Days | None = None
) -> DataFrame:
    """Compute the features in ``FEATURE_SCALE_FLOORS``, plus ``flagged``, for each active meter-day with any rows.

    Latency features are the mean hours from a row's reading time until each system stored it.
    """

    def latency_hours(event_time_col: str, arrival_time_col: str) -> Column:
        return clock.elapsed_micros(event_time_col, arrival_time_col) / clock.HOUR

    def build_aggregations(system: str) -> list[Column]:
        return [
            F.bit_or(f"{system}_bits").alias(f"{system}_bits"),
            F.count("delay").alias(f"{system}_rows"),
            F.sum("delay").alias(f"{system}_delay"),
        ]

    attempts_df = feeds.select_hes_attempts(sources.hes, days).withColumn(
        "delay", latency_hours("meter_time", "received_at")
    )
    upstream_df = (
        bitmaps.encode_timestamps(
            attempts_df, by=["delay"], hes_bits=is_successful(rules)
        )
        .groupBy(*BITMAP_KEY)
        .agg(F.count("hes_bits").alias("successes"), *build_aggregations("hes"))
    )
    intervals_df = sources.mdm.withColumn(
        "delay", latency_hours("lp_time", "loaded_at")
    )
    mdm_bitmaps_df = bitmaps.encode_mdm_rows(intervals_df, days, by=["delay"])
    downstream_df = bitmaps.with_booking_date(
        mdm_bitmaps_df.groupBy("lp_date", "mtr_number", "anchor").agg(
            *build_aggregations("mdm")
        )
    )
    features_df = (
        union_all(upstream_df, downstream_df)
        .groupBy(*METER_DAY_KEYS)
        .agg(
            counts.count_hes_readings().alias("hes_cnt"),
            counts.count_mdm_intervals(rules).alias("blp_cnt"),
            (1 - F.try_divide(F.sum("successes"), F.sum("hes_rows"))).alias(
                "failure_share"
            ),
            (1 - F.try_divide(counts.count_hes_readings(), F.sum("successes"))).alias(
                "resend_share"
            ),
            F.try_divide(F.sum("hes_delay"), F.sum("hes_rows")).alias("delivery_hours"),
            F.try_divide(F.sum("mdm_delay"), F.sum("mdm_rows")).alias("loading_hours"),
        )
        .withColumn("flagged", is_flagged(rules))
        .fillna(0, ["hes_cnt", "blp_cnt"])
    )
    return counts.filter_active_meters(features_df, sources.registry, rules)


def score_daily_anomalies(
    features_df: DataFrame, threshold: float = 6.0, min_history_days: int = 5
) -> DataFrame:
    """Score each meter-day by the largest absolute robust z-score among its features.

    The baseline uses each meter's median and MAD, so a few bad days don't skew it. ``main_trait``,
    ``observed`` and ``usual`` hold the top feature's name, value and median. A day is ``unusual`` if its
    score is at least ``threshold`` and the meter has at least ``min_history_days`` days of data.
    """
    meter_window = Window.partitionBy("mtr_number")

    def abs_deviation(name: str) -> Column:
        return F.abs(F.col(name) - F.col(f"usual_{name}"))

    def score_feature(name: str, min_scale: float) -> Column:
        score = abs_deviation(name) / F.greatest(
            F.col(f"spread_{name}") * _MAD_TO_SIGMA, F.lit(min_scale)
        )
        return F.struct(
            score.alias("score"),
            F.when(score > 0, name).alias("main_trait"),
            F.when(score > 0, F.col(name).cast("double")).alias("observed"),
            F.when(score > 0, F.col(f"usual_{name}")).alias("usual"),
        )

    return (
        features_df.withColumn("history_days", F.count("*").over(meter_window))
        .withColumns(
            {
                f"usual_{name}": F.median(name).over(meter_window)
                for name in FEATURE_SCALE_FLOORS
            }
        )
        .withColumns(
            {
                f"spread_{name}": F.median(abs_deviation(name)).over(meter_window)
                for name in FEATURE_SCALE_FLOORS
            }
        )
        .withColumn(
            "worst",
            F.greatest(
                *(
                    score_feature(name, min_scale)
                    for name, min_scale in FEATURE_SCALE_FLOORS.items()
                )
            ),
        )
        .select(
            *METER_DAY_KEYS,
            "worst.*",
            (
                (F.col("worst.score") >= threshold)
                & (F.col("history_days") >= min_history_days)
            ).alias("unusual"),
            "flagged",
        )
    )
