"""Cluster meters by the hour-of-day distribution of their missing upstream readings."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.folders import Scratch
from meterproof.frames import run_concurrently
from meterproof.functions import clock
from meterproof.functions.bits import count_bits_in_hour, filled_slots_mask
from meterproof.operators import bitmaps, feeds
from meterproof.operators.registry import build_meter_profiles
from meterproof.rules import Rules

_HOURS = range(24)
_TRIAL_STEPS, _MOST_STEPS = 10, 100


class ClusteringResult(NamedTuple):
    """Each meter's ``cluster_id`` and ``distance``, and each cluster's ``mean_profile`` and ``size``."""

    members: DataFrame
    clusters: DataFrame


def build_gap_profiles(
    registry_df: DataFrame, hes_df: DataFrame, rules: Rules, days: Days
) -> DataFrame:
    """For each active meter with upstream gaps, build a ``profile`` of the fraction of ``empty_slots`` per hour."""
    bitmaps_df = bitmaps.merge(
        bitmaps.encode_quarter_hours(
            feeds.select_hes_successes(hes_df, rules, days), "hes_bits"
        )
    )
    slot_minutes = F.col("slot_minutes")
    expected_per_hour = (len(days) * 60 / slot_minutes).cast("long")

    def count_empty_slots(hour: int) -> Column:
        filled_count = F.when(
            F.col("half") == hour // 12,
            count_bits_in_hour(F.col("filled"), F.lit(hour % 12)),
        )
        return expected_per_hour - F.zeroifnull(F.sum(filled_count))

    return (
        build_meter_profiles(registry_df, rules)
        .join(bitmaps_df, "mtr_number", "left")
        .withColumns(
            {
                "half": F.pmod(clock.floor_div("anchor", clock.HALF_DAY), F.lit(2)),
                "filled": filled_slots_mask("hes_bits", slot_minutes),
            }
        )
        .groupBy("mtr_number", slot_minutes)
        .agg(
            F.array(*map(count_empty_slots, _HOURS)).alias("empty"),
            (24 * expected_per_hour - F.sum(F.bit_count("filled"))).alias(
                "empty_slots"
            ),
        )
        .filter(F.col("empty_slots") > 0)
        .select(
            "mtr_number",
            "empty_slots",
            F.transform("empty", lambda n: n / F.col("empty_slots")).alias("profile"),
        )
    )


def _fit_best_kmeans(
    features_df: DataFrame, n_clusters: int, n_init: int
) -> KMeansModel:
    """Run ``n_init`` seeds for a few iterations each, then refit the lowest-cost one with the full iteration limit.

    A single initialisation often wastes a cluster on one outlier, which is evident after a few iterations.
    """
    make_kmeans = partial(KMeans, k=n_clusters, tol=1e-4, predictionCol="cluster_id")
    estimators = (
        make_kmeans(seed=seed, maxIter=_TRIAL_STEPS) for seed in range(1, n_init + 1)
    )
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return make_kmeans(seed=best_model.getSeed(), maxIter=_MOST_STEPS).fit(features_df)


def cluster_profiles(
    profiles_df: DataFrame, scratch: Scratch, max_clusters: int = 5, n_init: int = 8
) -> ClusteringResult:
    """Run k-means on ``build_gap_profiles`` output. Distances are to the centroids of the final assignments."""
    profiles_df = scratch.keep(profiles_df)
    if profiles_df.agg(F.min("profile").eqNullSafe(F.max("profile"))).first()[0]:
        # Fitting requires at least two distinct profiles.
        assigned_df = profiles_df.withColumn("cluster_id", F.lit(0))
    else:
        features_df = profiles_df.withColumn(
            "features", array_to_vector(F.col("profile"))
        )
        assigned_df = _fit_best_kmeans(features_df, max_clusters, n_init).transform(
            features_df
        )
    centroid = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias(
        "mean_profile"
    )
    clusters_df = scratch.keep(
        assigned_df.groupBy("cluster_id").agg(centroid, F.count("*").alias("size"))
    )
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # The broadcast table has at most ``max_clusters`` rows.
    members_df = assigned_df.join(F.broadcast(clusters_df), "cluster_id").withColumn(
        "distance", distance
    )
    return ClusteringResult(
        members_df.select("mtr_number", "empty_slots", "cluster_id", "distance"),
        clusters_df,
    )
