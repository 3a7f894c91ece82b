"""Estimate a full day's energy from each meter's historical load shape."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterproof.functions import clock

# Smoothing weight of the moving average over adjacent slots, in equivalent days of a slot's own history.
_NEIGHBOUR_DAYS = 3


class AccuracyMetrics(NamedTuple):
    """Mean absolute errors over the slots whose actual value is known; None if there are no such slots."""

    slots: int
    error_wh: float | None
    baseline_error_wh: float | None


def estimate_daily_load(slot_values_df: DataFrame, day: date) -> DataFrame:
    """Estimate every slot of ``day`` for each meter with earlier rows from ``get_latest_slot_values``.

    Each slot uses a trimmed mean of earlier days, dropping the minimum and maximum to exclude outliers such
    as a misplaced decimal point. ``estimate_wh`` smooths this with the adjacent slots and falls back to the
    meter's overall mean, ``baseline_wh``. Neither uses ``actual_wh``.
    """
    day_start = clock.day_start_micros(F.lit(day))
    slot_duration = F.col("slot_minutes").cast("long") * clock.MINUTE
    historical_wh = F.when(F.col("micros") < day_start, F.col("energy_wh"))
    n_samples = F.count(historical_wh)
    trimmed_sum = F.sum(historical_wh) - F.max(historical_wh) - F.min(historical_wh)
    trimmed_mean = F.when(n_samples > 2, trimmed_sum / (n_samples - 2)).otherwise(
        F.avg(historical_wh)
    )
    slot_stats = F.struct("seen", "typical", "actual_wh")
    load_shapes_df = (
        slot_values_df.filter(F.col("micros") < day_start + clock.DAY)
        .groupBy(
            "mtr_number",
            "slot_minutes",
            F.pmod("micros", F.lit(clock.DAY)).alias("time_of_day"),
        )
        .agg(
            n_samples.alias("seen"),
            trimmed_mean.alias("typical"),
            F.sum(historical_wh).alias("total"),
            F.max(F.when(F.col("micros") >= day_start, F.col("energy_wh"))).alias(
                "actual_wh"
            ),
        )
        .groupBy("mtr_number", "slot_minutes")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("time_of_day", slot_stats))
            ).alias("shape"),
            F.try_divide(F.sum("total"), F.sum("seen")).alias("baseline_wh"),
        )
        .filter(F.col("baseline_wh").isNotNull())
    )
    moving_avg = F.avg("typical").over(
        Window.partitionBy("mtr_number").orderBy("time_of_day").rowsBetween(-1, 1)
    )
    slot_weight = F.col("seen") / (F.col("seen") + _NEIGHBOUR_DAYS)
    smoothed_wh = slot_weight * F.zeroifnull("typical") + (1 - slot_weight) * moving_avg
    return (
        load_shapes_df.withColumn(
            "time_of_day",
            F.explode(F.sequence(F.lit(0), clock.DAY - slot_duration, slot_duration)),
        )
        .withColumn("slot", F.try_element_at("shape", "time_of_day"))
        .select("mtr_number", "time_of_day", "baseline_wh", "slot.*")
        .fillna(0, ["seen"])
        .select(
            "mtr_number",
            clock.from_micros(day_start + F.col("time_of_day")).alias("slot_start"),
            F.coalesce(smoothed_wh, "baseline_wh").alias("estimate_wh"),
            "actual_wh",
            "baseline_wh",
        )
    )


def evaluate_accuracy(estimates_df: DataFrame) -> AccuracyMetrics:
    """Compute the mean absolute error of ``estimate_daily_load`` and of the per-meter mean baseline."""
    mae_exprs = (
        F.avg(F.abs(F.col(name) - F.col("actual_wh")))
        for name in ("estimate_wh", "baseline_wh")
    )
    return AccuracyMetrics(*estimates_df.agg(F.count("actual_wh"), *mae_exprs).first())
