"""Plans for model training and scoring."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.days import Days, parse_day
from meterproof.folders import Scratch
from meterproof.models import forecasts, gap_profiles, habits, load_shape
from meterproof.operators.energy import get_latest_slot_values
from meterproof.plans.defaults import DEFAULT_RUN_DAYS, resolve_output_folder
from meterproof.rules import DEFAULT_RULES, Rules
from meterproof.sinks.parquet import DatePartitionedTable, ParquetTable
from meterproof.sources.schemas import HES, MDM, REGISTRY
from meterproof.sources.tables import Sources, read_table

log = logging.getLogger(__name__)

_RISK_PREDICTION_DAYS = Days.between("20260522", "20260525")
_CLEARING_PREDICTION_DAYS = Days.between("20260523", "20260525")


def predict_next_day_exceptions(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = _RISK_PREDICTION_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict which meters will be flagged the next day, so that they can be polled early.

    Returns one row per active meter and day, with the predicted ``risk`` and the actual ``flagged`` label.
    """
    sources = Sources.from_folder(spark, data_dir)
    return forecasts.next_day_exceptions(sources, days, rules, Scratch(spark)).scores


def predict_self_clearing_exceptions(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = _CLEARING_PREDICTION_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict which morning flags late-arriving data will clear, so that crews investigate only the rest.

    Returns one row per morning flag, with the predicted ``chance`` and the actual ``cleared`` label.
    """
    sources = Sources.from_folder(spark, data_dir)
    return forecasts.self_clearing_exceptions(
        sources, days, rules, Scratch(spark)
    ).scores


def cluster_gap_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster meters by the time of day of their missing readings, and write each cluster's mean profile.

    Gaps at the same hours suggest a common cause, such as a nightly power cut. Returns one row per meter
    with gaps.
    """
    registry = read_table(spark, data_dir, REGISTRY)
    hes = read_table(spark, data_dir, HES)
    profiles = gap_profiles.build_gap_profiles(registry, hes, rules, days)
    clustering = gap_profiles.cluster_profiles(profiles, Scratch(spark))
    schema = "cluster_id int, mean_profile array<double>, size bigint"
    ParquetTable(
        resolve_output_folder(spark, out_dir) / "gap_clusters", schema
    ).overwrite(clustering.clusters)
    return clustering.members


def estimate_missing_day_energy(
    spark: SparkSession,
    data_dir: str,
    *,
    day: str | date = DEFAULT_RUN_DAYS.last,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate a day's interval energy from earlier days, and write the estimates for missing intervals.

    Intended for gaps that are too long to interpolate. Returns one row per slot, with ``actual_wh`` where
    available.
    """
    day = parse_day(day)
    registry = read_table(spark, data_dir, REGISTRY)
    mdm = read_table(spark, data_dir, MDM)
    estimates = Scratch(spark).keep(
        load_shape.estimate_daily_load(
            get_latest_slot_values(registry, mdm, rules), day
        )
    )
    output_table = DatePartitionedTable(
        resolve_output_folder(spark, out_dir) / "estimated_intervals",
        "mtr_number string, slot_start timestamp_ntz, estimate_wh double, is_estimate boolean,"
        " read_date date",
    )
    missing_slots = estimates.filter(F.col("actual_wh").isNull())
    output_table.replace(
        missing_slots.withColumns(
            {"is_estimate": F.lit(True), "read_date": F.lit(day)}
        ),
        Days([day]),
    )
    log.info("estimates for %s: %s", day, load_shape.evaluate_accuracy(estimates))
    return estimates.drop("baseline_wh")


def detect_unusual_reporting(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score meter-days by how far counts, delays, failures or resends deviate from the meter's baseline.

    Returns one row per meter-day, with its ``score``, its most anomalous feature and an ``unusual`` flag.
    """
    features = habits.build_reporting_features(
        Sources.from_folder(spark, data_dir), rules, days
    )
    return habits.score_daily_anomalies(features)
