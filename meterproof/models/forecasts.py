"""Forecast which meter-days will be flagged and which flags will clear without intervention."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from meterproof.days import Days
from meterproof.folders import Scratch
from meterproof.frames import METER_DAY_KEYS
from meterproof.functions import clock
from meterproof.functions.bits import BITMAP_WIDTH, bitmap_difference
from meterproof.functions.day_keys import date_in_days
from meterproof.functions.predicates import is_flagged
from meterproof.models.classifier import (
    Forecast,
    fit_logistic_regression,
    evaluate_predictions,
)
from meterproof.operators import bitmaps, counts, hindsight
from meterproof.operators.registry import build_meter_profiles
from meterproof.operators.trends import densify_meter_days
from meterproof.rules import Rules
from meterproof.sources.tables import Sources

log = logging.getLogger(__name__)

_BUSY_DAY_MIN_FRACTION = 0.1


def _lookback_window(n_days: int | None = None) -> WindowSpec:
    start = Window.unboundedPreceding if n_days is None else -n_days
    return (
        Window.partitionBy("mtr_number")
        .orderBy(F.unix_date("read_date"))
        .rangeBetween(start, -1)
    )


def _smoothed_log_odds(
    is_positive: Column, is_negative: Column, window: WindowSpec
) -> Column:
    """Return the log odds over ``window``, with Laplace smoothing to shrink small samples towards zero."""
    return F.log(
        (F.count_if(is_positive).over(window) + 1)
        / (F.count_if(is_negative).over(window) + 1)
    )


def _train_and_score(
    examples_df: DataFrame,
    feature_cols: list[str],
    days: Days,
    probability_col: str,
    label_col: str,
) -> Forecast:
    """Train on the examples dated before ``days`` and score those within ``days``."""
    train_df = examples_df.filter(F.col("read_date") < days.first)
    probability = fit_logistic_regression(
        train_df, {name: F.col(name) for name in feature_cols}, label_col
    )
    test_df = examples_df.filter(date_in_days("read_date", days))
    scores_df = test_df.select(
        *METER_DAY_KEYS, probability.alias(probability_col), label_col
    )
    metrics = evaluate_predictions(scores_df, probability_col, label_col)
    log.info("%s against %s on %s: %s", probability_col, label_col, days, metrics)
    return Forecast(scores_df, metrics)


def _build_history(
    profiles_df: DataFrame, meter_days_df: DataFrame, days: Days
) -> DataFrame:
    """Return all counted meter-days, adding empty rows for meters missing on ``days`` or on high-volume dates.

    Other dates are not densified: a missing row is meaningless on a date reported only by a few faulty clocks.
    """
    high_volume_days_df = (
        meter_days_df.groupBy("read_date")
        .count()
        .filter(F.col("count") >= _BUSY_DAY_MIN_FRACTION * profiles_df.count())
    )
    expected_days = Days(
        [*high_volume_days_df.agg(F.collect_set("read_date")).first()[0], *days]
    )
    low_volume_rows_df = meter_days_df.filter(
        ~date_in_days("read_date", expected_days)
    ).join(profiles_df, "mtr_number")
    return densify_meter_days(profiles_df, meter_days_df, expected_days).unionByName(
        low_volume_rows_df
    )


def next_day_exceptions(
    sources: Sources, days: Days, rules: Rules, scratch: Scratch
) -> Forecast:
    """Predict the ``risk`` that each active meter is flagged on each of ``days``, using only its prior history."""
    meter_days_df = scratch.keep(
        counts.compute_meter_day_counts(sources, rules).filter(
            F.col("read_date") <= days.last
        )
    )
    flagged, quota = F.col("flagged"), F.col("quota")
    has_both_counts = F.col("hes_cnt").isNotNull() & F.col("blp_cnt").isNotNull()
    history_window = _lookback_window()

    def rolling_rate(condition: Column, window: WindowSpec = history_window) -> Column:
        return F.avg(condition.eqNullSafe(True).cast("double")).over(window)

    features = {
        "flag_odds": _smoothed_log_odds(flagged, ~flagged, history_window),
        "flagged_yesterday": rolling_rate(flagged, _lookback_window(1)),
        "flagged_lately": rolling_rate(flagged, _lookback_window(3)),
        "counted_share": rolling_rate(has_both_counts),
        "counted_yesterday": rolling_rate(has_both_counts, _lookback_window(1)),
        "short_upstream": rolling_rate(F.col("hes_cnt") < quota),
        "lossy_transfer": rolling_rate(F.col("blp_cnt") < F.col("hes_cnt")),
        "quarter_hourly": F.col("slot_minutes") == 15,
    }
    examples_df = (
        _build_history(
            build_meter_profiles(sources.registry, rules), meter_days_df, days
        )
        .fillna(False, ["flagged"])
        .withColumns(features)
        .filter(F.col("counted_share").isNotNull() | (F.col("read_date") >= days.first))
        .select(*METER_DAY_KEYS, "flagged", *features)
    )
    return _train_and_score(
        scratch.keep(examples_df), list(features), days, "risk", "flagged"
    )


def _build_morning_snapshots(
    sources: Sources, rules: Rules, check_time: timedelta
) -> DataFrame:
    """Snapshot each meter-day as of the next morning's check, along with its final ``flagged`` status."""
    cutoffs = {"early": hindsight.after_day_end(check_time)}
    merged_df = bitmaps.merge(
        hindsight.build_bitmaps_as_of(sources, rules, None, cutoffs)
    )
    is_afternoon = F.pmod("anchor", F.lit(clock.DAY)) >= clock.HALF_DAY
    has_last_half_hour = F.shiftright("early_mdm_bits", BITMAP_WIDTH - 2) != 0
    return (
        merged_df.groupBy(*METER_DAY_KEYS)
        .agg(
            counts.count_hes_readings().alias("hes_cnt"),
            counts.count_mdm_intervals(rules).alias("blp_cnt"),
            counts.count_hes_readings("early_hes_bits").alias("early_hes"),
            counts.count_mdm_intervals(rules, "early_mdm_bits").alias("early_mdm"),
            F.sum(
                F.bit_count(bitmap_difference("early_hes_bits", "early_mdm_bits"))
            ).alias("in_transit"),
            F.bool_or(is_afternoon & has_last_half_hour).alias("reached_midnight"),
        )
        .withColumn("flagged", is_flagged(rules))
    )


def self_clearing_exceptions(
    sources: Sources,
    days: Days,
    rules: Rules,
    scratch: Scratch,
    check_time: timedelta = hindsight.CHECK_TIME,
) -> Forecast:
    """Predict the ``chance`` that late-arriving data clears each morning-check flag in ``days``.

    Late deliveries leave whole hours missing, often at the end of the day, while data loss leaves isolated
    gaps. The features capture this pattern and how often the meter's flags cleared before ``days``.
    """
    quota = F.col("quota")
    hes_count = F.col("early_hes")
    mdm_count = F.col("early_mdm")
    missing_hours = (quota - mdm_count) * F.col("slot_minutes") / 60
    is_historical = F.col("read_date") < days.first
    is_cleared = F.col("cleared")
    features = {
        "clearing_odds": _smoothed_log_odds(
            is_historical & is_cleared, is_historical & ~is_cleared, _lookback_window()
        ),
        "missing": F.log1p(F.greatest(missing_hours, F.lit(0))),
        "whole_hours_missing": (missing_hours > 0) & (missing_hours % 1 == 0),
        "whole_deliveries_missing": (missing_hours > 0) & (missing_hours % 2 == 0),
        "over_quota": mdm_count > quota,
        "complete_upstream": hes_count >= quota,
        "waiting_upstream": F.log1p("in_transit"),
        "ends_on_time": F.col("reached_midnight"),
        "quarter_hourly": F.col("slot_minutes") == 15,
    }
    examples_df = (
        _build_morning_snapshots(sources, rules, check_time)
        .filter(
            is_flagged(rules, "early_hes", "early_mdm")
            & (F.col("read_date") <= days.last)
        )
        .join(build_meter_profiles(sources.registry, rules), "mtr_number")
        .withColumn("cleared", ~F.col("flagged"))
        .withColumns(features)
        .select(*METER_DAY_KEYS, "cleared", *features)
    )
    return _train_and_score(
        scratch.keep(examples_df), list(features), days, "chance", "cleared"
    )
