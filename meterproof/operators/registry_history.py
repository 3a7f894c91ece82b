"""Registry history, built from a snapshot and a change data capture (CDC) feed of later upserts and deletes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.frames import union_all
from meterproof.functions import clock
from meterproof.functions.predicates import is_active
from meterproof.operators import counts
from meterproof.operators.registry import get_active_meters
from meterproof.rules import Rules
from meterproof.sources.tables import Sources

ENTRY_COLUMNS = ["record_status", "mtr_installed_date", "mtr_entry_type"]


def get_change_rejection_reason() -> Column:
    """Return the reason a change feed row can't be applied, or null if it is valid."""
    is_known_type = F.col("change_type").isin("upsert", "delete").eqNullSafe(True)
    return F.when(F.col("mtr_number").isNull(), "no_meter").when(
        ~is_known_type, "unknown_type"
    )


def _get_latest_changes(changes: DataFrame, *by: Column | str) -> DataFrame:
    """Return the latest valid change for each meter and value of ``by``."""
    latest_change = F.max(
        F.struct("changed_at", "change_id", "change_type", *ENTRY_COLUMNS)
    )
    grouped = (
        changes.filter(get_change_rejection_reason().isNull())
        .groupBy("mtr_number", *by)
        .agg(latest_change.alias("last"))
    )
    fields = {
        name: F.col("last")[name]
        for name in ["change_id", "change_type", *ENTRY_COLUMNS]
    }
    return grouped.withColumns(fields).drop("last")


def _build_status_history(
    registry: DataFrame, changes: DataFrame, effective_from: Column, rules: Rules
) -> DataFrame:
    """Return each meter's ``active`` status per ``effective_from`` value, output as ``since`` (null for the snapshot)."""
    is_active_upsert = (
        (F.col("change_type") == "upsert") & is_active(rules)
    ).eqNullSafe(True)
    return union_all(
        _get_latest_changes(changes, effective_from.alias("since")).select(
            "mtr_number", "since", is_active_upsert.alias("active")
        ),
        get_active_meters(registry, rules).withColumn("active", F.lit(True)),
    )


def merge_changes(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the current registry. A meter's latest change replaces or deletes all of its earlier rows."""
    latest_changes = _get_latest_changes(changes)
    snapshot = (
        registry.filter(F.col("mtr_number").isNotNull())
        .select("mtr_number", *ENTRY_COLUMNS)
        .distinct()
    )
    upserts = latest_changes.filter(F.col("change_type") == "upsert").select(
        "mtr_number", *ENTRY_COLUMNS, "change_id"
    )
    return union_all(upserts, snapshot.join(latest_changes, "mtr_number", "left_anti"))


def build_active_periods(
    registry: DataFrame, changes: DataFrame, rules: Rules
) -> DataFrame:
    """Return each meter's contiguous active periods as half-open ranges, numbered from 1.

    ``active_from`` is null for a meter active in the snapshot, and ``active_to`` for one still active.
    To avoid skew from meters that change very often, changes are windowed by meter and hour. Only hourly
    summaries are windowed per meter, to carry the state and period number into the next hour.
    """
    hour_keys = ["mtr_number", "hour"]
    hour_window = Window.partitionBy(*hour_keys).orderBy("since")
    meter_window = Window.partitionBy("mtr_number").orderBy("hour")
    snapshot_hour = F.lit(-(2**62))
    states = (
        _build_status_history(registry, changes, F.col("changed_at"), rules)
        .withColumn(
            "hour",
            F.coalesce(
                clock.floor_div(clock.to_micros("since"), clock.HOUR), snapshot_hour
            ),
        )
        .withColumns(
            {
                "before": F.lag("active").over(hour_window),
                "after": F.lead("active").over(hour_window),
            }
        )
    )
    is_period_start = F.col("active") & ~F.col("before")
    periods_started = F.col("opened_inside") + (
        F.col("first_state") & ~F.col("state_before")
    ).cast("long")
    hour_start_states = (
        states.groupBy(*hour_keys)
        .agg(
            F.bool_or(F.col("before").isNull() & F.col("active")).alias("first_state"),
            F.bool_or(F.col("after").isNull() & F.col("active")).alias("last_state"),
            F.count_if(is_period_start).alias("opened_inside"),
        )
        .withColumn(
            "state_before", F.lag("last_state", default=False).over(meter_window)
        )
        .select(
            *hour_keys,
            "state_before",
            (F.sum(periods_started).over(meter_window) - periods_started).alias(
                "periods_before"
            ),
        )
    )
    return (
        states.join(hour_start_states, hour_keys)
        .filter(F.col("active") != F.coalesce("before", "state_before"))
        .withColumn(
            "period_no",
            (F.col("periods_before") + F.count_if("active").over(hour_window)).cast(
                "int"
            ),
        )
        .groupBy("mtr_number", "period_no")
        .agg(
            F.max(F.when(F.col("active"), F.col("since"))).alias("active_from"),
            F.max(F.when(~F.col("active"), F.col("since"))).alias("active_to"),
        )
    )


def find_flagged_as_of_day(
    sources: Sources, changes: DataFrame, rules: Rules, days: Days
) -> DataFrame:
    """Return flagged meter-days whose meter was active in the registry as of 00:00 that day."""
    effective_date = clock.micros_to_date(
        clock.to_micros("changed_at") + (clock.DAY - 1)
    )
    applicable_changes = changes.filter(
        F.col("changed_at") <= clock.timestamp_literal(days.last)
    )
    states = _build_status_history(
        sources.registry,
        applicable_changes,
        F.greatest(effective_date, F.lit(days.first)),
        rules,
    )
    candidates = counts.aggregate_by_meter_day(
        counts.build_countable_bitmaps(sources, rules, days), rules
    ).filter("flagged")
    # Each meter-day has at most one state row and one count row. The state row sorts first (null ``flagged``).
    as_of_window = Window.partitionBy("mtr_number").orderBy("read_date", "flagged")
    return (
        union_all(candidates, states.withColumnRenamed("since", "read_date"))
        .withColumn("active", F.last("active", ignorenulls=True).over(as_of_window))
        .filter(F.col("flagged") & F.col("active"))
        .select("read_date", "mtr_number", "blp_cnt")
    )
