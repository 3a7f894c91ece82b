"""Deduplication of both feeds and row-level validation of the downstream feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.functions import clock
from meterproof.operators import feeds
from meterproof.operators.blocks import aggregate_by_reading
from meterproof.operators.skew import join_lookup
from meterproof.rules import Rules

INTERVAL_KEY = ["mtr_number", "lp_date", "lp_time"]
# Sort key for an interval's versions; the highest is the current version.
INTERVAL_VERSION_ORDER = ["loaded_at", "energy_wh"]
# Aggregate expression for the energy of the row with the highest ``version``.
LATEST_ENERGY = "max_by(energy_wh, version)"


def version(arrival: Column | str) -> Column:
    """Build a sort key that orders a reading's rows by arrival, then energy (nulls first); null if arrival is null.

    The key is packed into one decimal because aggregating by a struct would force a sort-based aggregation.
    """
    return clock.to_micros(arrival).cast("decimal(19, 0)") * 2**33 + F.coalesce(
        "energy_wh", F.lit(-(2**32))
    )


def compact_readings(hes: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate successful upstream readings, returning the latest energy, first arrival and row count of each."""
    aggregations = {
        "energy_wh": LATEST_ENERGY,
        "first_received_at": "min(received_at)",
        "copies": "count(*)",
    }
    successes = feeds.select_hes_successes(hes, rules).withColumn(
        "version", version("received_at")
    )
    return aggregate_by_reading(successes, **aggregations).select(
        F.col("mtr_number").alias("meter_number"),
        clock.from_micros("micros").alias("meter_time"),
        clock.micros_to_date("micros").alias("read_date"),
        *aggregations,
    )


def nullify_unversioned_energy(mdm: DataFrame) -> DataFrame:
    """Set the energy to null where ``loaded_at`` is null, since those rows can't be ordered by version."""
    return mdm.withColumn(
        "energy_wh", F.when(F.col("loaded_at").isNotNull(), F.col("energy_wh"))
    )


def current_intervals(mdm: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of each timestamped downstream interval, regardless of row order.

    The ``by`` columns extend the grouping key. Input already partitioned by that key is not shuffled.
    """
    return (
        nullify_unversioned_energy(feeds.select_mdm_by_time(mdm))
        .groupBy(*by, *INTERVAL_KEY)
        .agg(F.max(F.struct(*INTERVAL_VERSION_ORDER)).alias("newest"))
        .select(*by, *INTERVAL_KEY, "newest.energy_wh", "newest.loaded_at")
    )


def validate_mdm_rows(registry: DataFrame, mdm: DataFrame) -> DataFrame:
    """Add each downstream row's booking date as ``read_date`` and its first failed check as ``verdict``.

    The checks, in order, are ``no_meter``, ``unknown_meter``, ``bad_day_key``, ``no_time``, ``other_day``
    and ``off_grid``. A row that passes them all is ``clean``.
    """
    # Unknown meters are far fewer than registered ones, so joining on them usually avoids shuffling the rows.
    unknown_meters = (
        mdm.select("mtr_number").distinct().join(registry, "mtr_number", "left_anti")
    )
    verdict = (
        F.when(F.col("mtr_number").isNull() | (F.length("mtr_number") == 0), "no_meter")
        .when(F.col("unknown"), "unknown_meter")
        .when(F.col("read_date").isNull(), "bad_day_key")
        .when(F.col("lp_time").isNull(), "no_time")
        .when(clock.micros_to_date("micros") != F.col("read_date"), "other_day")
        .when(F.col("micros") % clock.QUARTER_HOUR != 0, "off_grid")
        .otherwise("clean")
    )
    return (
        join_lookup(
            mdm,
            unknown_meters.withColumn("unknown", F.lit(True)),
            ["mtr_number"],
            "left",
        )
        .withColumns(
            {
                "read_date": feeds.parse_booking_date(mdm),
                "micros": clock.to_micros("lp_time"),
            }
        )
        .select(*mdm.columns, "read_date", verdict.alias("verdict"))
    )
