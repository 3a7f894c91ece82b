"""Reconciliation of intervals against the meters' cumulative energy registers, which record actual consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.frames import METER_DAY_KEYS, union_all
from meterproof.functions import clock
from meterproof.functions.day_keys import date_in_days, explode_days

# Plausible register values, in watt-hours. Anything outside this range is an error code.
VALID_REGISTER_RANGE = (0, 10**12)


def get_midnight_registers(register_readings: DataFrame) -> DataFrame:
    """Return each meter's latest received ``register_wh`` for 00:00 on ``read_date``; ties go to the highest value."""
    read_micros = clock.to_micros("read_time")
    return (
        register_readings.filter(
            F.col("register_wh").between(*VALID_REGISTER_RANGE)
            & (read_micros % clock.DAY == 0)
        )
        .groupBy(clock.micros_to_date(read_micros).alias("read_date"), "mtr_number")
        .agg(
            F.max(F.struct("received_at", "register_wh"))["register_wh"].alias(
                "register_wh"
            )
        )
    )


def _aggregate_meter_days(
    profiles: DataFrame, slot_values: DataFrame, *extra_dfs: DataFrame
) -> DataFrame:
    """Sum and count ``slot_values`` per active meter-day, and take the max of each extra column in ``extra_dfs``."""
    combined = union_all(
        slot_values.select(
            clock.micros_to_date("micros").alias("read_date"), "mtr_number", "energy_wh"
        ),
        *extra_dfs,
    )
    extra_aggs = (
        F.max(name).alias(name)
        for name in combined.drop(*METER_DAY_KEYS, "energy_wh").columns
    )
    return (
        combined.groupBy(*METER_DAY_KEYS)
        .agg(
            F.zeroifnull(F.sum("energy_wh")).alias("interval_wh"),
            F.count("energy_wh").alias("valued"),
            *extra_aggs,
        )
        .join(profiles.select("mtr_number", "slot_minutes", "quota"), "mtr_number")
    )


def check_interval_sums(
    profiles: DataFrame,
    slot_values: DataFrame,
    registers: DataFrame,
    tolerance_wh: int = 100,
) -> DataFrame:
    """Compare the sum of each meter-day's slot values with its register advance.

    ``slot_values`` comes from ``energy.get_latest_slot_values`` and ``registers`` from ``get_midnight_registers``.
    A day is included if it has a slot value or both registers. Its ``verdict`` is the first match among
    ``no_register``, ``register_fell``, ``over``, ``incomplete`` and ``under``, and otherwise ``pass``.
    """
    closing_registers = registers.select(
        F.date_sub("read_date", 1).alias("read_date"),
        "mtr_number",
        F.col("register_wh").alias("closing_wh"),
    )
    advance_wh = F.col("closing_wh") - F.col("register_wh")
    missing_slots = F.col("quota") - F.col("valued")
    excess_wh = F.col("interval_wh") - advance_wh
    verdict = (
        F.when(advance_wh.isNull(), "no_register")
        .when(advance_wh < 0, "register_fell")
        .when(excess_wh > tolerance_wh, "over")
        .when(missing_slots > 0, "incomplete")
        .when(excess_wh < -tolerance_wh, "under")
        .otherwise("pass")
    )
    return (
        _aggregate_meter_days(profiles, slot_values, registers, closing_registers)
        .filter((F.col("valued") > 0) | advance_wh.isNotNull())
        .withColumns(
            {
                "missing_slots": missing_slots,
                "advance_wh": advance_wh,
                "verdict": verdict,
            }
        )
        .select(
            *METER_DAY_KEYS, "interval_wh", "missing_slots", "advance_wh", "verdict"
        )
    )


def _compute_daily_shares(
    profiles: DataFrame, slot_values: DataFrame, registers: DataFrame, days: Days
) -> DataFrame:
    """Compute ``share_wh``, the energy (if any) to impute per missing slot, for every active meter-day in ``days``."""
    date_window = Window.partitionBy("mtr_number").orderBy("read_date")
    register_reading = F.when(
        F.col("register_wh").isNotNull(), F.struct("read_date", "register_wh")
    )
    later_days_window = (
        Window.partitionBy("mtr_number")
        .orderBy(F.desc("read_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening = F.col("opening")
    closing = F.col("closing")
    period_window = Window.partitionBy("mtr_number", "opening")
    residual_wh = (
        closing["register_wh"]
        - opening["register_wh"]
        - F.sum("interval_wh").over(period_window)
    )
    total_slots = F.datediff(closing["read_date"], opening["read_date"]).cast(
        "long"
    ) * F.col("quota")
    share_wh = F.when(
        residual_wh >= 0,
        F.try_divide(residual_wh, total_slots - F.sum("valued").over(period_window)),
    )
    return (
        _aggregate_meter_days(
            profiles,
            slot_values,
            registers,
            profiles.select("mtr_number", explode_days(days).alias("read_date")),
        )
        .withColumns(
            {
                "opening": F.last(register_reading, True).over(date_window),
                "closing": F.last(register_reading, True).over(later_days_window),
            }
        )
        .select(*METER_DAY_KEYS, "slot_minutes", share_wh.alias("share_wh"))
        .filter(date_in_days("read_date", days))
    )


def settle_intervals(
    profiles: DataFrame, slot_values: DataFrame, registers: DataFrame, days: Days
) -> DataFrame:
    """Return ``settled_wh`` and its ``basis`` (measured, register or open) for every slot in ``days``.

    Two consecutive register readings bound a period of any length. The register advance minus the period's
    measured energy is split equally among its missing slots. Missing slots stay open if they are outside any
    period or the residual is negative. ``slot_values`` must cover whole periods, even those extending beyond ``days``.
    """
    slot_micros = F.col("slot_minutes").cast("long") * clock.MINUTE
    # Collect each day's values into a map so the join shuffles one row per meter-day, then explode into slots.
    energy_by_time_of_day = F.map_from_entries(
        F.collect_list(F.struct(F.pmod("micros", F.lit(clock.DAY)), "energy_wh"))
    )
    measured = (
        slot_values.withColumn("read_date", clock.micros_to_date("micros"))
        .filter(date_in_days("read_date", days))
        .groupBy(*METER_DAY_KEYS)
        .agg(energy_by_time_of_day.alias("measured"))
    )
    basis = F.when(F.col("energy_wh").isNotNull(), "measured").when(
        F.col("share_wh").isNotNull(), "register"
    )
    return (
        _compute_daily_shares(profiles, slot_values, registers, days)
        .join(measured, METER_DAY_KEYS, "left")
        .withColumn(
            "time_of_day",
            F.explode(F.sequence(F.lit(0), clock.DAY - slot_micros, slot_micros)),
        )
        .withColumn("energy_wh", F.try_element_at("measured", "time_of_day"))
        .select(
            *METER_DAY_KEYS,
            clock.from_micros(
                clock.day_start_micros("read_date") + F.col("time_of_day")
            ).alias("slot_start"),
            F.coalesce(F.col("energy_wh").cast("double"), "share_wh").alias(
                "settled_wh"
            ),
            basis.otherwise("open").alias("basis"),
        )
    )
