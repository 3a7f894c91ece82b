"""Validate and gap-fill downstream intervals using the meters' cumulative registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterproof.days import Days
from meterproof.folders import Scratch
from meterproof.operators import registers
from meterproof.operators.energy import get_latest_slot_values
from meterproof.operators.registry import build_meter_profiles
from meterproof.plans.defaults import DEFAULT_RUN_DAYS, resolve_output_folder
from meterproof.rules import DEFAULT_RULES, Rules
from meterproof.sinks.parquet import DatePartitionedTable
from meterproof.sources.schemas import MDM, REGISTERS, REGISTRY
from meterproof.sources.tables import read_table


def _load_inputs(
    spark: SparkSession, data_dir: str, rules: Rules
) -> tuple[DataFrame, DataFrame, DataFrame]:
    meters, mdm, register_reads = (
        read_table(spark, data_dir, schema) for schema in (REGISTRY, MDM, REGISTERS)
    )
    return (
        build_meter_profiles(meters, rules),
        get_latest_slot_values(meters, mdm, rules),
        registers.get_midnight_registers(register_reads),
    )


def register_sum_check(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check that each meter-day's intervals sum to its midnight-to-midnight register delta."""
    return registers.check_interval_sums(*_load_inputs(spark, data_dir, rules))


def settle_intervals_to_register(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Days = DEFAULT_RUN_DAYS,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish every interval for billing, filling gaps of any length from the register delta.

    A rerun overwrites only ``days``, including any earlier estimates for those days.
    """
    schema = "mtr_number string, slot_start timestamp_ntz, settled_wh double, basis string, read_date date"
    table = DatePartitionedTable(
        resolve_output_folder(spark, out_dir) / "settled_intervals", schema
    )
    with Scratch(spark) as scratch:
        table.replace(
            scratch.keep(
                registers.settle_intervals(*_load_inputs(spark, data_dir, rules), days)
            ),
            days,
        )
    return table.read(days).drop("read_date")
