"""Select valid rows from the HES and MDM feeds, using filters that support predicate pushdown.

Returned rows have the meter in ``mtr_number`` and, when selected by time, the timestamp in
``micros`` (see ``meterproof.functions.clock``). Without ``days``, the full history is selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DateType

from meterproof.days import Days
from meterproof.functions import day_keys
from meterproof.functions.clock import QUARTER_HOUR, floor_to, to_micros
from meterproof.functions.predicates import is_successful
from meterproof.rules import Rules

# Up to this many days, comparing a date key against each day is faster than parsing it.
_FEW_DAYS_THRESHOLD = 62


def _select_timestamped_rows(
    df: DataFrame, timestamp_col: str, days: Days | None
) -> DataFrame:
    df = df.filter(f"mtr_number IS NOT NULL AND {timestamp_col} IS NOT NULL")
    if days is not None:
        df = df.filter(day_keys.timestamp_in_days(timestamp_col, days))
    return df.withColumn("micros", to_micros(timestamp_col))


def _prune_partitions(df: DataFrame, days: Days | None) -> DataFrame:
    """Prune partitions outside ``days`` if the table is partitioned by ``read_date``."""
    if days is None or "read_date" not in df.columns:
        return df
    return df.filter(day_keys.date_in_days("read_date", days))


def select_hes_attempts(hes: DataFrame, days: Days | None = None) -> DataFrame:
    """Select HES rows of any status with a non-null meter and timestamp.

    If the table has a ``read_date`` column, it must equal the date of ``meter_time``.
    """
    return _select_timestamped_rows(
        _prune_partitions(hes, days).withColumnRenamed("meter_number", "mtr_number"),
        "meter_time",
        days,
    )


def select_hes_successes(
    hes: DataFrame, rules: Rules, days: Days | None = None
) -> DataFrame:
    """Select only the successful rows of ``select_hes_attempts``."""
    return select_hes_attempts(hes.filter(is_successful(rules)), days)


def select_mdm_by_time(mdm: DataFrame, days: Days | None = None) -> DataFrame:
    """Select MDM rows with a non-null meter and timestamp, regardless of booking date."""
    return _select_timestamped_rows(mdm, "lp_time", days)


def select_mdm_by_booking_date(mdm: DataFrame, days: Days | None = None) -> DataFrame:
    """Select MDM rows with a non-null meter and a booking date in ``days``, regardless of timestamp."""
    df = mdm.filter("mtr_number IS NOT NULL")
    if days is None:
        return df
    return df.filter(
        day_keys.day_key_in("lp_date", mdm.schema["lp_date"].dataType, days)
    )


def parse_booking_date(mdm: DataFrame, candidate_days: Days | None = None) -> Column:
    """Parse an MDM row's booking date, returning null if its date key is malformed.

    Pass ``candidate_days`` if ``select_mdm_by_booking_date`` has already filtered the rows to those days.
    """
    key_type = mdm.schema["lp_date"].dataType
    if candidate_days is not None and len(candidate_days) <= _FEW_DAYS_THRESHOLD:
        return day_keys.lookup_day_key("lp_date", key_type, candidate_days)
    return day_keys.parse_day_key("lp_date", key_type)


def with_string_date_keys(mdm: DataFrame) -> DataFrame:
    """Format a date-typed ``lp_date`` as ``yyyyMMdd``, the format used in stored copies."""
    if isinstance(mdm.schema["lp_date"].dataType, DateType):
        return mdm.withColumn("lp_date", day_keys.format_day_key("lp_date"))
    return mdm


def floor_to_quarter_hour(df: DataFrame) -> DataFrame:
    """Floor ``micros`` to the quarter hour, leaving at most 96 distinct timestamps per meter-day."""
    return df.withColumn("micros", floor_to("micros", QUARTER_HOUR))
