"""Arithmetic on wall-clock (``TIMESTAMP_NTZ``) timestamps.

Meters report local times without a time zone. Many Spark datetime functions convert such values through
the session time zone, which shifts readings around daylight-saving transitions. These expressions use
wall-clock microseconds since 1970-01-01 00:00 instead, and give the same result in any time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
HALF_DAY = 12 * HOUR
DAY = 24 * HOUR

# Given a format, ``to_timestamp_ltz`` and ``to_timestamp_ntz`` change a timestamp's type and keep its
# stored value. A cast would shift it by the session time zone, and interval arithmetic would double the
# cost of a scan. The format itself is never applied.
_PLACEHOLDER_FORMAT = "yyyy"


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(value: date | datetime | None) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. A date is treated as midnight at the start of that day."""
    return F.expr(
        "CAST(NULL AS TIMESTAMP_NTZ)"
        if value is None
        else f"TIMESTAMP_NTZ '{value.isoformat()}'"
    )


def to_micros(timestamp: Column | str) -> Column:
    """Convert a wall-clock timestamp to epoch microseconds."""
    return F.unix_micros(
        F.to_timestamp_ltz(_to_column(timestamp), F.lit(_PLACEHOLDER_FORMAT))
    )


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a wall-clock timestamp."""
    return F.to_timestamp_ntz(
        F.timestamp_micros(_to_column(micros)), F.lit(_PLACEHOLDER_FORMAT)
    )


def floor_to(micros: Column | str, step: Column | int) -> Column:
    """Round ``micros`` down to a multiple of ``step``."""
    micros = _to_column(micros)
    return micros - F.pmod(micros, F.lit(step))


def floor_div(micros: Column | str, step: Column | int) -> Column:
    """Divide ``micros`` by ``step``, rounding down even for negative (pre-1970) values."""
    step = F.lit(step)
    return F.call_function("div", floor_to(micros, step), step)


def micros_to_date(micros: Column | str) -> Column:
    """Convert epoch microseconds to a date."""
    return F.date_from_unix_date(floor_div(micros, DAY).cast("int"))


def timestamp_to_date(timestamp: Column | str) -> Column:
    """Return the date of a wall-clock timestamp."""
    return micros_to_date(to_micros(timestamp))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock microseconds from ``start`` to ``end``."""
    return to_micros(end) - to_micros(start)


def day_start_micros(day: Column | str) -> Column:
    """Return the start of ``day`` in epoch microseconds."""
    return F.unix_date(day).cast("long") * DAY
