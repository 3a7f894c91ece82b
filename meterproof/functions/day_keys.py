"""Parse ``yyyyMMdd`` day keys and filter rows by date. Columns are passed by name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, StringType

from meterproof.days import ONE_DAY, Days, day_key

_STRING_TYPE = StringType()
_DAY_KEY_PATTERN = r"\A(?!0000)[0-9]{8}\z"


def parse_day_key(key_col: str, key_type: DataType = _STRING_TYPE) -> Column:
    """Parse a day key as a date. Return null unless it is exactly eight digits forming a valid date."""
    if isinstance(key_type, DateType):
        return F.col(key_col)
    key_sql = f"string({key_col})"
    iso_date_sql = f"concat_ws('-', left({key_sql}, 4), substr({key_sql}, 5, 2), right({key_sql}, 2))"
    return F.when(
        F.expr(key_sql).rlike(_DAY_KEY_PATTERN),
        F.expr(f"try_cast({iso_date_sql} AS date)"),
    )


def format_day_key(date_col: str) -> Column:
    """Format a date as a ``yyyyMMdd`` key."""
    return F.expr(f"replace(string({date_col}), '-')")


def _day_key_literal(day: date, key_type: DataType) -> str:
    if isinstance(key_type, DateType):
        return f"DATE '{day}'"
    return day_key(day) if isinstance(key_type, IntegralType) else f"'{day_key(day)}'"


def day_key_in(key_col: str, key_type: DataType, days: Days) -> Column:
    """Check whether a day key is in ``days``. The literals match the key's type to allow predicate pushdown."""
    return F.expr(
        f"{key_col} IN ({', '.join(_day_key_literal(day, key_type) for day in days)})"
        if days
        else "false"
    )


def day_key_on_or_after(key_col: str, key_type: DataType, start_date: date) -> Column:
    """Check whether a day key is on or after ``start_date``. Only meaningful for well-formed keys."""
    return F.expr(f"{key_col} >= {_day_key_literal(start_date, key_type)}")


def lookup_day_key(key_col: str, key_type: DataType, days: Days) -> Column:
    """Map a day key to its date in ``days``, or null. Cheaper than parsing when a run covers only a few days."""
    cases = " ".join(
        f"WHEN {_day_key_literal(day, key_type)} THEN DATE '{day}'" for day in days
    )
    return F.expr(f"CASE {key_col} {cases} END" if days else "CAST(NULL AS DATE)")


def date_in_days(date_col: str, days: Days) -> Column:
    """Check whether a date is in ``days``."""
    return day_key_in(date_col, DateType(), days)


def timestamp_in_days(timestamp_col: str, days: Days) -> Column:
    """Check whether a wall-clock timestamp falls on one of ``days``, using half-open ranges on the raw column."""

    def build_range_predicate(first: date, last: date) -> str:
        lower_bound = f"{timestamp_col} >= TIMESTAMP_NTZ '{first}'"
        return (
            lower_bound
            if last == date.max
            else f"{lower_bound} AND {timestamp_col} < TIMESTAMP_NTZ '{last + ONE_DAY}'"
        )

    return F.expr(
        " OR ".join(build_range_predicate(*span) for span in days.spans()) or "false"
    )


def explode_days(days: Days) -> Column:
    """Generate one row for each of ``days``."""
    date_sequences = [
        F.sequence(F.lit(first), F.lit(last)) for first, last in days.spans()
    ]
    return F.explode(F.concat(F.array().cast("array<date>"), *date_sequences))
