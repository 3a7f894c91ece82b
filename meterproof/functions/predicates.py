"""Validation rules as column expressions. All string comparisons are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterproof.rules import Rules


def is_in_service(rules: Rules) -> Column:
    """Check whether a registry row describes a meter in service."""
    return F.col("record_status") == rules.live_status


def is_installed() -> Column:
    """Check whether a registry row has an install date. The date's value is ignored."""
    return F.col("mtr_installed_date").isNotNull()


def is_active(rules: Rules) -> Column:
    """Check whether a registry row's meter is in service, installed and of the configured entry type."""
    return (
        is_in_service(rules)
        & is_installed()
        & (F.col("mtr_entry_type") == rules.entry_type)
    )


def is_successful(rules: Rules) -> Column:
    """Check whether an upstream row is a successfully collected reading."""
    return (F.col("status") == rules.success_status) & (
        F.col("status_message") == rules.success_message
    )


def is_failed(rules: Rules) -> Column:
    """Check whether an upstream row is anything other than a success. Never returns null."""
    return ~is_successful(rules).eqNullSafe(True)


def is_incomplete(count: Column, rules: Rules) -> Column:
    """Check whether a daily reading count is incomplete: by default under 48, or from 49 to 95."""
    return (count < max(rules.complete_counts)) & ~count.isin(
        list(rules.complete_counts)
    )


def is_flagged(
    rules: Rules,
    hes_count: Column | str = "hes_cnt",
    mdm_count: Column | str = "blp_cnt",
) -> Column:
    """Check whether a meter-day has both counts and the downstream count is incomplete. Never returns null.

    The two counts are not compared with each other.
    """
    mdm_count_col = F.col(mdm_count) if isinstance(mdm_count, str) else mdm_count
    return (
        F.isnotnull(hes_count)
        & F.isnotnull(mdm_count_col)
        & is_incomplete(mdm_count_col, rules)
    )
