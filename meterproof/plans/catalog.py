"""Catalog of available plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from meterproof.plans import (
    diagnosis,
    learning,
    replays,
    reports,
    settlement,
    upkeep,
    validation,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        validation,
        upkeep,
        diagnosis,
        reports,
        settlement,
        replays,
        learning,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
