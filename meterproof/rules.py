"""Business rules for a validation run."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Criteria for meter eligibility, successful upstream readings and daily completeness.

    Attributes:
        entry_type: Registry code of the meters to validate. Varies by deployment.
        live_status: Registry ``record_status`` of a meter in service.
        success_status: Head-end ``status`` of a successfully collected reading.
        success_message: Head-end ``status_message`` of a successfully collected reading.
        complete_counts: Expected readings per day, at 30- and 15-minute intervals. A day is incomplete if
            its count matches none of these and is below the maximum.
        count_null_time: Whether a meter-day's downstream rows with a null timestamp count as one reading.
    """

    entry_type: str = "smart"
    live_status: int = 1
    success_status: str = "Success"
    success_message: str = "Successfully Completed"
    complete_counts: tuple[int, ...] = (48, 96)
    count_null_time: bool = False

    def __post_init__(self) -> None:
        if not self.complete_counts or min(self.complete_counts) < 1:
            raise ValueError(
                f"complete_counts must be positive numbers, got {self.complete_counts!r}"
            )


DEFAULT_RULES = Rules()
