"""The calendar days that a run covers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from datetime import date, timedelta

ONE_DAY = timedelta(days=1)


def parse_day(day: str | date) -> date:
    """Convert a ``yyyyMMdd`` key or date object to a plain date. Raise ``ValueError`` for anything else."""
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{8}", day):
        raise ValueError(f"a day must be written as yyyyMMdd, got {day!r}")
    try:
        return date(int(day[:4]), int(day[4:6]), int(day[6:]))
    except ValueError as error:
        raise ValueError(f"{day!r} is not a real date: {error}") from None


def day_key(day: date) -> str:
    """Format a date as ``yyyyMMdd``."""
    return day.isoformat().replace("-", "")


class Days:
    """A sorted set of dates: usually a contiguous range, but it may have gaps or be empty."""

    def __init__(self, days: Iterable[str | date] = ()) -> None:
        self._dates = tuple(sorted({parse_day(day) for day in days}))

    @classmethod
    def between(cls, start: str | date, end: str | date) -> Days:
        """Return the days from ``start`` to ``end`` inclusive, rejecting malformed or reversed bounds."""
        first, last = parse_day(start), parse_day(end)
        if first > last:
            raise ValueError(f"the range starts on {first}, after its end on {last}")
        return cls(
            first + offset * ONE_DAY for offset in range((last - first).days + 1)
        )

    @property
    def first(self) -> date:
        return self._dates[0]

    @property
    def last(self) -> date:
        return self._dates[-1]

    def spans(self) -> list[tuple[date, date]]:
        """Return the first and last date of each contiguous range."""
        spans: list[tuple[date, date]] = []
        for day in self._dates:
            if spans and day - spans[-1][1] == ONE_DAY:
                spans[-1] = (spans[-1][0], day)
            else:
                spans.append((day, day))
        return spans

    def chunks(self, size: int) -> list[Days]:
        """Split the days, in order, into chunks of at most ``size``."""
        if size < 1:
            raise ValueError(f"a chunk must hold at least one day, got {size}")
        return [
            Days(self._dates[start : start + size])
            for start in range(0, len(self), size)
        ]

    def with_previous(self, count: int) -> Days:
        """Return these days and the ``count`` days before each of them."""
        return Days(
            day - offset * ONE_DAY for day in self._dates for offset in range(count + 1)
        )

    def with_neighbours(self) -> Days:
        """Return these days and the day before and after each of them."""
        return Days(
            day + offset * ONE_DAY for day in self._dates for offset in (-1, 0, 1)
        )

    def __iter__(self) -> Iterator[date]:
        return iter(self._dates)

    def __len__(self) -> int:
        return len(self._dates)

    def __and__(self, other: Days) -> Days:
        return Days(set(self) & set(other))

    def __sub__(self, other: Days) -> Days:
        return Days(set(self) - set(other))

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Days) and self._dates == other._dates

    def __hash__(self) -> int:
        return hash(self._dates)

    def __repr__(self) -> str:
        parts = (
            str(first) if first == last else f"{first}..{last}"
            for first, last in self.spans()
        )
        return f"Days({', '.join(parts)})"
