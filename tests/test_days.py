from datetime import date

import pytest

from meterproof.days import Days, day_key
from meterproof.rules import Rules


def test_range_is_inclusive_across_month_boundary():
    days = Days.between("20240228", "20240301")
    assert list(days) == [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]


@pytest.mark.parametrize(
    "key",
    [
        "2026-05-17",
        "2026517",
        "20260517 ",
        "20260517\n",
        "20260229",
        "00000101",
        "",
        None,
    ],
)
def test_malformed_bounds_are_rejected(key):
    with pytest.raises(ValueError):
        Days.between(key, "20261231")


def test_reversed_bounds_are_rejected():
    with pytest.raises(ValueError, match="after its end"):
        Days.between("20260518", "20260517")


def test_non_contiguous_days_split_into_spans_and_chunks():
    days = Days.between("20260501", "20260506") - Days(["20260503"])
    assert days.spans() == [
        (date(2026, 5, 1), date(2026, 5, 2)),
        (date(2026, 5, 4), date(2026, 5, 6)),
    ]
    assert days.chunks(3) == [
        Days(["20260501", "20260502", "20260504"]),
        Days(["20260505", "20260506"]),
    ]
    assert days.with_previous(1) == Days.between("20260430", "20260506")


def test_day_key_is_zero_padded_to_eight_digits():
    assert day_key(date(26, 5, 7)) == "00260507"


@pytest.mark.parametrize("counts", [(), (0, 48)])
def test_rules_require_positive_complete_counts(counts):
    with pytest.raises(ValueError):
        Rules(complete_counts=counts)
