"""Bitmap encoding for sets of reading timestamps.

A bitmap is an ``anchor`` and a ``long`` of 48 bits. The anchor is a timestamp in the first quarter hour after
midnight or noon, and bit ``i`` represents the timestamp ``i`` quarter hours after it::

    time         anchor       bit
    00:30:00     00:00:00       2
    11:45:00     00:00:00      47
    12:15:07     12:00:07       1

Every timestamp maps to exactly one anchor and one bit, so the encoding is lossless to the microsecond. A meter
with a constant clock offset needs two bitmaps per day, whether or not it is aligned to the 15-minute grid. An
irregular timestamp gets its own bitmap, so a meter that sends excessive readings is spread over many keys.

``bit_or`` then deduplicates before any shuffle, ``bit_count`` is an exact distinct count, and the
difference between HES and MDM is a bitwise operation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterproof.functions.clock import HALF_DAY, QUARTER_HOUR

BITMAP_WIDTH = HALF_DAY // QUARTER_HOUR
_QUARTER_HOUR_MASK = 2**BITMAP_WIDTH - 1
_HALF_HOUR_MASK = int("01" * (BITMAP_WIDTH // 2), 2)


def _bit_position_sql(micros_col: str) -> str:
    return f"(pmod({micros_col}, {HALF_DAY}) div {QUARTER_HOUR})"


def bitmap_anchor(micros_col: str) -> Column:
    """Return the bitmap anchor for the timestamp in ``micros_col``."""
    return F.expr(f"{micros_col} - {_bit_position_sql(micros_col)} * {QUARTER_HOUR}")


def time_bit_mask(micros_col: str) -> Column:
    """Return the single-bit mask for the timestamp in ``micros_col``."""
    return F.expr(f"shiftleft(1L, int{_bit_position_sql(micros_col)})")


def coalesce_bitmap(bitmap: Column | str) -> Column:
    """Replace a null bitmap with an empty one."""
    return F.coalesce(bitmap, F.lit(0))


def bitmap_difference(bitmap: Column | str, other: Column | str) -> Column:
    """Return the bits set in ``bitmap`` but not in ``other``."""
    return coalesce_bitmap(bitmap).bitwiseAND(F.bitwise_not(coalesce_bitmap(other)))


def bitmap_intersection(bitmap: Column | str, other: Column | str) -> Column:
    """Return the bits set in both ``bitmap`` and ``other``."""
    return coalesce_bitmap(bitmap).bitwiseAND(coalesce_bitmap(other))


def holds(bitmap: Column | str, micros_col: str) -> Column:
    """Check whether ``bitmap`` contains the timestamp in ``micros_col``. Both must have the same anchor."""
    return coalesce_bitmap(bitmap).bitwiseAND(time_bit_mask(micros_col)) != 0


def all_slots_mask(slot_minutes: Column) -> Column:
    """Return a mask with one bit set at the start of each 15- or 30-minute slot in a half day."""
    return F.when(slot_minutes == 15, _QUARTER_HOUR_MASK).otherwise(_HALF_HOUR_MASK)


def filled_slots_mask(bitmap: Column | str, slot_minutes: Column) -> Column:
    """Return a mask with one bit set at the start of each non-empty 15- or 30-minute slot in ``bitmap``."""
    quarter_hour_bits = coalesce_bitmap(bitmap)
    half_hour_bits = quarter_hour_bits.bitwiseOR(
        F.shiftright(quarter_hour_bits, 1)
    ).bitwiseAND(_HALF_HOUR_MASK)
    return F.when(slot_minutes == 15, quarter_hour_bits).otherwise(half_hour_bits)


def count_bits_in_hour(bitmap: Column, hour: Column) -> Column:
    """Count the timestamps in the given hour (0 to 11) of the bitmap's half day."""
    return F.bit_count(
        F.call_function("shiftright", bitmap, hour * 4).bitwiseAND(0b1111)
    )
