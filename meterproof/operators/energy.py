"""Deduplicate MDM energy values per meter and slot, interpolate short gaps and detect spikes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.functions import clock
from meterproof.operators import feeds
from meterproof.operators.blocks import BLOCK_WIDTH, aggregate_by_block
from meterproof.operators.registry import build_meter_profiles
from meterproof.rules import Rules

# The plausible energy range for an interval, in watt-hours. Values outside it are error codes.
VALID_ENERGY_RANGE = (0, 100_000)
# The maximum number of consecutive missing slots to interpolate.
MAX_GAP_SLOTS = 4


def filter_valid_energy(df: DataFrame) -> DataFrame:
    """Filter to rows whose ``energy_wh`` is within ``VALID_ENERGY_RANGE``."""
    return df.filter(F.col("energy_wh").between(*VALID_ENERGY_RANGE))


def get_latest_slot_values(
    registry: DataFrame,
    mdm: DataFrame,
    rules: Rules,
    days: Days | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the latest valid ``energy_wh`` per active meter and slot, with the slot start in ``micros``.

    Rows are first aggregated into blocks of quarter hours. A meter has at most twelve blocks a day, however many
    rows it sent, so the result is safely partitioned by meter. ``by`` lists additional grouping columns.
    """
    readings = feeds.floor_to_quarter_hour(
        feeds.select_mdm_by_time(filter_valid_energy(mdm), days)
    )
    blocks = aggregate_by_block(
        readings.filter("loaded_at IS NOT NULL"),
        *by,
        gather=True,
        last="max(struct(loaded_at, energy_wh))",
    )
    quarter_hours = [F.col("cells")[index]["last"] for index in range(BLOCK_WIDTH)]
    slots_by_length = {
        "quarters": quarter_hours,
        "halves": map(F.greatest, quarter_hours[::2], quarter_hours[1::2]),
    }
    # Resolving the latest value for both slot lengths here keeps ``loaded_at`` out of the next shuffle.
    energy_arrays = (
        F.array(*(slot["energy_wh"] for slot in slots)).alias(name)
        for name, slots in slots_by_length.items()
    )
    slot_energies = F.when(F.col("slot_minutes") == 15, F.col("quarters")).otherwise(
        F.col("halves")
    )
    slot_start = (
        F.col("anchor")
        + F.col("slot").cast("long") * F.col("slot_minutes") * clock.MINUTE
    )
    return (
        blocks.select("mtr_number", *by, "anchor", *energy_arrays)
        .repartition("mtr_number")
        .join(build_meter_profiles(registry, rules), "mtr_number")
        .select(
            "mtr_number",
            *by,
            "slot_minutes",
            "anchor",
            F.posexplode(slot_energies).alias("slot", "energy_wh"),
        )
        .select(
            "mtr_number", *by, "slot_minutes", slot_start.alias("micros"), "energy_wh"
        )
        .filter(F.col("energy_wh").isNotNull())
    )


def interpolate_slot_values(
    slot_values: DataFrame, max_gap_slots: int = MAX_GAP_SLOTS, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``get_latest_slot_values`` output by ``slot_start``, adding rows for gaps of up to ``max_gap_slots``.

    An added row has a null ``energy_wh``. Its ``estimate_wh`` is linearly interpolated between the values on
    either side of the gap, and ``gap_slots`` is the gap's length.
    """
    window = Window.partitionBy("mtr_number", *by).orderBy("micros")
    slot_duration = F.col("slot_minutes").cast("long") * clock.MINUTE
    energy = F.col("energy_wh")
    gap_slots = F.col("gap_slots")
    step = F.col("step")
    slots_to_next = clock.floor_div(
        F.lead("micros").over(window) - F.col("micros"), slot_duration
    )
    return (
        slot_values.withColumns(
            {
                "gap_slots": slots_to_next - 1,
                "rise": F.lead(energy).over(window) - energy,
            }
        )
        .withColumn(
            "gap_slots",
            F.when(gap_slots <= max_gap_slots, gap_slots).otherwise(0).cast("int"),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), gap_slots)))
        .select(
            "mtr_number",
            *by,
            clock.from_micros(F.col("micros") + step * slot_duration).alias(
                "slot_start"
            ),
            F.when(step == 0, energy).alias("energy_wh"),
            F.when(step > 0, gap_slots).alias("gap_slots"),
            F.when(step > 0, energy + F.col("rise") * step / (gap_slots + 1)).alias(
                "estimate_wh"
            ),
        )
    )


def fill_short_gaps(
    slot_values: DataFrame, max_gap_slots: int = MAX_GAP_SLOTS
) -> DataFrame:
    """Return only the linearly interpolated rows for gaps of up to ``max_gap_slots`` in ``slot_values``."""
    return (
        interpolate_slot_values(slot_values, max_gap_slots)
        .filter(F.col("energy_wh").isNull())
        .drop("energy_wh")
    )


def energy_spikes(
    slot_values: DataFrame, min_ratio: int = 5, min_increase_wh: int = 100
) -> DataFrame:
    """Find ``slot_values`` far above both adjacent slots, such as those caused by a misplaced decimal point.

    A day with such a value passes every count check but is still unfit for billing. A spike is at least ``min_ratio``
    times its higher neighbour and, to avoid false positives on nearly idle meters, ``min_increase_wh`` above it.
    ``expected_wh`` is the mean of the two neighbours.
    """
    window = Window.partitionBy("mtr_number").orderBy("micros")
    slot_duration = F.col("slot_minutes").cast("long") * clock.MINUTE
    energy = F.col("energy_wh")
    max_neighbour = F.greatest("before_wh", "after_wh").cast("long")
    return (
        slot_values.withColumns(
            {
                "before_wh": F.lag(energy).over(window),
                "after_wh": F.lead(energy).over(window),
                "neighbours_apart": F.lead("micros").over(window)
                - F.lag("micros").over(window),
            }
        )
        .filter(F.col("neighbours_apart") == 2 * slot_duration)
        .filter(
            (energy >= min_ratio * max_neighbour)
            & (energy - max_neighbour >= min_increase_wh)
        )
        .select(
            "mtr_number",
            clock.from_micros("micros").alias("slot_start"),
            energy,
            ((F.col("before_wh") + F.col("after_wh")) / 2).alias("expected_wh"),
        )
    )
