"""Test slot values and shuffle behaviour when settling intervals against register reads."""

import re
from datetime import date

from meterproof.days import ONE_DAY, Days, day_key
from meterproof.operators import registers
from meterproof.operators.energy import get_latest_slot_values
from meterproof.operators.registry import build_meter_profiles
from meterproof.rules import DEFAULT_RULES as RULES
from meterproof.sources.schemas import REGISTERS
from tests.support import (
    make_timestamp,
    make_mdm_rows,
    meter,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    sources,
    table,
    make_interval_times,
)

DAY = date(2026, 5, 17)
NEXT_DAY = DAY + ONE_DAY


def get_shuffle_columns_and_keys(df) -> list[tuple[set[str], set[str]]]:
    """Return the input columns and partitioning keys of each shuffle in the physical plan."""
    exchanges = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: (.*)", get_physical_plan(df)
    )
    return [
        tuple(set(re.findall(r"(\w+)#", text)) for text in exchange)
        for exchange in exchanges
    ]


def test_slot_blocks_are_built_after_shuffle(spark):
    mdm = []
    for meter_id in ("half", "quarter"):
        mdm += make_mdm_rows(
            meter_id, DAY, [make_timestamp(DAY, 1.5)], energy=9
        ) + make_mdm_rows(
            meter_id, DAY, [make_timestamp(DAY, 1.8)], 2, make_timestamp(NEXT_DAY, 5)
        )
        mdm += make_mdm_rows(
            meter_id, DAY, [make_timestamp(DAY, 2)], energy=4
        ) + make_mdm_rows(
            meter_id,
            DAY,
            [make_timestamp(DAY, 2.1), make_timestamp(DAY, 2.25)],
            energy=3,
        )
        mdm += make_mdm_rows(meter_id, DAY, [make_timestamp(DAY, 3)], energy=-1) + [
            (meter_id, day_key(DAY), make_timestamp(DAY, 4), 5, None)
        ]
    inputs = sources(spark, [meter("half"), meter("quarter", interval=15)], mdm=mdm)
    slot_values_df = get_latest_slot_values(inputs.registry, inputs.mdm, RULES)
    assert collect_sorted_rows(
        slot_values_df.selectExpr(
            "mtr_number", "micros div 60000000 % 1440", "energy_wh"
        )
    ) == [
        ("half", 90, 2),
        ("half", 120, 4),
        ("quarter", 90, 9),
        ("quarter", 105, 2),
        ("quarter", 120, 4),
        ("quarter", 135, 3),
    ]
    block_shuffle_columns = [
        columns
        for columns, keys in get_shuffle_columns_and_keys(slot_values_df)
        if keys != {"mtr_number"}
    ]
    assert block_shuffle_columns == [
        {"mtr_number", "anchor", "place", "loaded_at", "energy_wh"}
    ]


def test_slot_values_are_joined_at_daily_grain(spark):
    inputs = sources(
        spark,
        [meter("A"), meter("B", interval=15)],
        mdm=make_mdm_rows("A", DAY, make_interval_times(DAY, 48, 30)[2:], 2),
    )
    register_reads_df = table(
        spark,
        REGISTERS,
        [
            (1, "A", make_timestamp(DAY), 1_000, make_timestamp(DAY, 1)),
            (2, "A", make_timestamp(NEXT_DAY), 1_099, make_timestamp(NEXT_DAY, 1)),
        ],
    )
    profiles_df = build_meter_profiles(inputs.registry, RULES)
    slot_values_df = get_latest_slot_values(inputs.registry, inputs.mdm, RULES)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        settled_df = registers.settle_intervals(
            profiles_df,
            slot_values_df,
            registers.get_midnight_registers(register_reads_df),
            Days([DAY]),
        )
        assert {
            "micros" in keys for _, keys in get_shuffle_columns_and_keys(settled_df)
        } == {False}
        assert collect_sorted_rows(
            settled_df.groupBy("mtr_number", "basis", "settled_wh").count()
        ) == [
            ("A", "measured", 2, 46),
            ("A", "register", 3.5, 2),
            ("B", "open", None, 96),
        ]
        assert collect_sorted_rows(
            settled_df.filter("basis = 'register'"), "slot_start"
        ) == [(make_timestamp(DAY),), (make_timestamp(DAY, 0.5),)]
