"""Synthetic edge-case test data for a small meter fleet.

Values are sampled from short lists of edge cases so that ties and exact boundaries occur often.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from meterproof.days import Days, day_key
from meterproof.operators.deliveries import HEADER
from tests.support import DEFAULT_INSTALL_DATE, SUCCESS, make_timestamp, meter

ODD_METER_NUMBERS = [
    *(
        "",
        " ",
        "M1",
        "M1 ",
        " M1",
        "m1",
        "M10",
        "M2",
        "007",
        "7",
        "NULL",
        "\\N",
        "#1",
        "back\\slash\\",
    ),
    *(
        'say "hi"',
        "a,b",
        "two\nlines",
        "carriage\rreturn",
        "both\r\nends",
        "tab\t",
        "mtr_number",
    ),
    # Composed and decomposed forms, and two characters whose UTF-16 order differs from code point order.
    *("é", "é", "É", "～", "\U0001f50c"),
]
PLAIN_METER_NUMBERS = [f"P{number:02}" for number in range(20)]
METER_NUMBERS = ODD_METER_NUMBERS + PLAIN_METER_NUMBERS
NEIGHBOURING_METERS = ["", "M10", "P11", "P12", "retired"]
INELIGIBLE_METERS = [
    None,
    "ghost",
    " p03 ",
    "p04",
    "M1  ",
    "retired",
    "uninstalled",
    "manual",
]

DAYS = [
    date(1969, 12, 31),
    date(2026, 3, 8),
    date(2026, 4, 16),
    date(2026, 4, 17),
    date(2026, 6, 23),
]
DAYS += Days.between("20260515", "20260525")

ONE_MICROSECOND = timedelta(microseconds=1)
CLOCK_DRIFTS = [
    timedelta(seconds=s) for s in (0, 0, 0, 0, 0, 0, 1, -1, 30, 450, -450, 451, 0.25)
]
JUST_UNDER_SIX_HOURS = timedelta(hours=6) - ONE_MICROSECOND
JUST_OVER_SIX_HOURS = timedelta(hours=6) + ONE_MICROSECOND
HES_DELAYS = [
    *(timedelta(hours=h) for h in (0, 0, 0, 0, 0, 0, 2, 2, 6, 14, 30, 200)),
    JUST_UNDER_SIX_HOURS,
]
MDM_DELAYS = [
    *(timedelta(hours=h) for h in (-1, 0, 0, 0.5, 0.5, 0.5, 4, 6, 20, 68)),
    JUST_OVER_SIX_HOURS,
]
CLOCK_ERRORS = [
    timedelta(days=days) + micros * ONE_MICROSECOND
    for days in (-9_000, -90, 1, 3_500)
    for micros in (-1, 0, 1)
]
EDGE_CASE_ENERGIES = [None, -1, 0, 100_000, 100_001, 2**31 - 1, -(2**31)]
FAILURES = [
    ("Failed", "No answer after 30 s, attempt 2"),
    ("Failed", "No answer after 120 s, attempt 11\nat line 7"),
    ("Failed", "\nbegins with a break"),
    ("Failed", "code ٣\r\n4"),
    ("success", "Successfully Completed"),
    ("Success ", "Successfully Completed"),
    ("Success", "Successfully Completed "),
    ("Success", None),
    (None, "Successfully Completed"),
    (None, None),
    ("Timeout", ""),
]
INVALID_DATE_KEYS = [
    *(
        None,
        "",
        "20260517 ",
        " 20260517",
        "20260517\n",
        "2026517",
        "202605170",
        "2026-05-17",
    ),
    *("20260532", "20260229", "00000101", "+2026051", "２０２６0517"),
]
LINE_TIMES = [
    *(
        "",
        "2026-05-18 24:00:00",
        "2026-02-29 00:00:00",
        "2026-05-18T01:00:00",
        "2026-5-18 01:00:00",
    ),
    *(
        "2026-05-18 01:00:60",
        "2026-05-18 01:00:00.5",
        " 2026-05-18 01:00:00",
        "2026-03-08 02:30:00",
    ),
]
LINE_ENERGIES = [
    "-0",
    "+5",
    " 5",
    "1.0",
    "-",
    "2147483648",
    "-2147483648",
    "0" * 30 + "7",
    "٣",
]
BAD_LINES = [
    "",
    HEADER,
    HEADER + " ",
    "P01;2026-05-18 00:00:00;5;Success;Successfully Completed",
    "P01,2026-05-18 00:00:00,5,Success,Successfully Completed,",
    ",2026-05-18 00:00:00,5,Success,Successfully Completed",
    ",,,,",
    "P02,2026-05-18 00:07:00,,,",
    '"P02",2026-05-18 00:07:00,5,Success,Successfully Completed',
    "P02,2026-05-18 00:08:00,5,Success,Successfully Completed\r",
    *(f"P03,{timestamp},5,Success,Successfully Completed" for timestamp in LINE_TIMES),
    *(
        f"P04,2026-05-19 00:0{minute}:01,{energy},Success,Successfully Completed"
        for minute, energy in enumerate(LINE_ENERGIES)
    ),
]


def _generate_registry(rng: random.Random) -> list[tuple]:
    rows = []
    for index, number in enumerate(METER_NUMBERS):
        replaces = rng.choice(
            [
                None,
                None,
                METER_NUMBERS[index - 1],
                METER_NUMBERS[index - 1],
                number,
                "ghost",
                rng.choice(METER_NUMBERS),
            ]
        )
        installed = rng.choice(
            [
                DEFAULT_INSTALL_DATE,
                DEFAULT_INSTALL_DATE,
                date(2026, 5, 20),
                date(2030, 1, 1),
            ]
        )
        vendor = rng.choice([1, 1, 1, 2, 9, None])
        interval = rng.choice([15, 30, 30, 0, 60, None])
        rows.append(
            meter(
                number,
                installed=installed,
                vendor=vendor,
                interval=interval,
                replaces=replaces,
            )
        )
        if rng.random() < 0.3:
            rows.append(
                rng.choice(
                    [
                        rows[-1],
                        meter(number, vendor=2, interval=15),
                        meter(number, status=None),
                    ]
                )
            )
    return rows + [
        meter(None, replaces="P01"),
        meter("retired", status=0, replaces="P05"),
        meter("uninstalled", installed=None),
        meter("uninstalled", status=0),
        meter("manual", kind="Smart"),
        meter("never heard", vendor=3),
    ]


def _append_meter_day(
    rng: random.Random,
    number: str | None,
    day: date,
    interval_minutes: int,
    hes: list,
    mdm: list,
) -> None:
    drift = rng.choice(CLOCK_DRIFTS)
    snap_to_interval = rng.random() < 0.5
    drop_rate = rng.choice([0, 0, 0.01, 0.03, 0.3])
    outage = rng.choice(
        [(), (), (), (), range(120, 300), range(600, 690), range(1200, 1440)]
    )
    if number in NEIGHBOURING_METERS and day.day % 3 == 0:
        drift = timedelta()
        drop_rate = 0
        outage = range(300, 480)
    emit_hes = rng.random() < 0.93
    emit_mdm = rng.random() < 0.93
    for batch_start in range(0, 1440, 240):
        received_at = make_timestamp(day, minutes=batch_start + 240) + rng.choice(
            HES_DELAYS
        )
        stored_at = received_at + rng.choice(MDM_DELAYS)
        for minute in range(batch_start, batch_start + 240, interval_minutes):
            if minute in outage or rng.random() < drop_rate:
                continue
            timestamp = make_timestamp(day, minutes=minute) + drift
            energy = (
                rng.choice(EDGE_CASE_ENERGIES)
                if rng.random() < 0.03
                else 50 + minute // 10
            )
            if rng.random() < 0.03:
                hes.append(
                    (
                        number,
                        timestamp,
                        *rng.choice(FAILURES),
                        None,
                        received_at - rng.choice(MDM_DELAYS),
                    )
                )
            if emit_hes and rng.random() >= drop_rate:
                hes.append((number, timestamp, *SUCCESS, energy, received_at))
                if rng.random() < 0.04:
                    resent_energy = rng.choice([energy, None, 7])
                    hes.append(
                        (
                            number,
                            timestamp,
                            *SUCCESS,
                            resent_energy,
                            received_at + rng.choice(HES_DELAYS),
                        )
                    )
            if emit_mdm and rng.random() >= drop_rate:
                date_key = day_key(
                    day - timedelta(days=minute == 0 and rng.random() < 0.1)
                )
                row = (
                    number,
                    date_key,
                    timestamp - drift if snap_to_interval else timestamp,
                    energy,
                    stored_at,
                )
                mdm.append(row)
                if rng.random() < 0.04:
                    mdm.append(
                        (
                            *row[:3],
                            rng.choice([energy, None, 9]),
                            stored_at + rng.choice(MDM_DELAYS),
                        )
                    )
    if rng.random() < 0.15:
        mdm += [(number, day_key(day), None, 5, make_timestamp(day, 30))] * 2
        hes.append(
            (
                number,
                None,
                *rng.choice([SUCCESS, FAILURES[0]]),
                5,
                make_timestamp(day, 12),
            )
        )
    if rng.random() < 0.15:
        mdm.append(
            (
                number,
                rng.choice(INVALID_DATE_KEYS),
                make_timestamp(day, minutes=rng.randrange(0, 1440, 5)),
                5,
                make_timestamp(day, 20),
            )
        )


def _generate_readings(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    hes: list[tuple] = []
    mdm: list[tuple] = []
    for number in METER_NUMBERS + INELIGIBLE_METERS:
        interval_minutes = rng.choice([15, 30, 30])
        for day in DAYS:
            if rng.random() < (0.85 if day.month == 5 else 0.2):
                _append_meter_day(rng, number, day, interval_minutes, hes, mdm)
    for _ in range(2_000):
        timestamp = make_timestamp(
            date(2026, 5, 19), 23, seconds=rng.randrange(14_400) / 2
        )
        hes.append(
            (
                "P00",
                timestamp,
                *SUCCESS,
                rng.randrange(3),
                timestamp + rng.choice(HES_DELAYS),
            )
        )
    rng.shuffle(hes)
    rng.shuffle(mdm)
    received_at = make_timestamp(date(2026, 5, 21), 7)
    for number in ("P13", "P13", "M1 ", "retired"):
        hes += [
            (number, received_at + clock_error, *SUCCESS, 5, received_at)
            for clock_error in CLOCK_ERRORS
        ]
    return hes, mdm


def _generate_files(rng: random.Random) -> list[tuple]:
    bodies = [
        None,
        "",
        "\n",
        HEADER,
        "\n".join(BAD_LINES),
        "\r\n".join(BAD_LINES) + "\r\nP05,2026-05-2",
    ]
    for _ in range(8):
        timestamps = (
            make_timestamp(rng.choice(DAYS[-6:]), minutes=rng.randrange(0, 240, 20))
            for _ in range(60)
        )
        lines = [
            f"{rng.choice(PLAIN_METER_NUMBERS)},{timestamp},12,Success,Successfully Completed"
            for timestamp in timestamps
        ]
        bodies.append(
            rng.choice(["\n", "\r\n"]).join([HEADER, *lines])
            + rng.choice(["", "\n", "\r"])
        )
    bodies.append(bodies[-1])
    return [
        (file_id, datetime(2026, 5, 27, rng.randrange(6)), 1, body)
        for file_id, body in enumerate(bodies)
    ]


def _generate_changes(rng: random.Random) -> list[tuple]:
    rows = []
    for change_id in range(160):
        number = rng.choice(
            [rng.choice(METER_NUMBERS + INELIGIBLE_METERS), "P07", "P08"]
        )
        changed_at = make_timestamp(
            rng.choice(DAYS[-11:]), minutes=rng.choice([0, 0, 1, 2, 59, 60])
        )
        changed_at += rng.choice([0, 0, 1]) * ONE_MICROSECOND
        operation = rng.choice(["upsert"] * 6 + ["delete", "delete", "UPSERT", None])
        attributes = (
            rng.choice([1, 1, 1, 0, None]),
            rng.choice([DEFAULT_INSTALL_DATE] * 5 + [None]),
            rng.choice(["smart"] * 5 + [None]),
        )
        rows += [(change_id, changed_at, operation, number, *attributes)] * rng.choice(
            [1, 1, 2]
        )
    return rows


def _generate_requests() -> list[tuple]:
    date_ranges = [
        ("20260517", "20260519"),
        ("20260518", "20260518"),
        ("20260131", "20260228"),
        ("20260201", "20260301"),
    ]
    date_ranges += [
        ("20260501", "20260531"),
        ("20260416", "20260516"),
        ("20000101", "20991231"),
        ("20260520", "20260519"),
    ]
    date_ranges += [
        ("99991231", "99991231"),
        ("20260517", None),
        *((key, "20260520") for key in INVALID_DATE_KEYS),
    ]
    return [
        (request_id, datetime(2026, 6, 1 + request_id % 3), *date_range)
        for request_id, date_range in enumerate(date_ranges)
    ]


def _generate_registers(rng: random.Random) -> list[tuple]:
    rows = []
    for number in METER_NUMBERS + INELIGIBLE_METERS:
        cumulative_wh = rng.randrange(10**6)
        for day in sorted(DAYS):
            cumulative_wh += rng.choice(
                [5784, 5784, 5784, 5683, 5684, 5884, 5885, 11616, 0, -1, 10**5]
            )
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                value = rng.choice(
                    [cumulative_wh] * 9
                    + [cumulative_wh + 1, None, -1, 10**12, 10**12 + 1]
                )
                timestamp = rng.choice(
                    [make_timestamp(day)] * 12
                    + [
                        make_timestamp(day) + ONE_MICROSECOND,
                        make_timestamp(day, 12),
                        None,
                    ]
                )
                rows += [
                    (
                        len(rows),
                        number,
                        timestamp,
                        value,
                        make_timestamp(day, rng.choice([1, 30])),
                    )
                ] * rng.choice([1, 1, 2])
    return rows


def build_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    hes, mdm = _generate_readings(rng)
    return {
        "meter_master": _generate_registry(rng),
        "hes_readings": hes,
        "mdm_readings": mdm,
        "hes_files": _generate_files(rng),
        "meter_changes": _generate_changes(rng),
        "hes_vendors": [(1, "North"), (2, None), (3, "North"), (4, "Unused")],
        "run_requests": _generate_requests(),
        "register_readings": _generate_registers(rng),
    }
