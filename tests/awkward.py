"""A small fleet dataset that covers the edge cases of every analysis.

All data is synthetic, including the malformed lines and the malicious requests.
"""

import random
from datetime import timedelta

from fleetgauge.schema import BEHAVIOURS, RECORD_FIELDS, SORT_COLUMNS
from tests.building import MIDNIGHT, time_at

DRIVERS = ["ann", "Ann", "ann ", "Zoë", "𝒵ed", "ｚed", "", " ", "AB-1", 'a,"b"', None]
PLATES = ["AB-1", "ab-1", "CD-2", "ann", "", None]
SITES = [
    "North Depot",
    " north DEPOT ",
    "Écluse 1",
    'Dock 3, "East" Gate',
    "gate\r\nhouse\n",
    '"gate\\"',
    "Ramp_5%",
    "Ramp 50",
    "Bay A\\1",
    "School 🚧",
    "long gate " * 600,
    "",
    "  ",
]
GAPS = [0, 0, 0.5, 1, 2, 10, 10, 25, 30, 59.999, 60, 60, 60.001, 299, 300]
PAUSES = [300.000001, 301, 3600, 6 * 3600, 86_400 - 60, 86_400, 3 * 86_400]
SPEEDS = [None, 0, 0, 1, 250, 251, -1, 999, 2**31 - 1, -(2**31)]
DIRECTIONS = [None, "0", "007", "359", "360", "0359", "87.5", "NE", "", "90\n"]
FLAGS = ["1", "1", "1", "0", " ", "", "true"]
DELAYS = [
    0,
    0,
    0.001,
    2,
    2,
    2,
    30,
    200,
    450,
    599.999,
    600,
    -0.001,
    86_399.999,
    86_400,
    -4e7,
]

# A typical location, both sides of the date line, both poles, and the origin, where signs change.
PLACES = [
    (22.29, 114.1),
    (-7.5, 179.9995),
    (-7.5, -179.9995),
    (89.9995, 0),
    (-90, 0),
    (0, 0),
]
EDGE_CASE_COORDINATES = [
    *(
        None,
        "0",
        "-0.0",
        "0.29",
        "-0.29",
        "-0.001",
        "007.5",
        "90",
        "-180.000",
        "1e1",
        "5.",
        ".5",
    ),
    *(
        "90.00000000000000000001",
        "0.28999999999999999999",
        "+1.0",
        " 1.0",
        "1,5",
        "NaN",
        "1.0\n",
    ),
]

EDGE_CASE_LINES = [
    *(
        "",
        "   ",
        ",",
        "," * 18,
        "," * 19,
        "link lost",
        "#note",
        ",".join(RECORD_FIELDS),
    ),
    'a,b,1,2,3,4,"cut, off',
    'a,b,1,2,3,4,"',
    'a,b,1,2,3,4,"cut ""',
    '"","","","","","","""",""',
    "a,b,1,2,3,4,back\\slash\\,2024-03-09 01:00:00" + ",x" * 25_000,
    *(
        f"a,b,1,2,{v},4,,2024-03-09 01:00:00"
        for v in ("+5", "007", " 5", "5.0", "2147483648")
    ),
    *(
        f"a,b,1,2,3,4,,{time}"
        for time in (
            *(
                "2024-02-30 00:00:00",
                "2024-03-09 24:00:00",
                "2024-3-9 1:00:00",
                "yesterday",
            ),
            *("0000-01-01 00:00:00", "+12024-01-01 00:00:00", "1969-12-31 23:59:59"),
            "2024-03-10 02:30:00",
        )
    ),
    "a,b,1,2,3,4,,2024-03-09 01:00:00,,,,,long",
    "a,b,1,2,3,4,,2024-03-09 01:00:00,,,,,,,,1.5",
]
TERMS = [
    None,
    "",
    "%",
    "_",
    "DEPOT",
    "écluse",
    "a\\1",
    "\\",
    "ramp_5",
    "dock%gate",
    "ann%ab",
    " ",
]
TERMS += [
    "'; DROP TABLE records; --",
    "03-10 0",
    "-1",
    "l _",
    "e\r\nh",
    "n\na",
    "(.*)%[",
    "_1_",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "driving_records": _generate_records(rng),
        "record_lines": _generate_lines(rng),
        "live_reports": _generate_deliveries(rng),
        "browse_requests": _generate_requests(rng),
    }


def _generate_reports(rng: random.Random, num_tracks: int) -> list[dict]:
    reports = [{}, {}]
    for track_index in range(num_tracks):
        # The first track drives for most of a day without a pause, and rarely has a position.
        is_long = track_index == 0
        track_key = {"driver_id": rng.choice(DRIVERS), "plate": rng.choice(PLATES)}
        track_key = {"driver_id": "long", "plate": "LO-1"} if is_long else track_key
        location, offset_seconds, active_flags = (
            rng.choice(PLACES),
            rng.choice([-600, 21_000]),
            set(),
        )
        for _ in range(280 if is_long else rng.randint(1, 150)):
            is_pause = rng.random() < 0.04
            offset_seconds += (
                300 if is_long else rng.choice(PAUSES if is_pause else GAPS)
            )
            active_flags = {name for name in sorted(active_flags) if rng.random() < 0.6}
            active_flags |= {name for name in BEHAVIOURS if rng.random() < 0.08}
            report = (
                track_key
                | _generate_readings(rng, location, active_flags)
                | {"event_time": time_at(offset_seconds)}
            )
            if is_long:
                report["overspeed"] = "1"
                if rng.random() < 0.98:
                    report |= {"latitude": None, "site_name": None}
            elif rng.random() < 0.02:
                report["event_time"] = rng.choice([None, time_at(-2e9), time_at(3.2e7)])
            reports += [report] * rng.choice([1] * 9 + [3])
    return reports


def _generate_readings(
    rng: random.Random, location: tuple, active_flags: set[str]
) -> dict:
    def sample_or_default(choices: list, default=None, probability: float = 0.15):
        return rng.choice(choices) if rng.random() < probability else default

    latitude = location[0] + rng.randint(-40, 40) / 10_000
    longitude = location[1] + rng.randint(-40, 40) * (
        4.5 if abs(location[0]) > 89 else 1 / 10_000
    )
    return {
        "latitude": sample_or_default(EDGE_CASE_COORDINATES, f"{latitude:.4f}", 0.05),
        "longitude": sample_or_default(EDGE_CASE_COORDINATES, f"{longitude:.4f}", 0.05),
        "speed": sample_or_default(SPEEDS, rng.randrange(0, 130, 5)),
        "direction": sample_or_default(DIRECTIONS, "90"),
        "site_name": sample_or_default(SITES),
        **{name: rng.choice(FLAGS) for name in sorted(active_flags)},
        **{
            f"{name}_end": sample_or_default(FLAGS, probability=0.4)
            for name in ("overspeed", "neutral_slide")
        },
        **{
            f"{name}_secs": sample_or_default([0, -1, 7, 65535])
            for name in ("overspeed", "neutral_slide")
        },
    }


def _choose_file_day(rng: random.Random, report: dict):
    day_offset = ((report.get("event_time") or MIDNIGHT) - MIDNIGHT).days
    day_offset += rng.choice([0, 0, 0, 1, 2, -1])
    return MIDNIGHT.date() + timedelta(min(max(day_offset, -1), 3))


def _generate_records(rng: random.Random) -> list[dict]:
    reports = _generate_reports(rng, 40)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**6), 10**6), len(reports) - 2)]
    rng.shuffle(ids)
    return [
        {"id": n, "file_day": _choose_file_day(rng, row), **row}
        for n, row in zip(ids, reports)
    ]


def _generate_lines(rng: random.Random) -> list[dict]:
    def format_csv_field(value) -> str:
        if value is None:
            return ""
        text = f"{value:%Y-%m-%d %H:%M:%S}" if hasattr(value, "year") else str(value)
        text = text.replace("\r", "").replace("\n", "")
        must_quote = "," in text or '"' in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    reports = _generate_reports(rng, 12)
    lines = [
        (row, ",".join(format_csv_field(row.get(name)) for name in RECORD_FIELDS))
        for row in reports
    ]
    lines = [
        (row, line.rstrip(",") if rng.random() < 0.3 else line) for row, line in lines
    ]
    lines += [({}, line) for line in EDGE_CASE_LINES]
    return [
        {"line_id": line_id, "file_day": _choose_file_day(rng, row), "line": line}
        for line_id, (row, line) in enumerate(lines)
    ]


def _generate_deliveries(rng: random.Random) -> list[dict]:
    deliveries = []
    for row in _generate_reports(rng, 40):
        received_at = (row.get("event_time") or MIDNIGHT) + timedelta(
            seconds=rng.choice(DELAYS)
        )
        # Centre the feed on a busy period, so a restart midway has pending state to recover.
        deliveries.append(
            row
            | {"received_at": min(max(received_at, time_at(-50_000)), time_at(94_000))}
        )
    return deliveries


def _generate_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "draw": rng.choice([None, request_id]),
            "start": rng.choice([0, 0, 0, 3, 3, 40, 1500, 2**63 - 1, -1, None]),
            "length": rng.choice([1, 10, 10, 10, 25, 25, 2**31 - 1, 0, -1, None]),
            "term": term,
            "order_by": rng.choice([*SORT_COLUMNS, "file_day", "Speed", None]),
            "order_dir": rng.choice(
                ["asc", "desc", "ASC", "Desc"] * 4 + ["down", None]
            ),
        }
        for request_id, term in enumerate(TERMS * 2)
    ]
