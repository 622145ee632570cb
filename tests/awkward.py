"""Small synthetic tables full of edge cases: ties, boundary values, nulls and malformed text."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from kerbflow import schemas
from kerbflow.operators import timeline
from tests.rows import make_arrow_table, at, body, message

MICROSECOND_S = 1e-6

# Split every timeline into 16-row slices so that small inputs cross many slice boundaries.
TINY_SLICE_SETTINGS = {
    timeline.MIN_SLICE_SETTING: 1,
    timeline.SLICES_PER_PARTITION_SETTING: 1000,
}

# Location 1 is a hot key, 12 is never polled, and 99 is polled but missing from this table.
LOCATIONS = [
    (1, "Grand Junction", -33.1, -140.0),
    (2, "Mill Lane", -33.1001, -140.0001),
    (3, "Mill Lane", -33.1045, -140.0),
    (4, "mill lane ", -33.1, -140.0),
    (5, 'Quay, "Old" N\\S', -33.109, -140.001),
    (6, "\u00c9cluse", 0.001, 179.9999),
    (7, "E\u0301cluse", -0.001, -179.9999),
    (8, "\U0001f6a6 Pole Road", 89.9999, 10.0),
    (9, "\uff21 Pole Road", 89.9999, -170.0),
    (10, "", 29.08, 0.0),
    (11, "Long " * 200, 29.09, -0.01),
    (12, "Nowhere", -90.0, 180.0),
]
POLLED_LOCATION_IDS = [*range(1, 12), 99]
POLL_LOOPS = [(0, 1, 60), (1, 1, 3600), (2, 2, 60), (3, 2, None), (4, 3, 0), (5, 4, 60)]

# Intentionally malformed inputs.
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "null",
    "<html>busy</html>",
    '{"flowSegmentData":',
    '{"flowSegmentData":null}',
    '{"flowSegmentData":{}}',
    '{"flowSegmentData":[{"currentSpeed":40,"freeFlowSpeed":60}]}',
    '{"flowSegmentData":{"currentSpeed":0}}',
    '{"flowSegmentData":{"CurrentSpeed":40,"freeFlowSpeed":60,"shape":[1],"more":{"a":null}}}',
    '{"flowSegmentData":{"currentSpeed":4e1,"freeFlowSpeed":60.0,"travelTime":9.0}}',
    '{"flowSegmentData":{"currentSpeed":3,"freeFlowSpeed":1,"travelTime":9223372036854775808}}',
    '{"flowSegmentData":{"currentSpeed":3,"freeFlowSpeed":1,"travelTime":-7,"confidence":true}}',
    f"[{body(40)}]",
    body(40) + "}",
    body(40) + body(41),
    body("40"),
    body("NaN"),
    body(True),
    body(None),
    body(40, None),
    body(0, None),
    body(-3, "n/a"),
]
EDGE_CASE_FIELDS = [
    {"speed": "15"},
    {"speed": None},
    {"vehicle_count": 20.0},
    {"location_name": 7},
    {"location_name": None},
    {"coordinates": "None, None"},
    {"coordinates": "91.0, 0.0"},
    {"coordinates": "-33.1,-140.0"},
    {"coordinates": "-33.1, -140.0\n"},
    {"coordinates": "-33.1004, -140"},
    {"coordinates": "0.0002, 180"},
    {"coordinates": [1, 2]},
    {"timestamp": "2025-02-30 08:00:00"},
    {"timestamp": "NaT"},
    {"extra": {"speed": 1}},
]
EDGE_CASE_LINES = [
    None,
    "",
    "\r",
    "\r\r",
    "timestamp,location_name,coordinates,speed,vehicle_count\r",
    '"2025-03-01 08:00:00","a","1, 2","-3.50","007"',
    '2025-03-01 08:00:00.1,"""","1, 2",3,999999999999999999',
    '2025-03-01 08:00:00,a\\,"91, -200.5",3,4',
    '2025-03-01 08:00:00, ,"1, 2",3,4',
    '2025-03-01 08:00:00,"","1, 2",3,4',
    '2025-03-01 08:00:00,a"b,"1, 2",3,4',
    '2025-03-01 08:00:00,"a"b,"1, 2",3,4',
    '2025-03-01 08:00:00,a,"1, 2",3,4,',
    '2025-03-01 08:00:00,a,"1, 2",3.,4',
    '2025-03-01 08:00:00,a,"1, 2",1e3,4',
    '2025-03-01 08:00:00,a,"1, 2",3,-4',
    '2025-03-01 08:00:00,a,"1, 2",3,1000000000000000000',
    '2025-03-01 08:00:00,a,"1, 2","3,4"',
    "2025-03-01 08:00:00,a,1, 2,3,4",
    '2025-03-01 08:00:00.1234567,a,"1, 2",3,4',
    '2025-03-01 24:00:00,a,"1, 2",3,4',
    '2025-02-29 08:00:00,a,"1, 2",3,4',
]

_SHORT_GAPS = [0, 0, MICROSECOND_S, 30, 60, 60, 60, 60, 150, 300, 300 + MICROSECOND_S]
_LONG_GAPS = [
    600,
    600 + MICROSECOND_S,
    900,
    3600,
    3600,
    3600,
    3600,
    5400,
    5400 + MICROSECOND_S,
    7200,
    7200 + MICROSECOND_S,
]
_DELAYS = [0, 5, 5, 5, 5, 30, 120, 120 + MICROSECOND_S, -MICROSECOND_S, 3600, 700_000]
_SPEEDS = [-2, 0, 5, 6, 12, 12, 14, 15, 24, 29, 30, 30, 42, 45, 60, 60, 60, 200]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write all nine tables to ``output_dir`` as Parquet files."""
    rng = random.Random(seed)
    history = _generate_history(rng)
    tables = {
        "locations": (LOCATIONS, schemas.LOCATIONS),
        "location_edits": (
            _add_duplicates(rng, _generate_location_edits(rng, history)),
            schemas.LOCATION_EDITS,
        ),
        "reading_history": (_add_duplicates(rng, history), schemas.READING_HISTORY),
        "responses": (
            _add_duplicates(rng, _generate_responses(rng, history)),
            schemas.RESPONSES,
        ),
        "messages": (_generate_messages(rng), schemas.MESSAGES),
        "csv_lines": (_generate_csv_lines(rng), schemas.CSV_LINES),
        "incidents": (_generate_incidents(rng, history), schemas.INCIDENTS),
        "poll_loops": (POLL_LOOPS, schemas.POLL_LOOPS),
    }
    tables["request_log"] = (
        _generate_request_log(history + tables["responses"][0]),
        schemas.REQUEST_LOG,
    )
    for name, (rows, schema) in tables.items():
        shuffled = rng.sample(rows, len(rows))
        pq.write_table(
            make_arrow_table(shuffled, schema), output_dir / f"{name}.parquet"
        )


def _generate_polls(
    rng: random.Random, first_day: int, days: float
) -> list[tuple[int, datetime, int]]:
    """Generate (location ID, poll time, speed) tuples.

    Locations alternate between dense and sparse polling, and their speed sometimes gets stuck.
    """
    polls = []
    for location_id in POLLED_LOCATION_IDS:
        polled_at = at(day=first_day)
        speed = 60
        is_dense = False
        is_stuck = False
        end = polled_at + timedelta(days=days / 2 if location_id == 11 else days)
        while polled_at < end:
            polls.append((location_id, polled_at, 50 if location_id == 4 else speed))
            if rng.random() < (0.06 if is_dense else 0.3 if location_id == 1 else 0.03):
                is_dense = not is_dense
                is_stuck = rng.random() < 0.2
                if rng.random() < 0.5:
                    polled_at = polled_at.replace(
                        minute=0, second=0, microsecond=0
                    ) + timedelta(hours=1)
            polled_at += timedelta(
                seconds=rng.choice(_SHORT_GAPS if is_dense else _LONG_GAPS)
            )
            if not is_stuck and rng.random() < 0.4:
                speed = rng.choice(_SPEEDS)
    return rng.sample(polls, len(polls))


def _add_random_offset(
    rng: random.Random, timestamp: datetime, offsets_s: list[float]
) -> datetime:
    return timestamp + timedelta(seconds=rng.choice(offsets_s))


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)


def _generate_history(rng: random.Random) -> list[tuple]:
    return [
        (
            index - 50,
            location_id,
            polled_at,
            speed,
            rng.choice([60] * 20 + [None, 0, -1, 90]),
            rng.choice([0, 17, 20, 23, 24, 100, 9999]),
            rng.choice([None, -1, 0, 40, 41, 90, 900]),
            rng.choice(
                [None, float("nan"), -0.1, 0.0, 1e-30, 0.5, 0.7, 1.0, 1.0, 95.0]
            ),
            _add_random_offset(rng, polled_at, _DELAYS),
        )
        for index, (location_id, polled_at, speed) in enumerate(
            _generate_polls(rng, 0, 16)
        )
    ]


def _generate_responses(rng: random.Random, history: list[tuple]) -> list[tuple]:
    rows = []
    for base_id, (location_id, polled_at, speed) in enumerate(
        _generate_polls(rng, 16, 2)
    ):
        response_body = body(
            speed + rng.choice([0, 0, 0.25]), rng.choice([60, 60, 60, 0, -45])
        )
        rows.append(
            (
                1_000_000 + base_id,
                location_id,
                None if rng.random() < 0.05 else polled_at,
                rng.choice([200] * 8 + [None, 0, 204, 503]),
                rng.choice(EDGE_CASE_BODIES) if rng.random() < 0.2 else response_body,
                _add_random_offset(rng, polled_at, _DELAYS[:-1]),
            )
        )
    for base_id, location_id, polled_at, *_, landed_at in history[:60]:
        redelivered_at = _add_random_offset(
            rng, landed_at, [-1, 0, MICROSECOND_S, 200_000]
        )
        response_body = rng.choice([body(33.5), body(0, None), ""])
        rows.append(
            (
                base_id,
                location_id,
                rng.choice([polled_at, None]),
                200,
                response_body,
                redelivered_at,
            )
        )
    return rows


def _generate_request_log(requests: list[tuple]) -> list[tuple]:
    """Assign requests to poll loops, mostly loop 0. Some are omitted or get a null or unknown loop ID."""
    rng = random.Random(0)
    loop_ids = [0] * 12 + [1, 2, 2, 3, 4, 77, None]
    response_ids = sorted({response_id for response_id, *_ in requests} | {-999})
    return _add_duplicates(
        rng, [(n, rng.choice(loop_ids)) for n in response_ids if rng.random() < 0.95]
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    locations_by_id = {
        location_id: (name, f"{lat}, {lon}")
        for location_id, name, lat, lon in LOCATIONS
    }
    rows = []
    for location_id, polled_at, speed in _generate_polls(rng, 18, 1.2):
        location_name, coordinates = locations_by_id.get(
            location_id, ("Unlisted Road", "12.5, 12.5")
        )
        fields = {"coordinates": coordinates, "delay": rng.choice(_DELAYS[:-1])}
        if rng.random() < 0.2:
            fields |= rng.choice(EDGE_CASE_FIELDS)
        _, enqueued_at, key, payload = message(
            0, polled_at, speed, location_name, **fields
        )
        if rng.random() < 0.05:
            payload = rng.choice(
                [None, "", payload[:-1], payload + "x", json.dumps(payload)]
            )
        rows.append((enqueued_at, key, payload))
        if rng.random() < 0.2:
            rows.append(
                (_add_random_offset(rng, enqueued_at, [0, 60, 90_000]), None, payload)
            )
    return [
        (message_id, *row) for message_id, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    valid_lines = [
        '{:%Y-%m-%d %H:%M:%S},"{}","{}, {}",41.0,29'.format(
            at(day=-day), name.replace('"', '""'), lat, lon
        )
        for _, name, lat, lon in LOCATIONS
        for day in (1, 2)
    ]
    lines = (EDGE_CASE_LINES + valid_lines + [line + "\r" for line in valid_lines]) * 3
    return [
        (line_id, rng.choice("abc") + ".csv", line)
        for line_id, line in enumerate(lines)
    ]


def _generate_location_edits(rng: random.Random, history: list[tuple]) -> list[tuple]:
    edit_keys = [
        (location_id, _add_random_offset(rng, polled_at, [0, MICROSECOND_S]))
        for _, location_id, polled_at, *_ in history[:40]
    ]
    return [
        (
            edit_id,
            *rng.choice(edit_keys),
            rng.random() < 0.3,
            rng.choice([None, "Weir"]),
            1.5,
            None,
        )
        for edit_id in range(80)
    ]


def _generate_incidents(rng: random.Random, history: list[tuple]) -> list[tuple]:
    rows = []
    for incident_id, (_, location_id, polled_at, *_) in enumerate(history[:150]):
        started_at = _add_random_offset(
            rng,
            polled_at,
            [
                0,
                MICROSECOND_S,
                120,
                120 + MICROSECOND_S,
                -600,
                -600 - MICROSECOND_S,
                -1800,
                3600,
            ],
        )
        cleared_at = (
            None
            if rng.random() < 0.2
            else _add_random_offset(rng, started_at, [-5, 0, 600, 600, 90_000])
        )
        reported_at = _add_random_offset(
            rng, polled_at, [900, 900 + MICROSECOND_S, -300, -300 - MICROSECOND_S, 0]
        )
        kind = rng.choice([None, "", "  ", " Accident ", "BREAKDOWN", "\tother"])
        rows.append(
            (
                incident_id,
                None if incident_id < 9 else location_id,
                started_at,
                cleared_at,
                reported_at,
                kind,
                None,
            )
        )
    return rows
