"""Generate a small snapshot of all tables, consisting mostly of edge cases. All values are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from platebook import schemas
from platebook.queries.days import calendar_columns_sql
from tests.support import make_arrow_table, at

PLATES = {
    1: "51A-12345",
    2: "51a-12345 ",
    3: "30E-67890",
    5: "",
    6: None,
    7: "  ",
    8: "29Á-00001",
    9: " 29A-00001",
    11: "77C-55555",
    12: "77C-55556",
}
LOCATIONS = {
    1: "GATE-Â",
    2: "GATE-B",
    3: "gate-b",
    4: None,
    5: "",
    6: "GATE-C",
    7: "GATE-D",
}

RAW_PLATES = [
    *PLATES.values(),
    "29Á-00001",
    "51A-1234",
    "51A-12346",
    "new-1",
    "NEW-1 ",
    "x/y",
    "J" * 300,
]
RAW_LOCATIONS = [*LOCATIONS.values(), "gate-â ", "Ramp-Ư", "RAMP-U", "%_\\"]
AREAS = [None, "", " ", "NULL", "\\N", 'a "b", c', "line\nbreak", "🚧"]

# Timestamps on a job's window, cutoff or day boundary. In New York, DST skips 02:00 to 03:00 on 10 March.
FACT_TIMESTAMPS = [
    at(text)
    for text in (
        "2024-01-15 00:00:00",
        "2024-03-10 02:30:00",
        "2024-04-15 12:00:00",
        "2024-05-01 08:00:00",
        "2024-07-01 00:00:00",
        "2024-07-30 10:00:00",
        "2024-07-31 00:00:00",
        "2024-08-01 10:00:00",
        "2024-08-02 10:00:00",
    )
]
RAW_TIMESTAMPS = [
    at("1969-12-31 23:50:00"),
    at("2024-03-10 02:30:00"),
    at("2024-12-01"),
    at("2025-01-10"),
]
OFFSETS = [
    -1800,
    -60,
    -1,
    0,
    0,
    0,
    5,
    10,
    11,
    60,
    61,
    300,
    1800,
    1861,
    3599,
    3600,
    21600,
    25201,
]

RUNS = [
    (1, 1, "SU", 1, 40, None, None),
    (2, 2, "SU", 1, 400, 20240114, 20240415),
    (3, 1, "ER", 41, 90, None, None),
    (4, 3, "SU", None, None, None, None),
    (5, 1, "SU", 90, 41, None, None),
    (6, 1, "SU", 41, 120, None, None),
    (7, 2, "PS", 5, 2_000_000, 20240731, 20240802),
    (8, 1, "TR1", 121, None, None, None),
    (9, 3, "su", 1, 9, 20240701, 20240802),
    (10, 2, "SU", None, 9, 20240801, 20250101),
]
UNKNOWN_RUN = 11


def write_odd_snapshot(output_dir: Path) -> None:
    rng = random.Random(7)
    calendar = _generate_calendar()
    captures = _generate_captures(rng)
    tables = {
        schemas.CALENDAR: calendar,
        schemas.PLATES: PLATES.items(),
        schemas.LOCATIONS: LOCATIONS.items(),
        schemas.LEDGER: [
            (*run, at("2024-07-27") + timedelta(days=run[0]), at("2024-08-03"))
            for run in RUNS
        ],
        schemas.RAW_LOGS: _generate_raw_logs(rng),
        schemas.FACTS: _generate_facts(rng, {row[0] for row in calendar}),
        schemas.DAILY: _generate_summary(
            rng, [(20240731, date(2024, 7, 31)), (20240801, None), (20240310, None)]
        ),
        schemas.MONTHLY: _generate_summary(
            rng, [("2024-07", 2024, 7), ("2023-12", None, 12), (None, 2024, 8)]
        ),
        schemas.CAPTURES: captures,
        schemas.CAPTURE_FILES: _files(rng),
        schemas.CAPTURE_LINES: _generate_capture_lines(captures),
    }
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table.schema, rows), output_dir / f"{table.name}.parquet"
        )


def _generate_calendar() -> list[tuple]:
    """Generate calendar rows around the test timestamps, omitting 1 May, with one duplicate date and one null date."""
    days = {
        (timestamp + timedelta(days=offset)).date()
        for timestamp in FACT_TIMESTAMPS + RAW_TIMESTAMPS[:3]
        for offset in (-1, 0)
    }
    date_literals = ", ".join(
        f"DATE '{day}'" for day in sorted(days - {date(2024, 5, 1)})
    )
    rows = duckdb.sql(
        f"FROM {calendar_columns_sql(f'SELECT unnest([{date_literals}]) AS day')}"
    ).fetchall()
    rows = [(row[0], None, *row[2:]) if row[0] == 20240801 else row for row in rows]
    return [*rows, (7, *next(row[1:] for row in rows if row[0] == 20241201))]


def _random_timestamp(rng: random.Random, base_timestamps: list[datetime]) -> datetime:
    return rng.choice(base_timestamps) + timedelta(seconds=rng.choice(OFFSETS))


def _random_image_name(rng: random.Random) -> str:
    return rng.choice(["", f"{rng.randrange(150)}.jpg"])


def _generate_raw_logs(rng: random.Random) -> list[tuple]:
    log_ids = [*range(0, 400, 2), 2**40]
    plates = RAW_PLATES + [PLATES[1]] * 15
    rows = [
        (
            log_id,
            rng.choice(plates),
            rng.choice(RAW_LOCATIONS),
            _random_image_name(rng),
            rng.choice(AREAS),
        )
        + (_random_timestamp(rng, RAW_TIMESTAMPS),)
        for log_id in log_ids
    ]
    return rows + [(row[0] + 1, *row[1:]) for row in rows[::10]]


def _generate_facts(rng: random.Random, date_keys: set[int]) -> list[tuple]:
    rows = []
    for _ in range(1500):
        captured_at = _random_timestamp(rng, FACT_TIMESTAMPS)
        date_key = int(f"{captured_at:%Y%m%d}")
        rows.append(
            (
                captured_at,
                rng.randrange(1200),
                _random_image_name(rng),
                rng.choice(AREAS),
                rng.choice(
                    [date_key if date_key in date_keys else -100] * 20
                    + [-100, 20991231]
                ),
                rng.choice([*PLATES, 1, 1, 1, 11, 12, -100, 999]),
                rng.choice([*LOCATIONS, 1, 1, 1, 2, 2, -100, 999]),
                rng.choice([1, 1, 3, 5, 6, 6, 8, UNKNOWN_RUN]),
                rng.choice([True] * 8 + [False, None]),
            )
        )
    return rows + rows[::15]


def _generate_summary(rng: random.Random, periods: list[tuple]) -> list[tuple]:
    rows = []
    for _ in range(60):
        plate_key = rng.choice([*PLATES, -100])
        group_key = (
            *rng.choice(periods),
            plate_key,
            PLATES.get(plate_key),
            rng.choice([1, 2, -100]),
        )
        audit_values = (
            at("2024-03-10 02:30:00"),
            rng.choice([2, 4, 7, 9]),
            rng.choice([True, True, False, None]),
        )
        rows.append((*group_key, rng.randrange(4), *audit_values))
    return rows + rows[::7]


def _generate_captures(rng: random.Random) -> list[tuple]:
    timestamps = [
        at("2025-01-09 16:59:59.999"),
        at("2025-01-09 17:00:00"),
        at("2024-03-09 19:30:00.5"),
    ]
    rows = [
        (f"c{i}", rng.choice(RAW_PLATES), rng.choice(AREAS), rng.choice(RAW_LOCATIONS))
        + (
            rng.choice(
                [None, *(timestamp.replace(tzinfo=UTC) for timestamp in timestamps)]
            ),
        )
        for i in range(40)
    ]
    return rows + rows[::6]


def _files(rng: random.Random) -> list[tuple]:
    path_parts = {
        (
            f"c{rng.randrange(25, 45)}",
            rng.choice([1, 2, 10]),
            rng.choice(["jpg", "png"]),
        )
        for _ in range(50)
    }
    base_upload_time = at("2025-01-10").replace(tzinfo=UTC)
    return [
        (
            f"{capture_id}/{seq}.{extension}",
            capture_id,
            seq,
            base_upload_time + timedelta(hours=rng.randrange(99)),
        )
        + (rng.randbytes(rng.randrange(4)),)
        for capture_id, seq, extension in sorted(path_parts)
    ]


def _generate_capture_lines(captures: list[tuple]) -> list[tuple]:
    bodies = [
        json.dumps(
            {
                "plate": plate,
                "area": area,
                "location": location,
                "received_at": received_at and received_at.isoformat(),
            }
        )
        for _, plate, area, location, received_at in captures
    ]
    bodies += [
        None,
        "",
        "[1]",
        "{}",
        bodies[0][:-1],
        '{"plate": 5, "received_at": "soon"}',
        '{"plate": 5}',
    ]
    return [(i, f"spool-{i % 3}.jsonl", body) for i, body in enumerate(bodies)]
