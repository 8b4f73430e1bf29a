"""Generate a small random city dataset with far more edge cases than real data.

All data is synthetic, including the deliberately malformed CSV lines and payloads.
Measures are multiples of 0.25, so that sums and ties are exact in every engine.
"""

import csv
import io
import json
import random
from datetime import UTC
from pathlib import Path

from lanewise import schemas
from lanewise.functions.payloads import wire_name
from tests.builders import at, make_raw_message, make_observation, write_parquet

# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_IDS = ["", " ", "A", "a", "é", 'yard "7", gate=b\\c', "～", "\U0001f697"]
LANES = ["hot_0"] * 6 + [
    "hot_1",
    "r1_0",
    "r1_1",
    "-r1_0",
    "r2_10",
    "r2_1_0",
    "r3",
    "_0",
    *EDGE_CASE_IDS,
]
LOCATIONS = ["1_2"] * 8 + ["0_0", "-1_2", *EDGE_CASE_IDS]
INVALID_NUMBERS = [
    "",
    "n/a",
    "NaN",
    "Infinity",
    "12,5",
    "1d",
    "0x10",
    "1e999",
    "-",
    "1 2",
]

# Junction coordinates, including points on the boundary of the monitored area and the origin.
COORDINATES = [
    (21.905, 43.32),
    (21.91, 43.325),
    (21.9, 43.32),
    (21.9003, 43.3201),
    (21.86, 43.27),
    (0.0, 0.0),
]


def _random_quarter_multiple(rng: random.Random, low: int, high: int) -> float:
    return rng.randint(4 * low, 4 * high) / 4


def _generate_trip(rng: random.Random, vehicle: str) -> list[dict]:
    second, (x, y), lane = (
        rng.choice([290, 3570, 7480]) + rng.randrange(12),
        rng.choice(COORDINATES),
        "hot_0",
    )
    attributes = {
        "type": rng.choice(["car", "bus", ""]),
        "eclass": rng.choice(["petrol", "Petrol", "electric"]),
    }
    speed, rows = 0.0, []
    for _ in range(rng.choice([1, 2, 40, 70])):
        lane = rng.choice(LANES) if rng.random() < 0.25 else lane
        speed = (
            rng.choice([0.0, 0.0, 0.1, 0.25, 5.0, 9.5, 20.0])
            if rng.random() < 0.3
            else speed
        )
        if speed:
            x = round(x + rng.randint(-6, 6) * 2e-5, 6)
            y = round(y + rng.randint(-4, 4) * 2e-5, 6)
        measures = {
            name: _random_quarter_multiple(rng, 0, 3)
            for name in ("angle", "distance", "odometer", "poslat", "slope")
        }
        measures |= {
            name: _random_quarter_multiple(rng, -1, 9)
            for name in ("co", "hc", "nox", "pmx", "electricity", "fuel")
        }
        measures |= {
            "x": x,
            "y": y,
            "lane": lane,
            "speed": speed,
            "pos": rng.choice([0.0, -0.0, 24.75, 25.0, 80.0]),
        }
        measures |= {
            "acceleration": rng.choice([-4.0, -3.0, -0.5, 0.0, 0.5, 2.0]),
            "signals": rng.choice([0, 8]),
        }
        measures |= {
            "co2": rng.choice([0.0, 2630.0, 4930.0]),
            "noise": _random_quarter_multiple(rng, 50, 60),
            **attributes,
        }
        measures |= {
            "waiting": _random_quarter_multiple(rng, 0, 1),
            "route": 'via "a", b',
            "sim_hour": float(second // 3600),
        }
        rows.append(
            make_observation(
                vehicle,
                second,
                **{
                    name: value
                    for name, value in measures.items()
                    if rng.random() > 0.04
                },
            )
        )
        second += rng.choice([1] * 20 + [2, 10, 11])
    return rows


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order, with 10% duplicated and one row repeated to make up about a third."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[5]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _stringify_row(rng: random.Random, row: dict) -> dict:
    def format_value(value):
        if not isinstance(value, int | float):
            return value
        return rng.choice(
            [str(value)] * 60
            + [f" {value} ", f"{value:+}", f"{value:.9e}", rng.choice(INVALID_NUMBERS)]
        )

    return {name: format_value(row.get(name)) for name in schemas.READING_COLUMNS}


def _generate_csv_line(rng: random.Random, row: dict) -> str:
    fields = [row.get(name) for name in schemas.OBSERVATIONS.names]
    if rng.random() < 0.3:
        fields[rng.choice([0, 4, 9, 11, 26])] = rng.choice(
            [*INVALID_NUMBERS, " 7 ", "1.0", "3000000000", "2.95e2"]
        )
    buffer = io.StringIO()
    csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        lineterminator="",
    ).writerow(fields)
    line = buffer.getvalue()
    malformed_lines = [
        "",
        " ",
        f"{line},",
        line[:60],
        f'"{line}',
        ",".join(schemas.OBSERVATIONS.names),
    ]
    return rng.choice([line] * 20 + [line.replace("car", 'c"ar'), *malformed_lines])


def _generate_payload(rng: random.Random, reading: dict) -> str | None:
    fields = {
        wire_name(name): value for name, value in reading.items() if rng.random() > 0.02
    }
    if rng.random() < 0.05:
        fields |= {
            "vehicle_speed": 7.5,
            "location_id": 12,
            "vehicle_co2": "1",
            "extra": {"nested": [1]},
        }
    payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    malformed_payloads = [
        None,
        "",
        "null",
        "{}",
        f"[{payload}]",
        payload[:-9],
        f"{payload} x",
        payload.replace('"', "'"),
    ]
    return rng.choice([payload] * 100 + [f" {payload}\n", *malformed_payloads])


def _generate_messages(rng: random.Random, readings: list[dict]) -> list[dict]:
    """Generate four minutes of time-ordered messages, with some arriving late and 10% resent at the end."""
    ordered_readings = sorted(
        readings, key=lambda row: row["timestep_time"] + rng.choice([0] * 9 + [40])
    )
    ordered_readings += rng.sample(ordered_readings, len(ordered_readings) // 10)
    delays = [0] * 30 + [0.5, 10, 30, 31, 150]
    return [
        make_raw_message(
            3 * index,
            index * 240 // len(ordered_readings) - rng.choice(delays),
            _generate_payload(rng, _stringify_row(rng, row)),
        )
        for index, row in enumerate(ordered_readings)
    ]


def _generate_queues(rng: random.Random) -> list[dict]:
    """Generate mostly stationary vehicles, positioned exactly at and just beyond the queue distance threshold."""
    measure_choices = {
        "pos": [-21.0, 0.0, 7.0, 20.0, 20.25, 40.0, 60.0, None],
        "speed": [0.0, 0.0, 0.0, 0.1],
    }
    lanes = ["hot_0", "hot_0", "hot_1", "r1_0", "r3", ""]
    return [
        make_observation(
            f"v{number}",
            second,
            lane=rng.choice(lanes),
            **{name: rng.choice(values) for name, values in measure_choices.items()},
        )
        for number in range(25)
        for second in rng.sample(range(30), 25)
    ]


def write_edge_case_dataset(folder: Path, seed: int = 7) -> None:
    """Generate all tables and write them to `folder` as Parquet."""
    rng = random.Random(seed)
    rows = [
        row
        for vehicle in [*EDGE_CASE_IDS, *(f"v{number}" for number in range(45))]
        for row in _generate_trip(rng, vehicle)
    ]
    null_id_rows = [
        make_observation(None, second, sim_hour=0.0, lane="hot_0", speed=1.0)
        for second in (300, 301)
    ]
    readings = [{**row, "location_id": rng.choice([*LOCATIONS, None])} for row in rows]
    updated_rows = [
        {**row, "vehicle_speed": _random_quarter_multiple(rng, 0, 9)}
        for row in rng.choices(rows[:150], k=400)
    ]
    tables = {
        "observations": _with_duplicates(rng, rows[50:] + null_id_rows),
        "motion_export": _with_duplicates(
            rng, rng.sample(rows, len(rows) * 9 // 10) + null_id_rows
        ),
        "emission_export": _with_duplicates(
            rng, rng.sample(rows[100:], len(rows) * 8 // 10) + null_id_rows
        ),
        "readings": _with_duplicates(
            rng, [_stringify_row(rng, row) for row in readings]
        ),
        "labelled_readings": _with_duplicates(
            rng,
            [
                {**row, "pollution_index": rng.choice([0, 0, 1, 1, 2, 9, None])}
                for row in readings
            ],
        ),
        "messages": _generate_messages(rng, readings),
        "observation_lines": [
            {
                "file_id": n % 7,
                "line_no": n + 1,
                "arrived_at": at(n % 7 % 3).replace(tzinfo=UTC),
                "line_text": line,
            }
            for n, line in enumerate(
                _generate_csv_line(rng, row) for row in updated_rows
            )
        ],
        "area_requests": [
            {
                "request_id": number,
                **dict(
                    zip(
                        ["center_x", "center_y"],
                        rng.choice([*COORDINATES, (21.91, 43.32), (-30.5, 1.0)]),
                    )
                ),
                "area_size": rng.choice(
                    ["SMALL", "MEDIUM", "LARGE", "ENORMOUS", "large", " LARGE", None]
                ),
                "period_start": rng.choice([None, 300.0, 3600.0]),
                "period_length": rng.choice([None, -5.0, 0.0, 20.0, 7200.0]),
            }
            for number in range(60)
        ],
    }
    tables["rush_tracks"] = _with_duplicates(rng, _generate_queues(rng))
    tables["trip_ends"] = [
        {
            "end_offset": n,
            "sent_at": at(rng.randrange(260)).replace(tzinfo=UTC),
            "vehicle_id": vehicle,
        }
        for n, vehicle in enumerate(
            rng.choices(
                [None, "unknown", *EDGE_CASE_IDS, *(f"v{n}" for n in range(30))], k=45
            )
        )
    ]
    for row in rows:
        row["vehicle_signals"] = rng.choice([None, 0, 1, 2, 8, 9, 10])
    for name, table in tables.items():
        write_parquet(folder / f"{name}.parquet", table, schemas.TABLES[name])
