"""Generate a small, intentionally corrupt synthetic dataset dominated by edge-case values.

Keys have low cardinality and collide often, the data is skewed so one network holds half of the
rows, and runs span midnight and both daylight saving time transitions.
"""

import json
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from math import ceil, inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from docktide.sources.schemas import KINDS, TABLE_SCHEMAS
from tests import builders
from tests.builders import HOUR

NETWORKS = [7, 7, -1, 2**40]
STATIONS = [None, -5, 0, 1, 1, 1, 2, 3, 2**62]
COUNTS = [None, -1, 0, 0, 0, 0, 1, 2, 7, 7, 10**6]
FLAGS = [None, 0, 2, *[1] * 9]
NAMES = [None, "", "Caf\u00e9", "Cafe\u0301", " caf\u00e9 ", 'a "b"\n']
TEMPERATURES = [None, nan, inf, -inf, -0.1, 0.0, 4.5, 12.0, 12.0, 19.9]
CODES = [None, -1, 0, 3, 3, 42, 61, 61, 100]
POSITIONS = [
    *[(48.8501 + step * 0.0017, 2.35 + step**2 * 0.0003) for step in range(5)] * 3,
    *[
        (None, 2.35),
        (0.0, 0.0),
        (91.0, 0.0),
        (nan, nan),
        (-0.001, 179.999),
        (-0.002, -180.0),
    ],
]
TIME_FORMATS = [
    *["%Y-%m-%dT%H:%M:%S+00:00"] * 8,
    *["%Y-%m-%d", "%Y-%m-%d %H:%M", "%Y-%m-%dT%H:%MZ", "%Y-%m-%dT%H:%M:%S.25"],
    *["%Y-%m-%dT%H:%M+05:30", "%Y-%m-%d %H:%M:%S.000-01:00", "%Y-%m-%dT%H:%M:%S+02:00"],
    *[
        "%Y-%m-%dT%H",
        "%Y-02-30T%H:%M",
        "%Y-%m-%dT24:00",
        "%Y-%m-%dT%H:%M+0200",
        "",
        "soon",
    ],
]
INVALID_BODIES = [
    *[
        None,
        "",
        "<html>",
        '{"data": [1',
        "{} {}",
        "null",
        "[]",
        '"{}"',
        "{}",
        '{"Data": {}}',
    ],
    *[
        json.dumps({"data": build_section("stations"), "hourly": build_section("time")})
        for build_section in (
            lambda _: None,
            lambda _: {},
            lambda k: {k: "[1]"},
            lambda k: {k: []},
        )
    ],
]


def _hour_range(month: int, day: int, hour: int, count: int) -> list[datetime]:
    return [
        datetime(2026, month, day, hour, tzinfo=UTC) + step * HOUR
        for step in range(count)
    ]


STORED_HOURS = (
    _hour_range(10, 22, 0, 2) + _hour_range(10, 22, 21, 8) + _hour_range(10, 23, 22, 2)
)
RUN_HOURS = (
    _hour_range(3, 29, 0, 2) + _hour_range(10, 23, 22, 4) + _hour_range(10, 24, 23, 3)
)


def generate_tables(seed: int = 1) -> dict[str, pa.Table]:
    rng = Random(seed)
    rows_by_table = {
        f"{kind}_snapshots": list(_random_writes(rng, kind)) for kind in KINDS
    }
    rows_by_table["transform_calls"] = [
        _random_call(rng, call_id, rows_by_table) for call_id in range(120)
    ]
    responses = [_random_response(rng, response_id) for response_id in range(250)]
    rows_by_table["feed_responses"] = rng.sample(responses + responses[::5], 300)
    readings = [_random_reading(rng) for _ in range(500)]
    rows_by_table["processed_readings"] = readings + readings[::7]
    rows_by_table["weather_codes"] = [
        {"weather_code": code, "weather_description": "wet" if code > 50 else "dry"}
        for code in (0, 3, 61)
    ]
    return {
        name: builders.arrow_table(TABLE_SCHEMAS[name], rows_by_table[name])
        for name in TABLE_SCHEMAS
    }


def write_table_slices(
    tables: dict[str, pa.Table], data_dir: Path, part: int = 0, parts: int = 1
) -> None:
    """Split each table into ``parts`` contiguous slices and write slice ``part`` as a Parquet file.

    The ``weather_codes`` lookup table is static, so it is written in full with the first part.
    """
    for name, table in tables.items():
        slice_size = len(table) if name == "weather_codes" else ceil(len(table) / parts)
        path = data_dir / f"{name}.parquet" / f"part-{part}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table.slice(part * slice_size, slice_size), path)


def _random_timestamp(rng: Random, hours: list[datetime]) -> datetime:
    return rng.choice(hours) + timedelta(minutes=rng.choice([0, 0, 0, 40]))


def _random_time_string(rng: Random, timestamp: datetime) -> str:
    return timestamp.strftime(rng.choice(TIME_FORMATS))


def _random_entry(rng: Random, kind: str) -> dict:
    if kind == "status":
        entry = builders.status_entry(rng.choice(STATIONS), *rng.choices(COUNTS, k=2))
        return entry | {
            flag: rng.choice(FLAGS) for flag in entry if flag.startswith("is_")
        }
    lat, lon = rng.choice(POSITIONS)
    overrides = {
        "capacity": rng.choice(COUNTS),
        "lat": lat,
        "lon": lon,
        "name": rng.choice(NAMES),
    }
    return builders.info_entry(rng.choice(STATIONS), **rng.choice([overrides, {}]))


def _random_entries(rng: Random, kind: str) -> list | None:
    entries = [_random_entry(rng, kind) for _ in range(rng.randrange(1, 8))]
    return rng.choice([None, [], [None, *entries], *[entries] * 9])


def _random_forecast(rng: Random, timestamp: datetime, temperatures: list) -> dict:
    formats = [
        *["%Y-%m-%dT%H:00"] * 9,
        "%Y-%m-%dT%H:30",
        "%Y-%m-%d %H:00",
        "%Y-%m-%dT%H:60",
    ]
    time_strings = [
        (timestamp + step * HOUR).strftime(rng.choice(formats))
        for step in (0, 1, 2, 2, 3, 4)
    ]
    forecast = {
        "time": time_strings,
        "temperature_2m": rng.choices(temperatures, k=6),
        "weather_code": rng.choices(CODES, k=6),
    }
    field_to_corrupt = rng.choice(list(forecast))
    return forecast | {
        field_to_corrupt: rng.choice(
            [None, [], [None], *[forecast[field_to_corrupt]] * 12]
        )
    }


def _random_writes(rng: Random, kind: str) -> Iterator[dict]:
    stale_entries = [_random_entry(rng, kind) for _ in range(3)]
    for file_id in range(90):
        timestamp = _random_timestamp(rng, RUN_HOURS)
        network_id = rng.choice(NETWORKS)
        if kind == "weather":
            document = {"hourly": _random_forecast(rng, timestamp, TEMPERATURES)}
        else:
            is_stale = network_id != 7 and timestamp.day in (23, 24)
            entries = (
                rng.sample(stale_entries * 2, 6)
                if is_stale
                else _random_entries(rng, kind)
            )
            document = builders.envelope(entries, _random_time_string(rng, timestamp))
            document["metadata"]["record_count"] += rng.random() < 0.1
        overrides = {"file_id": file_id, "network_id": network_id}
        overrides["landed_at"] = timestamp + timedelta(
            minutes=rng.choice([0, 0, 60, 61, 3000])
        )
        if rng.random() < 0.08:
            overrides["path"] = f"s3a://store/{kind}.json"
        yield builders.write(
            kind, document if rng.random() < 0.95 else {}, timestamp, **overrides
        )


def _random_call(
    rng: Random, call_id: int, rows_by_table: dict[str, list[dict]]
) -> dict:
    paths = {
        f"{kind}_path": rng.choice(rows_by_table[f"{kind}_snapshots"])["path"].replace(
            "s3a", rng.choice(["s3", "s3a"])
        )
        for kind in KINDS
    }
    metadata = {
        "call_id": call_id,
        "network_id": rng.choice(NETWORKS),
        "started_at": RUN_HOURS[0],
    }
    return metadata | paths


def _random_response(rng: Random, response_id: int) -> dict:
    kind = rng.choice([*KINDS * 6, "Status"])
    timestamp = _random_timestamp(rng, RUN_HOURS[-4:])
    wrong_type_values = [None, "7", True, 1.5, 2**63, [1], {"a": 1}]
    if kind == "weather":
        payload = {
            "hourly": _random_forecast(
                rng, timestamp, [*wrong_type_values, 12, 12.5, -3, 0.25]
            )
        }
    else:
        entry = _random_entry(rng, kind)
        entry[rng.choice(list(entry))] = rng.choice(wrong_type_values)
        payload = {
            "data": {"stations": [entry, 5, *(_random_entries(rng, kind) or [])]}
        }
    body = json.dumps(payload, indent=rng.choice([None, "\t"])).replace("NaN", "null")
    return builders.response(
        response_id,
        kind,
        timestamp,
        network_id=rng.choice(NETWORKS),
        logical_date=rng.choice([None, *[_random_time_string(rng, timestamp)] * 9]),
        http_status=rng.choice([None, 304, 399, 400, 503, *[200] * 20]),
        body=rng.choice(INVALID_BODIES) if rng.random() < 0.25 else f" {body}\r\n",
    )


def _random_reading(rng: Random) -> dict:
    timestamp = _random_timestamp(rng, STORED_HOURS)
    lat, lon = rng.choice(POSITIONS)
    return builders.reading(
        rng.choice(STATIONS),
        timestamp,
        network_id=rng.choice(NETWORKS),
        collected_at=_random_time_string(rng, timestamp),
        num_bikes_available=rng.choice(COUNTS),
        num_docks_available=rng.choice(COUNTS),
        is_installed=rng.choice(FLAGS),
        is_renting=rng.choice(FLAGS),
        capacity=rng.choice([None, 0, 20]),
        lat=lat,
        lon=lon,
        weather_code=rng.choice(CODES[: 3 + timestamp.hour % 7]),
        temperature=rng.choice(TEMPERATURES),
        weather_time=rng.choice(
            [None, f"{timestamp:%Y-%m-%dT%H}:00" if timestamp.hour % 5 == 1 else None]
        ),
    )
