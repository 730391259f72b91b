"""Builders for small synthetic test inputs. The defaults describe one valid run at noon UTC."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from docktide.sources import schemas
from docktide.sources.tables import Landed

NOON = datetime(2026, 8, 19, 12, tzinfo=UTC)
HOUR = timedelta(hours=1)
STAMP = "20260819T120000Z"


def arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Build a DataFrame from dicts or tuples. Fields missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(arrow_table(schema, records), schema)


def format_stamp(at: datetime) -> str:
    return f"{at:%Y%m%dT%H%M%S}Z"


def build_object_key(kind: str, at: datetime) -> str:
    return f"raw/{kind}/{at:year=%Y/month=%m/day=%d/hour=%H}/snapshot_{format_stamp(at)}.json"


def status_entry(station_id, bikes=5, docks=15) -> dict:
    flags = dict.fromkeys(("is_installed", "is_renting", "is_returning"), 1)
    counts = {"numBikesAvailable": bikes, "numDocksAvailable": docks}
    return {"station_id": station_id} | counts | flags


def info_entry(station_id, **overrides) -> dict:
    location = {"lat": 48.85, "lon": 2.35, "name": f"Place {station_id}"}
    return {"station_id": station_id, "capacity": 20} | location | overrides


def forecast_lists(day: str = "2026-08-19") -> dict:
    """Build a one-day hourly forecast in which each temperature equals the hour of its time label."""
    return {
        "time": [f"{day}T{hour:02}:00" for hour in range(24)],
        "temperature_2m": [float(hour) for hour in range(24)],
        "weather_code": [3] * 24,
    }


def write(kind: str, document: dict, at: datetime, **overrides) -> dict:
    """Build the record of one raw file write. By default, ``file_id`` increases with the run's timestamp."""
    file_metadata = {
        "file_id": int(at.timestamp()),
        "network_id": 1,
        "landed_at": at + HOUR,
    }
    return (
        {"kind": kind, "path": f"s3a://store/{build_object_key(kind, at)}"}
        | file_metadata
        | document
        | overrides
    )


def envelope(entries: list | None, collected_at: str | None) -> dict:
    return {
        "metadata": {"collected_at": collected_at, "record_count": len(entries or [])},
        "data": {"data": {"stations": entries}},
    }


def status(entries, at=NOON, collected_at=None, **overrides) -> dict:
    return write(
        "status", envelope(entries, collected_at or at.isoformat()), at, **overrides
    )


def info(entries, at=NOON, **overrides) -> dict:
    return write("info", envelope(entries, at.isoformat()), at, **overrides)


def weather(forecast=None, at=NOON, **overrides) -> dict:
    return write(
        "weather",
        {"hourly": forecast or forecast_lists(f"{at:%Y-%m-%d}")},
        at,
        **overrides,
    )


def run(at=NOON, bikes=5, **overrides) -> list[dict]:
    """Build the status, info and weather files of a run with two stations."""
    return [
        status([status_entry(1, bikes), status_entry(2, bikes)], at, **overrides),
        info([info_entry(1), info_entry(2)], at, **overrides),
        weather(None, at, **overrides),
    ]


def landed(spark: SparkSession, writes: list[dict]) -> Landed:
    return Landed.of(
        lambda kind: table(
            spark,
            schemas.SNAPSHOT_SCHEMAS[kind],
            [w for w in writes if w["kind"] == kind],
        )
    )


def save_as_files(store_root: Path, writes: list[dict]) -> list[str]:
    """Save each write's document as a JSON file under its object key and return the paths."""
    paths = [store_root / file["path"].removeprefix("s3a://store/") for file in writes]
    for file, path in zip(writes, paths):
        path.parent.mkdir(parents=True, exist_ok=True)
        fields = schemas.DOCUMENT_SCHEMAS[file["kind"]].names
        path.write_text(json.dumps({field: file[field] for field in fields}, indent=1))
    return [str(path) for path in paths]


def payload(kind: str, bikes=5) -> dict:
    if kind == "weather":
        return {"hourly": forecast_lists()}
    entry = status_entry(1, bikes) if kind == "status" else info_entry(1)
    return {"ttl": 60, "data": {"stations": [entry]}}


def response(response_id: int, kind: str, at=NOON, bikes=5, **overrides) -> dict:
    return {
        "response_id": response_id,
        "network_id": 1,
        "kind": kind,
        "logical_date": at.isoformat(),
        "fetched_at": at + HOUR,
        "http_status": 200,
        "body": json.dumps(payload(kind, bikes)),
    } | overrides


def responses(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, schemas.FEED_RESPONSES_SCHEMA, rows)


def reading(station_id=1, at=NOON, bikes=5, **overrides) -> dict:
    return {
        "network_id": 1,
        "hour_match": at.replace(minute=0, second=0),
        "num_bikes_available": bikes,
        "num_docks_available": 20 - bikes,
        **dict.fromkeys(("is_installed", "is_renting", "is_returning"), 1),
        "collected_at": at.isoformat(),
        **info_entry(station_id),
        "weather_code": 3,
        "temperature": 20.0,
        "weather_time": f"{at + 2 * HOUR:%Y-%m-%dT%H}:00",
        "weather_description": "Couvert",
        "snapshot_id": format_stamp(at),
    } | overrides


def readings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, schemas.READINGS_SCHEMA, rows)
