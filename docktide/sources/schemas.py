"""Explicit schemas. Inference would need an extra scan and let one bad file change a column type."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
INSTANT = TimestampType()

KINDS = ("status", "info", "weather")

# Station IDs and snapshot IDs are unique only within a network.
STATION_KEY = ["network_id", "station_id"]
SNAPSHOT_KEY = ["network_id", "snapshot_id"]
NETWORK_HOUR_KEY = ["network_id", "hour_match"]
NETWORK_DAY_KEY = ["network_id", "day"]

# Path to the stations array in a status or information document.
STATIONS_FIELD_PATH = "data.data.stations"


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(base_fields + [StructField(*field) for field in fields.items()])


def _envelope_schema(entry_schema: StructType) -> StructType:
    return struct(
        metadata=struct(collected_at=TEXT, record_count=LONG),
        data=struct(data=struct(stations=ArrayType(entry_schema))),
    )


STATUS_ENTRY_SCHEMA = struct(
    station_id=LONG,
    numBikesAvailable=LONG,
    numDocksAvailable=LONG,
    is_installed=LONG,
    is_renting=LONG,
    is_returning=LONG,
)

INFO_ENTRY_SCHEMA = struct(
    station_id=LONG, capacity=LONG, lat=DOUBLE, lon=DOUBLE, name=TEXT
)

HOURLY_FORECAST_SCHEMA = struct(
    time=ArrayType(TEXT), temperature_2m=ArrayType(DOUBLE), weather_code=ArrayType(LONG)
)

DOCUMENT_SCHEMAS = {
    "status": _envelope_schema(STATUS_ENTRY_SCHEMA),
    "info": _envelope_schema(INFO_ENTRY_SCHEMA),
    "weather": struct(hourly=HOURLY_FORECAST_SCHEMA),
}

FILE_WRITE_SCHEMA = struct(file_id=LONG, network_id=LONG, path=TEXT, landed_at=INSTANT)

SNAPSHOT_SCHEMAS = {
    kind: struct(FILE_WRITE_SCHEMA, schema) for kind, schema in DOCUMENT_SCHEMAS.items()
}

FEED_RESPONSES_SCHEMA = struct(
    response_id=LONG,
    network_id=LONG,
    kind=TEXT,
    logical_date=TEXT,
    fetched_at=INSTANT,
    http_status=INT,
    body=TEXT,
)

TRANSFORM_CALLS_SCHEMA = struct(
    call_id=LONG,
    network_id=LONG,
    started_at=INSTANT,
    status_path=TEXT,
    info_path=TEXT,
    weather_path=TEXT,
)

READINGS_SCHEMA = struct(
    network_id=LONG,
    hour_match=INSTANT,
    station_id=LONG,
    num_bikes_available=LONG,
    num_docks_available=LONG,
    is_installed=LONG,
    is_renting=LONG,
    is_returning=LONG,
    collected_at=TEXT,
    capacity=LONG,
    lat=DOUBLE,
    lon=DOUBLE,
    name=TEXT,
    weather_code=LONG,
    temperature=DOUBLE,
    weather_time=TEXT,
    weather_description=TEXT,
    snapshot_id=TEXT,
)

WEATHER_CODES_SCHEMA = struct(weather_code=LONG, weather_description=TEXT)

TABLE_SCHEMAS = {
    "feed_responses": FEED_RESPONSES_SCHEMA,
    "status_snapshots": SNAPSHOT_SCHEMAS["status"],
    "info_snapshots": SNAPSHOT_SCHEMAS["info"],
    "weather_snapshots": SNAPSHOT_SCHEMAS["weather"],
    "transform_calls": TRANSFORM_CALLS_SCHEMA,
    "processed_readings": READINGS_SCHEMA,
    "weather_codes": WEATHER_CODES_SCHEMA,
}
