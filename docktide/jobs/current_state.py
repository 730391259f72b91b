"""Tables holding the latest value per key. Upserts are idempotent and order-independent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.operators import stations
from docktide.operators.history_checks import with_utc_day
from docktide.operators.weather import get_latest_forecasts
from docktide.sources.folder_table import PartitionedTable
from docktide.sources.schemas import NETWORK_HOUR_KEY, STATION_KEY
from docktide.sources.warehouse import Warehouse

NETWORK_SHARDS = 16


def network_shard() -> Column:
    """Return a hash partition for undated tables, so upserting a few networks touches few rows."""
    return F.pmod(F.xxhash64("network_id"), NETWORK_SHARDS).cast("int")


def seed_station_status(readings: DataFrame, warehouse: Warehouse) -> PartitionedTable:
    """Upsert each station's latest stored reading into the station status table."""
    return _merge_readings(stations.get_latest_stored_readings(readings), warehouse)


def merge_station_status(status: DataFrame, warehouse: Warehouse) -> PartitionedTable:
    """Upsert landed status readings into the station status table, unless a newer one is stored."""
    return _merge_readings(stations.get_latest_landed_readings(status), warehouse)


def _merge_readings(
    latest_readings: DataFrame, warehouse: Warehouse
) -> PartitionedTable:
    updates = latest_readings.withColumn("shard", network_shard())
    table = warehouse.table("station_status", updates.schema, ["shard"], STATION_KEY)
    table.upsert(updates, version=stations.READING_ORDER)
    return table


def merge_hourly_weather(
    weather: DataFrame, codes: DataFrame, warehouse: Warehouse
) -> PartitionedTable:
    """Upsert forecast files into the hourly weather table, keeping the latest write per hour."""
    updates = with_utc_day(get_latest_forecasts(weather, codes))
    table = warehouse.table("hourly_weather", updates.schema, ["day"], NETWORK_HOUR_KEY)
    table.upsert(updates, version=["file_id"])
    return table
