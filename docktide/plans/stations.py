"""Station queries: current state, change history and proximity."""

from pyspark.sql import DataFrame, SparkSession

from docktide.jobs.current_state import merge_station_status, seed_station_status
from docktide.operators import proximity, stations
from docktide.sources.outputs import publish
from docktide.sources.schemas import STATION_KEY
from docktide.sources.tables import read_readings, read_table, spread
from docktide.sources.warehouse import Warehouse


def upsert_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed state from the history and upsert landed files; return each station's latest reading."""
    warehouse = Warehouse.of(spark)
    seed_station_status(read_readings(spark, data_dir), warehouse)
    table = merge_station_status(
        spread(read_table(spark, data_dir, "status_snapshots")), warehouse
    )
    return table.read().select(
        *STATION_KEY, "observed_at", *stations.COUNT_COLUMNS, "source"
    )


def station_info_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the versions of each station's info, with their validity ranges."""
    versions = stations.build_description_versions(
        read_table(spark, data_dir, "info_snapshots")
    )
    return publish(versions, Warehouse.of(spark).table_path("station_versions"))


def station_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stations added to or removed from the information feed between snapshots."""
    return stations.detect_roster_changes(read_table(spark, data_dir, "info_snapshots"))


def nearest_bike_when_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hour a station was empty, find the nearest one with a bike in walking distance."""
    return proximity.find_nearest_bikes(read_readings(spark, data_dir))


def station_walking_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations connected by short walks into zones of shared demand."""
    positions = proximity.station_positions(read_readings(spark, data_dir))
    return proximity.walking_zones(
        proximity.StationGrid(positions, proximity.WALKING_DISTANCE_M)
    )
