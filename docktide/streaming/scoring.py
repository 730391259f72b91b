"""Next-hour forecasts for status files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.models.next_hour import (
    PROFILE_FEATURES,
    BikesModel,
    build_station_timeline,
)
from docktide.models.profiles import hour_to_slot
from docktide.operators.stations import extract_observed_entries
from docktide.sources import schemas
from docktide.sources.folder_table import PartitionedTable
from docktide.sources.schemas import DATE, DOUBLE, INSTANT, INT, LONG
from docktide.sources.tables import spread
from docktide.sources.warehouse import Warehouse
from docktide.streaming.runner import process_available_batches

LIVE_MODEL = "live_next_hour"

FORECAST_SCHEMA = schemas.struct(
    file_id=LONG,
    position=INT,
    network_id=LONG,
    station_id=LONG,
    bikes=LONG,
    target_hour=INSTANT,
    predicted_bikes=DOUBLE,
)


def train_live_model(readings: DataFrame, warehouse: Warehouse) -> None:
    """Train and save a model without weather or prior-hour features, which a status file lacks."""
    model = BikesModel.fit(
        build_station_timeline(readings, with_weather=False), list(PROFILE_FEATURES)
    )
    model.save(warehouse.model_path(LIVE_MODEL))


def score_files(status: DataFrame, model: BikesModel) -> DataFrame:
    """Return a forecast for each valid status entry, using only the model and the entry's own file."""
    target_hour = clock.hours_after("observed_at", 1)
    null_feature = F.lit(None).cast("double")
    features = (
        extract_observed_entries(status)
        .filter("num_bikes_available >= 0")
        .withColumns(
            {
                "target_hour": target_hour,
                "slot": hour_to_slot(target_hour),
                "previous_bikes": F.col("num_bikes_available"),
                **dict.fromkeys(
                    ("earlier_bikes", "temperature", "weather_code"), null_feature
                ),
            }
        )
    )
    predictions = model.predict(features).withColumnRenamed("previous_bikes", "bikes")
    return predictions.select(FORECAST_SCHEMA.names)


def score_arrivals(status: DataFrame, warehouse: Warehouse) -> PartitionedTable:
    """Append the forecasts for each incoming file exactly once, using the latest saved model."""
    model = BikesModel.load(warehouse.spark, warehouse.model_path(LIVE_MODEL))
    table_schema = schemas.struct(FORECAST_SCHEMA, day=DATE)
    forecasts = warehouse.table("live_forecasts", table_schema, ["day"], ["file_id"])

    def process_batch(batch: DataFrame, _: int) -> None:
        predictions = score_files(spread(batch), model)
        forecasts.append_missing(
            predictions.withColumn("day", clock.date_in("target_hour", "UTC"))
        )

    process_available_batches(
        status, warehouse.stream_path("live_forecasts"), process_batch
    )
    return forecasts
