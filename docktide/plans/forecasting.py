"""Availability forecasting: features, baselines, models and bike rebalancing plans."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.models import (
    baselines,
    clustering,
    day_ahead,
    intervals,
    rebalancing,
    selection,
)
from docktide.models.next_hour import (
    BikesModel,
    StockoutModel,
    coming_hour_cases,
    hourly_readings,
    build_station_timeline,
)
from docktide.operators import series
from docktide.operators.history_checks import get_end_hour
from docktide.operators.hourly_values import station_hours
from docktide.partitioning import repartition_by_key
from docktide.sources.outputs import publish
from docktide.sources.schemas import STATION_KEY
from docktide.sources.tables import read_readings
from docktide.sources.warehouse import Warehouse

# Models are trained on the hours before the cutoff and evaluated on the remaining hours.
CUTOFF = datetime(2026, 10, 23, tzinfo=UTC)

# The serving model, and the evaluation model, which is trained only on data before the cutoff.
NEXT_HOUR_MODEL = "next_hour"
EVALUATION_MODEL = "next_hour_evaluation"

STATION_HOUR_KEY = [*STATION_KEY, "hour_match"]


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the training table: lag, calendar and weather features, and next-hour bike counts."""
    features = series.build_lag_features(read_readings(spark, data_dir))
    return publish(features, Warehouse.of(spark).table_path("forecast_features"))


def baseline_forecast_errors(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute per-network errors of three naive baselines, which any model must outperform."""
    return baselines.compute_naive_errors(
        station_hours(read_readings(spark, data_dir)), cutoff
    )


def smooth_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's rolling forecast and error by smoothing with daily seasonality."""
    readings = repartition_by_key(read_readings(spark, data_dir), STATION_KEY)
    return baselines.seasonal_smoothing(station_hours(readings))


def forecast_bikes_next_hour(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train and save the next-hour model, then reload it and forecast the held-out hours."""
    timeline = build_station_timeline(read_readings(spark, data_dir))
    is_train = F.col("hour_match") < cutoff
    model_root = Warehouse.of(spark).model_path(EVALUATION_MODEL)
    BikesModel.fit(timeline.filter(is_train)).save(model_root)
    test_set = timeline.filter(~is_train & F.isnotnull("previous_bikes"))
    forecasts = BikesModel.load(spark, model_root).predict(test_set)
    return forecasts.selectExpr(
        *STATION_HOUR_KEY, "previous_bikes", "bikes AS actual_bikes", "predicted_bikes"
    )


def forecast_next_hour_intervals(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast next-hour bike counts with 80% prediction intervals."""
    timeline = build_station_timeline(read_readings(spark, data_dir))
    return intervals.forecast_with_intervals(timeline, cutoff).selectExpr(
        *STATION_HOUR_KEY,
        "bikes AS actual_bikes",
        "predicted_bikes",
        "low_bikes",
        "high_bikes"
    )


def predict_stockout_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the stockout probability in each held-out hour for previously non-empty stations."""
    timeline = build_station_timeline(read_readings(spark, data_dir))
    is_train = F.col("hour_match") < cutoff
    model = StockoutModel.fit(timeline.filter(is_train))
    risks = model.predict(timeline.filter(~is_train).filter("previous_bikes > 0"))
    return risks.selectExpr(
        *STATION_HOUR_KEY, "previous_bikes", "bikes = 0 AS ran_empty", "risk"
    )


def forecast_bikes_day_ahead(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Publish each station's 24-hour forecast from the cutoff; return it joined to the actuals."""
    readings = read_readings(spark, data_dir)
    is_train = F.col("hour_match") < cutoff
    forecasts = publish(
        day_ahead.forecast_hours_from(station_hours(readings.filter(is_train)), cutoff),
        Warehouse.of(spark).table_path("day_ahead_forecasts"),
    )
    actuals = station_hours(readings.filter(~is_train))
    return forecasts.join(actuals, STATION_HOUR_KEY, "left").selectExpr(
        *STATION_HOUR_KEY, "bikes AS actual_bikes", "station_mean", "predicted_bikes"
    )


def select_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest next-hour models with and without weather, save the best, and return the scores."""
    timeline = build_station_timeline(read_readings(spark, data_dir))
    return selection.select_model(
        timeline, Warehouse.of(spark).model_path(NEXT_HOUR_MODEL)
    )


def forecast_coming_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each station's predicted bike count for the hour after its latest reading.

    Uses the latest saved model. If the warehouse has none, trains and saves one on the full history.
    """
    readings = read_readings(spark, data_dir)
    warehouse = Warehouse.of(spark)
    try:
        model = BikesModel.load(spark, warehouse.model_path(NEXT_HOUR_MODEL))
    except FileNotFoundError:
        timeline = build_station_timeline(readings)
        model, readings = BikesModel.fit(timeline), hourly_readings(timeline)
        model.save(warehouse.model_path(NEXT_HOUR_MODEL))
    forecasts = model.predict(coming_hour_cases(readings)).selectExpr(
        *STATION_KEY, "target_hour", "previous_bikes AS bikes", "predicted_bikes"
    )
    return publish(forecasts, warehouse.table_path("coming_hour_forecasts"))


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by daily occupancy pattern."""
    return clustering.cluster_occupancy_patterns(
        clustering.daily_occupancy_patterns(read_readings(spark, data_dir))
    )


def plan_rebalancing_moves(
    spark: SparkSession,
    data_dir: str,
    policy: rebalancing.RebalancingPolicy = rebalancing.RebalancingPolicy(),
) -> DataFrame:
    """Plan next-day moves per shift, from stations with a forecast surplus to ones with a deficit."""
    readings = read_readings(spark, data_dir)
    imbalances = rebalancing.forecast_imbalances(
        readings, get_end_hour(readings), policy
    )
    return rebalancing.match_moves(imbalances, policy.max_distance_m)
