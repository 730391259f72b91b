"""Next-hour models of a station's bike count and stockout risk.

Station-specific statistics are stored in a profile table that is joined and never collected.
A single regression over all stations combines the profile with the latest count and the weather.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.measures import finite_or_null, is_wet
from docktide.models.profiles import fit_profiles, hour_to_slot, with_expected_values
from docktide.models.regression import NormalEquations, fit_logistic, linear_score
from docktide.operators.hourly_values import (
    STATION_ORDER,
    station_hours,
    filter_valid_readings,
)
from docktide.operators.ordering import max_row_per_key
from docktide.operators.series import bikes_at_offset
from docktide.operators.weather import weather_condition_columns
from docktide.partitioning import compute_task_count
from docktide.session import MAX_BUCKETS, checkpoint, materialize_by
from docktide.sources.filesystem import Location
from docktide.sources.outputs import find_latest_version, new_version_path
from docktide.sources.schemas import STATION_KEY

MEASURES = ("bikes", "change", "empty")

# Features are SQL expressions over a sample and its expected values. Nulls are filled with 0, so
# that the forecast for an unknown station is no change.
PROFILE_FEATURES = {"pull": "usual_bikes - previous_bikes", "drift": "usual_change"}
TREND_FEATURES = {"trend": "previous_bikes - earlier_bikes"}
WEATHER_FEATURES = {
    f"{weather}_{name}": f"{weather} * ({feature})"
    for weather in ("wet", "warmth")
    for name, feature in PROFILE_FEATURES.items()
}
BIKE_FEATURES = PROFILE_FEATURES | TREND_FEATURES | WEATHER_FEATURES
RISK_FEATURES = {
    "log_previous": "log1p(previous_bikes)",
    "log_usual": "log1p(coalesce(usual_bikes, previous_bikes))",
    "log_drifted": "log1p(greatest(previous_bikes + coalesce(usual_change, 0), 0))",
    "often_empty": "usual_empty",
    "is_wet": "wet",
    "is_warm": "warmth",
}


def build_station_timeline(readings: DataFrame, with_weather: bool = True) -> DataFrame:
    """Build one sample per station and hour with its ``MEASURES``, materialized for reuse.

    The result is bucketed by station, so fitting and applying profiles does not shuffle it.
    """
    weather = weather_condition_columns() if with_weather else {}
    num_buckets = min(
        compute_task_count(readings.sparkSession, readings.count()), MAX_BUCKETS
    )
    timeline = station_hours(
        readings.repartition(num_buckets, *STATION_KEY), **weather
    ).withColumns(
        {
            "slot": hour_to_slot("hour_match"),
            "previous_bikes": bikes_at_offset(-1),
            "earlier_bikes": bikes_at_offset(-2),
        }
    )
    null_weather = {
        name: F.lit(None).cast("double")
        for name in weather_condition_columns()
        if name not in weather
    }
    labels = {
        "change": F.expr("bikes - previous_bikes"),
        "empty": F.expr("int(bikes = 0)"),
    }
    bucketed = materialize_by(timeline.drop("hour"), STATION_KEY, num_buckets)
    return bucketed.withColumns(null_weather | labels)


def hourly_readings(timeline: DataFrame) -> DataFrame:
    """Convert a timeline to one reading per station and hour, preserving its bucketing."""
    return timeline.selectExpr(
        *STATION_KEY,
        "hour_match",
        "'' AS snapshot_id",
        "bikes AS num_bikes_available",
        *weather_condition_columns(),
    )


def coming_hour_cases(readings: DataFrame) -> DataFrame:
    """Build a sample for the hour after each station's latest, carrying the weather forward.

    Each task shuffles only its stations' last two hours. That saves little when a split holds few
    hours of many stations, whereas input from ``hourly_readings`` needs no shuffle at all.
    """
    recency = F.dense_rank().over(
        Window.partitionBy(STATION_ORDER).orderBy(F.desc("hour_match"))
    )
    recent = (
        filter_valid_readings(readings)
        .withColumn("recency", recency)
        .filter("recency <= 2")
    )
    hourly = station_hours(recent, **weather_condition_columns()).withColumn(
        "earlier_bikes", bikes_at_offset(-1)
    )
    target_hour = clock.hours_after("hour_match", 1)
    return max_row_per_key(hourly, STATION_KEY, ["hour"]).select(
        *STATION_KEY,
        target_hour.alias("target_hour"),
        hour_to_slot(target_hour).alias("slot"),
        "earlier_bikes",
        F.col("bikes").alias("previous_bikes"),
        "temperature",
        "weather_code",
    )


def with_features(
    samples: DataFrame, profiles: DataFrame, training: bool = False
) -> DataFrame:
    """Add all feature columns, using only calendar and weather data from the target hour."""
    weather = {
        "wet": is_wet().cast("int"),
        "warmth": 2 * F.tanh((finite_or_null("temperature") - 10) / 20),
    }
    features = {
        name: F.expr(f"coalesce(double({feature}), 0)")
        for name, feature in (BIKE_FEATURES | RISK_FEATURES).items()
    }
    joined = samples.join(profiles, STATION_KEY, "left")
    enriched = with_expected_values(joined, MEASURES, leave_own_out=training)
    return enriched.withColumns(weather).withColumns(features)


def build_change_equations(timeline: DataFrame, profiles: DataFrame) -> NormalEquations:
    """Build normal equations for the hourly change in bikes, given the same timeline's profiles.

    A change larger than the station's typical maximum count is likely a feed error. Such rows are
    downweighted so that no single outlier, however extreme, can distort the fit.
    """
    samples = with_features(
        timeline.filter("change IS NOT NULL"), profiles, training=True
    )
    typical_max = F.col("ceiling") / 2
    magnitude = F.greatest(typical_max, *map(F.abs, ["change", *BIKE_FEATURES]))
    weighted = samples.withColumn("weight", F.pow(typical_max / magnitude, 2))
    return NormalEquations.of(weighted, list(BIKE_FEATURES), "change", "weight")


def predicted_bikes(weights: Mapping[str, float]) -> Column:
    """Add the predicted change to the previous count, clipped at 0. Requires the feature columns."""
    return F.greatest(F.col("previous_bikes") + linear_score(weights), F.lit(0.0))


@dataclass(frozen=True)
class NextHourModel:
    """Base model holding station profiles and one weight per feature.

    An input sample has the station key, the ``slot`` of the target hour and ``previous_bikes``,
    plus the nullable columns ``earlier_bikes``, ``temperature`` and ``weather_code``.
    """

    profiles: DataFrame
    weights: Mapping[str, float]

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Self:
        """Load the latest model version saved under ``root``."""
        version = Location(spark, find_latest_version(spark, root))
        weights = json.loads("".join((version / "weights.json").read_lines()))
        return cls(spark.read.parquet((version / "profiles").path), weights)

    def save(self, root: str) -> None:
        """Save a new version under ``root``. It becomes the latest only once it is complete."""
        version = Location(self.profiles.sparkSession, new_version_path(root))
        self.profiles.write.parquet((version / "profiles").path)
        (version / "weights.json").write_lines([json.dumps(self.weights, indent=2)])
        (version / "_SUCCESS").write_lines([])

    def _with_score(self, samples: DataFrame, score: Column) -> DataFrame:
        return with_features(samples, self.profiles).select(*samples.columns, score)


class BikesModel(NextHourModel):
    """Least-squares regression on the hourly change in bike count."""

    @classmethod
    def fit(
        cls, timeline: DataFrame, features: Sequence[str] = tuple(BIKE_FEATURES)
    ) -> Self:
        profiles = checkpoint(fit_profiles(timeline, MEASURES))
        return cls(profiles, build_change_equations(timeline, profiles).solve(features))

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add ``predicted_bikes``."""
        return self._with_score(
            samples, predicted_bikes(self.weights).alias("predicted_bikes")
        )


class StockoutModel(NextHourModel):
    """Logistic regression on stockouts, for stations that had a bike in the previous hour."""

    @classmethod
    def fit(cls, timeline: DataFrame) -> Self:
        # The estimator plans its input several times. Bucket like the timeline to avoid shuffles.
        fitted = fit_profiles(timeline, MEASURES)
        num_buckets = max(fitted.rdd.getNumPartitions(), 1)
        profiles = materialize_by(fitted, STATION_KEY, num_buckets).hint("merge")
        samples = with_features(
            timeline.filter("previous_bikes > 0"), profiles, training=True
        )
        return cls(profiles, fit_logistic(samples, list(RISK_FEATURES), "empty"))

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add ``risk``, the probability of a stockout."""
        return self._with_score(
            samples, (1 / (1 + F.exp(-linear_score(self.weights)))).alias("risk")
        )
