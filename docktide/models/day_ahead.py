"""Multi-step forecasts from each station's profile and its latest bike count."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.models.profiles import fit_profiles, hour_to_slot, with_expected_values
from docktide.sources.schemas import STATION_KEY


def forecast_hours_from(
    series: DataFrame, cutoff: datetime, hours: int = 24, decay_factor: float = 0.5
) -> DataFrame:
    """Return ``predicted_bikes`` and ``station_mean`` per station for ``hours`` from ``cutoff``.

    The forecast is the station's profile mean plus its last deviation from the profile, which is
    multiplied by ``decay_factor`` for each elapsed hour. Only rows before ``cutoff`` are used.
    """
    history = series.filter(F.col("hour_match") < cutoff)
    profiles = fit_profiles(
        history.withColumn("slot", hour_to_slot("hour_match")), ["bikes"]
    )
    stations = history.groupBy(STATION_KEY).agg(
        F.avg("bikes").alias("station_mean"),
        F.max("hour_match").alias("last_hour"),
        F.max_by("bikes", "hour_match").alias("last_bikes"),
    )
    deviations = _with_expected_bikes(
        stations.join(profiles, STATION_KEY), "last_hour"
    ).withColumn("deviation", F.expr("least(last_bikes, ceiling) - usual_bikes"))
    steps = deviations.withColumn("step", F.expr(f"explode(sequence(0, {hours - 1}))"))
    targets = steps.withColumn(
        "hour_match", clock.hours_after(F.lit(cutoff), F.col("step"))
    )
    elapsed_hours = clock.to_epoch_hour("hour_match") - clock.to_epoch_hour("last_hour")
    prediction = F.col("usual_bikes") + F.col("deviation") * F.pow(
        decay_factor, elapsed_hours
    )
    return _with_expected_bikes(targets, "hour_match").select(
        *STATION_KEY,
        "hour_match",
        "station_mean",
        F.greatest(F.coalesce(prediction, "station_mean"), F.lit(0.0)).alias(
            "predicted_bikes"
        ),
    )


def _with_expected_bikes(df: DataFrame, hour_col: str) -> DataFrame:
    return with_expected_values(
        df.withColumn("slot", hour_to_slot(hour_col)), ["bikes"]
    )
