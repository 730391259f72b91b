"""Prediction intervals for next-hour forecasts, calibrated on held-out errors."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.models.next_hour import BikesModel
from docktide.session import checkpoint
from docktide.sources.schemas import STATION_KEY

# An hour of day with fewer calibration samples than this falls back to the overall quantile.
MIN_CALIBRATION_SAMPLES = 30


def forecast_with_intervals(
    timeline: DataFrame,
    cutoff: datetime,
    coverage: float = 0.8,
    calibration: timedelta = timedelta(days=1),
) -> DataFrame:
    """Forecast the hours from ``cutoff`` on, with the bounds ``low_bikes`` and ``high_bikes``.

    Uses split conformal prediction. The ``calibration`` period before the cutoff is held out from
    training, and errors are normalised by each station's *spread*, a quantile of its absolute
    training errors. The margin is the spread times the ``coverage`` quantile of the normalised
    calibration errors, computed per local hour since rush hours are harder to predict than nights.
    A new station's spread is the square root of its bike count, so every forecast gets an interval.
    """
    hour = F.col("hour_match")
    training_end = cutoff - calibration
    model = BikesModel.fit(timeline.filter(hour < training_end))
    forecasts = model.predict(timeline.filter("previous_bikes IS NOT NULL"))
    error = F.expr("abs(predicted_bikes - bikes)")
    spreads = checkpoint(
        forecasts.filter(hour < training_end)
        .groupBy(STATION_KEY)
        .agg(F.percentile_approx(error, coverage).alias("spread"))
    )
    # Counts are integers, so even a perfect model is off by a fraction of a bike.
    spread = F.coalesce("spread", F.sqrt("previous_bikes")) + 0.25
    held_out = (
        forecasts.filter(hour >= training_end)
        .join(spreads, STATION_KEY, "left")
        .withColumns(
            {"spread": spread, "local_hour": clock.hour_in(hour, clock.LOCAL_ZONE)}
        )
    )
    quantiles = _hourly_error_quantiles(
        held_out.filter(hour < cutoff), error / F.col("spread"), coverage
    )
    margin = F.col("spread") * F.lit(quantiles)[F.col("local_hour")]
    return held_out.filter(hour >= cutoff).select(
        *timeline.columns,
        "predicted_bikes",
        F.greatest(F.col("predicted_bikes") - margin, F.lit(0.0)).alias("low_bikes"),
        (F.col("predicted_bikes") + margin).alias("high_bikes"),
    )


def _hourly_error_quantiles(
    samples: DataFrame, error: Column, coverage: float
) -> list[float]:
    """Return the quantile of ``error`` for each of the 24 local hours, or 1s for empty input."""
    quantiles = samples.rollup("local_hour").agg(
        F.percentile_approx(error, coverage), F.count("*")
    )
    quantile_by_hour = {
        local_hour: quantile
        for local_hour, quantile, count in quantiles.collect()
        if local_hour is None or count >= MIN_CALIBRATION_SAMPLES
    }
    overall = quantile_by_hour.get(None, 1.0)
    return [
        quantile_by_hour.get(local_hour, overall)
        for local_hour in range(clock.HOURS_PER_DAY)
    ]
