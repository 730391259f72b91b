"""Baseline forecasts that need no training, used to benchmark the other models."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions.clock import HOURS_PER_DAY, from_epoch_hour
from docktide.operators.hourly_values import STATION_ORDER
from docktide.operators.series import bikes_at_offset
from docktide.sources.schemas import STATION_KEY


def compute_naive_errors(series: DataFrame, cutoff: datetime) -> DataFrame:
    """Evaluate the last-hour, last-day and hourly-mean forecasts per network from ``cutoff`` on."""
    is_past = F.col("hour_match") < cutoff
    hour_of_day_window = Window.partitionBy(
        *STATION_ORDER, F.pmod("hour", HOURS_PER_DAY)
    )
    predictions = {
        "last_hour": bikes_at_offset(-1),
        "last_day": bikes_at_offset(-HOURS_PER_DAY),
        "hour_mean": F.avg(F.when(is_past, F.col("bikes"))).over(hour_of_day_window),
    }
    errors = {
        name: (pred - F.col("bikes")).cast("double")
        for name, pred in predictions.items()
    }
    return (
        series.withColumns(errors)
        .filter(~is_past)
        .unpivot("network_id", list(errors), "method", "error")
        .filter("error IS NOT NULL")
        .groupBy("network_id", "method")
        .agg(
            F.count("*").alias("case_count"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
    )


def seasonal_smoothing(
    series: DataFrame, level_rate: float = 0.25, season_rate: float = 0.5
) -> DataFrame:
    """Apply exponential smoothing with additive daily seasonality to each station's series.

    Each step depends on the previous one, so a station's hourly values are aggregated in order.
    """

    def build_state(level: Column, season: Column, abs_error_sum: Column) -> Column:
        return F.struct(
            level.alias("level"), season.alias("season"), abs_error_sum.alias("missed")
        )

    def update_state(state: Column, value: Column) -> Column:
        index = F.pmod(value["hour"], HOURS_PER_DAY).cast("int")
        season = state["season"]
        error = value["bikes"] - (state["level"] + season[index])
        before = F.slice(season, 1, index)
        after = F.slice(season, index + 2, HOURS_PER_DAY)
        new_season = F.concat(
            before, F.array(season[index] + season_rate * error), after
        )
        return build_state(
            state["level"] + level_rate * error,
            new_season,
            state["missed"] + F.abs(error),
        )

    # The level is initialised to the first value, so the first update is a no-op.
    initial_state = build_state(
        F.expr("double(hours[0].bikes)"),
        F.array_repeat(F.lit(0.0), HOURS_PER_DAY),
        F.lit(0.0),
    )
    stations = series.groupBy(STATION_KEY).agg(
        F.count("*").alias("hour_count"),
        F.max("hour").alias("last"),
        F.sort_array(F.collect_list(F.struct("hour", "bikes"))).alias("hours"),
    )
    return stations.withColumn(
        "state", F.aggregate("hours", initial_state, update_state)
    ).select(
        *STATION_KEY,
        "hour_count",
        from_epoch_hour(F.col("last")).alias("last_hour"),
        "state.level",
        F.expr(
            f"state.level + state.season[pmod(last + 1, {HOURS_PER_DAY})] AS next_forecast"
        ),
        F.expr("try_divide(state.missed, hour_count - 1) AS mae"),
    )
