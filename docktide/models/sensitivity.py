"""Sensitivity of bike turnover to temperature and precipitation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions.measures import is_wet


def fit_weather_coefficients(hourly_turnover: DataFrame) -> DataFrame:
    """Fit turnover = intercept + per_degree * temperature (Celsius) + wet_effect * wet per network.

    All stations share the same weather in a given hour, so hourly totals are sufficient. With a
    binary regressor, least squares has a closed-form solution: the slope is pooled over the dry and
    wet hours, each centred on its own means. The solution is unique if and only if both groups
    occur and the temperature varies within at least one; otherwise the coefficients are null.
    """
    valid_hours = hourly_turnover.filter(
        "temperature IS NOT NULL AND weather_code IS NOT NULL"
    )
    weather_window = Window.partitionBy("network_id", "wet")

    def compute_weighted_mean(total_expr: str) -> Column:
        return F.sum(F.expr(total_expr)).over(weather_window) / F.sum("stations").over(
            weather_window
        )

    group_stats = (
        valid_hours.withColumn("wet", is_wet())
        .withColumn("mean_x", compute_weighted_mean("temperature * stations"))
        .withColumn("mean_y", compute_weighted_mean("turnover"))
        .groupBy("network_id", "wet", "mean_x", "mean_y")
        .agg(
            F.sum("stations").alias("cases"),
            F.expr("sum(stations * pow(temperature - mean_x, 2)) AS xx"),
            F.expr(
                "sum((temperature - mean_x) * (turnover - stations * mean_y)) AS xy"
            ),
            F.expr("min(temperature) < max(temperature) AS varies"),
        )
    )
    slope = F.expr(
        "if(count(*) = 2 AND any(varies), try_divide(sum(xy), sum(xx)), NULL)"
    )

    def compute_intercept(wet: bool) -> Column:
        mean_x, mean_y = (
            F.expr(f"max(mean_{axis}) FILTER (WHERE wet = {wet})") for axis in "xy"
        )
        return mean_y - slope * mean_x

    return group_stats.groupBy("network_id").agg(
        F.sum("cases").alias("case_count"),
        compute_intercept(wet=False).alias("intercept"),
        slope.alias("per_degree"),
        (compute_intercept(wet=True) - compute_intercept(wet=False)).alias(
            "wet_effect"
        ),
    )
