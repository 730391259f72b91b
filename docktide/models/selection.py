"""Next-hour model selection by backtesting over rolling cutoffs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.models import next_hour
from docktide.models.next_hour import (
    MEASURES,
    PROFILE_FEATURES,
    TREND_FEATURES,
    WEATHER_FEATURES,
)
from docktide.models.profiles import fit_profiles
from docktide.operators.history_checks import get_end_hour
from docktide.session import checkpoint
from docktide.sources.tables import union_all

CANDIDATE_FEATURE_SETS = {
    "trend": [*TREND_FEATURES],
    "profile": [*PROFILE_FEATURES],
    "profile_trend": [*PROFILE_FEATURES, *TREND_FEATURES],
    "profile_weather": [*PROFILE_FEATURES, *WEATHER_FEATURES],
    "profile_trend_weather": [*PROFILE_FEATURES, *TREND_FEATURES, *WEATHER_FEATURES],
}


def backtest(timeline: DataFrame, cutoff: datetime, horizon: timedelta) -> DataFrame:
    """Fit every candidate on the hours before ``cutoff`` and evaluate it on the next ``horizon``.

    ``baseline_mae`` is the error of a no-change forecast on the same samples.
    """
    hour = F.col("hour_match")
    train = timeline.filter(hour < cutoff)
    held_out = timeline.filter(
        (hour >= cutoff) & (hour < cutoff + horizon) & F.isnotnull("change")
    )
    profiles = checkpoint(fit_profiles(train, MEASURES))
    equations = next_hour.build_change_equations(train, profiles)
    errors = next_hour.with_features(held_out, profiles).select(
        "change",
        *(
            (
                next_hour.predicted_bikes(equations.solve(features)) - F.col("bikes")
            ).alias(name)
            for name, features in CANDIDATE_FEATURE_SETS.items()
        ),
    )
    weather_models = [
        name
        for name, features in CANDIDATE_FEATURE_SETS.items()
        if WEATHER_FEATURES.keys() & features
    ]
    return (
        errors.unpivot("change", list(CANDIDATE_FEATURE_SETS), "model", "error")
        .groupBy("model")
        .agg(
            F.col("model").isin(weather_models).alias("uses_weather"),
            F.lit(cutoff).alias("cutoff"),
            F.count("*").alias("case_count"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr("avg(abs(change)) AS baseline_mae"),
        )
    )


def select_model(
    timeline: DataFrame,
    model_root: str,
    folds: int = 3,
    horizon: timedelta = timedelta(hours=16),
) -> DataFrame:
    """Backtest the last ``folds`` horizons, refit the best candidate on all data and save it.

    Returns the scores for each candidate and cutoff, with the candidate's ``overall_mae`` and
    whether it was ``selected``. The default folds cover each hour of the day equally often.
    With no test samples, the result is empty and the previously saved model remains the latest.
    """
    end = get_end_hour(timeline)
    fold_scores = [
        backtest(timeline, end - fold * horizon, horizon)
        for fold in range(1, folds + 1)
    ]
    scores = checkpoint(union_all(fold_scores))
    overall = scores.groupBy("model").agg(
        F.expr("sum(mae * case_count) / sum(case_count) AS overall_mae")
    )
    best = [row.model for row in overall.orderBy("overall_mae", "model").take(1)]
    if best:
        next_hour.BikesModel.fit(timeline, CANDIDATE_FEATURE_SETS[best[0]]).save(
            model_root
        )
    return scores.join(overall, "model").withColumn(
        "selected", F.col("model").isin(best)
    )
