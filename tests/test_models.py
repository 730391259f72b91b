"""Test that models beat their holdout baselines, avoid data leakage and handle invalid input."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from docktide.models import clustering, day_ahead, selection
from docktide.models.next_hour import BikesModel, StockoutModel, build_station_timeline
from docktide.models.regression import NormalEquations
from docktide.plans import catalog
from docktide.plans.forecasting import CUTOFF, NEXT_HOUR_MODEL
from docktide.sources.schemas import READINGS_SCHEMA
from docktide.sources.tables import read_readings
from docktide.sources.warehouse import WAREHOUSE_SETTING
from tests import builders as b
from tests import messy
from tests.builders import HOUR
from tests.comparing import assert_rows_equal, rows_of

# Snapshots per hour to sample from: usually one, occasionally zero or two.
SNAPSHOTS = [0, 2, *[1] * 18]


@pytest.fixture(scope="module")
def commuter_data(tmp_path_factory):
    """Generate six days of readings for stations with four different peak times, plus bad rows."""
    rng = np.random.default_rng(4)
    rows = [
        b.reading(station_id, CUTOFF + hour * HOUR, int(np.clip(bikes, 0, 20)))
        for station_id in range(40)
        for hour in range(-120, 24)
        for bikes in rng.normal(
            commuter_bikes(station_id, hour), 1.5, rng.choice(SNAPSHOTS)
        )
    ]
    anomalies = [
        {"station_id": None},
        {"num_bikes_available": None},
        {"num_bikes_available": -1},
    ]
    anomalies += [
        {"num_bikes_available": 10**15},
        {"temperature": np.nan},
        {"weather_code": None},
    ]
    rows += [
        b.reading(n, CUTOFF - 30 * HOUR) | overrides
        for n, overrides in enumerate(anomalies)
    ]
    rows += [b.reading(99, CUTOFF + hour * HOUR) for hour in range(3)]
    data_dir = tmp_path_factory.mktemp("commuters")
    messy.write_table_slices(
        {"processed_readings": b.arrow_table(READINGS_SCHEMA, rows)}, data_dir
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def sized_data(tmp_path_factory):
    """Generate networks whose ID is their mean bikes per station, with outliers and an outage."""
    rng = np.random.default_rng(5)
    rows = [
        b.reading(
            station_id,
            CUTOFF + hour * HOUR,
            max(0, round(size * level / 12)),
            network_id=size,
        )
        for size in (20, 100, 500, 5000)
        for station_id in range(24)
        for hour in range(-192, 24)
        if not -12 <= hour < -6
        for level in [rng.normal(2 + commuter_bikes(station_id, hour), 1)]
    ]
    rows += [
        b.reading(0, CUTOFF - 50 * HOUR, 10**12, network_id=size)
        for size in (20, 500, 5000)
    ]
    data_dir = tmp_path_factory.mktemp("sizes")
    messy.write_table_slices(
        {"processed_readings": b.arrow_table(READINGS_SCHEMA, rows)}, data_dir
    )
    return str(data_dir)


@pytest.fixture(params=["commuter_data", "sample_data"])
def history(request):
    return request.getfixturevalue(request.param)


def commuter_bikes(station_id, hour):
    return 10 + 11 * np.cos((hour - station_id % 4 * 6) * np.pi / 12)


def run(spark, query_name, data_dir) -> pd.DataFrame:
    return catalog()[query_name](spark, data_dir).toArrow().to_pandas()


def mae(predicted, actual) -> float:
    return (predicted - actual).abs().mean()


def test_normal_equations_match_weighted_least_squares_for_feature_subsets(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 2))
    weights = rng.uniform(size=200)
    y = x @ (2, -3) + rng.normal(size=200)
    rows = np.column_stack([x, np.zeros(200), y, weights]).tolist()
    train_df = b.table(
        spark, "a double, b double, nothing double, y double, w double", rows
    )
    equations = NormalEquations.of(train_df, ["a", "b", "nothing"], "y", "w")

    sqrt_w = np.sqrt(weights)
    coef_ab, coef_b = (
        np.linalg.lstsq(x[:, start:] * sqrt_w[:, None], y * sqrt_w)[0]
        for start in (0, 1)
    )
    assert equations.solve(["b"]) == pytest.approx({"b": coef_b[0]}, rel=1e-3)
    assert equations.solve(["a", "b", "nothing"]) == pytest.approx(
        {"a": coef_ab[0], "b": coef_ab[1], "nothing": 0}, rel=1e-3
    )


def test_next_hour_forecast_beats_persistence_baseline(spark, history):
    forecasts = run(spark, "forecast_bikes_next_hour", history)
    actual = forecasts.actual_bikes
    assert mae(forecasts.predicted_bikes, actual) < 0.9 * mae(
        forecasts.previous_bikes, actual
    )
    assert forecasts.hour_match.min() == CUTOFF


def test_prediction_intervals_have_80_percent_coverage(spark, history):
    intervals = run(spark, "forecast_next_hour_intervals", history)
    assert (intervals.low_bikes >= 0).all()
    assert (
        0.72
        < intervals.actual_bikes.between(
            intervals.low_bikes, intervals.high_bikes
        ).mean()
        < 0.88
    )


def test_day_ahead_forecast_beats_station_mean_baseline(spark, history):
    forecasts = run(spark, "forecast_bikes_day_ahead", history)
    # Exclude means inflated by outliers, which would make the baseline too easy to beat.
    actual = forecasts.actual_bikes
    baseline = forecasts.station_mean[forecasts.station_mean < 100]
    assert mae(forecasts.predicted_bikes, actual) < 0.6 * mae(baseline, actual)
    assert set(
        forecasts.groupby(["network_id", "station_id"]).hour_match.nunique()
    ) == {24}


def test_forecasts_beat_baselines_across_station_sizes(spark, sized_data):
    for size, forecasts in run(spark, "forecast_bikes_day_ahead", sized_data).groupby(
        "network_id"
    ):
        assert mae(forecasts.predicted_bikes, forecasts.actual_bikes) < 0.2 * mae(
            size, forecasts.actual_bikes
        )
    for _, forecasts in run(spark, "forecast_bikes_next_hour", sized_data).groupby(
        "network_id"
    ):
        actual = forecasts.actual_bikes
        assert mae(forecasts.predicted_bikes, actual) < 0.6 * mae(
            forecasts.previous_bikes, actual
        )


def test_interval_coverage_holds_across_station_sizes_despite_outage(spark, sized_data):
    intervals = run(spark, "forecast_next_hour_intervals", sized_data)
    assert intervals.notna().all(axis=None)
    coverage = (
        intervals.actual_bikes.between(intervals.low_bikes, intervals.high_bikes)
        .groupby(intervals.network_id)
        .mean()
    )
    assert coverage.tolist() == pytest.approx([0.8] * 4, abs=0.08)


def test_stockout_risk_has_high_auc_and_is_calibrated(spark, history):
    scores = run(spark, "predict_stockout_risk", history)
    positives, negatives = (
        scores.risk[scores.ran_empty == label].values for label in (True, False)
    )
    assert np.greater.outer(positives, negatives).mean() > 0.9
    assert scores.risk.mean() == pytest.approx(scores.ran_empty.mean(), abs=0.02)


def test_coming_hour_forecast_uses_latest_model(
    spark, commuter_data, warehouse, set_conf
):
    set_conf(WAREHOUSE_SETTING, warehouse.root)
    forecasts = run(spark, "forecast_coming_hour", commuter_data).query(
        "station_id < 40"
    )
    expected = commuter_bikes(
        forecasts.station_id, (forecasts.target_hour - CUTOFF) / HOUR
    ).clip(0, 20)
    assert len(forecasts) == 40
    assert mae(forecasts.predicted_bikes, expected) < 0.6 * mae(
        forecasts.bikes, expected
    )

    model_path = warehouse.model_path(NEXT_HOUR_MODEL)
    BikesModel(BikesModel.load(spark, model_path).profiles, weights={}).save(model_path)
    run(spark, "forecast_bikes_next_hour", commuter_data)
    forecasts = run(spark, "forecast_coming_hour", commuter_data)
    assert (forecasts.predicted_bikes == forecasts.bikes).all()


def test_streaming_forecasts_beat_best_constant_baseline(spark, sample_data):
    forecasts = run(spark, "stream_score_next_hour", sample_data)
    observed = forecasts.groupby(
        ["network_id", "station_id", forecasts.target_hour - HOUR]
    ).bikes.mean()
    labeled = forecasts.merge(observed.rename("actual").reset_index())
    baseline = labeled.actual.median()
    assert mae(labeled.predicted_bikes, labeled.actual) < 0.5 * mae(
        baseline, labeled.actual
    )


@pytest.mark.parametrize(
    "name, column, highest",
    [
        ("forecast_bikes_next_hour", "predicted_bikes", 1e12),
        ("forecast_bikes_day_ahead", "predicted_bikes", 1e12),
        ("predict_stockout_risk", "risk", 1),
    ],
)
def test_predictions_stay_in_range_on_messy_data(
    spark, messy_data, name, column, highest
):
    predictions = run(spark, name, messy_data)[column]
    assert len(predictions) > 0 and predictions.between(0, highest).all()


def test_forecasts_have_no_leakage_from_target_hour_or_later(spark):
    def build_forecasts(future_bikes):
        past_rows = [
            b.reading(1, CUTOFF - lag * HOUR, lag * 7 % 11) for lag in range(1, 60)
        ]
        future_rows = [
            b.reading(1, CUTOFF + step * HOUR, future_bikes) for step in range(3)
        ]
        timeline_df = build_station_timeline(b.readings(spark, past_rows + future_rows))
        model = BikesModel.fit(timeline_df.where(F.col("hour_match") < CUTOFF))
        next_hour_df = model.predict(timeline_df.where(F.col("hour_match") == CUTOFF))
        day_ahead_df = day_ahead.forecast_hours_from(timeline_df, CUTOFF)
        return next_hour_df.select("predicted_bikes").union(
            day_ahead_df.select("predicted_bikes")
        )

    assert_rows_equal(build_forecasts(0), build_forecasts(19))


def test_forecast_falls_back_to_persistence_without_training_data(spark):
    empty_df = build_station_timeline(b.readings(spark, []))
    new_station_df = build_station_timeline(
        b.readings(spark, [b.reading(1, CUTOFF + n * HOUR) for n in (0, 1)])
    )
    test_df = new_station_df.where("previous_bikes IS NOT NULL")
    assert BikesModel.fit(empty_df).predict(test_df).first().predicted_bikes == 5
    assert StockoutModel.fit(empty_df).predict(test_df).first().risk == pytest.approx(
        0.5
    )


def test_model_selection_saves_best_candidate(spark, sample_data, tmp_path):
    timeline_df = build_station_timeline(read_readings(spark, sample_data))
    scores = (
        selection.select_model(timeline_df, str(tmp_path), folds=2)
        .toArrow()
        .to_pandas()
    )
    assert len(scores) == 2 * len(selection.CANDIDATE_FEATURE_SETS)
    assert set(scores.uses_weather) == {True, False}
    best_scores = scores[scores.selected]
    assert set(best_scores.overall_mae) == {scores.overall_mae.min()}
    assert (best_scores.mae < best_scores.baseline_mae).all()
    saved_model = BikesModel.load(spark, str(tmp_path))
    assert (
        list(saved_model.weights)
        == selection.CANDIDATE_FEATURE_SETS[best_scores.model.iloc[0]]
    )


def test_model_selection_saves_nothing_without_validation_data(spark, tmp_path):
    timeline_df = build_station_timeline(b.readings(spark, [b.reading()]))
    assert selection.select_model(timeline_df, str(tmp_path), folds=1).isEmpty()
    assert not any(tmp_path.iterdir())


def test_clusters_explain_occupancy_profile_variance(spark, history):
    readings = pd.read_parquet(f"{history}/processed_readings.parquet")
    bikes = readings.num_bikes_available
    docks = readings.num_docks_available
    local_hour = (
        pd.to_datetime(readings.hour_match, utc=True)
        .dt.tz_convert("Europe/Paris")
        .dt.hour
    )
    occupancy = (bikes / (bikes + docks))[(bikes >= 0) & (docks >= 0)]
    means = (
        occupancy.groupby([readings.network_id, readings.station_id, local_hour])
        .mean()
        .unstack()
        .dropna()
    )
    profiles = means.sub(means.mean(axis=1), axis=0)

    assignments = run(spark, "cluster_station_profiles", history)
    assignments = assignments.sort_values(["network_id", "station_id"])
    centroids = profiles.groupby(assignments.cluster.values).transform("mean")
    assert set(assignments.cluster) == {0, 1, 2, 3}
    assert np.allclose(assignments.swing, np.ptp(profiles.values, axis=1))
    assert np.allclose(
        assignments.distance, np.linalg.norm(profiles - centroids, axis=1)
    )
    assert (assignments.distance**2).sum() < 0.3 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    rows = [(1, station_id, [float(station_id > 0)] * 24) for station_id in range(9)]
    profiles_df = b.table(
        spark, "network_id bigint, station_id bigint, rhythm array<double>", rows
    )
    sizes_df = (
        clustering.cluster_occupancy_patterns(profiles_df, starts=1)
        .groupBy("cluster", "distance")
        .count()
    )
    assert rows_of(sizes_df.drop("cluster")) == [(0.0, 1), (0.0, 8)]
