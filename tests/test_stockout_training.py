"""Test that the stockout model trains without shuffling the timeline or materializing features."""

import re

import pytest
from pyspark.ml.classification import LogisticRegression

from docktide.models.next_hour import (
    RISK_FEATURES,
    StockoutModel,
    build_station_timeline,
    with_features,
)
from docktide.models.regression import fit_logistic
from docktide.session import materialize
from tests import builders as b
from tests.builders import HOUR, NOON


def test_training_does_not_materialize_features_or_shuffle(spark, monkeypatch, capsys):
    original_fit = LogisticRegression.fit

    def explain_and_fit(estimator, train_df):
        train_df.explain()
        return original_fit(estimator, train_df)

    monkeypatch.setattr(LogisticRegression, "fit", explain_and_fit)
    rows = [
        b.reading(n, NOON + k * HOUR, n * k % 5) for n in range(6) for k in range(72)
    ]
    timeline_df = build_station_timeline(b.readings(spark, rows))
    model = StockoutModel.fit(timeline_df)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and not re.search(
        "Exchange|FileScan.*log_previous", plan
    )
    features_df = with_features(
        timeline_df.filter("previous_bikes > 0"), model.profiles, training=True
    )
    materialized_df = materialize(features_df.select(*RISK_FEATURES, "empty"))
    assert model.weights == pytest.approx(
        fit_logistic(materialized_df, list(RISK_FEATURES), "empty")
    )
