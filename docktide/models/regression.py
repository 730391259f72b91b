"""Linear model fitting. Each fit returns a weight per feature, for use in column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"

# Just enough regularisation to keep the weights of nearly collinear features stable.
RIDGE_PENALTY = 1e-4


def linear_score(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the feature columns, plus the intercept if present."""
    terms = (
        F.col(name) * weight for name, weight in weights.items() if name != INTERCEPT
    )
    return sum(terms, F.lit(weights.get(INTERCEPT, 0.0)))


@dataclass(frozen=True)
class NormalEquations:
    """Weighted Gram matrix of the features and the label, with the label last.

    It is computed in a single pass and can solve least squares for any subset of the features.
    """

    features: Sequence[str]
    products: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], label_col: str, weight_col: str
    ) -> "NormalEquations":
        columns = [*features, label_col]
        upper = np.triu_indices(len(columns))
        sums = (
            F.expr(f"sum({weight_col} * {columns[i]} * {columns[j]})")
            for i, j in zip(*upper)
        )
        products = np.zeros((len(columns), len(columns)))
        products[upper] = products.T[upper] = [
            total or 0.0 for total in df.agg(*sums).first()
        ]
        return cls(list(features), products)

    def solve(self, features: Sequence[str]) -> dict[str, float]:
        """Solve for the weights of ``features``, without an intercept. All-zero features get 0."""
        indices = [self.features.index(name) for name in features]
        gram = self.products[np.ix_(indices, indices)]
        penalised = gram + RIDGE_PENALTY * np.diag(np.diag(gram))
        weights, *_ = np.linalg.lstsq(penalised, self.products[indices, -1])
        return dict(zip(features, weights.tolist()))


def fit_logistic(
    df: DataFrame, features: Sequence[str], label_col: str
) -> dict[str, float]:
    """Fit a logistic regression on the 0/1 ``label_col`` and return its weights and intercept.

    ``df`` is not persisted, since the estimator reads it twice and then iterates on its own cache.
    """
    samples = df.select(
        F.array(*features).alias("values"), label_col, F.lit(1.0).alias("weight")
    )
    # Add one low-weight, all-zero row per class so that single-class input is still trainable.
    prior = df.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(features)), "id", F.lit(1e-3)
    )
    estimator = LogisticRegression(
        labelCol=label_col,
        weightCol="weight",
        family="binomial",
        regParam=RIDGE_PENALTY,
        tol=1e-4,
    )
    model = estimator.fit(
        samples.union(prior).withColumn("features", array_to_vector("values"))
    )
    return dict(zip(features, model.coefficients.toArray().tolist())) | {
        INTERCEPT: model.intercept
    }
