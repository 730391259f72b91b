"""Shared training utilities for the classifiers: stratified sampling and gradient descent."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_LABELS = 1000


def sample_by_label(examples: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct (``label``, ``text``) rows, with equal label quotas.

    Texts are sampled by hash, so the result doesn't depend on IDs, row order or partitioning.
    ``weight`` is the number of input rows each sampled row represents. Rows with a null label or
    text are dropped.
    """
    labelled_df = examples.select("label", "text").dropna()
    counts = labelled_df.groupBy("label").count().take(MAX_LABELS + 1)
    if len(counts) > min(MAX_LABELS, sample_size):
        raise ValueError(
            f"There are more than {min(MAX_LABELS, sample_size)} different labels"
        )
    if not counts:
        return labelled_df.withColumn("weight", F.lit(1.0))
    quota = sample_size // len(counts)
    weights = [
        value for label, count in counts for value in (label, max(1.0, count / quota))
    ]
    weight = F.create_map(*map(F.lit, weights))[F.col("label")]
    hash_fraction = F.xxhash64("text") / 2.0**64 + 0.5
    rank = F.row_number().over(Window.partitionBy("label").orderBy(hash_fraction))
    sampled_df = (
        labelled_df.filter(hash_fraction * weight <= 1)
        .distinct()
        .withColumn("place", rank)
    )
    return sampled_df.filter(F.col("place") <= quota).select(
        "label", "text", weight.alias("weight")
    )


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    learning_rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise using Adam (Kingma and Ba, 2015) with linear learning rate decay.

    Parameters are clipped to the lower bound ``lowest`` after each step.
    """
    params = initial_params.astype(float)
    avg_grad = 0.0
    avg_sq_grad = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.99 * avg_sq_grad + 0.01 * grad**2
        direction = (
            avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.99**step)) + 1e-12)
        )
        params = np.maximum(
            params - learning_rate * (1 - step / (steps + 1)) * direction, lowest
        )
    return params


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
