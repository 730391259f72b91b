"""Text quality classifier trained by positive-unlabelled (PU) learning, without negative examples.

The corpus is a mixture of high-quality (positive) and low-quality (negative) texts, and the unknown
positive fraction is the class prior. The loss on negatives is therefore the loss on the corpus
minus the prior times the loss on trusted texts. Training minimises this unbiased risk with the
non-negative correction of Kiryo et al., "Positive-unlabeled learning with non-negative risk
estimator" (2017). The prior is the best-bin estimate of Garg et al., "Mixture proportion estimation
and PU learning" (2021).

Only the trusted texts are sampled. The full corpus is hash-partitioned into shards, each shard is
fitted against the trusted sample in one task, and Spark averages the priors and weights.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.fitting import minimise, sample_by_label, sigmoid
from docktide.llm.texts import CharClass, SliceHasher, TextBatch, make_text_udf

# Ratios are noisy in texts much shorter than this, so their deviations are down-weighted.
_STEADY_WORDS = 100

_NUM_STATISTICS = 14
_MIN_SPREAD = 0.01
_PENALTY = 2e-4
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class QualityModel:
    """Scores a text by how far its statistics deviate, in either direction, from trusted texts.

    The statistics are ratios of character classes, short and long words, and repetition, so they
    generalise across languages. ``weights`` is ``None`` if the model had no training data.
    """

    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: np.ndarray | None = None
    prior: float = 1.0

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        unlabelled: DataFrame,
        max_trusted: int = 10_000,
        share_size: int = 40_000,
    ) -> "QualityModel":
        """Train on the ``text`` of up to ``max_trusted`` trusted rows and all unlabelled rows.

        Duplicates count once, and texts without words are ignored. ``share_size`` is the number of
        unlabelled texts per shard, and each shard is fitted in one task.
        """
        sample = sample_by_label(
            trusted.select("text", F.lit(1).alias("label")), max_trusted
        )
        trusted_stats = _as_matrix(_distinct_statistics(sample).toArrow())
        if not len(trusted_stats):
            return cls()
        scaled_model = cls._scaled_to(trusted_stats)

        def fit_shard(shard: pa.Table) -> pa.Table:
            prior, weights = fit_weights(
                scaled_model._features(trusted_stats),
                scaled_model._features(_as_matrix(shard)),
            )
            return pa.table({"texts": [len(shard)], "fitted": [[prior, *weights]]})

        num_shards = max(1, math.ceil(unlabelled.count() / share_size))
        means = (
            _distinct_statistics(unlabelled)
            .withColumn("share", F.pmod("digest", F.lit(num_shards)))
            .groupBy("share")
            .applyInArrow(fit_shard, "texts bigint, fitted array<double>")
            .select("texts", F.posexplode("fitted"))
            .groupBy("pos")
            .agg(F.sum(F.col("col") * F.col("texts")) / F.sum("texts"))
            .collect()
        )
        if not means:
            return cls()
        prior, *weights = (mean for _, mean in sorted(means))
        return replace(scaled_model, weights=np.array(weights), prior=prior)

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 (worst) to 1 (best). Nulls and texts without words score 0.

        If the model had no training data, all other texts score 1.
        """
        return make_text_udf(self._scores, "double")(text)

    @classmethod
    def _scaled_to(cls, statistics: np.ndarray) -> "QualityModel":
        centred = cls(np.median(statistics[:, 1:], axis=0))
        spread = np.quantile(np.abs(centred._deviations(statistics)), 0.9, axis=0)
        return replace(centred, spread=np.maximum(spread, _MIN_SPREAD))

    def _deviations(self, statistics: np.ndarray) -> np.ndarray:
        word_counts = statistics[:, :1]
        ratios = statistics[:, 1:]
        return (ratios - self.centre) * np.sqrt(
            word_counts / (word_counts + _STEADY_WORDS)
        )

    def _scores(self, batch: TextBatch) -> pa.Array:
        statistics, has_words = _compute_statistics(batch)
        scores = (
            1.0
            if self.weights is None
            else sigmoid(self._features(statistics) @ self.weights)
        )
        return pa.array(scores * has_words)

    def _features(self, statistics: np.ndarray) -> np.ndarray:
        """Return an intercept and each statistic's negated excess above and below its usual range."""
        deviations = self._deviations(statistics) / self.spread
        excess = np.log1p(np.maximum(np.hstack([deviations, -deviations]) - 1, 0))
        return np.column_stack([np.ones(len(statistics)), -excess])


def fit_weights(
    trusted: np.ndarray, unlabelled: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate the class prior and fit weights that minimise non-negative risk under sigmoid loss.

    The first feature is the intercept. All other weights are constrained to be non-negative, so an
    anomaly in one statistic cannot offset an anomaly in another.
    """
    coef_mask = np.arange(trusted.shape[1]) > 0
    lower_bounds = np.where(coef_mask, 0, -np.inf)

    def fit_ranker(positives: np.ndarray, mixture: np.ndarray) -> np.ndarray:
        def logistic_gradient(weights: np.ndarray) -> np.ndarray:
            positive_term = sigmoid(-positives @ weights) @ positives / len(positives)
            mixture_term = sigmoid(mixture @ weights) @ mixture / len(mixture)
            return (
                mixture_term
                - positive_term
                + (_PENALTY + 1 / len(positives)) * weights * coef_mask
            )

        return minimise(
            logistic_gradient,
            np.zeros(len(lower_bounds)),
            _TRAINING_STEPS // 2,
            0.1,
            lower_bounds,
        )

    # Score each fold with a model trained on the other, since in-sample scores are optimistic.
    folds = [(trusted[::2], unlabelled[::2]), (trusted[1::2], unlabelled[1::2])]
    if not all(map(len, folds[1])):
        folds = [(trusted, unlabelled)] * 2
    ranker_weights = [fit_ranker(*fold) for fold in reversed(folds)]
    prior = np.mean(
        [estimate_prior(t @ w, u @ w) for (t, u), w in zip(folds, ranker_weights)]
    )

    def risk_gradient(weights: np.ndarray) -> np.ndarray:
        trusted_mean, trusted_grad = _mean_score_and_gradient(trusted, weights)
        unlabelled_mean, unlabelled_grad = _mean_score_and_gradient(unlabelled, weights)
        grad = -prior * trusted_grad
        if unlabelled_mean - prior * trusted_mean > 0:
            grad += unlabelled_grad - prior * trusted_grad
        return grad + _PENALTY * weights * coef_mask

    return float(prior), minimise(
        risk_gradient,
        np.mean(ranker_weights, axis=0),
        _TRAINING_STEPS,
        0.1,
        lower_bounds,
    )


def estimate_prior(trusted_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Estimate the positive fraction of unlabelled texts from any score that ranks positives higher.

    At a threshold that only positives pass, the ratio of the unlabelled to the trusted pass rate
    equals the prior. The threshold with the lowest upper confidence bound is used.
    """
    thresholds = np.unique(trusted_scores)
    trusted_rates, unlabelled_rates = (
        1 - np.searchsorted(np.sort(scores), thresholds) / len(scores)
        for scores in (trusted_scores, unlabelled_scores)
    )
    error_margin = len(trusted_scores) ** -0.5 + len(unlabelled_scores) ** -0.5
    best_index = np.argmin((unlabelled_rates + error_margin) / trusted_rates)
    return min(1.0, float(unlabelled_rates[best_index] / trusted_rates[best_index]))


def _mean_score_and_gradient(
    features: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score and its gradient with respect to the weights."""
    scores = sigmoid(features @ weights)
    return scores.mean(), (scores * (1 - scores)) @ features / len(features)


def _compute_statistics(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text statistics (word count, then ratios) and a mask of texts that have words."""
    words = batch.words()
    text_ids = words.owners
    lengths = words.ends - words.starts
    # Salt each word hash with its text index so that duplicates are detected only within a text.
    hashes = SliceHasher(batch.lower_case())(
        words.starts, words.ends
    ) + text_ids.astype(np.uint64)
    trigram_hashes = hashes[2:] + 3 * hashes[1:-1] + 9 * hashes[:-2]
    text_ids_by_statistic = [
        text_ids[lengths <= 3],
        text_ids[lengths >= 7],
        text_ids[lengths >= 20],
        text_ids[1:][hashes[1:] == hashes[:-1]],
        text_ids[pd.Index(hashes).duplicated()],
        text_ids[2:][pd.Index(trigram_hashes).duplicated()],
    ]
    word_counts = np.diff(words.bounds)
    text_lengths = np.diff(batch.offsets)
    char_classes = [
        c for c in CharClass if c not in (CharClass.LETTER, CharClass.ACCENT)
    ]
    ratios = [batch.count(char_class) / text_lengths for char_class in char_classes]
    for matched_ids in text_ids_by_statistic:
        ratios.append(
            np.bincount(matched_ids, minlength=len(batch)) / np.maximum(word_counts, 1)
        )
    return np.column_stack([word_counts, *ratios]), word_counts > 0


def _distinct_statistics(texts: DataFrame) -> DataFrame:
    def pack_statistics(batch: TextBatch) -> pa.Array:
        statistics, has_words = _compute_statistics(batch)
        rows = [row.tobytes() for row in statistics.astype(np.float32)]
        return pa.array(rows, pa.binary(), mask=~has_words)

    statistics = make_text_udf(pack_statistics, "binary")("text").alias("statistics")
    return (
        texts.select(F.xxhash64("text").alias("digest"), statistics).dropna().distinct()
    )


def _as_matrix(table: pa.Table) -> np.ndarray:
    packed = b"".join(table.sort_by("digest")["statistics"].to_pylist())
    return np.frombuffer(packed, np.float32).reshape(-1, _NUM_STATISTICS)
