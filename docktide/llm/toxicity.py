"""Toxicity detection by multiple-instance learning: train on document labels, score sentences.

A linear model gives each sentence a probability of being toxic, and a document is toxic if any of
its sentences is (noisy-or; Viola et al., "Multiple instance boosting for object
detection", 2005). Training with this rule lets the model identify the toxic sentences.

Spark counts the features of the labelled texts and selects those that are significantly more
frequent in toxic ones (``cues``). Each text is then reduced to the few sentences that contain a
selected feature, and only those are passed to the optimiser.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.fitting import minimise, sample_by_label, sigmoid
from docktide.llm.texts import (
    CharClass,
    SliceHasher,
    TextBatch,
    group_into_lists,
    records,
    make_text_udf,
)
from docktide.session import workspace

ASSESSMENT_SCHEMA = (
    "score double, offending array<struct<start: int, end: int, score: double>>"
)

# Prefixes of these lengths approximate a word's stem.
_STEM_LENGTHS = (4, 5, 6)
# Critical values of the log-likelihood ratio test (Dunning, 1993) at p = 1e-3 and p = 1e-6.
_SIGNIFICANT, _CERTAIN = 10.83, 23.93
_MIN_TOXIC_TEXTS = 2
# Prior log odds for the bias, and the prior's strength. Without it, any long text would score toxic.
_HARMLESS, _HOLD = -14.0, 10.0
# L1 and L2 penalties, strong enough to drop a feature that only explains one mislabelled text.
_LASSO, _RIDGE = 0.35, 0.005
# L1 penalty and dropout rate for up to this many toxic texts. Both are phased out above that.
_FEW_TEXTS, _LIGHT_LASSO, _DROPOUT = 35, 0.1, 0.3


class Sentences:
    """The sentences of a batch, split on sentence-ending punctuation and line breaks."""

    def __init__(self, batch: TextBatch):
        words = batch.words()
        is_break = (batch.kinds == CharClass.SENTENCE_END.value) | (
            batch.kinds == CharClass.LINE_BREAK.value
        )
        bounds = np.unique(np.searchsorted(words.starts, np.flatnonzero(is_break)))
        self.owners = words.owners[bounds[:-1]]
        self.starts = words.starts[bounds[:-1]] - batch.offsets[self.owners]
        self.ends = words.ends[bounds[1:] - 1] - batch.offsets[self.owners]

        sentence_of_word = np.repeat(np.arange(len(self.owners)), np.diff(bounds))
        hasher = SliceHasher(batch.lower_case())
        word_hashes = hasher(words.starts, words.ends)
        same_sentence = sentence_of_word[1:] == sentence_of_word[:-1]
        sentence_indices = [sentence_of_word, sentence_of_word[1:][same_sentence]]
        features = [
            word_hashes,
            (word_hashes[1:] + 3 * word_hashes[:-1])[same_sentence],
        ]
        for length in _STEM_LENGTHS:
            word_indices = np.flatnonzero(words.ends - words.starts >= length)
            sentence_indices.append(sentence_of_word[word_indices])
            features.append(
                ~hasher(words.starts[word_indices], words.starts[word_indices] + length)
            )
        self.places = np.concatenate(sentence_indices)
        self.features = np.concatenate(features).view(np.int64)

    def find(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and feature indices of vocabulary matches, sorted by sentence."""
        feature_indices = pd.Index(vocabulary).get_indexer(self.features)
        pairs = np.unique(
            self.places[feature_indices >= 0] * len(vocabulary)
            + feature_indices[feature_indices >= 0]
        )
        return np.divmod(pairs, max(len(vocabulary), 1))


class Bags(NamedTuple):
    """Labelled texts encoded as sparse bags of sentences for the optimiser."""

    labels: np.ndarray
    weights: np.ndarray
    plain_sentences: np.ndarray
    text_of_sentence: np.ndarray
    sentence_of_hit: np.ndarray
    cue_of_hit: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model of sentence log odds over hashed word, stem and bigram features."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_texts: int = 16_000,
        max_features: int = 5000,
        label_noise: float = 0.02,
    ) -> "ToxicityModel":
        """Fit on a sample of at most ``max_texts`` rows of ``text`` and ``label`` (1 is toxic).

        ``label_noise`` is the assumed fraction of incorrect labels. Rows with nulls are ignored
        and duplicates count once. If either class is missing, the model flags nothing as toxic.
        """
        labelled = examples.select("text", F.col("label").cast("int")).where(
            "label IN (0, 1)"
        )
        num_partitions = examples.sparkSession.sparkContext.defaultParallelism
        with workspace(examples.sparkSession) as materialize:
            sample = materialize(
                sample_by_label(labelled, max_texts).repartition(num_partitions)
            )
            vocabulary, llr_scores = _select_features(sample, max_features)
            if not len(vocabulary):
                return cls(vocabulary, np.zeros(0), -np.inf)
            bags = _collect_bags(sample, vocabulary)
        weights, bias = _fit_weights(bags, llr_scores, label_noise)
        return cls(vocabulary[weights > 0], weights[weights > 0], bias)

    def assess(self, text: Column | str, threshold: float = 0.5) -> Column:
        """Return a struct of the text's toxicity ``score`` and its ``offending`` sentences.

        Sentences scoring at least ``threshold`` are flagged. If only the text as a whole does, its
        top-scoring sentence is flagged. ``start`` and ``end`` are 0-based character offsets
        spanning a sentence's first to last word. Nulls and texts with no words score 0.
        """
        return make_text_udf(
            lambda batch: self._assess(batch, threshold), ASSESSMENT_SCHEMA
        )(text)

    def _assess(self, batch: TextBatch, threshold: float) -> pa.Array:
        sentences = Sentences(batch)
        text_indices = sentences.owners
        sentence_indices, feature_indices = sentences.find(self.cues)
        log_odds = self.bias + np.bincount(
            sentence_indices, self.weights[feature_indices], len(text_indices)
        )
        scores = 1 - np.exp(
            -np.bincount(text_indices, np.logaddexp(0, log_odds), len(batch))
        )
        sentence_probs = sigmoid(log_odds)
        max_probs = np.zeros(len(batch))
        np.maximum.at(max_probs, text_indices, sentence_probs)
        is_flagged = (scores[text_indices] >= threshold) & (
            sentence_probs >= np.minimum(max_probs, threshold)[text_indices]
        )
        offending = records(
            start=sentences.starts[is_flagged].astype(np.int32),
            end=sentences.ends[is_flagged].astype(np.int32),
            score=sentence_probs[is_flagged],
        )
        return records(
            score=scores,
            offending=group_into_lists(offending, text_indices[is_flagged], len(batch)),
        )


def noisy_or_gradient(params: np.ndarray, bags: Bags, label_noise: float) -> np.ndarray:
    """Compute the negative log-likelihood gradient with respect to the weights and bias."""
    weights, bias = params[:-1], params[-1]
    log_odds = bias + np.bincount(bags.sentence_of_hit, weights[bags.cue_of_hit])
    hazard = np.bincount(
        bags.text_of_sentence, np.logaddexp(0, log_odds), len(bags.labels)
    )
    hazard += bags.plain_sentences * np.logaddexp(0, bias)
    scaled_nontoxic_prob = (1 - 2 * label_noise) * np.exp(-hazard)
    signed_likelihood = (
        np.clip(label_noise + scaled_nontoxic_prob, 1e-9, 1 - 1e-9) - bags.labels
    )
    text_grad = bags.weights * scaled_nontoxic_prob / signed_likelihood
    sentence_grad = text_grad[bags.text_of_sentence] * sigmoid(log_odds)
    weight_grad = np.bincount(
        bags.cue_of_hit, sentence_grad[bags.sentence_of_hit], len(weights)
    )
    return np.append(
        weight_grad,
        sentence_grad.sum() + text_grad @ bags.plain_sentences * sigmoid(bias),
    )


def _fit_weights(
    bags: Bags, llr_scores: np.ndarray, label_noise: float
) -> tuple[np.ndarray, float]:
    """Fit an adaptive lasso. Less significant features may be spurious, so get a higher penalty.

    With few toxic texts, a handful of features explain them all and the rest would not be learned.
    Each step therefore masks random features (dropout; Srivastava et al., 2014).
    """
    num_features = len(llr_scores)
    scarcity = min(1, _FEW_TEXTS / bags.labels.sum())
    l1_penalty = np.interp(scarcity, [0, 1], [_LASSO, _LIGHT_LASSO]) * np.maximum(
        _CERTAIN / llr_scores, 1
    )
    rng = np.random.default_rng(0)
    # Features found in exactly the same sentences, like a word and its stems, are dropped together.
    signatures = rng.random(len(bags.text_of_sentence))[bags.sentence_of_hit]
    _, feature_groups = np.unique(
        np.bincount(bags.cue_of_hit, signatures, num_features), return_inverse=True
    )

    def gradient(params: np.ndarray) -> np.ndarray:
        penalty = np.append(
            l1_penalty + _RIDGE * params[:-1], _HOLD * (params[-1] - _HARMLESS)
        )
        keep_mask = np.append(
            rng.random(num_features)[feature_groups] >= _DROPOUT * scarcity, True
        )
        return (
            noisy_or_gradient(params * keep_mask, bags, label_noise) * keep_mask
            + penalty
        )

    initial_params = np.append(np.ones(num_features), _HARMLESS / 3)
    fitted = minimise(
        gradient,
        initial_params,
        300,
        0.3,
        lowest=np.append(np.zeros(num_features), -np.inf),
    )
    return fitted[:-1], float(fitted[-1])


def _select_features(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with toxicity and their log-likelihood ratios (LLR)."""

    def extract_distinct_features(batch: TextBatch) -> pa.Array:
        sentences = Sentences(batch)
        text_indices = sentences.owners[sentences.places]
        unique_indices = np.flatnonzero(
            ~pd.Index(sentences.features + text_indices).duplicated()
        )
        unique_indices = unique_indices[
            np.argsort(text_indices[unique_indices], kind="stable")
        ]
        return group_into_lists(
            pa.array(sentences.features[unique_indices]),
            text_indices[unique_indices],
            len(batch),
        )

    num_texts, num_toxic_texts = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_toxic_texts in (0, num_texts):
        return np.zeros(0, np.int64), np.zeros(0)
    toxic_rate = num_toxic_texts / num_texts
    toxic_count = F.col("toxic")
    expected = toxic_rate * F.col("texts")
    nontoxic_count = F.col("texts") - toxic_count
    llr = 2 * toxic_count * F.ln(toxic_count / expected)
    llr += (
        2
        * nontoxic_count
        * F.ln(F.greatest(nontoxic_count, F.lit(1)) / (F.col("texts") - expected))
    )
    features = make_text_udf(extract_distinct_features, "array<bigint>")("text")
    top_features = (
        sample.select("label", features.alias("features"))
        .select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
        .where(
            (toxic_count > expected)
            & (toxic_count >= _MIN_TOXIC_TEXTS)
            & (llr >= _SIGNIFICANT)
        )
        .select("feature", llr.alias("evidence"))
        .orderBy(F.desc("evidence"), "feature")
        .take(max_features)
    )
    vocabulary = np.array([row.feature for row in top_features], np.int64)
    return vocabulary, np.array([row.evidence for row in top_features])


def _collect_bags(sample: DataFrame, vocabulary: np.ndarray) -> Bags:
    def encode_bags(batch: TextBatch) -> pa.Array:
        sentences = Sentences(batch)
        sentence_indices, feature_indices = sentences.find(vocabulary)
        hits = records(
            opens=np.diff(sentence_indices, prepend=-1) > 0,
            cue=feature_indices.astype(np.int32),
        )
        return records(
            sentences=np.bincount(sentences.owners, minlength=len(batch)),
            hits=group_into_lists(hits, sentences.owners[sentence_indices], len(batch)),
        )

    bag_udf = make_text_udf(
        encode_bags, "sentences bigint, hits array<struct<opens: boolean, cue: int>>"
    )
    rows = sample.select(
        "label", "weight", F.xxhash64("text").alias("draw"), bag_udf("text").alias("b")
    )
    table = rows.select("label", "weight", "draw", "b.*").toArrow().sort_by("draw")
    hits = table["hits"].combine_chunks()
    is_new_sentence = hits.flatten().field("opens").to_numpy(zero_copy_only=False)
    text_of_sentence = pc.list_parent_indices(hits).to_numpy()[is_new_sentence]
    matched_sentence_counts = np.bincount(text_of_sentence, minlength=len(table))
    return Bags(
        labels=table["label"].to_numpy(),
        weights=table["weight"].to_numpy() / pc.min(table["weight"]).as_py(),
        plain_sentences=table["sentences"].to_numpy() - matched_sentence_counts,
        text_of_sentence=text_of_sentence,
        sentence_of_hit=np.cumsum(is_new_sentence) - 1,
        cue_of_hit=hits.flatten().field("cue").to_numpy(),
    )
