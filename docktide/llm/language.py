"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored per language from its affixes, character trigrams and lexicon entry, and learned
transition weights model language switches between words. Forward-backward computes per-word
marginals, which split a mixed-language text into segments (Lafferty et al., 2001; King
and Abney, "Labeling the languages of words in mixed-language documents", 2013).

Training needs only document-level labels. It concatenates segments of the labelled texts into
synthetic mixed-language chains, in which the language of every word is known.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.fitting import sample_by_label
from docktide.llm.texts import (
    CharClass,
    SliceHasher,
    TextBatch,
    WordSpans,
    group_into_lists,
    concat_ranges,
    records,
    make_text_udf,
)

UNDETERMINED = "und"
IDENTIFICATION_SCHEMA = "lang string, score double, segments array<struct<lang: string, start: int, end: int>>"

# Longer texts are split into chains of this many words, processed together in one vectorised pass.
CHAIN_WORDS = 200

_FEATURE_SLOTS = 1 << 17
_AFFIX_LENGTHS = (1, 2, 3, 4)
_LEXICON_WORDS = 500
_MEAN_SEGMENT_WORDS = 25
_SEGMENTS_PER_STEP = 200
_TRAINING_CHAIN_WORDS = 50
_MIN_STEPS = 60


class Features(NamedTuple):
    """Hashed feature slots for a batch's distinct words, and each token's distinct-word index."""

    slots: np.ndarray
    word_of_slot: np.ndarray
    occurrences: np.ndarray

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """Return exp(sum of feature weights) per token and language, up to a scale factor."""
        logits = np.array(
            [np.bincount(self.word_of_slot, row.take(self.slots)) for row in weights]
        )
        return np.exp(logits - logits.max(axis=0)).T.take(self.occurrences, axis=0)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Sum the errors of the tokens that have each feature, per language and slot."""
        word_errors = (np.bincount(self.occurrences, column) for column in errors.T)
        return np.array(
            [
                np.bincount(self.slots, row[self.word_of_slot], _FEATURE_SLOTS)
                for row in word_errors
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """CRF language identifier.

    ``lexicon`` maps the hash of each frequent word to the language in which it is most frequent.
    """

    languages: list[str]
    lexicon: pd.Series
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, max_texts: int = 6000, excerpt_length: int = 800
    ) -> "LanguageModel":
        """Train on a sample of rows with ``text`` and ``label`` (language) columns.

        Samples at most ``max_texts`` texts and takes ``excerpt_length`` characters from each, at a
        hash-based offset. Rows with a null or without a letter are ignored, and duplicate rows
        count once.
        """
        num_offsets = F.greatest(F.length("text") - excerpt_length, F.lit(0)) + 1
        start = F.pmod(F.hash("text"), num_offsets) + 1
        excerpt = F.substring("text", start, F.lit(excerpt_length)).alias("text")
        sample = sample_by_label(examples, max_texts).select("label", excerpt)
        excerpts = sorted(sample.where(F.col("text").rlike(r"\p{L}")).collect())
        languages, labels = np.unique(
            [row.label for row in excerpts], return_inverse=True
        )
        texts = [row.text for row in excerpts]
        model = cls(
            languages.tolist(),
            _build_lexicon(texts, labels),
            np.zeros((len(languages), _FEATURE_SLOTS), np.float32),
            np.eye(len(languages)),
        )
        if texts:
            model._train(texts, labels)
        return model

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the dominant ``lang``, its ``score`` and per-language ``segments``.

        The score is the expected fraction of words in that language. Segment bounds are zero-based
        character offsets. Nulls and texts without letters yield ``und`` with a score of 0, as do
        all texts if the model had no training examples.
        """
        return make_text_udf(self._identify, IDENTIFICATION_SCHEMA)(text)

    def _identify(self, batch: TextBatch) -> pa.Array:
        if not self.languages:
            batch = TextBatch([""] * len(batch))
        words = _find_alphabetic_words(batch)
        text_ids = words.owners
        word_counts = np.diff(words.bounds)
        positions = np.arange(len(text_ids)) - words.bounds[text_ids]
        marginals = np.zeros((0, 1))
        if len(text_ids):
            potentials = self._features(batch, words).potentials(self.weights)
            marginals, _ = forward_backward(
                potentials, np.exp(self.transitions), positions % CHAIN_WORDS
            )

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        totals = np.array(
            [np.bincount(text_ids, column, len(batch)) for column in marginals.T]
        )
        predictions = marginals.argmax(axis=1)
        is_start = (positions == 0) | (predictions != np.roll(predictions, 1))
        first_words = np.flatnonzero(is_start)
        last_words = np.flatnonzero(np.roll(is_start, -1))
        text_offsets = batch.offsets[text_ids[first_words]]
        segments = records(
            lang=lang_codes.take(predictions[first_words]),
            start=(words.starts[first_words] - text_offsets).astype(np.int32),
            end=(words.ends[last_words] - text_offsets).astype(np.int32),
        )
        return records(
            lang=lang_codes.take(
                np.where(word_counts > 0, totals.argmax(axis=0), len(self.languages))
            ),
            score=np.minimum(totals.max(axis=0) / np.maximum(word_counts, 1), 1.0),
            segments=group_into_lists(segments, text_ids[first_words], len(batch)),
        )

    def _features(self, batch: TextBatch, words: WordSpans) -> Features:
        hasher = SliceHasher(batch.lower_case())
        occurrences, unique_hashes = pd.factorize(hasher(words.starts, words.ends))
        token_indices = np.empty(len(unique_hashes), np.intp)
        token_indices[occurrences] = np.arange(len(occurrences))
        starts = words.starts[token_indices]
        ends = words.ends[token_indices]

        lexicon_labels = self.lexicon.reindex(
            unique_hashes, fill_value=len(self.languages)
        )
        word_features = [lexicon_labels.to_numpy(np.uint64), unique_hashes]
        for length in _AFFIX_LENGTHS:
            word_features.append(hasher(starts, np.minimum(starts + length, ends)))
            word_features.append(hasher(np.maximum(ends - length, starts), ends))
        trigram_counts = np.maximum(ends - starts - 2, 0)
        trigram_starts = concat_ranges(starts, trigram_counts)
        hashes = [*word_features, hasher(trigram_starts, trigram_starts + 3)]

        slots = np.concatenate(
            [values + feature_type for feature_type, values in enumerate(hashes)]
        )
        word_ids = np.arange(len(unique_hashes))
        word_of_slot = np.append(
            np.tile(word_ids, len(word_features)), np.repeat(word_ids, trigram_counts)
        )
        return Features(
            (slots & (_FEATURE_SLOTS - 1)).astype(np.intp), word_of_slot, occurrences
        )

    def _train(self, texts: Sequence[str], labels: np.ndarray) -> None:
        """Maximise the likelihood of synthetic chains with AdaGrad, updating weights in place."""
        parameters = (self.weights, self.transitions)
        learning_rates = (0.1, 0.3)
        accumulators = [np.ones_like(param) for param in parameters]
        for batch, segment_labels in _generate_training_batches(texts, labels):
            words = _find_alphabetic_words(batch)
            if not len(words.starts):
                continue
            one_hot = np.eye(len(self.languages))[segment_labels[words.owners]]
            positions = np.arange(len(one_hot)) % _TRAINING_CHAIN_WORDS
            features = self._features(batch, words)
            marginals, expected_transitions = forward_backward(
                features.potentials(self.weights), np.exp(self.transitions), positions
            )
            next_indices = np.flatnonzero(positions)
            observed_transitions = one_hot[next_indices - 1].T @ one_hot[next_indices]
            grads = (
                features.gradient(marginals - one_hot),
                expected_transitions - observed_transitions,
            )
            for param, accumulator, grad, lr in zip(
                parameters, accumulators, grads, learning_rates
            ):
                accumulator += grad**2
                param -= lr * grad / np.sqrt(accumulator)


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word label marginals and expected transition counts summed over all chains.

    Chains are concatenated, and ``positions`` holds each word's zero-based index in its chain.
    ``transitions[i, j]`` is the potential of a transition from label ``i`` to label ``j``.
    """
    ones = np.ones((len(transitions), 1))
    steps = np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
    )
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    for indices in steps[1:]:
        alpha = (
            forward.take(indices - 1, axis=0)
            @ transitions
            * potentials.take(indices, axis=0)
        )
        forward[indices] = alpha / (alpha @ ones)
    for indices in reversed(steps[1:]):
        beta = (
            potentials.take(indices, axis=0) * backward.take(indices, axis=0)
        ) @ transitions.T
        backward[indices - 1] = beta / (beta @ ones)

    marginals = forward * backward
    prev_scores = forward[:-1]
    next_scores = (potentials * backward)[1:]
    scale = (positions[1:, None] > 0) / (
        (prev_scores @ transitions * next_scores) @ ones
    )
    return (
        marginals / (marginals @ ones),
        (prev_scores * scale).T @ next_scores * transitions,
    )


def _find_alphabetic_words(batch: TextBatch) -> WordSpans:
    """Find runs of letters and accents that contain at least one letter."""
    starts, ends, _ = batch.words(CharClass.ACCENT)
    accents = np.flatnonzero(batch.kinds == CharClass.ACCENT.value)
    has_letter = (
        np.searchsorted(accents, ends) - np.searchsorted(accents, starts)
        < ends - starts
    )
    return WordSpans(
        starts[has_letter],
        ends[has_letter],
        np.searchsorted(starts[has_letter], batch.offsets),
    )


def _build_lexicon(texts: Sequence[str], labels: np.ndarray) -> pd.Series:
    entries = []
    for label in np.unique(labels):
        counts = Counter()
        for i in np.flatnonzero(labels == label):
            batch = TextBatch([texts[i]])
            starts, ends, _ = batch.words(CharClass.ACCENT)
            counts.update(SliceHasher(batch.lower_case())(starts, ends).tolist())
        total = counts.total()
        entries += [
            (n / total, word, label) for word, n in counts.most_common(_LEXICON_WORDS)
        ]
    word_labels = {word: label for _, word, label in sorted(entries)}
    return pd.Series(
        list(word_labels.values()), np.array(list(word_labels), np.uint64), np.int64
    )


def _generate_training_batches(
    texts: Sequence[str], labels: np.ndarray
) -> Iterator[tuple[TextBatch, np.ndarray]]:
    """Yield shuffled batches of labelled segments for one epoch, or more for small datasets."""
    rng = np.random.default_rng(0)
    segments = []
    for text, label in zip(texts, labels):
        words = text.split()
        splits = (
            np.flatnonzero(rng.random(len(words) - 1) < 1 / _MEAN_SEGMENT_WORDS) + 1
        )
        segments += [
            (" ".join(words[a:b]), label) for a, b in pairwise([0, *splits, len(words)])
        ]
    steps_per_epoch = -(-len(segments) // _SEGMENTS_PER_STEP)
    for _ in range(0, _MIN_STEPS, steps_per_epoch):
        for batch_indices in np.array_split(
            rng.permutation(len(segments)), steps_per_epoch
        ):
            batch_texts, batch_labels = zip(*(segments[i] for i in batch_indices))
            yield TextBatch(batch_texts), np.array(batch_labels)
