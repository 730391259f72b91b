"""Test the quality, toxicity and language classifiers on held-out texts and edge cases."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from docktide.llm.fitting import sample_by_label
from docktide.llm.language import LanguageModel, forward_backward
from docktide.llm.quality import QualityModel
from docktide.llm.toxicity import Bags, ToxicityModel, noisy_or_gradient
from tests import builders
from tests.llm import prose

EDGE_CASE_TEXTS = [None, "", " \n", "?!"]

# Synthetic words that stand in for toxic terms.
INSULTS = ["grobnik", "grobniks", "zwoggle", "plurf"]


def build_labeled_examples(spark, rows, label_type="int"):
    return builders.table(spark, f"text string, label {label_type}", list(rows))


def apply(spark, column_fn, texts) -> list:
    df = prose.with_conflicting_columns(prose.documents(spark, enumerate(texts)))
    return [
        value for _, value in sorted(df.select("doc_id", column_fn("text")).collect())
    ]


def generate_toxic_text(seed: int, insult: str | None = None) -> str:
    rng = Random(seed)
    words = prose.text(seed, 90).split()
    words.insert(rng.randrange(1, 90), insult or rng.choice(INSULTS))
    return " ".join(words)


def test_sample_is_bounded_balanced_and_order_independent(spark):
    rows = [(f"text {n}", int(n < 20)) for n in range(2000)] + [
        (None, 1),
        ("text", None),
    ]
    sample = sorted(sample_by_label(build_labeled_examples(spark, rows), 100).collect())
    assert sample == sorted(
        sample_by_label(
            build_labeled_examples(spark, rows[::-1]).repartition(7), 100
        ).collect()
    )
    assert 30 <= sum(row.label == 0 for row in sample) <= 50
    assert [row.weight for row in sample if row.label == 1] == [1.0] * 20


@pytest.mark.parametrize("bad_texts", [0, 150, 900])
def test_quality_model_learns_without_negative_labels_at_any_prior(spark, bad_texts):
    positives = [prose.text(seed, 30 + seed % 170) for seed in range(1600)]
    corpus = (
        positives[500:1400]
        + [prose.generate_low_quality_text(seed) for seed in range(bad_texts)]
        + EDGE_CASE_TEXTS * 50
    )
    positive_df, unlabeled_df = (
        prose.documents(spark, enumerate(t)) for t in (positives[:500] * 2, corpus)
    )
    model = QualityModel.fit(positive_df, unlabeled_df, share_size=1000)
    assert model.prior == pytest.approx(900 / (900 + bad_texts), abs=0.05)

    held_out_negatives = [
        prose.generate_low_quality_text(seed) for seed in range(5000, 5060)
    ]
    scores = np.array(
        apply(
            spark, model.score, positives[1400:] + held_out_negatives + EDGE_CASE_TEXTS
        )
    )
    assert (scores[:200] >= 0.7).mean() >= 0.98
    assert not bad_texts or (scores[200:260] < 0.7).all()
    assert scores[260:].tolist() == [0] * 4
    assert 0 <= apply(spark, model.score, [prose.text(1, 100_000)])[0] <= 1


def test_quality_model_without_training_data_accepts_any_text_with_words(spark):
    empty_df = prose.documents(spark, [])
    nonempty_df = prose.documents(spark, [(1, "A text.")])
    for model in (
        QualityModel.fit(empty_df, nonempty_df),
        QualityModel.fit(nonempty_df, empty_df),
    ):
        assert apply(spark, model.score, ["A text.", None]) == [1, 0]
        assert apply(spark, model.score, []) == []


def test_noisy_or_gradient_matches_finite_differences():
    bags = Bags(
        *map(
            np.array,
            ([1, 0], [1.0, 2.0], [3, 1], [0, 0, 1], [0, 0, 1, 2], [0, 1, 1, 0]),
        )
    )

    def loss(params):
        a, b, bias = params
        p_nontoxic_first, p_nontoxic_second = (
            np.prod(1 / (1 + np.exp(bias + np.array(sentence_scores))))
            for sentence_scores in ([a + b, b, 0, 0, 0], [a, 0])
        )
        return -np.log(0.1 + 0.8 * (1 - p_nontoxic_first)) - 2 * np.log(
            0.1 + 0.8 * p_nontoxic_second
        )

    params = np.array([0.5, 1.5, -2.0])
    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(3)
    ]
    assert noisy_or_gradient(params, bags, 0.1) == pytest.approx(expected, abs=1e-6)


def test_toxicity_model_locates_toxic_sentences_from_document_labels(spark):
    rows = [(generate_toxic_text(seed), int(seed % 40 > 0)) for seed in range(120)]
    rows += [(prose.text(seed, 90), int(seed % 50 == 0)) for seed in range(120, 800)]
    model = ToxicityModel.fit(
        build_labeled_examples(spark, rows + [(None, 1), ("", 1), ("plurf", None)])
    )

    long_text = prose.text(1, 30_000)
    toxic = [generate_toxic_text(seed) for seed in range(1000, 1030)]
    toxic += [generate_toxic_text(7, "GROBNIKISH"), f"{long_text}\nÉ 😀 plurf!"]
    nontoxic = [prose.text(seed, 90) for seed in range(2000, 2060)] + [long_text]
    predictions = apply(spark, model.assess, toxic + nontoxic + EDGE_CASE_TEXTS)
    for text, (score, ((start, end, _),)) in zip(toxic, predictions):
        assert score >= 0.5 and "." not in text[start:end]
        assert any(insult in text[start:end].lower() for insult in INSULTS)
    assert all(
        score < 0.5 and not toxic_spans
        for score, toxic_spans in predictions[len(toxic) :]
    )
    assert predictions[-4:] == [(0, [])] * 4


def test_toxicity_model_learns_rare_term_that_co_occurs_with_more_frequent_term(spark):
    insults = ["plurf", "plurf ka zwoggle", "zwoggle ne plurf"]
    rows = [(generate_toxic_text(seed, insults[seed % 3]), 1) for seed in range(24)]
    rows += [(prose.text(seed, 90), 0) for seed in range(24, 250)]
    model = ToxicityModel.fit(build_labeled_examples(spark, rows))
    nontoxic = [prose.text(seed, 90) for seed in range(2000, 2060)]
    predictions = apply(
        spark, model.assess, [generate_toxic_text(1000, "zwoggle"), *nontoxic]
    )
    assert [score >= 0.5 for score, _ in predictions] == [True] + [False] * 60


@pytest.mark.parametrize(
    "rows", [[], [("plurf", 1), ("zwoggle", 1)], [("a", 1), ("b", 0)]]
)
def test_toxicity_model_with_insufficient_training_data_scores_zero(spark, rows):
    model = ToxicityModel.fit(build_labeled_examples(spark, rows))
    assert apply(spark, model.assess, ["plurf", None]) == [(0, [])] * 2


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(5)
    potentials = rng.uniform(0.1, 2, (8, 3))
    transitions = rng.uniform(0.1, 2, (3, 3))
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for word_indices in ([0, 1, 2, 3], [4], [5, 6, 7]):
        paths = list(product(range(3), repeat=len(word_indices)))
        weights = [
            potentials[word_indices, p].prod()
            * np.prod([transitions[t] for t in pairwise(p)])
            for p in paths
        ]
        for path, weight in zip(paths, weights / np.sum(weights)):
            marginals[word_indices, path] += weight
            for transition in pairwise(path):
                transition_counts[transition] += weight
    actual = forward_backward(
        potentials, transitions, np.array([0, 1, 2, 3, 0, 0, 1, 2])
    )
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_language_model_identifies_languages_and_code_switching(spark):
    rows = [
        (prose.text(seed, 60, lang), lang)
        for lang in prose.SYLLABLES
        for seed in range(40)
    ]
    invalid_rows = [(None, "north"), ("123", "west"), ("word", None)]
    model = LanguageModel.fit(
        build_labeled_examples(spark, rows * 2 + invalid_rows, "string")
    )
    assert model.languages == ["east", "north", "south"]
    assert (model.transitions.argmax(axis=1) == [0, 1, 2]).all()

    languages = [*prose.SYLLABLES] * 10
    monolingual_texts = [
        prose.text(100 + seed, 12, lang) for seed, lang in enumerate(languages)
    ]
    north = prose.text(200, 60_000, "north") + " skald"
    south = "lamiño " + prose.text(201, 30, "south")
    *predictions, mixed = apply(
        spark, model.identify, [*monolingual_texts, f"{north} {south}"]
    )
    assert [row.lang for row in predictions] == languages
    assert mixed.segments == [
        ("north", 0, len(north)),
        ("south", len(north) + 1, len(north) + len(south)),
    ]
    assert 0.99 < mixed.score < 1
    assert (
        apply(spark, model.identify, [*EDGE_CASE_TEXTS, "12", "\u0301"])
        == [("und", 0, [])] * 6
    )


def test_language_model_without_training_data_returns_undetermined(spark):
    model = LanguageModel.fit(build_labeled_examples(spark, [], "string"))
    assert apply(spark, model.identify, ["some words", None]) == [("und", 0, [])] * 2
