"""Test chunk-based passage deduplication against a brute-force sliding-window search."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from docktide import session
from docktide.llm.repeated_passages import (
    chunk_bounds,
    remove_repeated_spans,
    drop_repeated_passages,
    gear_hashes,
)
from docktide.llm.texts import CharClass, TextBatch
from tests.llm import prose


def brute_force_passages(
    texts: list[list[str]], window_size: int = 50
) -> list[list[str]]:
    seen, results = set(), []
    for words in texts:
        repeated_indices = set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                repeated_indices.update(range(start, start + window_size))
            seen.add(window)
        results.append(
            [word for index, word in enumerate(words) if index not in repeated_indices]
        )
    return results


def get_chunks(*texts: list[str]) -> set[tuple]:
    batch = TextBatch([" ".join(words) for words in texts])
    all_words = [word for words in texts for word in words]
    bounds = chunk_bounds(batch, batch.words(CharClass.SYMBOL), reach=4)
    return {tuple(all_words[start:end]) for start, end in pairwise(bounds)}


def test_gear_hashes_match_rolling_computation():
    codes = np.random.default_rng(0).integers(1000, size=100)
    rolling_hash, expected = 0, []
    for code in codes:
        rolling_hash = (
            (rolling_hash << 1) + int(gear_hashes(np.array([code]))[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(codes).tolist() == expected


def test_chunks_are_stable_under_insertions_and_independent_of_adjacent_texts():
    words = prose.words(1, 2000)
    other = prose.words(2, 33)
    assert (
        len(
            get_chunks(words) - get_chunks(["new", *words[:900], "words", *words[900:]])
        )
        <= 5
    )
    assert get_chunks(other, [], words) == get_chunks(other) | get_chunks(words)


def test_span_removal_matches_brute_force(spark):
    rng = Random(2)
    passages = [
        prose.words(seed, count)
        for seed, count in enumerate([20, 49, 50, 51, 64, 300] * 4)
    ]
    texts = []
    for doc_id in range(120):
        unique = [f"{word}{doc_id}" for word in prose.words(100 + doc_id, 90)]
        first, second = sorted(rng.sample(range(91), 2))
        shared = rng.sample(passages, 2)
        texts.append(
            unique[:first]
            + shared[0]
            + unique[first:second]
            + shared[1]
            + unique[second:]
        )
    repeated_passage = prose.words(500, 70)
    texts.append([*repeated_passage, "and", "again", *repeated_passage])

    df = prose.documents(spark, enumerate(map(" ".join, texts))).repartition(5)
    actual = sorted(remove_repeated_spans(df).collect())
    assert [row.text.split() for row in actual] == brute_force_passages(texts)
    for row, words in zip(actual, texts):
        removed = [
            " ".join(words)[start:end].split() for start, end in row.removed_spans
        ]
        assert (
            sum(map(len, removed))
            == row.removed_words
            == len(words) - len(row.text.split())
        )


def test_detects_passage_whose_chunks_first_occur_in_other_contexts(spark):
    passage = prose.words(1, 70)
    partial_copies = [
        prose.words(10 + start, 30) + passage[start : start + 45]
        for start in range(0, 30, 5)
    ]
    texts = partial_copies + [
        prose.words(seed, 20) + passage + prose.words(-seed, 20) for seed in (2, 3)
    ]
    df = prose.documents(spark, enumerate(map(" ".join, texts)))
    actual = sorted(remove_repeated_spans(df).collect())
    assert [row.removed_words for row in actual] == [0] * 7 + [70]


@pytest.mark.parametrize("min_words", [3, 20, 50])
def test_spliced_and_periodic_texts_match_brute_force(spark, min_words):
    rng = Random(min_words)
    texts = [prose.words(0, 200)]

    def generate_fragment() -> list[str]:
        new_words = prose.words(rng.getrandbits(32), 130)
        length = rng.randint(1, 130)
        source_words = rng.choice(texts)
        excerpt = source_words[rng.randrange(len(source_words)) :]
        repeated_prefix = texts[0][: rng.randint(1, 12)] * length
        return rng.choice(
            [
                new_words,
                excerpt,
                excerpt,
                repeated_prefix,
                [word[0] for word in new_words],
            ]
        )[:length]

    for _ in range(400):
        texts.append(
            [word for _ in range(rng.randint(1, 5)) for word in generate_fragment()]
        )
    df = prose.documents(spark, enumerate(map(" ".join, texts))).repartition(2)
    actual = sorted(remove_repeated_spans(df, min_words).collect())
    assert [row.text.split() for row in actual] == brute_force_passages(
        texts, min_words
    )


@pytest.mark.parametrize("broadcast_rows", [session.BROADCAST_ROWS, 0])
def test_handles_edge_case_rows(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(session, "BROADCAST_ROWS", broadcast_rows)
    passage = " ".join(prose.words(1, 60))
    long_text = prose.text(2, 80_000)
    unchanged_rows = [
        (1, passage),
        (1, passage),
        (2, None),
        (3, ""),
        (4, "short"),
        (5, "short"),
        (6, long_text),
    ]
    rows_with_repeats = [
        (7, f"😀 é\n{passage.replace(' ', '\n')}  end"),
        (8, long_text),
        (None, f"start {passage} "),
    ]
    df = prose.with_conflicting_columns(
        prose.documents(spark, rows_with_repeats + unchanged_rows)
    )
    expected = [
        (*row, *prose.CONFLICTING_COLUMNS)
        for row in [*unchanged_rows, (7, "😀 é\nend"), (None, "start")]
    ]
    deduplicated_df = drop_repeated_passages(df)
    assert deduplicated_df.columns == df.columns
    assert prose.collect_sorted(deduplicated_df) == prose.collect_sorted(expected)


def test_adds_output_columns_to_empty_input(spark):
    result_df = remove_repeated_spans(
        prose.documents(spark, []).selectExpr("*", "'' AS removed_words")
    )
    assert result_df.columns == ["doc_id", "text", "removed_words", "removed_spans"]
    assert result_df.isEmpty()
