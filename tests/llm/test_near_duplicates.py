"""Test near-duplicate clustering against brute-force pairwise edit distance."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docktide.llm import near_duplicates
from docktide.llm.components import find_component_roots
from docktide.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from docktide.llm.order_minhash import (
    OrderMinHash,
    is_within_indel_distance,
    fold_bitmap,
    parity_bitmap,
)
from docktide.session import workspace
from tests import builders
from tests.llm import prose

METHOD = OrderMinHash()
SEQUENCES = st.lists(st.integers(0, 5), max_size=25).map(
    lambda values: np.array(values, np.uint64)
)


def edit_distance(left, right) -> int:
    lcs_row = [0] * (len(right) + 1)
    for left_value in left:
        prev_row = lcs_row[:]
        for j, right_value in enumerate(right):
            lcs_row[j + 1] = max(
                lcs_row[j], prev_row[j + 1], prev_row[j] + (left_value == right_value)
            )
    return len(left) + len(right) - 2 * lcs_row[-1]


def brute_force_classes(texts: list[list[str]]) -> dict[int, int]:
    shingles = [list(zip(*(words[shift:] for shift in range(5)))) for words in texts]
    class_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        if class_ids[i] != class_ids[j] and 2 * len(set(left) & set(right)) > len(
            set(left)
        ):
            if 9 * edit_distance(left, right) <= len(left) + len(right):
                min_id, max_id = sorted((class_ids[i], class_ids[j]))
                class_ids = [
                    min_id if class_id == max_id else class_id for class_id in class_ids
                ]
    return dict(enumerate(class_ids))


def apply_random_edits(words: list[str], num_edits: int, rng: Random) -> list[str]:
    words = words[:]
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"x{rng.random():.9f}".replace(".", "")
        ]
    return words


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_banded_distance_is_exact_and_bitmap_distance_is_a_lower_bound(left, right):
    distance = edit_distance(left.tolist(), right.tolist())
    assert is_within_indel_distance(left, right, distance)
    assert not is_within_indel_distance(left, right, distance - 1)
    bitmaps = [fold_bitmap(parity_bitmap(sequence), 8) for sequence in (left, right)]
    assert np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum() <= distance


def test_sketches_are_sensitive_to_order_and_multiplicity():
    minhash = OrderMinHash(sketches=400)
    shingles = minhash.shingles(np.random.default_rng(1).integers(2**32, size=300))

    def estimate_similarity(other):
        return (minhash.sketch(shingles) == minhash.sketch(other)).mean()

    assert estimate_similarity(shingles[15:]) == pytest.approx(0.95**4, abs=0.08)
    assert estimate_similarity(np.roll(shingles, 148)) == pytest.approx(
        2 / 2**4, abs=0.06
    )
    assert estimate_similarity(np.tile(shingles, 2)) < 0.15


@pytest.mark.parametrize("crowded, tile", [(200, 500_000), (4, 600)])
def test_clusters_match_brute_force_regardless_of_bucket_splitting(
    spark, monkeypatch, crowded, tile
):
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", crowded)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile)
    rng, base = Random(3), prose.words(0, 120)
    texts = [apply_random_edits(base, rng.randint(0, 4), rng) for _ in range(30)]
    texts += [apply_random_edits(base[100:] + base[:100], 1, rng) for _ in range(4)]
    texts += [base[:80] + prose.words(seed, 25) for seed in range(1, 15)]
    texts.append(prose.words(99, 120))
    for _ in range(8):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    rng.shuffle(texts)

    actual = cluster_near_duplicates(
        prose.documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == brute_force_classes(texts)
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in actual)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = prose.text(1, 60_000)
    retained_rows = [
        (1, long_text),
        (3, None),
        (4, None),
        (5, ""),
        (7, "?!"),
        (8, "Two words"),
        (8, "the same id"),
    ]
    retained_rows += [(None, "no id"), (None, None)]
    duplicate_rows = [
        (2, long_text.replace(" ka ", " other ", 50)),
        (6, ""),
        (9, "two, WORDS."),
        (8, "Two words"),
    ]
    duplicate_rows += [(None, "Two words"), (3, None)]
    df = prose.with_conflicting_columns(
        prose.documents(spark, duplicate_rows + retained_rows)
    )
    expected = [(*row, *prose.CONFLICTING_COLUMNS) for row in retained_rows]
    assert prose.collect_sorted(drop_near_duplicates(df)) == prose.collect_sorted(
        expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(prose.documents(spark, [])).isEmpty()


def test_connected_components_resolve_long_chain_to_single_root(spark):
    path = Random(1).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in pairwise(path)] + [(71, 70)]
    with workspace(spark) as checkpoint:
        roots = find_component_roots(
            builders.table(spark, "node int, root int", edges), checkpoint
        ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 60)] + [(71, 70)]
