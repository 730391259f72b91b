"""Test that multi-index hashing returns the same results as a brute-force Hamming search."""

from random import Random

import numpy as np
import pytest

from docktide.llm.hamming_search import MultiIndex, find_nearest_codes, binarize_vector
from tests import builders
from tests.llm import prose


def codes(spark, rows):
    return prose.with_conflicting_columns(
        builders.table(spark, "id bigint, code binary", rows)
    )


def brute_force_top_k(items: set[tuple], queries: set[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query_code in queries:
        candidates = (
            (
                (int.from_bytes(query_code) ^ int.from_bytes(item_code)).bit_count(),
                item_id,
            )
            for item_id, item_code in items - {(query_id, query_code)}
            if len(item_code) == len(query_code)
        )
        results += [
            (query_id, rank, n, d)
            for rank, (d, n) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("shard_size, block_size", [(10_000, 10_000), (90, 15)])
def test_nearest_neighbors_match_brute_force(spark, shard_size, block_size):
    rng = Random(10)
    items = [(n, b"the same" if n % 3 == 0 else rng.randbytes(8)) for n in range(600)]
    items += [(n, rng.randbytes(3)) for n in range(600, 700)] + [
        (700, b"x"),
        (701, b"y"),
    ]
    items += [(20, rng.randbytes(8)), (720, b"alone")]
    codes_df = codes(
        spark, items + items[:50] + [(None, b"the same"), (740, None), (760, b"")]
    )
    neighbors_df = find_nearest_codes(
        codes_df, codes_df.filter("id % 20 = 0"), 7, shard_size, block_size
    )
    queries = {item for item in items if item[0] % 20 == 0}
    assert sorted(neighbors_df.collect()) == brute_force_top_k(set(items), queries, 7)


def test_search_stops_early_once_top_k_is_confirmed():
    indexed_codes = (
        np.random.default_rng(1).integers(2**16, size=(20_000, 4)).astype(np.uint16)
    )
    indexed_codes[1:4] = indexed_codes[0] ^ np.array(
        [[1, 0, 0, 0], [1, 1, 1, 1], [3, 1, 1, 1]], np.uint16
    )
    indices, distances, num_verified = MultiIndex(indexed_codes).search(
        indexed_codes[0], 4
    )
    assert (indices.tolist(), distances.tolist()) == ([0, 1, 2, 3], [0, 1, 4, 5])
    assert num_verified < 50


def test_returns_no_rows_when_either_input_is_empty(spark):
    nonempty_df = codes(spark, [(1, b"a")])
    empty_df = codes(spark, [])
    assert (
        find_nearest_codes(nonempty_df, empty_df).isEmpty()
        and find_nearest_codes(empty_df, nonempty_df).isEmpty()
    )


def test_binarizes_vectors_by_sign(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.1, -3.0, 5.0], [], None]
    df = builders.table(spark, "n int, vector array<float>", list(enumerate(vectors)))
    actual = sorted(df.select("n", binarize_vector("vector")).collect())
    assert actual == [(0, b"\x86\x80"), (1, None), (2, None)]
