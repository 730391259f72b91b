"""Exact nearest neighbour search over binary codes using multi-index hashing.

Implements Norouzi, Punjani and Fleet, "Fast exact search in Hamming space with multi-index hashing"
(2014). A code is split into ``m`` segments, each with its own hash table. The tables are probed in
turn at increasing radii. After probing table ``j`` at radius ``r``, any unseen code differs in more
than ``m * r + j`` bits, so the search stops once the k-th distance is within that bound.

Codes are hash-partitioned into shards and queries into blocks. Each task searches one shard for one
block of queries, and Spark merges the per-shard results.
"""

import math
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.llm.texts import concat_ranges
from docktide.session import checkpoint, distribute_package

SEGMENT_BITS = 16


class MultiIndex:
    """Per-segment hash tables over ``codes``, a matrix with one row of 16-bit segments per code."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes.T, kind="stable")
        values = np.arange(2**SEGMENT_BITS + 1)
        self.offsets = [
            np.searchsorted(np.sort(segment), values) for segment in codes.T
        ]

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ``k`` nearest row indices, their distances and the verified candidate count.

        Ties are broken by the lower row index.
        """
        num_codes, num_segments = self.codes.shape
        top_k, num_verified = np.zeros(0, np.int64), 0
        probes = product(range(SEGMENT_BITS + 1), range(num_segments))
        for bound, (radius, table) in enumerate(probes):
            buckets = _bit_flip_masks(radius) ^ query[table]
            offsets = self.offsets[table]
            starts = offsets[buckets]
            rows = self.rows[
                table, concat_ranges(starts, offsets[buckets + 1] - starts)
            ]
            segment_dists = np.bitwise_count(self.codes[rows] ^ query)
            # Deduplicate candidates: a code first appears in the first of its closest segments.
            is_new = segment_dists.argmin(axis=1) == table
            candidates = (
                segment_dists[is_new].sum(axis=1, dtype=np.int64) * num_codes
                + rows[is_new]
            )
            top_k = np.sort(np.append(top_k, candidates))[:k]
            num_verified = num_verified + len(candidates)
            if num_verified == num_codes or (
                len(top_k) == k and top_k[-1] // num_codes <= bound
            ):
                break
        return top_k % num_codes, top_k // num_codes, num_verified


def binarize_vector(vector: Column | str) -> Column:
    """Encode a vector as one bit per component, set if the component is positive.

    Null and NaN components map to 0. An empty vector returns null.
    """
    digits = F.transform(
        vector, lambda x: F.when((x > 0) & ~F.isnan(x), "1").otherwise("0")
    )
    octets = F.regexp_extract_all(F.array_join(digits, ""), F.lit(".{1,8}"), 0)
    hex_bytes = F.transform(
        octets, lambda bits: F.lpad(F.conv(F.rpad(bits, 8, "0"), 2, 16), 2, "0")
    )
    return F.when(F.size(vector) > 0, F.unhex(F.array_join(hex_bytes, "")))


def find_nearest_codes(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_size: int = 2**15,
    block_size: int = 2**14,
) -> DataFrame:
    """Find the ``k`` nearest items to each query by Hamming distance.

    Returns ``query_id``, a one-based ``rank``, ``neighbour_id`` and ``distance``.

    Both inputs need an integer ``id`` and a binary ``code``. Ties are broken by the lower ID, and
    self-matches (same ID and code) are excluded. Only codes of equal length are compared, so a
    query may have fewer than ``k`` results. Rows with a null ID or a null or empty code are
    ignored, and duplicate rows count once. ``shard_size`` and ``block_size`` bound per-task memory
    and don't affect the result.
    """
    distribute_package(items.sparkSession)
    limit = k + 1
    # Among items that share a code, only those with the lowest IDs can appear in a result.
    items_df = checkpoint(
        _top_n_per_key(_distinct_valid_codes(items), ["code"], ["id"], limit)
    )
    queries_df = checkpoint(_distinct_valid_codes(queries))
    num_shards = max(1, math.ceil(items_df.count() / shard_size))
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(
        max(queries_df.count() / block_size, parallelism / num_shards)
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, limit)

    group_keys = ["width", "shard", "block"]
    query_blocks = _partition_and_replicate(
        queries_df.select("code").distinct(), "block", num_blocks, "shard", num_shards
    )
    candidates = (
        _partition_and_replicate(items_df, "shard", num_shards, "block", num_blocks)
        .groupBy(group_keys)
        .cogroup(query_blocks.groupBy(group_keys))
        .applyInArrow(search, "code binary, distance int, neighbour_id bigint")
    )
    sort_cols = ["distance", "neighbour_id"]
    nearest = F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("nearest")
    top_k_df = checkpoint(
        _top_n_per_key(candidates, ["code"], sort_cols, limit)
        .groupBy("code")
        .agg(nearest)
    )
    neighbours = F.filter(
        "nearest", lambda hit: (hit.distance > 0) | (hit.neighbour_id != F.col("id"))
    )
    ranked_df = queries_df.join(top_k_df, "code").select(
        "id", F.posexplode(F.slice(neighbours, 1, k))
    )
    return ranked_df.selectExpr(
        "id AS query_id", "pos + 1 AS rank", "col.neighbour_id", "col.distance"
    )


def _distinct_valid_codes(df: DataFrame) -> DataFrame:
    codes_df = df.select(F.col("id").cast("bigint"), "code")
    return codes_df.filter(F.isnotnull("id") & (F.length("code") > 0)).distinct()


def _top_n_per_key(
    df: DataFrame, keys: list[str], sort_cols: list[str], n: int
) -> DataFrame:
    """Keep the top ``n`` rows per key. Spark also applies the limit pre-shuffle, reducing skew."""
    ranked_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(keys).orderBy(sort_cols))
    )
    return ranked_df.filter(F.col("place") <= n).drop("place")


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition rows by code and replicate each row for every partition of the other side."""
    return df.select(
        *(F.col(name).alias(name) for name in df.columns),
        F.length("code").alias("width"),
        F.pmod(F.xxhash64("code"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    shard, k = shard.sort_by("id"), min(k, len(shard))
    rows, distances = np.zeros((2, len(block), k), np.int32)
    if len(shard) and len(block):
        index = MultiIndex(_to_segment_matrix(shard))
        for i, query in enumerate(_to_segment_matrix(block)):
            rows[i], distances[i], _ = index.search(query, k)
    return pa.table(
        {
            "code": block["code"].take(np.repeat(np.arange(len(block)), k)),
            "distance": distances.ravel(),
            "neighbour_id": shard["id"].take(rows.ravel()),
        }
    )


def _to_segment_matrix(table: pa.Table) -> np.ndarray:
    octets = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(
        len(table), -1
    )
    return np.pad(octets, [(0, 0), (0, octets.shape[1] % 2)]).view(np.uint16)


@cache
def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return all segment values with exactly ``radius`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(2**SEGMENT_BITS)) == radius)
