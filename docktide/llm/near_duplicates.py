"""Near-duplicate clustering with Order MinHash sketches, verified by banded alignment.

Texts with the same word sequence map to one *node*, so exact duplicates add no cost after the first
pass. Nodes that share a sketch fall into the same LSH *bucket*. Two nodes in a bucket have an edge
if their alignment meets the similarity threshold, and each connected component is a cluster. The
clusters account for every such edge without materialising all pairs in a bucket:

1. In an oversized bucket, each node is aligned with a single leader, which merges a large group of
   near-duplicates in linear time.
2. Nodes outside a bucket's largest cluster are compared against the bucket in tiles of bounded
   size, using a bitmap filter with no false negatives. Each emits only its top-k candidates.
3. For buckets with truncated candidate lists, step 2 repeats on the merged clusters with a larger k.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.components import find_component_roots
from docktide.llm.identity import (
    DOCUMENT_KEY,
    document_key,
    semi_join_keys,
    anti_join_keys,
)
from docktide.llm.intermediates import compact_workspace, compact_partitions
from docktide.llm.order_minhash import OrderMinHash, fold_bitmap, parity_bitmap
from docktide.llm.texts import (
    SliceHasher,
    TextBatch,
    make_array_udf,
    records,
    make_text_udf,
)
from docktide.session import broadcast_if_small, checkpoint

CROWDED_BUCKET = 200
# Approximate number of shingles per side of a tile. Bitmaps use at most one byte per shingle.
TILE_SHINGLES = 500_000

_TILE_KEY = ["bucket", "row", "column"]
_SHINGLES_PER_ROW = 64
_INITIAL_QUOTA = 2
_QUOTA_GROWTH = 32
_CANDIDATE_SCHEMA = pa.struct(
    {"node": pa.binary(), "root": pa.binary(), "held_back": pa.bool_()}
)


def cluster_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for each document.

    ``class_id`` is the smallest id in the cluster; all other members are flagged as duplicates.
    Words are runs of letters and digits, compared case-insensitively. Texts without words match
    only exact duplicates, and null texts never match. Duplicate rows count as one document, and a
    document without an id is kept only if no other document in its cluster has one.
    """
    return _assign_clusters(documents, method).select(
        "doc_id", "class_id", "class_size", "is_duplicate"
    )


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row per cluster found by ``cluster_near_duplicates``, preserving all columns."""
    clusters = _assign_clusters(documents, method)
    unique_rows = anti_join_keys(
        documents, clusters.filter("is_duplicate OR row_count > 1")
    )
    repeated_rows = semi_join_keys(
        documents, clusters.filter("NOT is_duplicate AND row_count > 1")
    )
    return unique_rows.union(repeated_rows.dropDuplicates(["doc_id", "text"]))


def _assign_clusters(documents: DataFrame, method: OrderMinHash) -> DataFrame:
    sketch_udf = make_text_udf(
        partial(_compute_sketches, method), "node binary, buckets array<bigint>"
    )
    key = F.struct(*DOCUMENT_KEY, "doc_id")
    with compact_workspace(documents.sparkSession) as store:
        sketches = documents.select(
            *document_key(documents),
            "doc_id",
            F.isnull("text").alias("is_null"),
            sketch_udf("text").alias("sketch"),
        )
        # Each document with a null text gets its own node, so nulls never match.
        node = F.when(F.col("is_null"), F.unhex(F.hex("rank"))).otherwise(
            F.col("sketch.node")
        )
        rows = store(
            sketches.select(key.alias("key"), node.alias("node"), "sketch.buckets")
        )
        roots = _ComponentFinder(documents, rows, method, store).roots()
        members = rows.groupBy("key", "node").agg(F.count("*").alias("row_count"))
        members = store(_with_root(members, roots))
        clusters = members.groupBy("root").agg(
            F.min("key").alias("first"), F.count("*").alias("class_size")
        )
        assignments = members.join(store(clusters), "root").select(
            "key.*",
            "row_count",
            F.col("first.doc_id").alias("class_id"),
            "class_size",
            (F.col("key") != F.col("first")).alias("is_duplicate"),
        )
        return checkpoint(compact_partitions(assignments))


class _ComponentFinder:
    """Finds connected components among nodes that share a bucket with at least one other node."""

    def __init__(
        self,
        documents: DataFrame,
        rows: DataFrame,
        method: OrderMinHash,
        store: Callable[[DataFrame], DataFrame],
    ):
        self.method, self.store = method, store
        nodes = store(
            rows.groupBy("node").agg(
                F.min("key").alias("key"), F.first("buckets").alias("buckets")
            )
        )
        entries = nodes.select("node", F.explode("buckets").alias("bucket"))
        shared_buckets = store(entries.groupBy("bucket").count().filter("count > 1"))
        self.entries = store(entries.join(broadcast_if_small(shared_buckets), "bucket"))

        candidate_keys = store(
            nodes.join(self.entries, "node", "left_semi").select("key.*")
        )
        profile_udf = make_text_udf(
            partial(_compute_profiles, method),
            "node binary, length bigint, bitmap binary, words binary",
        )
        profiles = semi_join_keys(documents, candidate_keys).select(
            profile_udf("text").alias("profile")
        )
        self.profiles = store(profiles.select("profile.*").dropDuplicates(["node"]))

    def roots(self) -> DataFrame:
        checked_pairs = self.store(self._leader_pairs())
        roots = self._merged(checked_pairs.limit(0), checked_pairs)
        entries, top_k = self.entries, _INITIAL_QUOTA
        while True:
            candidates = self.store(self._proposals(entries, roots, top_k))
            new_pairs = self.store(
                candidates.select("node", "root").subtract(checked_pairs)
            )
            roots = self._merged(roots, new_pairs)
            checked_pairs = checked_pairs.union(new_pairs)
            pending_buckets = candidates.filter("held_back").select("bucket")
            if pending_buckets.isEmpty():
                return roots
            entries = self.entries.join(
                self.store(pending_buckets.distinct()), "bucket", "left_semi"
            )
            top_k *= _QUOTA_GROWTH

    def _leader_pairs(self) -> DataFrame:
        large_buckets = self.entries.filter(F.col("count") > CROWDED_BUCKET)
        leaders = self.store(
            large_buckets.groupBy("bucket").agg(F.min("node").alias("root"))
        )
        pairs = large_buckets.join(leaders, "bucket").select("node", "root")
        return pairs.filter("node > root").distinct()

    def _merged(self, roots: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify ``pairs`` by alignment and return ``roots`` with the matches merged in."""
        if pairs.isEmpty():
            return roots
        endpoints = pairs.select(F.struct("node", "root").alias("pair")).select(
            "pair", F.explode(F.array("pair.node", "pair.root")).alias("node")
        )
        profiles_by_pair = self.profiles.join(
            broadcast_if_small(endpoints), "node"
        ).groupBy("pair")
        verify_udf = make_array_udf(partial(_verify_pairs, self.method), "boolean")
        pair_texts = profiles_by_pair.agg(F.collect_list("words").alias("texts"))
        edges = self.store(
            pair_texts.filter(verify_udf("texts")).select("pair.*").union(roots)
        )
        return find_component_roots(edges, self.store)

    def _proposals(self, entries: DataFrame, roots: DataFrame, top_k: int) -> DataFrame:
        nodes = _with_root(self.profiles.drop("words"), roots)
        members = self.store(entries.select("bucket", "node").join(nodes, "node"))
        cluster_loads = members.groupBy("bucket", "root").agg(
            (F.sum(F.col("length") + _SHINGLES_PER_ROW) / TILE_SHINGLES).alias("load")
        )
        tile_grids = cluster_loads.groupBy("bucket").agg(
            F.max(F.struct("load", "root"))["root"].alias("largest"),
            F.ceil(F.sum("load") - F.max("load")).alias("rows"),
            F.ceil(F.sum("load")).alias("columns"),
        )
        members_with_grid = members.join(
            self.store(tile_grids.filter("rows > 0")), "bucket"
        )
        member = F.struct("node", "root", "length", "bitmap")
        tiles = (
            members_with_grid.select(
                "bucket", member.alias("member"), F.inline(_assign_tiles())
            )
            # Avoid skew: Spark would otherwise keep all of a bucket's tiles in the same join task.
            .repartition(*_TILE_KEY)
            .groupBy(_TILE_KEY)
            .agg(
                F.collect_list(F.when(F.col("seeks"), F.col("member"))).alias(
                    "seekers"
                ),
                F.collect_list(F.when(~F.col("seeks"), F.col("member"))).alias(
                    "targets"
                ),
            )
        )
        candidates_udf = make_array_udf(
            partial(_find_candidates_by_tile, self.method, top_k),
            "array<struct<node: binary, root: binary, held_back: boolean>>",
        )
        candidates = tiles.select(
            "bucket", candidates_udf("seekers", "targets").alias("proposals")
        )
        return candidates.select("bucket", F.inline("proposals"))


def _assign_tiles() -> Column:
    """Return a node's tile assignments.

    Every node is a target in one column of the tile grid. Nodes outside the largest cluster are
    also queries (``seekers``) in one row.
    """

    def make_assignment(row: Column, column: Column, is_query: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_query).alias("seeks")
        )

    node_row, node_column = (
        F.pmod(F.xxhash64("node"), size) + 1 for size in ("rows", "columns")
    )
    target_tiles = F.transform(
        F.sequence(F.lit(1), "rows"),
        lambda row: make_assignment(row, node_column, False),
    )
    query_tiles = F.transform(
        F.sequence(F.lit(1), "columns"),
        lambda column: make_assignment(node_row, column, True),
    )
    return F.when(F.col("root") == F.col("largest"), target_tiles).otherwise(
        F.concat(target_tiles, query_tiles)
    )


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _hash_nodes_and_words(batch: TextBatch) -> tuple[pa.Array, list[np.ndarray]]:
    words = batch.words()
    hashes = SliceHasher(batch.lower_case())(words.starts, words.ends)
    nodes = [
        hashlib.blake2b(
            word_hashes if len(word_hashes) else text.encode(), digest_size=16
        ).digest()
        for text, word_hashes in zip(batch.texts, words.by_text(hashes))
    ]
    return pa.array(nodes, pa.binary()), words.by_text(hashes.astype(np.uint32))


def _compute_sketches(method: OrderMinHash, batch: TextBatch) -> pa.Array:
    nodes, hashed_texts = _hash_nodes_and_words(batch)
    buckets = [method.sketch(method.shingles(words)) for words in hashed_texts]
    return records(node=nodes, buckets=pa.array(buckets, pa.list_(pa.int64())))


def _compute_profiles(method: OrderMinHash, batch: TextBatch) -> pa.Array:
    nodes, hashed_texts = _hash_nodes_and_words(batch)
    shingles = [method.shingles(words) for words in hashed_texts]
    return records(
        node=nodes,
        length=pa.array(map(len, shingles), pa.int64()),
        bitmap=pa.array(map(parity_bitmap, shingles), pa.binary()),
        words=pa.array((words.tobytes() for words in hashed_texts), pa.binary()),
    )


def _verify_pairs(method: OrderMinHash, pairs: pa.Array) -> pa.Array:
    def to_shingles(words: pa.Scalar) -> np.ndarray:
        return method.shingles(np.frombuffer(words.as_py(), np.uint32))

    return pa.array(
        (method.are_similar(*map(to_shingles, pair)) for pair in pairs), pa.bool_()
    )


def _find_candidates_by_tile(
    method: OrderMinHash, top_k: int, seekers: pa.Array, targets: pa.Array
) -> pa.Array:
    candidates = (
        list(_find_candidates(method, top_k, s.as_py(), t.as_py()))
        for s, t in zip(seekers, targets)
    )
    return pa.array(candidates, pa.list_(_CANDIDATE_SCHEMA))


def _find_candidates(
    method: OrderMinHash, top_k: int, seekers: list[dict], targets: list[dict]
) -> Iterator[tuple[bytes, bytes, bool]]:
    """Pair each query node in ``seekers`` with its ``top_k`` nearest candidates in other clusters.

    Each pair includes a flag indicating whether the query's candidate list was truncated.
    """
    # Sort so that tie-breaking is deterministic across task retries.
    targets = sorted(targets, key=itemgetter("node"))
    cluster_ids = {target["root"]: i for i, target in enumerate(targets)}
    target_clusters = np.array([cluster_ids[target["root"]] for target in targets])
    lengths = np.array([target["length"] for target in targets], np.int64)
    bitmap_sizes = np.array([len(target["bitmap"]) for target in targets])
    bitmap_cache = {}
    for query in seekers:
        max_edits = method.allowed_edits(lengths + query["length"])
        in_other_cluster = target_clusters != cluster_ids.get(query["root"], -1)
        eligible = np.flatnonzero(
            in_other_cluster & (np.abs(lengths - query["length"]) <= max_edits)
        )
        if not len(eligible):
            continue
        size = min(len(query["bitmap"]), bitmap_sizes[eligible].min())
        if size not in bitmap_cache:
            foldable = np.flatnonzero(bitmap_sizes >= size)
            bitmap_cache[size] = foldable, np.array(
                [fold_bitmap(targets[i]["bitmap"], size) for i in foldable]
            )
        foldable, bitmaps = bitmap_cache[size]
        diff_bits = bitmaps[np.searchsorted(foldable, eligible)] ^ fold_bitmap(
            query["bitmap"], size
        )
        distances = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
        candidates = np.flatnonzero(distances <= max_edits[eligible])
        for target_index in eligible[
            candidates[np.argsort(distances[candidates], kind="stable")[:top_k]]
        ]:
            pair = query["node"], targets[target_index]["node"]
            yield max(pair), min(pair), len(candidates) > top_k
