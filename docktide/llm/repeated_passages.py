"""Substring deduplication by content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends after any word where the hash is a
local minimum (Xia et al., "Ddelta", 2014; Bjørner et al., "Content-dependent chunking for
differential compression, the local maximum approach", 2010). Boundaries depend only on nearby
characters, so a span is chunked the same way regardless of its offset or of earlier insertions.

Chunks are deduplicated by digest: each later occurrence references the first, and chunks that are
consecutive in both places form a *run*. Chunks are shuffled as digests and positions, without text.

Duplicate spans rarely align with chunk boundaries, so an exact check resolves their edges. A
*window* is a span of the minimum length. A window inside a run is a duplicate, and one containing a
unique chunk is unique. Only the few remaining windows that cross a run boundary, in the duplicate
or its source, or that contain no chunk, are compared by their own digests. These always include the
first occurrence of such a window, so the result is equivalent to comparing all windows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.identity import (
    DOCUMENT_KEY,
    document_key,
    semi_join_keys,
    anti_join_keys,
)
from docktide.llm.intermediates import compact_workspace, compact_partitions
from docktide.llm.texts import (
    CharClass,
    SliceHasher,
    TextBatch,
    WordSpans,
    group_into_lists,
    records,
    splitmix64,
    make_text_udf,
)
from docktide.session import checkpoint
from docktide.sources.tables import union_all

SPANS_SCHEMA = "array<struct<start: int, end: int>>"

# Each step shifts the 16-bit hash by one bit, so it depends on the last 16 characters.
_GEAR_WINDOW = 16
_GEAR_TABLE = splitmix64(np.arange(1, 2**16 + 1, dtype=np.uint64)).astype(np.uint16)

_DIGESTS_SCHEMA = "array<struct<digest: bigint, start: int, end: int>>"
_REMOVAL_SCHEMA = pa.struct(
    {
        "text": pa.string(),
        "removed_words": pa.int32(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def remove_repeated_spans(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove previously seen spans of at least ``min_words`` words from each ``text``.

    Occurrences are ordered by document id, then by position. Words are split on whitespace and
    compared exactly. All repeated spans are removed, with no false positives. A span may overlap
    its earlier occurrence, so a short phrase repeated many times in a row is reduced to one copy.

    All rows and columns are preserved. ``removed_words`` and ``removed_spans`` (0-based character
    offsets into the original text) are added or replaced. Null and short texts are unchanged.
    Duplicate rows count as one document and get the same result. Documents without an id sort last.
    """
    results = _with_removal_results(documents, min_words)
    passthrough_columns = [
        name for name in documents.columns if name.lower() not in _REMOVAL_SCHEMA.names
    ]
    return results.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns), "cut.*"
    )


def drop_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Like ``remove_repeated_spans``, but add no columns and drop documents emptied by removal."""
    remaining = _with_removal_results(documents, min_words).filter(
        "cut.removed_words = 0 OR cut.text != ''"
    )
    return remaining.withColumn(
        "row", F.col("row").withField("text", F.col("cut.text"))
    ).select("row.*")


def gear_hashes(codes: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[code]`` at every position by window doubling."""
    hashes = _GEAR_TABLE.take(codes.astype(np.uint16))
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def chunk_bounds(batch: TextBatch, words: WordSpans, reach: int) -> np.ndarray:
    """Return chunk start indices, then the batch's end. Chunks average ``2 * reach + 1`` words."""
    text_indices = words.owners
    char_offsets = np.append(0, np.cumsum(words.ends - words.starts))
    non_space_codes = batch.codes[batch.kinds <= CharClass.SYMBOL.value]
    hashes = gear_hashes(non_space_codes)[char_offsets[1:] - 1].astype(np.int32)
    # Until its window is full, the hash still depends on characters from the previous text.
    hashes[
        char_offsets[1:] - char_offsets[words.bounds[text_indices]] < _GEAR_WINDOW
    ] = (2**16)

    word_indices = np.arange(len(text_indices))
    is_chunk_end = word_indices - reach >= words.bounds[text_indices]
    is_chunk_end &= word_indices + reach < words.bounds[text_indices + 1]
    for distance in range(1, reach + 1):
        is_chunk_end[distance:] &= hashes[distance:] < hashes[:-distance]
        is_chunk_end[:-distance] &= hashes[:-distance] <= hashes[distance:]
    is_boundary = np.append(False, is_chunk_end)
    is_boundary[words.bounds] = True
    return np.flatnonzero(is_boundary)


class _Chunks:
    """The chunks of a batch. Word indices are batch-wide; windows are indexed by first word."""

    def __init__(self, batch: TextBatch, min_words: int):
        self.min_words = min_words
        self.words = words = batch.words(CharClass.SYMBOL)
        self._digest = SliceHasher(SliceHasher(batch.codes)(words.starts, words.ends))
        # With this radius, a window of typical text almost always contains a full chunk.
        self._reach = max(1, min_words // 12)
        bounds = chunk_bounds(batch, words, self._reach)
        self.starts, self.ends = bounds[:-1], bounds[1:]

    def holders(self, selected: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Mark windows containing a selected chunk and all words that determine its boundaries."""
        char_offsets = np.append(0, np.cumsum(self.words.ends - self.words.starts))
        context_starts = (
            char_offsets.take(self.starts[selected] - self._reach, mode="clip")
            - _GEAR_WINDOW
        )
        start_limits = np.searchsorted(char_offsets, context_starts, side="right")
        return _range_mask(
            self.words, self.ends[selected] + self._reach - self.min_words, start_limits
        )

    def digests(self) -> pa.Array:
        return self._listed(self.starts, self.ends)

    def window_digests(self, mask: np.ndarray) -> pa.Array:
        starts = np.flatnonzero(mask)
        return self._listed(starts, starts + self.min_words)

    def _listed(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Hash word ranges and group them by text, skipping short texts and cross-text ranges."""
        bounds = self.words.bounds
        text_indices = np.searchsorted(bounds, starts, side="right") - 1
        is_valid = (ends <= bounds[text_indices + 1]) & (
            np.diff(bounds)[text_indices] >= self.min_words
        )
        starts = starts[is_valid]
        ends = ends[is_valid]
        text_indices = text_indices[is_valid]
        hashed_ranges = records(
            digest=self._digest(starts, ends).view(np.int64),
            start=(starts - bounds[text_indices]).astype(np.int32),
            end=(ends - bounds[text_indices]).astype(np.int32),
        )
        return group_into_lists(hashed_ranges, text_indices, len(bounds) - 1)


def _with_removal_results(documents: DataFrame, min_words: int) -> DataFrame:
    """Return each input row as a ``row`` struct, with its removal result in ``cut``."""
    repeats = _find_repeated_passages(documents, min_words)
    remove_spans = make_text_udf(
        _remove_spans_from_batch,
        f"text string, removed_words int, removed_spans {SPANS_SCHEMA}",
    )
    modified = (
        semi_join_keys(documents, repeats)
        .select(F.struct("*").alias("row"), *document_key(documents))
        .join(repeats.hint("merge"), DOCUMENT_KEY)
        .select(
            "row",
            remove_spans("row.text", "passages.start", "passages.end").alias("cut"),
        )
    )
    unchanged_result = F.struct(
        "text",
        F.lit(0).alias("removed_words"),
        F.array().cast(SPANS_SCHEMA).alias("removed_spans"),
    )
    return modified.union(
        anti_join_keys(documents, repeats).select(F.struct("*"), unchanged_result)
    )


def _find_repeated_passages(documents: DataFrame, min_words: int) -> DataFrame:
    """Return previously seen ``passages`` as word ranges, for each document that has any."""
    with compact_workspace(documents.sparkSession) as materialize:
        chunked = materialize(_chunk_documents(documents, min_words))
        duplicate_chunks = materialize(
            _find_duplicate_digests(
                chunked.select(*DOCUMENT_KEY, F.inline("chunks")), materialize
            )
        )
        runs = materialize(_find_duplicate_runs(duplicate_chunks))
        boundary_windows = materialize(
            _hash_boundary_windows(
                documents,
                materialize(_find_run_boundaries(duplicate_chunks, runs)),
                min_words,
            )
        )
        windows = boundary_windows.union(chunked.drop("chunks")).select(
            *DOCUMENT_KEY, F.inline("windows")
        )
        long_runs = runs.filter(F.col("end") - F.col("start") >= min_words)
        repeats = union_all(
            [
                long_runs.drop("source"),
                _find_duplicate_digests(windows, materialize).filter(
                    _is_later_occurrence()
                ),
            ]
        )
        passages = _collect_sorted_set(F.struct("start", "end")).alias("passages")
        return checkpoint(
            compact_partitions(repeats.groupBy(DOCUMENT_KEY).agg(passages))
        )


def _chunk_documents(documents: DataFrame, min_words: int) -> DataFrame:
    """Hash each document's ``chunks`` and any ``windows`` that contain no full chunk."""

    def compute_digests(batch: TextBatch) -> pa.Array:
        chunks = _Chunks(batch, min_words)
        return records(
            chunks=chunks.digests(), windows=chunks.window_digests(~chunks.holders())
        )

    digests = make_text_udf(
        compute_digests, f"chunks {_DIGESTS_SCHEMA}, windows {_DIGESTS_SCHEMA}"
    )("text").alias("found")
    return documents.select(*document_key(documents), digests).select(
        *DOCUMENT_KEY, "found.*"
    )


def _find_duplicate_digests(
    digests: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return rows whose ``digest`` is duplicated, with its first occurrence as ``source``."""
    first_occurrence = F.min(F.struct(*DOCUMENT_KEY, "start")).alias("source")
    digest_counts = digests.groupBy("digest").agg(
        first_occurrence, F.count("*").alias("occurrences")
    )
    # Materializing this side forces a new shuffle, which lets Spark split a skewed join key.
    return digests.join(
        materialize(digest_counts.filter("occurrences > 1").drop("occurrences")),
        "digest",
    )


def _is_later_occurrence() -> Column:
    return F.struct(*DOCUMENT_KEY, "start") != F.col("source")


def _collect_sorted_set(values: Column | str) -> Column:
    return F.sort_array(F.collect_set(values))


def _find_duplicate_runs(duplicate_chunks: DataFrame) -> DataFrame:
    """Return each run's word range, ``source`` document and ``shift`` to its source position."""
    aligned = (
        duplicate_chunks.filter(_is_later_occurrence())
        .groupBy(
            *DOCUMENT_KEY,
            F.col("source").dropFields("start").alias("source"),
            (F.col("source.start") - F.col("start")).alias("shift"),
        )
        .agg(F.collect_set("start").alias("starts"), F.collect_set("end").alias("ends"))
    )
    run_starts = F.sort_array(F.array_except("starts", "ends")).alias("start")
    run_ends = F.sort_array(F.array_except("ends", "starts")).alias("end")
    ranges = F.inline(F.arrays_zip(run_starts, run_ends))
    return aligned.select(*DOCUMENT_KEY, "source", "shift", ranges)


def _find_run_boundaries(duplicate_chunks: DataFrame, runs: DataFrame) -> DataFrame:
    """Collect duplicate chunk starts (``shared``) and run boundaries (``seams``) per document."""
    boundaries = runs.withColumn("seam", F.explode(F.array("start", "end")))
    position_dfs = [
        duplicate_chunks.select(*DOCUMENT_KEY, "start"),
        boundaries.select(*DOCUMENT_KEY, "seam"),
        boundaries.selectExpr("source.*", "seam + shift AS seam"),
    ]
    aggregations = _collect_sorted_set("start").alias("shared"), _collect_sorted_set(
        "seam"
    ).alias("seams")
    return union_all(position_dfs).groupBy(DOCUMENT_KEY).agg(*aggregations)


def _hash_boundary_windows(
    documents: DataFrame, boundaries: DataFrame, min_words: int
) -> DataFrame:
    """Hash each document's ``windows`` that cross a run boundary and contain no unique chunk."""

    def compute_digests(
        batch: TextBatch, duplicate_starts: pa.Array, run_boundaries: pa.Array
    ) -> pa.Array:
        chunks = _Chunks(batch, min_words)
        is_unique = ~np.isin(
            chunks.starts, _to_batch_indices(chunks.words, duplicate_starts)
        )
        boundary_indices = _to_batch_indices(chunks.words, run_boundaries)
        crosses_boundary = _range_mask(
            chunks.words, boundary_indices - min_words + 1, boundary_indices
        )
        return chunks.window_digests(crosses_boundary & ~chunks.holders(is_unique))

    windows = make_text_udf(compute_digests, _DIGESTS_SCHEMA)(
        "text", "shared", "seams"
    ).alias("windows")
    return (
        semi_join_keys(documents, boundaries)
        .select(*document_key(documents), "text")
        .join(boundaries.hint("merge"), DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, windows)
    )


def _remove_spans_from_batch(
    batch: TextBatch, starts: pa.Array, ends: pa.Array
) -> pa.Array:
    words = batch.words(CharClass.SYMBOL)
    word_offsets = (
        np.column_stack([words.starts, words.ends]) - batch.offsets[words.owners, None]
    )
    repeat_masks = words.by_text(
        _range_mask(
            words, _to_batch_indices(words, starts), _to_batch_indices(words, ends)
        )
    )
    return pa.array(
        map(
            _remove_spans_from_text,
            batch.texts,
            words.by_text(word_offsets),
            repeat_masks,
        ),
        _REMOVAL_SCHEMA,
    )


def _remove_spans_from_text(
    text: str, places: np.ndarray, is_repeated: np.ndarray
) -> tuple[str, int, list]:
    """Remove spans with their trailing whitespace, plus leading whitespace at the end of a text."""
    edges = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    spans, pieces, cursor = [], [], 0
    for start, end in zip(edges[0::2], edges[1::2]):
        if end < len(places):
            span = int(places[start, 0]), int(places[end, 0])
        else:
            span = int(places[start - 1, 1]) if start else 0, len(text)
        spans.append(span)
        pieces.append(text[cursor : span[0]])
        cursor = span[1]
    return "".join(pieces) + text[cursor:], int(is_repeated.sum()), spans


def _to_batch_indices(words: WordSpans, positions: pa.Array) -> np.ndarray:
    """Flatten per-text lists of word indices into one array of batch-wide indices."""
    text_starts = np.repeat(words.bounds[:-1], positions.value_lengths().to_numpy())
    return text_starts + positions.flatten().to_numpy()


def _range_mask(words: WordSpans, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any range. Ranges may be empty or start before the batch."""
    size = len(words.starts) + 1
    is_nonempty = starts < ends
    start_counts = np.bincount(np.maximum(starts[is_nonempty], 0), minlength=size)
    return (
        np.cumsum(start_counts - np.bincount(ends[is_nonempty], minlength=size))[:-1]
        > 0
    )
