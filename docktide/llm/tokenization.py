"""SentencePiece encoding and decoding as column functions, with no shuffle.

Each task splits a few megabytes of text on word boundary markers, segments each distinct word once
in sorted order, and concatenates the per-word token ids to encode each text.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from docktide.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from docktide.llm.texts import (
    make_array_udf,
    as_strings,
    prepare_python_tasks,
    slice_by_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
TOKENIZED_SCHEMA = (
    "doc_id bigint, token_ids array<int>, n_tokens int, round_trip boolean"
)

# Larger batches reuse more words within one trie. A batch of this size needs about 70 MB.
TRIE_BYTES = 4_000_000
_DECODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class Tokenizer:
    """A unigram or BPE tokenizer. Serialized with tasks, so executors don't need the model file."""

    model_file: bytes

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Tokenizer":
        """Load a ``.model`` file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, returning an empty array for empty text and null for null.

        Special token names in the input are treated as plain text.
        """
        return make_array_udf(self._encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text, skipping control, null and out-of-range ids. Null input returns null.

        With byte fallback this inverts ``encode``, except for changes made by the model's
        normalisation and for a literal ``▁``, which decodes to a space.
        """
        return make_array_udf(self._decode, "string")(ids)

    def tokenize(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a ``round_trip`` check for each row.

        Null text produces null ids and a token count of 0. Duplicate rows are preserved.
        """
        prepare_python_tasks(documents.sparkSession)
        texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
        return texts.mapInArrow(self._tokenize, TOKENIZED_SCHEMA)

    def _tokenize(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], TRIE_BYTES):
                texts = batch["text"][rows]
                ids = _encode_texts(_load_model(self.model_file), texts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "token_ids": ids,
                        "n_tokens": pc.list_value_length(ids).fill_null(0),
                        "round_trip": pc.equal(self._decode(ids), texts).fill_null(
                            True
                        ),
                    }
                )
                pa.default_memory_pool().release_unused()

    def _encode(self, texts: pa.Array) -> pa.Array:
        model = _load_model(self.model_file)
        return pa.concat_arrays(
            [
                _encode_texts(model, texts[rows])
                for rows in slice_by_bytes(texts, TRIE_BYTES)
            ]
        )

    def _decode(self, ids: pa.Array) -> pa.Array:
        decoded_batches = (
            _decode_token_ids(self.model_file, ids.slice(start, _DECODE_BATCH_SIZE))
            for start in range(0, len(ids), _DECODE_BATCH_SIZE)
        )
        return pa.array(
            (text for batch in decoded_batches for text in batch), pa.string()
        )


@lru_cache(maxsize=1)
def _load_model(model_bytes: bytes) -> PieceModel:
    return PieceModel(model_bytes)


@lru_cache(maxsize=1)
def _piece_surface_forms(model_bytes: bytes) -> pa.Array:
    """Return the surface forms of all pieces, followed by their start-of-text variants."""
    model = _load_model(model_bytes)
    surfaces = [model.surface(token_id) for token_id in range(len(model.pieces))]
    adds_dummy_prefix = model.reader.normalize("a").startswith(WORD_BOUNDARY_MARKER)
    initial_surfaces = [
        (
            surface[1:]
            if adds_dummy_prefix and piece.startswith(WORD_BOUNDARY_MARKER)
            else surface
        )
        for piece, surface in zip(model.pieces, surfaces)
    ]
    return pa.array(surfaces + initial_surfaces, pa.binary())


def _encode_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    normalized_texts = [
        model.reader.normalize(text or "").encode() for text in as_strings(texts)
    ]
    words, bounds = _split_on_word_markers(normalized_texts)
    dict_encoded = words.dictionary_encode()
    order = pc.sort_indices(dict_encoded.dictionary).to_numpy()
    ids, offsets = model.segment(
        dict_encoded.dictionary.take(order).to_numpy(zero_copy_only=False)
    )
    segmented = pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
    ids_per_word = segmented.take(np.argsort(order)[dict_encoded.indices.to_numpy()])
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(bounds), ids_per_word.values, mask=texts.is_null()
    )


def _split_on_word_markers(
    normalized_texts: list[bytes],
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of word markers. Return the words and per-text word bounds."""
    joined = b"".join(normalized_texts)
    marker = WORD_BOUNDARY_MARKER.encode()
    data = np.frombuffer(joined, np.uint8)
    marker_offsets = np.flatnonzero(data == marker[0])
    marker_offsets = marker_offsets[
        (data[marker_offsets + 1] == marker[1])
        & (data[marker_offsets + 2] == marker[2])
    ]
    text_starts = np.cumsum([0, *map(len, normalized_texts)])
    is_start = np.zeros(len(data) + 1, bool)
    is_start[marker_offsets] = True
    is_start[marker_offsets + len(marker)] = False
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    buffers = pa.py_buffer(starts), pa.py_buffer(joined)
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, *buffers)
    return words, np.searchsorted(starts, text_starts)


def _decode_token_ids(model_bytes: bytes, ids: pa.Array) -> list[str | None]:
    surfaces = _piece_surface_forms(model_bytes)
    vocab_size = len(surfaces) // 2
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    has_surface = pc.binary_length(surfaces).to_numpy() > 0
    valid_indices = np.flatnonzero(
        (flat_ids >= 0)
        & (flat_ids < vocab_size)
        & has_surface.take(flat_ids, mode="clip")
    )
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
    offsets = np.searchsorted(valid_indices, np.append(0, np.cumsum(lengths))).astype(
        np.int32
    )
    flat_ids = flat_ids[valid_indices]
    flat_ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
    pieces = pa.ListArray.from_arrays(
        offsets, surfaces.take(flat_ids), mask=ids.is_null()
    )
    return as_strings(pc.binary_join(pieces, b""))
