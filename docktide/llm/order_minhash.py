"""Task-local operations on shingles: sketching, an edit distance lower bound and alignment.

Texts are compared as sequences of overlapping word shingles. Their *similarity* is the sequence
identity of the optimal alignment: matches / (matches + insertions + deletions). For order-preserving
edits this equals the Jaccard similarity of the shingles; moving a passage lowers it.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from docktide.llm.texts import common_prefix_length, splitmix64

_BITS_PER_SHINGLE = 4
_RANK_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters (Marçais et al., "Locality-sensitive hashing for the edit
    distance", 2019).

    A pair with similarity ``s`` shares a sketch with a probability of about
    ``1 - (1 - s ** sample_size) ** sketches``. With the defaults, this is 99.997% at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sample_size: int = 4
    sketches: int = 20

    def shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return shingle hashes in order. A text shorter than a shingle yields a single hash."""
        if not len(word_hashes):
            return np.zeros(0, np.uint64)
        factors = self._factors[: min(self.shingle_words, len(word_hashes))]
        return np.correlate(word_hashes.astype(np.uint64), factors)

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per hash function, built from its bottom-k shingles in text order."""
        if len(shingles) <= self.sample_size:
            indices = np.tile(
                np.arange(len(shingles)), (self.sketches if len(shingles) else 0, 1)
            )
        else:
            hashes = label_occurrences(shingles)
            indices = np.empty((self.sketches, self.sample_size), np.intp)
            batch_size = max(1, _RANK_BATCH_SIZE // len(shingles))
            for start in range(0, self.sketches, batch_size):
                ranks = (
                    self._factors[: self.sketches][start : start + batch_size, None]
                    * hashes
                )
                bottom_k = ranks.argpartition(self.sample_size - 1)[
                    :, : self.sample_size
                ]
                indices[start : start + batch_size] = np.sort(bottom_k)
        keys = splitmix64(shingles[indices]) @ self._factors[: indices.shape[1]]
        return (keys + self._factors[: len(keys)]).view(np.int64)

    def allowed_edits(self, total_length: np.ndarray | int) -> np.ndarray:
        """Return the maximum indel distance between similar sequences of this combined length."""
        max_edit_ratio = (1 - self.threshold) / (1 + self.threshold)
        return np.floor(total_length * max_edit_ratio + 1e-9).astype(np.int64)

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        return is_within_indel_distance(
            left, right, int(self.allowed_edits(len(left) + len(right)))
        )

    @cached_property
    def _factors(self) -> np.ndarray:
        count = max(self.shingle_words, self.sample_size, self.sketches)
        return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its number of previous occurrences."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    positions = np.arange(len(shingles), dtype=np.uint64)
    run_starts = positions.copy()
    run_starts[1:] *= sorted_shingles[1:] != sorted_shingles[:-1]
    previous_counts = np.empty_like(positions)
    previous_counts[order] = positions - np.maximum.accumulate(run_starts)
    return splitmix64(shingles + previous_counts)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two size in which each shingle occurrence flips one bit.

    An insertion or deletion changes one bit, so the Hamming distance between two bitmaps is a lower
    bound on the indel distance between their sequences (Sandes et al., "Bitmap filter", 2020).
    """
    num_bits = max(64, 1 << (_BITS_PER_SHINGLE * len(shingles)).bit_length())
    flips = np.bincount(
        (label_occurrences(shingles) & (num_bits - 1)).astype(np.intp),
        minlength=num_bits,
    )
    return np.packbits(flips & 1).tobytes()


def fold_bitmap(bitmap: bytes, num_bytes: int) -> np.ndarray:
    """XOR-fold the bitmap down to ``num_bytes`` bytes."""
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, num_bytes // 8)
    )


def is_within_indel_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether the sequences differ by at most ``max_edits`` insertions and deletions."""
    # Narrow the band by dropping values unique to one side, which always cost an edit, and the
    # common prefix and suffix, which never do.
    total_length = len(left) + len(right)
    left, right = left[np.isin(left, right)], right[np.isin(right, left)]
    max_edits -= total_length - len(left) - len(right)
    for _ in ("front", "back"):
        prefix_length = common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]

    shorter, longer = sorted((left, right), key=len)
    length_diff = len(longer) - len(shorter)
    if length_diff > max_edits:
        return False
    band_margin = (max_edits - length_diff) // 2
    lcs_lengths = np.zeros(len(longer) + 1, np.int32)
    for row, value in enumerate(shorter):
        start = max(0, row - band_margin)
        end = min(len(longer), row + length_diff + band_margin + 1)
        band = lcs_lengths[start + 1 : end + 1]
        diagonal = lcs_lengths[start:end] + (longer[start:end] == value)
        np.maximum.accumulate(np.maximum(band, diagonal), out=band)
    return len(shorter) + len(longer) - 2 * int(lcs_lengths[-1]) <= max_edits
