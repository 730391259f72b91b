"""Vectorized NumPy utilities for splitting and hashing thousands of texts at once."""

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from enum import IntEnum
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from docktide.session import distribute_package

# The arrays for a batch of this size use about 20 MB. A longer text gets its own batch.
BATCH_BYTES = 250_000

# By default, Spark sends batches of tens of MB, and the JVM and Python each hold several copies.
ARROW_BATCH_BYTES = 4_000_000
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_HASH_BASE = 0x9E3779B97F4A7C15


class CharClass(IntEnum):
    """Character classes, ordered so that an upper bound selects the set of word characters."""

    LETTER = 0
    CAPITAL = 1
    ACCENT = 2
    DIGIT = 3
    PUNCTUATION = 4
    SENTENCE_END = 5
    SYMBOL = 6
    SPACE = 7
    LINE_BREAK = 8


class WordSpans(NamedTuple):
    """Word offsets in a batch. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array with one value per word into one array per text."""
        return [values[start:end] for start, end in pairwise(self.bounds)]


class SliceHasher:
    """Hashes any slice of an array in constant time. Hashes are position-independent."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = _hash_base_powers(
            max(len(values), 2 * BATCH_BYTES).bit_length()
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        polynomial = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return splitmix64(
            polynomial * np.uint64(_HASH_BASE) + (ends - starts).astype(np.uint64)
        )


class TextBatch:
    """A batch of texts as code points, with a newline around each. Nulls are treated as empty."""

    def __init__(self, texts: Sequence[str | None]):
        self.texts = [text or "" for text in texts]
        joined = "\n".join(["", *self.texts, ""])
        self.codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self.kinds = _char_class_table().take(self.codes)
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in self.texts)])

    def __len__(self) -> int:
        return len(self.texts)

    def words(self, max_class: CharClass = CharClass.DIGIT) -> WordSpans:
        """Return the maximal runs of characters whose class is at most ``max_class``."""
        is_word_char = self.kinds <= max_class.value
        edges = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def lower_case(self) -> np.ndarray:
        return _lowercase_table().take(self.codes)

    def count(self, char_class: CharClass) -> np.ndarray:
        """Count the characters of one class in each text, including its newline separator."""
        return np.diff(
            np.searchsorted(
                np.flatnonzero(self.kinds == char_class.value), self.offsets
            )
        )


def make_text_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps a ``TextBatch`` to an array with one value per text.

    Columns after the first are passed to ``function`` as Arrow arrays.
    """

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        results = [
            function(
                TextBatch(as_strings(texts[rows])),
                *(column[rows] for column in extra_columns),
            )
            for rows in slice_by_bytes(texts, BATCH_BYTES)
        ]
        return pa.concat_arrays(results)

    return make_array_udf(apply_in_batches, return_type)


def make_array_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an Arrow array."""
    prepare_python_tasks(SparkSession.active())
    # Mark as nondeterministic, or the optimizer repeats the call in each filter on its result.
    return F.arrow_udf(
        lambda *columns: function(*columns), return_type
    ).asNondeterministic()


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship this package to executors and cap the Arrow batch size unless already configured."""
    distribute_package(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices of about ``target_bytes`` each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // target_bytes)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *starts.tolist(), len(texts)])
    )


def as_strings(texts: pa.Array) -> list[str | None]:
    """Convert to Python strings, replacing invalid UTF-8 (which Spark allows) with U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [None if text is None else text.decode(errors="replace") for text in encoded]


def records(**fields: Sequence) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(
    values: pa.Array, group_indices: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Collect values into one list per group. ``group_indices`` must be in ascending order."""
    offsets = np.searchsorted(group_indices, np.arange(num_groups + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix of two arrays."""
    length = min(len(left), len(right))
    differences = np.flatnonzero(left[:length] != right[:length])
    return int(differences[0]) if len(differences) else length


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@lru_cache(maxsize=1)
def _hash_base_powers(bits: int) -> tuple[np.ndarray, ...]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)


@cache
def _char_class_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    classes = np.full(len(characters), CharClass.SYMBOL, np.uint8)
    accents = [
        code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"
    ]
    classes[accents] = CharClass.ACCENT
    classes[np.strings.isnumeric(characters)] = CharClass.DIGIT
    classes[np.strings.isalpha(characters)] = CharClass.LETTER
    classes[np.strings.isalpha(characters) & np.strings.isupper(characters)] = (
        CharClass.CAPITAL
    )
    classes[np.strings.isspace(characters)] = CharClass.SPACE
    classes[[*map(ord, ",;:'\"()-–—‘’“”«»¿¡、，")]] = CharClass.PUNCTUATION
    classes[[*map(ord, ".!?…。！？।؟")]] = CharClass.SENTENCE_END
    classes[[*map(ord, "\n\u2028\u2029")]] = CharClass.LINE_BREAK
    return classes


@cache
def _lowercase_table() -> np.ndarray:
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(_char_class_table() == CharClass.CAPITAL)
    codes[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return codes
