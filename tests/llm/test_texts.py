"""Test that batched word splitting and hashing match processing each text individually."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from docktide.llm.texts import (
    CharClass,
    SliceHasher,
    TextBatch,
    as_strings,
    slice_by_bytes,
)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aB\0é. \n\u3000😀")))
def test_words_and_hashes_match_str_split(texts):
    batch = TextBatch(texts)
    words = batch.words(CharClass.SYMBOL)
    hashes = words.by_text(SliceHasher(batch.codes)(words.starts, words.ends))
    expected = [(text or "").split() for text in texts]
    assert [*map(len, hashes)] == [*map(len, expected)]
    pairs = {
        pair
        for text_hashes, text_words in zip(hashes, expected)
        for pair in zip(text_hashes.tolist(), text_words)
    }
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 30, None, "", "b" * 500, "c", "d"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in slice_by_bytes(texts, 100)
    ] == [(0, 4), (4, 6)]


def test_invalid_bytes_are_replaced():
    # Intentionally invalid UTF-8.
    assert as_strings(pa.array([b"a\xffb", None]).view(pa.string())) == [
        "a\ufffdb",
        None,
    ]
