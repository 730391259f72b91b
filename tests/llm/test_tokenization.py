"""Test that token IDs match the ``sentencepiece`` package and decode back to the input text."""

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from docktide.llm.piece_model import PieceModel
from docktide.llm.queries import read
from docktide.llm.tokenization import Tokenizer
from tests import builders
from tests.llm import prose

# Appending this protobuf field sets the model type to unigram, keeping the same pieces and scores.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a   b ",
    "a\r\n\tb\0",
    "<s> <0x41> </s>",
    "🦩 ﬁ é́ 夢想",
    " " * 70,
    "a" * 3001,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


def test_token_ids_match_sentencepiece_and_round_trip(spark, sample_data, tokenizer):
    rng = Random(8)
    texts = [row.text for row in read(spark, sample_data, "documents").collect()]
    texts += ["".join(rng.choices("ab  the.\né世🦩", k=40)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose.text(1, 50_000),
        "".join(prose.words(2, 20_000)),
    ]
    actual = sorted(
        tokenizer.tokenize(prose.documents(spark, enumerate(texts))).collect()
    )
    reference_tokenizer = SentencePieceProcessor(model_proto=tokenizer.model_file)
    assert [row.token_ids for row in actual] == reference_tokenizer.encode(texts)
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in actual)


def test_unigram_model_selects_highest_scoring_segmentation(tokenizer):
    model = PieceModel(tokenizer.model_file + UNIGRAM_MODEL_OVERRIDE)
    words = sorted(set(prose.words(3, 500) + ["the", "then", "thence"]))
    ids, offsets = model.segment(f"▁{word}" for word in words)

    def best_score(text: str) -> float:
        prefixes = [
            text[:end] for end in range(1, len(text) + 1) if text[:end] in model.ids
        ]
        path_scores = (
            model.scores[model.ids[prefix]] + best_score(text[len(prefix) :])
            for prefix in prefixes
        )
        return max(path_scores, default=0)

    for word, start, end in zip(words, offsets, offsets[1:]):
        assert sum(model.scores[n] for n in ids[start:end]) == best_score(f"▁{word}")
        assert model.reader.decode(ids[start:end].tolist()) == word


def test_each_trie_node_is_scored_once(tokenizer):
    model = PieceModel(tokenizer.model_file)
    model.segment(["▁inter", "▁internal", "▁internet", "▁into"])
    cache_info = model._endings.cache_info()
    assert cache_info.hits + cache_info.misses == len("▁internal") + len("et") + len(
        "o"
    )


def test_handles_nulls_word_boundary_markers_and_empty_tables(spark, tokenizer):
    df = prose.with_conflicting_columns(
        prose.documents(spark, [(None, None), (1, "a▁b")])
    )
    result_df = tokenizer.tokenize(df).select("doc_id", "n_tokens", "round_trip")
    assert prose.collect_sorted(result_df) == [(1, 2, False), (None, 0, True)]
    assert tokenizer.tokenize(prose.documents(spark, [])).isEmpty()


def test_decode_skips_control_tokens_and_invalid_ids(spark, tokenizer):
    hello_ids = SentencePieceProcessor(model_proto=tokenizer.model_file).encode(
        "Hello world"
    )
    rows = enumerate([[1, *hello_ids, None, -5, 10**6, 2], [], None, [258], [0]])
    ids_df = builders.table(spark, "n int, ids array<int>", list(rows))
    decoded = [
        text
        for _, text in sorted(ids_df.select("n", tokenizer.decode("ids")).collect())
    ]
    assert decoded == ["Hello world", "", None, "\ufffd", " ⁇ "]
