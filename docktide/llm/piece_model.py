"""SentencePiece vocabulary and Viterbi segmentation that reuses states across common prefixes.

Iterating over sorted words is equivalent to a depth-first traversal of their trie. The Viterbi pass
keeps one forward state per character of the current word. For the next word it discards only the
states beyond the common prefix, so each trie node is scored once.

A unigram model scores a path by summing its piece scores. BPE scores are merge ranks and cannot be
meaningfully summed, so a transition is instead allowed only between pieces that BPE would leave
unchanged when adjacent. The only valid path is exactly the BPE tokenisation (Berglund and van der
Merwe, "Formalizing BPE tokenization", 2023).
"""

import math
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

from sentencepiece import SentencePieceProcessor

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the SentencePiece model protobuf.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_UNIGRAM, _BPE = 1, 2

_UNKNOWN = -1
_UNKNOWN_PENALTY = 10.0
_LOOKUP_CACHE_SIZE = 1 << 18


class PieceModel:
    """A SentencePiece vocabulary. ``sentencepiece`` is used only to load it and normalise text."""

    def __init__(self, model_proto: bytes):
        self.reader = reader = SentencePieceProcessor(model_proto=model_proto)
        trainer_spec = b"".join(
            value
            for field, value in _iter_protobuf_fields(model_proto)
            if field == _TRAINER_SPEC
        )
        self.kind = dict(_iter_protobuf_fields(trainer_spec)).get(_MODEL_TYPE, _UNIGRAM)
        piece_ids = range(reader.get_piece_size())
        self.pieces = [reader.id_to_piece(piece_id) for piece_id in piece_ids]
        self.scores = [reader.get_score(piece_id) for piece_id in piece_ids]
        self.byte_ids = {
            int(self.pieces[i][1:-1], 16): i for i in piece_ids if reader.is_byte(i)
        }
        reserved_checks = (
            reader.is_byte,
            reader.is_control,
            reader.is_unknown,
            reader.is_unused,
        )
        self.ids = {
            self.pieces[i]: i
            for i in piece_ids
            if not any(check(i) for check in reserved_checks)
        }
        if self.kind not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported")
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.ids
        ):
            raise ValueError(
                "Models with pieces that span several words are not supported"
            )

        self._prefixes = {
            piece[:end] for piece in self.ids for end in range(len(piece) + 1)
        }
        self._unknown_score = (
            min(self.scores[i] for i in self.ids.values()) - _UNKNOWN_PENALTY
        )
        self._endings = lru_cache(_LOOKUP_CACHE_SIZE)(self._find_endings)
        self._stay_apart = lru_cache(_LOOKUP_CACHE_SIZE)(self._merging_keeps_apart)

    def segment(self, words: Iterable[str]) -> tuple[array, array]:
        """Return a flat array of piece ids and each word's offset into it.

        Sort the words first to maximise prefix reuse.
        """
        ids, offsets = array("i"), array("i", [0])
        # One state per prefix: (best score, last piece id, piece length, partially matched suffix).
        states = [(0.0, _UNKNOWN, 0, "")]
        step_fn = self._merged_step if self.kind == _BPE else self._likeliest_step
        prev_word = ""
        for word in words:
            prefix_length = 0
            for prev_char, current_char in zip(prev_word, word):
                if prev_char != current_char:
                    break
                prefix_length += 1
            del states[prefix_length + 1 :]
            for char in word[prefix_length:]:
                states.append(step_fn(states, *self._endings(states[-1][3] + char)))
            ids.extend(self._trace_back(word, states))
            offsets.append(len(ids))
            prev_word = word
        return ids, offsets

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that a piece decodes to."""
        if self.reader.is_byte(piece_id):
            return bytes([int(self.pieces[piece_id][1:-1], 16)])
        if self.reader.is_unknown(piece_id):
            return " ⁇ ".encode()
        if self.reader.is_control(piece_id):
            return b""
        return self.pieces[piece_id].replace(WORD_BOUNDARY_MARKER, " ").encode()

    def _likeliest_step(
        self, states: list[tuple], suffix: str, candidates: list[tuple]
    ) -> tuple:
        best_state = (-math.inf,)
        for piece_id, length, score in candidates:
            if (path_score := states[-length][0] + score) > best_state[0]:
                best_state = path_score, piece_id, length, suffix
        return best_state

    def _merged_step(
        self, states: list[tuple], suffix: str, candidates: list[tuple]
    ) -> tuple:
        for piece_id, length, _ in candidates:
            if self._stay_apart(states[-length][1], piece_id):
                return 0.0, piece_id, length, suffix
        raise ValueError(f"The model has no segmentation that ends in {suffix!r}")

    def _trace_back(self, word: str, states: list[tuple]) -> list[int]:
        reversed_ids, end = [], len(word)
        while end:
            _, piece_id, length, _ = states[end]
            end -= length
            if piece_id != _UNKNOWN:
                reversed_ids.append(piece_id)
            elif self.byte_ids:
                reversed_ids += [
                    self.byte_ids[byte] for byte in reversed(word[end].encode())
                ]
            elif reversed_ids[-1:] != [self.reader.unk_id()]:
                reversed_ids.append(self.reader.unk_id())
        return reversed_ids[::-1]

    def _find_endings(self, text: str) -> tuple[str, list[tuple[int, int, float]]]:
        """Return the longest suffix that is a piece prefix, and all pieces that match a suffix."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        piece_ids = [self.ids[suffix] for suffix in suffixes if suffix in self.ids]
        candidates = [(i, len(self.pieces[i]), self.scores[i]) for i in piece_ids]
        if text[-1] not in self.ids:
            candidates.append((_UNKNOWN, 1, self._unknown_score))
        return (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            candidates,
        )

    def _merging_keeps_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether applying BPE to two concatenated pieces yields the same pieces."""
        expected = [self.pieces[i] for i in (left_id, right_id) if i != _UNKNOWN]
        symbols = list("".join(expected))
        while merges := [
            (-self.scores[self.ids[first + second]], position)
            for position, (first, second) in enumerate(pairwise(symbols))
            if first + second in self.ids
        ]:
            _, position = min(merges)
            symbols[position : position + 2] = [
                symbols[position] + symbols[position + 1]
            ]
        return symbols == expected


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field, message[position : position + size]
            position += size
