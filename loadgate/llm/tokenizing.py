"""Token ids for batches of texts, as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadgate.llm.words import NOT_SPACE, WordBatch

ID_BYTES = 4

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40
_TEXTS_PER_CALL = 256
_WORDS_PER_TEXT = 32
_SEPARATOR = "~"
_WHITESPACE_PROBE = " One, two\tthree  it's\n\n4 5 New York (naïve).\r\n"


def serialize_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """A tokenizer that adds no special tokens and never truncates or pads.

    If it drops white space, the ids of a text are those of its words in a row. Each distinct word is then
    encoded once and remembered, which on prose is several times faster and gives the same ids.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._divider, whole, *words = self._encode(
            [_SEPARATOR, _WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        self.by_word = bool(self._divider) and whole == b"".join(words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self.by_word:
            return pa.array(self._encode(texts.to_pylist()), pa.binary())
        words = WordBatch.split(texts, NOT_SPACE)
        encoded = pa.array(self._recall(words.distinct()), pa.binary())
        return pc.binary_join(
            pa.ListArray.from_arrays(words.bounds, encoded.take(words.ids)), b""
        )

    def _recall(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        unknown = [place for place, ids in enumerate(encoded) if ids is None]
        for place, ids in zip(
            unknown,
            self._encode_words([words[place] for place in unknown]),
            strict=True,
        ):
            encoded[place] = ids
            # Frequent words turn up early, so a full memory needs no eviction.
            if (
                len(self._known) < _MAX_CACHED_WORDS
                and len(words[place]) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._known[words[place]] = ids
        return encoded

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Many words go into one text, since each text has a fixed cost that exceeds that of a word."""
        for first in range(0, len(words), _WORDS_PER_TEXT):
            group = words[first : first + _WORDS_PER_TEXT]
            parts = self._encode([f" {_SEPARATOR} ".join(group)])[0].split(
                self._divider
            )
            yield from parts if len(parts) == len(group) else self._encode(group)

    def _encode(self, texts: list[str]) -> list[bytes]:
        calls = (
            texts[first : first + _TEXTS_PER_CALL]
            for first in range(0, len(texts), _TEXTS_PER_CALL)
        )
        return [
            serialize_ids(encoding.ids)
            for call in calls
            for encoding in self._tokenizer.encode_batch_fast(
                call, add_special_tokens=False
            )
        ]
