"""Vectorized tokenization of text batches that avoids allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables of the bytes that count as word characters. Both include all non-ASCII bytes.
NOT_SPACE = np.array([not bytes([value]).isspace() for value in range(256)])
ALPHANUMERIC = np.array(
    [value > 127 or bytes([value]).isalnum() for value in range(256)]
)


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts. Text ``n`` covers words ``bounds[n]:bounds[n + 1]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    _bytes: np.ndarray
    _text_starts: np.ndarray
    _extents: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, is_word_byte: np.ndarray) -> WordBatch:
        """Tokenize texts into maximal runs of the bytes flagged in ``is_word_byte``. Nulls yield no words."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        text_starts = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        data = np.frombuffer(
            terminated.buffers()[2] or b"", np.uint8, count=text_starts[-1]
        )
        word_mask = is_word_byte[data]
        extents = np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2)
        offsets = sizes_to_offsets(extents[:, 1] - extents[:, 0])
        words = pa.LargeStringArray.from_buffers(
            len(extents), pa.py_buffer(offsets), pa.py_buffer(data[word_mask])
        ).dictionary_encode()
        bounds = np.searchsorted(extents[:, 0], text_starts)
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            bounds,
            data,
            text_starts,
            extents,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def distinct(self) -> list[str]:
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``[start, end)`` code point offsets of each word range within its text."""
        continuation_offsets = np.flatnonzero(self._bytes & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [
                self._text_starts[self.text_at(first_words)],
                self._extents[first_words, 0],
                self._extents[last_words, 1],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, end - text_start

    def by_text(
        self, positions: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.Array:
        """Group ``fields`` into one list of structs per text. Word ``positions`` must be in ascending order."""
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, self.bounds), make_struct_array(**fields)
        )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel ``(range index, value)`` arrays."""
    sizes = stops - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )
