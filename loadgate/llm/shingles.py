"""Word shingle sets, with each shingle represented as a 64-bit hash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from loadgate.llm.words import NOT_SPACE, WordBatch

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles, after lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = WordBatch.split(pc.ascii_lower(texts), NOT_SPACE)
    word_hashes = np.fromiter(
        (xxh3_64_intdigest(word.encode()) for word in words.distinct()), np.uint64
    )
    padded = np.insert(
        word_hashes[words.ids], np.repeat(words.bounds[1:], width - 1), 0
    )
    shingles = np.zeros(max(0, len(padded) - width + 1), np.uint64)
    for shift in range(width):
        shingles = (shingles + padded[shift : shift + len(shingles)]) * _HASH_MULTIPLIER
        shingles ^= shingles >> 32

    shingle_sets, offset = [], 0
    for count in words.counts.tolist():
        doc_shingles = np.sort(
            shingles[offset : offset + max(count - width + 1, min(count, 1))].view(
                np.int64
            )
        )
        shingle_sets.append(
            np.concatenate(
                [
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                ]
            )
        )
        offset += count + width - 1
    return shingle_sets
