"""Deduplicate passages using a sliding window of sentences.

A span starts at every sentence. Span hashes are counted across the corpus and joined back, and a sentence is
removed if any span covering it has occurred before. Those steps shuffle only hashes and positions; the texts
are shuffled once, for the join with the spans to remove.

Unpunctuated text, such as a transcript, forms one long sentence that is rarely duplicated in full. The window
therefore also slides over the clauses of any sentence longer than ``SpanRule.ample_chars``.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from loadgate.frames import quoted
from loadgate.llm.runtime import (
    ROW_KEY,
    materialize,
    row_key,
    make_text_udf,
    sanitize_text_column,
)
from loadgate.operators.joins import lookup_join

# Matches a line break, a CJK sentence terminator, or other terminal punctuation followed by whitespace.
_SENTENCE_END = re.compile(
    r"""[.!?…。！？\n](?:(?<=[。！？\n])|["')\]”’»]{0,3}\s)\s*"""
)
_WORD = re.compile(r"\S+")
_CLAUSE_WORDS = 6
# Each span type has its own hash seed so that a sentence is not treated as a duplicate of its own clauses.
_OF_SENTENCES, _OF_CLAUSES = range(2)
_SPAN_COUNTS_SCHEMA = "array<struct<span: binary, copies: int>>"
_DEDUP_RESULT_SCHEMA = "struct<text: string, sentences: long, spans: array<struct<start: long, end: long>>>"

Span = tuple[int, int, bytes]


@dataclass(frozen=True)
class SpanRule:
    """Span length settings for the sliding window.

    A span normally covers ``sentences`` sentences. It is extended until it reaches ``min_chars``, since short
    text like "Yes. No. Thanks." repeats by chance, and ends early once it reaches ``ample_chars``, where chance
    repeats are unlikely. A clause span always has at least ``ample_chars`` characters.
    """

    sentences: int = 3
    min_chars: int = 80
    ample_chars: int = 160

    def spans(self, text: str) -> Iterator[Span]:
        """Yield ``(start, end, hash)`` for each span, normalizing case and whitespace before hashing."""
        sentences = split_sentences(text)
        yield from self._slide(sentences, 0, self.min_chars, _OF_SENTENCES)
        for sentence, offset in zip(sentences, _offsets(sentences)):
            if len(sentence) > self.ample_chars:
                yield from self._slide(
                    split_clauses(sentence), offset, self.ample_chars, _OF_CLAUSES
                )

    def _slide(
        self, parts: list[str], base_offset: int, min_chars: int, seed: int
    ) -> Iterator[Span]:
        normalized = [" ".join(part.lower().split()) for part in parts]
        offsets = _offsets(parts, base_offset)
        cum_chars = _offsets(normalized)
        for start in range(len(parts)):
            target_stop = max(
                start + self.sentences,
                bisect_left(cum_chars, cum_chars[start] + min_chars, start + 1),
            )
            stop = min(
                target_stop,
                bisect_left(cum_chars, cum_chars[start] + self.ample_chars, start + 1),
            )
            if stop > len(parts):
                return
            yield offsets[start], offsets[stop], xxh3_128_digest(
                " ".join(normalized[start:stop]).encode(), seed
            )


def split_sentences(text: str) -> list[str]:
    """Split ``text`` into sentences, keeping trailing whitespace so they concatenate back to the input."""
    return _split_at(text, [match.end() for match in _SENTENCE_END.finditer(text)])


def split_clauses(sentence: str) -> list[str]:
    """Split ``sentence`` into clauses of a few words that concatenate back to the input.

    In each six-word window, the word with the smallest hash starts a clause (winnowing, Schleimer et al.,
    2003). A passage shared by two texts is therefore split at the same boundaries regardless of context.
    """
    hashed_words = [
        (xxh3_64_intdigest(word[0].lower().encode()), word.start())
        for word in _WORD.finditer(sentence)
    ]
    window_minima = map(min, *(hashed_words[shift:] for shift in range(_CLAUSE_WORDS)))
    return _split_at(sentence, sorted({start for _, start in window_minima}))


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate spans and return ``(id, text, removed_sentences, removed_chars, removed_spans)`` per document.

    The earliest occurrence of a span in the document with the smallest id is kept; null ids sort last. Rows
    that share an id are not deduplicated against each other. ``removed_spans`` holds end-exclusive code point
    offsets into the original text, and a partial sentence removal counts as one sentence. Null and empty texts,
    and those too short for a span, are unchanged. Long texts are not truncated, and other columns are ignored.
    """
    keyed_df = docs.select(
        *row_key(id_column, text_column), F.col(quoted(text_column)).alias("text")
    )
    result_type = to_arrow_type(DataType.fromDDL(_DEDUP_RESULT_SCHEMA))

    @F.arrow_udf(_DEDUP_RESULT_SCHEMA)
    def deduplicate(texts: pa.Array, seen_before: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), seen_before.to_pylist())
        return pa.array(
            [
                text and _remove_spans(text, set(indices), rule)
                for text, indices in rows
            ],
            result_type,
        )

    affected_text = F.when(
        F.col("seen_before").isNotNull(), sanitize_text_column("text")
    )
    deduped_df = lookup_join(
        keyed_df, _find_repeated_spans(keyed_df, rule), ROW_KEY
    ).withColumn("cut", deduplicate(affected_text, "seen_before"))
    return deduped_df.selectExpr(
        f"id AS {quoted(id_column)}",
        f"coalesce(cut.text, text) AS {quoted(text_column)}",
        "coalesce(cut.sentences, 0) AS removed_sentences",
        "bigint(coalesce(length(text) - length(cut.text), 0)) AS removed_chars",
        "coalesce(cut.spans, array()) AS removed_spans",
    )


def _find_repeated_spans(keyed_df: DataFrame, rule: SpanRule) -> DataFrame:
    """Find documents with duplicate spans, listing in ``seen_before`` the spans that occur in an earlier document.

    Spans are identified by their index among the document's distinct spans, in order of first occurrence.
    """

    def count_spans(texts: pa.Array) -> list[list[tuple[bytes, int]]]:
        return [
            list(Counter(span_hash for _, _, span_hash in rule.spans(text)).items())
            for text in texts.to_pylist()
        ]

    indexed_counts = F.posexplode(
        make_text_udf(count_spans, _SPAN_COUNTS_SCHEMA)(sanitize_text_column("text"))
    ).alias("number", "tally")
    with materialize(
        keyed_df.select(*ROW_KEY, indexed_counts).select(*ROW_KEY, "number", "tally.*")
    ) as spans:
        counts_df = spans.rows.groupBy("span").agg(
            F.min("id").alias("owner"), F.sum("copies").alias("copies")
        )
        duplicates_df = counts_df.where("copies > 1").drop("copies")
        occurrences_df = lookup_join(
            spans.rows, duplicates_df, ["span"], "inner", hot_in=spans.rows
        )
        seen_before = F.expr(
            "collect_set(number) FILTER (WHERE NOT id <=> owner) AS seen_before"
        )
        return materialize(occurrences_df.groupBy(*ROW_KEY).agg(seen_before)).rows


def _remove_spans(
    text: str, seen_before: set[int], rule: SpanRule
) -> tuple[str, int, list[tuple[int, int]]]:
    duplicate_ranges, seen_hashes = [], set()
    for start, end, span_hash in rule.spans(text):
        if span_hash in seen_hashes or len(seen_hashes) in seen_before:
            duplicate_ranges.append((start, end))
        seen_hashes.add(span_hash)

    removed = _merge_ranges(duplicate_ranges)
    retained_parts = (
        text[end:start]
        for (_, end), (start, _) in pairwise([(0, 0), *removed, (len(text), len(text))])
    )
    return (
        "".join(retained_parts),
        sum(len(split_sentences(text[start:end])) for start, end in removed),
        removed,
    )


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort ``ranges`` and merge overlapping or adjacent ones."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _split_at(text: str, offsets: list[int]) -> list[str]:
    return [
        text[start:end]
        for start, end in pairwise([0, *offsets, len(text)])
        if start < end
    ]


def _offsets(parts: list[str], base_offset: int = 0) -> list[int]:
    return list(accumulate(map(len, parts), initial=base_offset))
