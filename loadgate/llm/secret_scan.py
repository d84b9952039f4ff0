"""Detect credentials in documents in a single pass without a shuffle.

Matches of three simple patterns are reported without validation. Other text that looks encoded is reported only
if it decodes and parses as a private key or a signed token. This avoids false positives on images, checksums,
certificates and truncated examples.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadgate.frames import quoted
from loadgate.llm.key_formats import (
    from_base64,
    is_encrypted_pem,
    detect_key_format,
    token_format,
)
from loadgate.llm.runtime import make_text_udf, sanitize_text_column

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNED_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]"""
_ASSIGNMENT = re.compile(rf"""{_ASSIGNED_NAME} *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_LOWER_HEX = re.compile("[0-9a-f]{24,}")

_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
_HEADER = rf"{_LINE_BREAK}[A-Za-z-]++: (?:(?!-----)[^\r\n\\])*+"
_HEADER_OR_CHECKSUM = re.compile(rf"{_HEADER}|{_LINE_BREAK}=[A-Za-z0-9+/]{{4}}")
_ARMOURED = re.compile(
    rf"-----BEGIN ([A-Z0-9 ]++)-----(?P<body>(?:{_HEADER})*+[A-Za-z0-9+/=\s\\]++)-----END \1-----"
)
_BASE64 = re.compile(
    rf"(?P<body>[\w+/-]{{40,}}+(?:{_LINE_BREAK}[\w+/-]{{40,}}+)*+=*+)(?:{_LINE_BREAK}[\w+/]++=*+)?",
    re.ASCII,
)
_HEX = re.compile("(?P<body>[0-9A-Fa-f]{64,})")
_JWT = re.compile(r"(?<![\w-])(?P<body>e[yw][\w-]++\.[\w-]++\.[\w-]{40,}+)", re.ASCII)
# Any text with a finding matches this pattern, so a single fast scan can filter out the rest.
_PREFILTER_PATTERN = rf"{_ASSIGNED_NAME}|AKIA|-----BEGIN |[\w+/-]{{24}}"
_MAX_ENCODING_DEPTH = 2

Span = tuple[int, int, str]


def find_secrets(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``(id, spans)`` for each document. Spans locate secrets but never include their values.

    Each span has ``start`` and exclusive ``end`` code point offsets, a ``kind``, and a ``confirmed`` flag set when
    parsing validated it. Spans are sorted by start, then in ``PATTERN_KINDS`` order, with confirmed spans last.
    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows are reported separately,
    ids may be null, and other columns are ignored.
    """
    scan_udf = make_text_udf(
        _scan_texts,
        "array<struct<start: int, end: int, kind: string, confirmed: boolean>>",
    )
    return docs.select(
        quoted(id_column), scan_udf(sanitize_text_column(text_column)).alias("spans")
    )


def _scan_texts(texts: pa.Array) -> list[list[tuple]]:
    spans_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row_idx].as_py()
        spans = [(*span, False) for span in _find_pattern_spans(text)] + [
            (*span, True) for span in _find_structural_spans(text)
        ]
        spans_by_row[row_idx] = sorted(spans, key=lambda span: span[0])
    return spans_by_row


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, pattern in zip(PATTERN_KINDS, (_ASSIGNMENT, _ACCESS_KEY, _LOWER_HEX)):
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[1]) >= _MIN_VALUE_LENGTH:
                yield *match.span(), kind


def _find_structural_spans(text: str, depth: int = 0) -> list[Span]:
    """Return the spans confirmed by parsing, excluding any nested inside another."""

    def classify_bytes(data: bytes) -> str | None:
        # Configuration files often contain double-encoded keys.
        if (
            data.isascii()
            and depth < _MAX_ENCODING_DEPTH
            and (inner_spans := _find_structural_spans(data.decode(), depth + 1))
        ):
            return inner_spans[0][2]
        return detect_key_format(data)

    def classify_armoured(body: str) -> str | None:
        data = from_base64(_HEADER_OR_CHECKSUM.sub("", body))
        return "encrypted_key" if is_encrypted_pem(body, data) else classify_bytes(data)

    parsers = {
        _ARMOURED: classify_armoured,
        _BASE64: lambda body: classify_bytes(from_base64(body)),
        _HEX: lambda body: classify_bytes(bytes.fromhex(body)),
        _JWT: token_format,
    }
    spans = []
    for pattern, parser in parsers.items():
        for match in pattern.finditer(text):
            if kind := _try_parse(parser, match["body"]):
                spans.append((*match.span(0 if pattern is _ARMOURED else "body"), kind))
            # A short line after wrapped base64 may be its last line or unrelated text, so retry with it included.
            elif pattern is _BASE64 and (kind := _try_parse(parser, match[0])):
                spans.append((*match.span(), kind))

    outermost: list[Span] = []
    for span in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not outermost or span[1] > outermost[-1][1]:
            outermost.append(span)
    return outermost


def _try_parse(parser: Callable[[str], str | None], candidate: str) -> str | None:
    try:
        return parser(candidate)
    except (ValueError, RecursionError):
        return None
