"""Detect and redact personal data (PII) using only built-in column functions.

A regular expression finds candidate spans, a validator filters them, and context keywords adjust their scores.
Everything runs in a single projection: nothing is shuffled and no row leaves the JVM.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.frames import quoted
from loadgate.llm import checksums
from loadgate.llm.arrays import let, prefix_scan
from loadgate.llm.runtime import sanitize_text_column

_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.3, 0.15

# Country codes from the IBAN registry, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
# Only the expected length distinguishes an IBAN's last group from a following amount or word.
# The last pattern is a heuristic fallback.
_IBAN_SHAPES = (
    *(
        f"(?:{countries})(?: ?[A-Z0-9]){{{length - 2}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ),
    ".{4}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``pattern`` runs only on texts that match the cheaper ``hint`` prefilter. A validated span starts at
    ``score``, which is raised by a nearby ``support`` keyword and lowered by a nearby ``doubt`` keyword.
    """

    kind: str
    hint: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    support: str
    doubt: str


# Quantifiers are possessive and matches are anchored to the start of a run. Otherwise a long run of letters
# would take quadratic time, and a long run of digits would overflow the stack.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirms=lambda candidate: F.lit(True),
        score=0.85,
        support="mail|email|contact|write|reach|courriel|correo",
        doubt="git|ssh|scp",
    ),
    Recognizer(
        kind="ip",
        hint=r"\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirms=checksums.is_ipv4,
        score=0.7,
        support="ip|address|host|server|client|login",
        doubt="version|release|build|section",
    ),
    Recognizer(
        kind="card",
        hint="[0-9]",
        pattern="[0-9](?:[ -]?[0-9])++",
        confirms=checksums.is_card_number,
        score=0.7,
        support="card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
        doubt="order|invoice|isbn|serial|tracking",
    ),
    Recognizer(
        kind="phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=lambda candidate: checksums.has_digit_count(candidate, 9, 15),
        score=0.7,
        support="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        doubt="total|balance|offset",
    ),
    Recognizer(
        kind="iban",
        hint="[0-9][0-9]",
        pattern=rf"\b(?=[A-Z][A-Z][0-9][0-9])(?:{'|'.join(_IBAN_SHAPES)})\b",
        confirms=checksums.is_iban,
        score=0.85,
        support="iban|bank|account|transfer|konto|compte|cuenta",
        doubt="order|serial|tracking",
    ),
    Recognizer(
        kind="ssn",
        hint="-[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirms=checksums.is_ssn,
        score=0.4,
        support="ssn|social security|taxpayer",
        doubt="order|part|serial",
    ),
    Recognizer(
        kind="dni",
        hint="[0-9][0-9]",
        pattern=r"\b[0-9]{8}-?[A-Z]\b",
        confirms=checksums.is_dni,
        score=0.4,
        support="dni|nif|identidad|identity",
        doubt="order|pedido|serial",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(id, spans)`` for every document, keeping the PII spans that score at least ``min_score``.

    A span has a ``kind`` and ``score``, ``start`` and ``end`` in code points, and ``byte_start`` and
    ``byte_end`` in UTF-8 bytes; end offsets are exclusive. Spans are sorted by start, then by the order of
    ``recognizers``. Spans of the same kind never overlap. Null and empty texts have no spans, and long texts
    are not truncated. Duplicate rows are each reported, ids may be null, and other columns are ignored.
    """
    spans = let(
        sanitize_text_column(text_column),
        lambda text: _detect_spans(text, recognizers, min_score),
    )
    return docs.select(quoted(id_column), spans.alias("spans"))


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a tag such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged and use the first span's tag.
    A null text stays null.
    """

    def redact_text(text: Column) -> Column:
        spans = _detect_spans(text, recognizers, min_score)
        return let(
            spans,
            lambda spans: F.when(
                F.size(spans) > 0, _replace_spans_with_tags(text, spans)
            ),
        )

    redacted_text = let(sanitize_text_column(text_column), redact_text)
    return docs.withColumn(
        text_column, F.coalesce(redacted_text, F.col(quoted(text_column)))
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    spans_by_kind = (
        _find_validated_spans(text, recognizer, rank)
        for rank, recognizer in enumerate(recognizers)
    )
    spans = F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_kind))))
    return F.transform(
        F.filter(spans, lambda span: span.score >= min_score),
        lambda span: span.dropFields("rank"),
    )


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the validated spans for one recognizer, or null if nothing matches.

    No built-in function returns the positions of all matches, so offsets are computed from the cumulative
    lengths of the matches and the gaps between them.
    """

    def compute_end_offsets(
        matches: Column, gaps: Column, length_fn: Callable[[Column], Column]
    ) -> Column:
        lengths = F.transform(
            matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
        )
        return let(lengths, lambda lengths: prefix_scan(lengths, operator.add))

    def build_span(
        match: Column, i: Column, gaps: Column, end_offsets: Column
    ) -> Column:
        return F.struct(
            (end_offsets.chars[i] - F.length(match)).alias("start"),
            F.lit(rank).alias("rank"),
            end_offsets.chars[i].alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            _score_span(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            (end_offsets.bytes[i] - F.octet_length(match)).alias("byte_start"),
            end_offsets.bytes[i].alias("byte_end"),
        )

    def build_valid_spans(matches: Column, gaps: Column) -> Column:
        end_offsets = F.struct(
            compute_end_offsets(matches, gaps, F.length).alias("chars"),
            compute_end_offsets(matches, gaps, F.octet_length).alias("bytes"),
        )
        valid_indices = F.filter(
            F.sequence(F.lit(0), F.size(matches) - 1),
            lambda i: recognizer.confirms(matches[i]),
        )
        return let(
            end_offsets,
            lambda offsets: F.transform(
                valid_indices, lambda i: build_span(matches[i], i, gaps, offsets)
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        return F.when(
            F.size(matches) > 0,
            let(gaps, lambda gaps: build_valid_spans(matches, gaps)),
        )

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.when(text.rlike(recognizer.hint), let(candidates, build_spans_if_matched))


def _score_span(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    context_chars = F.lit(_CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(text_before, context_chars), F.left(text_after, context_chars)
    )
    has_positive_context, has_negative_context = (
        context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")
        for keywords in (recognizer.support, recognizer.doubt)
    )
    return F.round(
        F.least(
            recognizer.score
            + _SUPPORT * has_positive_context
            - _DOUBT * has_negative_context,
            F.lit(1.0),
        ),
        2,
    )


def _replace_spans_with_tags(text: Column, spans: Column) -> Column:
    """Replace each span with its tag.

    Slices by byte offset, since character offsets would rescan the text from the start for every span.
    """

    def build_redacted_text(text_bytes: Column, running_max_ends: Column) -> Column:
        def build_tagged_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            text_before = F.substring(
                text_bytes, prev_end + 1, span.byte_start - prev_end
            ).cast("string")
            return F.when(
                span.byte_start >= prev_end,
                F.concat(text_before, F.lit("["), F.upper(span.kind), F.lit("]")),
            )

        suffix = F.substr(text_bytes, F.element_at(running_max_ends, -1) + 1).cast(
            "string"
        )
        return F.concat(
            F.array_join(F.transform(spans, build_tagged_segment), ""), suffix
        )

    running_max_ends = prefix_scan(spans.byte_end, F.greatest)
    return let(
        text.cast("binary"),
        lambda text_bytes: let(
            running_max_ends, lambda ends: build_redacted_text(text_bytes, ends)
        ),
    )
