"""String expressions. Empty strings are treated as null throughout the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Statuses that are uppercase in the system of record; all others are title case.
UPPERCASE_STATUSES = ("active", "legacy", "inactive", "stop", "mfg", "eng")
_UPPERCASE_STATUS_PATTERN = rf"\A(?i:{'|'.join(UPPERCASE_STATUSES)})\z"
# Fast path: nearly all statuses are already canonical, and checking is much cheaper than normalizing.
_CANONICAL_STATUS_PATTERN = rf"\A(?:(?={_UPPERCASE_STATUS_PATTERN})[A-Z]+|(?!{_UPPERCASE_STATUS_PATTERN})[A-Z][a-z]*+(?:[ -][A-Z][a-z]*+)*+)\z"

# Java regexes for characters that are not allowed in IDs, names and loader records.
ANY_SPACE = r"(?U)\s"
EDGE_SPACE = r"(?U)\s:|:\s|\s\z"
FORBIDDEN_IN_ID = r"""[/\\$#%~,"`?*)(|^!]"""
CONTROL_CHARACTER = r"[\x00-\x1f\x7f-\x9f]"


def as_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def blank_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.expr("''"))


def strip_to_null(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    return blank_to_null(F.btrim(text, F.lit(WHITE_SPACE)))


def clean_id(text: Column | str) -> Column:
    """Normalize an ID by trimming and uppercasing it."""
    return F.upper(strip_to_null(text))


def header_name(text: Column | str) -> Column:
    """Convert a sheet header to a column name: trim, uppercase and replace spaces with underscores."""
    return F.translate(clean_id(text), " ", "_")


def title_case(text: Column | str) -> Column:
    """Capitalize every run of letters, so ``phase-out`` becomes ``Phase-Out``.

    ``initcap`` only splits words on spaces, so a space is temporarily inserted after each non-letter.
    """
    spaced = F.regexp_replace(text, r"\P{L}", "$0 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")


def clean_status(text: Column | str) -> Column:
    """Trim a status, then convert it to uppercase if in ``UPPERCASE_STATUSES`` and title case otherwise."""
    text = as_column(text)
    status = strip_to_null(text)
    return (
        F.when(text.rlike(_CANONICAL_STATUS_PATTERN), text)
        .when(status.rlike(_UPPERCASE_STATUS_PATTERN), F.upper(status))
        .otherwise(title_case(status))
    )


def essence(text: Column | str) -> Column:
    """Normalize for comparison by removing whitespace and punctuation and uppercasing. Return null if empty."""
    return blank_to_null(F.upper(F.regexp_replace(text, r"[^\p{L}\p{N}_]+", "")))


def differs_after_normalization(left: Column, right: Column) -> Column:
    """Check whether two strings differ after normalization. Never true if either normalizes to null."""
    # Most pairs are already equal, so the first comparison short-circuits the regex.
    return (left != right) & (essence(left) != essence(right))


def substring_before(text: Column | str, separator: str) -> Column:
    """Return the substring before the first ``separator``, or null if it is empty or there is no separator."""
    return blank_to_null(F.left(text, F.instr(text, separator) - 1))


def id_suffix(item_id: Column | str) -> Column:
    """Return an ID from its first colon to the end of that line, or the string ``None`` if it has no colon."""
    return F.coalesce(F.regexp_substr(item_id, F.lit(r":[^\n]*")), F.lit("None"))


def words(text: Column | str) -> Column:
    """Tokenize a string into distinct, uppercase alphanumeric words."""
    cleaned = F.regexp_replace(text, r"\P{Alnum}(?<![ \p{L}\p{N}])", " ")
    return F.array_distinct(F.array_remove(F.split(F.upper(cleaned), " "), ""))


def needs_ascii_escape(text: Column | str) -> Column:
    """Check whether a string contains a backslash or a multibyte character."""
    return (F.octet_length(text) > F.length(text)) | as_column(text).contains("\\")


def ascii_escaped(text: Column | str) -> Column:
    r"""Escape backslashes and non-ASCII characters as UTF-16 code units, such as ``\00E9``."""

    def escape(segment: Column) -> Column:
        code_units = F.regexp_replace(
            F.hex(F.encode(segment, "UTF-16BE")), ".{4}", r"\\$0"
        )
        return F.when(needs_ascii_escape(segment), code_units).otherwise(segment)

    segment_pattern = r"(?s)[\x00-\x5b\x5d-\x7f]+|."
    segments = F.regexp_extract_all(text, F.lit(segment_pattern), 0)
    return F.array_join(F.transform(segments, escape), "")


def concat_fields(separator: str, *fields: Column | str) -> Column:
    """Concatenate fields with a separator. Nulls become empty fields instead of being skipped."""
    return F.array_join(F.array(*fields), separator, "")
