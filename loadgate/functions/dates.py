"""Date expressions. Results are timezone-naive, so the session time zone does not affect them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadgate.functions.text import as_column

_YEAR = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"\A(?:{_YEAR}-\d\d-\d\d|\d\d?/\d\d?/{_YEAR})(?: \d\d:\d\d:\d\d)?\z"


def parsed_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` or ``M/d/yyyy``, optionally followed by `` HH:mm:ss``, as a timestamp.

    Return null for anything else, including padded strings, ``TBD`` and invalid dates such as February 30.
    """
    matched = F.regexp_extract(text, _DATE_PATTERN, 0)
    year_first = F.regexp_replace(matched, r"\A(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    return year_first.try_cast("timestamp_ntz")


def canonical_date(text: Column | str) -> Column:
    """Normalize a parseable date string to ``yyyy-MM-dd HH:mm:ss``."""
    return parsed_date(text).cast("string")


def decade(date: Column | str) -> Column:
    """Return the decade of a date or date string, such as ``1990s``.

    Null or unparseable dates map to ``0s``.
    """
    date = as_column(date)
    year = F.coalesce(
        F.year(date.try_cast("date")), F.year(parsed_date(date.cast("string")))
    )
    return F.concat_ws("", F.substring(year.cast("string"), 1, 3), F.lit("0s"))
