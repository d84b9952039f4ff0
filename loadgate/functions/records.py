"""Column expressions that format records for the load utility."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadgate.functions.text import concat_fields

# The loader's field delimiter, and the marker that tells it to leave a field unchanged.
DELIMITER = "|"
IGNORE_MARKER = "IGNORE"


def format_loader_record(*fields: Column | str) -> Column:
    """Build a delimited record with nulls as empty fields. The loader has no escaping, so none is applied."""
    return concat_fields(DELIMITER, *fields)


def ignore_if_missing(field: Column | str) -> Column:
    """Replace null with ``IGNORE_MARKER`` so the loader leaves the field unchanged."""
    return F.coalesce(field, F.lit(IGNORE_MARKER))
