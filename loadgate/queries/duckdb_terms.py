"""DuckDB SQL equivalents of the library's text and date functions, used by the ``*_sql`` modules."""

from __future__ import annotations

SPACE = r"[\t-\r\x{85}\pZ]"
CONTROL = r"'\p{Cc}'"
OPERATING_SITES = "('east', 'west', 'north', 'south', 'standby')"


def blanks_to_null(table: str) -> str:
    """Return a subquery that replaces the table's empty strings with nulls."""
    return (
        f"(SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END FROM {table})"
    )


def strip_whitespace(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g'), '')"


def clean_id(expr: str) -> str:
    return f"upper({strip_whitespace(expr)})"


def normalize_header(expr: str) -> str:
    return f"replace({clean_id(expr)}, ' ', '_')"


def clean_status(expr: str) -> str:
    tokens = rf"regexp_extract_all({strip_whitespace(expr)}, '\pL+|\PL+')"
    return f"""
        CASE WHEN {clean_id(expr)} IN ('ACTIVE', 'LEGACY', 'INACTIVE', 'STOP', 'MFG', 'ENG')
             THEN {clean_id(expr)}
             ELSE list_aggregate([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], 'string_agg', '')
        END"""


def normalize_for_comparison(expr: str) -> str:
    return rf"nullif(upper(regexp_replace({expr}, '[^\pL\pN_]', '', 'g')), '')"


def parse_date(expr: str) -> str:
    pattern = r"(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    formats = "['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%m/%d/%Y %H:%M:%S']"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, {formats}) END"


def lookup(kind: str) -> str:
    return f"(FROM {blanks_to_null('master_lookups')} WHERE kind = '{kind}')"


def filter_standby_site(table: str) -> str:
    return f"(FROM {blanks_to_null(table)} WHERE site = 'standby')"


def union_all(*queries: str) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


STAGE = blanks_to_null("item_stage")
MASTER = blanks_to_null("item_master")
MASTER_IDS = "(SELECT upper(tc_id) FROM item_master)"
