"""DuckDB reference queries for the check package runs. Free-text columns are excluded."""

from __future__ import annotations

from loadgate.queries import item_checks_sql as checks
from loadgate.queries.duckdb_terms import (
    CONTROL,
    MASTER_IDS,
    STAGE,
    clean_id,
    blanks_to_null,
    union_all,
)

_SINGLE_CHECKS = {
    3: "FROM item_stage LIMIT 200",
    4: checks.STAGED_DUPLICATES,
    5: checks.EXISTS_IN_MASTER,
    6: "SELECT 1",
    7: checks.ALTID_EXISTS,
    8: checks.ALTID_DIFFERS,
    9: checks.SUFFIX_COUNTS,
    12: checks.MULTIPLE_REVISIONS,
    13: checks.REVISIONS_SAME_DATE,
    45: checks.OWNING_GROUPS,
    48: checks.DELTA_REVISION,
    49: checks.EXISTING_MANY_REVISIONS,
    50: checks.DELTA_STATUS,
    51: checks.DELTA_NAME,
    52: checks.DELTA_DESCRIPTION,
    53: checks.DELTA_ITEM_TYPE,
    54: checks.DELTA_UOM,
}
_GROUPED_CHECKS = (
    checks.STAGE_TOTALS,
    checks.SUFFIX_VIOLATIONS,
    checks.REQUIRED_FIELDS,
    checks.VALUE_COUNTS,
    checks.ITEM_ID_FORMAT,
    checks.ALTID_CONFLICTS,
    checks.ALTID_FORMAT,
    checks.TEXT_LENGTHS,
    checks.NON_ASCII,
    checks.LOADER_UNSAFE_CHARS,
    checks.DATE_DECADES,
    checks.INVALID_UNITS,
)
_ALL_FINDINGS = union_all(
    *(
        f"SELECT {check_no} AS check_no FROM ({sql})"
        for check_no, sql in _SINGLE_CHECKS.items()
    ),
    *(f"SELECT check_no FROM ({sql})" for sql in _GROUPED_CHECKS),
)


def _count_rows(query: str) -> str:
    return f"(SELECT count(*) FROM ({query}))"


def _staged(condition: str, table: str = "item_stage") -> str:
    return _count_rows(f"FROM {blanks_to_null(table)} WHERE {condition}")


ITEM_SCORECARD = f"""
    SELECT n::INT AS check_no,
           CASE WHEN n IN (5, 6, 7, 8, 12, 13, 14, 16, 17, 23, 27, 28, 38, 43, 44)
                THEN 'ISSUE' ELSE 'INFO' END AS severity,
           count(found.check_no) AS result_rows, count(found.check_no) > 0 AS written
    FROM range(1, 55) numbers(n) LEFT JOIN ({_ALL_FINDINGS}) found ON found.check_no = n
    GROUP BY n
"""

ITEM_SUMMARY = union_all(
    f"SELECT check_no, NULL::VARCHAR AS label, cnt FROM ({checks.STAGE_TOTALS})",
    f"SELECT 6, NULL, coalesce(max(cnt), 0) FROM ({checks.EXISTS_AT_SITE}) WHERE site = 'standby'",
    f"SELECT 9, * FROM ({checks.SUFFIX_COUNTS})",
    f"SELECT 12, tc_id, rev_count FROM ({checks.MULTIPLE_REVISIONS})",
    f"SELECT 45, grp, cnt FROM ({checks.OWNING_GROUPS})",
    checks.VALUE_COUNTS,
    checks.ALTID_CONFLICTS,
    checks.INVALID_UNITS,
)

BOM_SCORECARD = f"""
    SELECT seq, title, split_part(title, ' ', 1) AS severity, result_rows,
           title || ' - Rows ' || nullif(result_rows, 0) AS output_name
    FROM (
        SELECT unnest([1, 2, 3, 4]) AS seq,
               unnest(['INFO - Lines', 'INFO - Parents', 'ISSUE - No Quantity', 'ISSUE - Own Child'])
                   AS title,
               unnest([1, count(DISTINCT parent_tc_id), count(*) - count(quantity),
                       count(*) FILTER (parent_tc_id = child_tc_id)]) AS result_rows
        FROM {blanks_to_null("bom_stage")}
    )
"""

FAULT_INJECTION_SCORECARD = f"""
    SELECT seq, CASE WHEN result_rows IS NULL THEN 'fail' ELSE 'ok' END AS outcome, result_rows
    FROM (VALUES
        (1, {_staged("revision IS NULL")}),
        (2, NULL),
        (3, {_staged("length(tc_id) > 30")}),
        (4, NULL),
        (5, CASE WHEN {_staged("NOT regexp_full_match(tc_id, '[+-]?[0-9]+')")} = 0
                 THEN {_staged("try_cast(tc_id AS DOUBLE) > 0")} END),
        (6, {_count_rows(f"SELECT DISTINCT uom FROM {STAGE}")})
    ) results(seq, result_rows)
"""

BASIC_AUDIT_LOG = f"""
    SELECT unnest([1, 2, 3])::BIGINT AS seq, run_date, table_name, 'REPORT' AS run_mode,
           'BASIC' AS sql_package,
           unnest(['INFO - Total Rows', 'ISSUE - No Revision', 'ISSUE - Long Id']) AS sql_name,
           unnest(results)::DOUBLE AS result
    FROM (VALUES
        (TIMESTAMP '2025-01-01', 'ITEM_STAGE',
         [1, {_staged("revision IS NULL")}, {_staged("length(tc_id) > 30")}]),
        (TIMESTAMP '2025-01-02', 'DOC_STAGE', [1, {_staged("revision IS NULL", "doc_stage")}, NULL])
    ) runs(run_date, table_name, results)
"""

RESUMED_LOG = f"""
    FROM (VALUES
        (1, 1, {_staged("name IS NULL")}),
        (2, 1, {_count_rows(checks.STAGED_DUPLICATES)}),
        (3, 2, {_count_rows(checks.EXISTS_IN_MASTER)}),
        (4, 2, {_staged("length(description) > 240")})
    ) entries(seq, attempt, result_rows)
"""

GROUP_ITEMS_AT_SITE = f"""
    SELECT run_no, tc_id, revision, puid
    FROM (VALUES (1, 'east', 'Design_Plant01'), (2, 'standby', 'Sourcing_Plant01'),
                 (3, 'standby', 'x'' or ''a''=''a')) runs(run_no, site, grp)
    JOIN {STAGE} ON owninggroup = grp
    JOIN {blanks_to_null("site_items")} i ON i.site = runs.site AND upper(item_id) = tc_id
"""

_LOADER_INPUTS = {
    "revision": checks.DELTA_REVISION,
    "status": checks.DELTA_STATUS,
    "name": checks.DELTA_NAME,
    "description": checks.DELTA_DESCRIPTION,
}
_LOADER_RECORDS = union_all(
    *(
        f"SELECT '{title}' AS title, inp FROM ({sql})"
        for title, sql in _LOADER_INPUTS.items()
    )
)

LOADER_TEXT_SIZES = f"""
    SELECT title, title || '_' || nullif(count(inp), 0) || '.txt' AS output_name,
           count(inp) AS records, coalesce(sum(strlen(inp) + 2), 0)::BIGINT AS record_bytes
    FROM unnest({list(_LOADER_INPUTS)}) titles(title) LEFT JOIN ({_LOADER_RECORDS}) USING (title)
    GROUP BY title
"""

LOADER_RECORD_VIOLATIONS = f"""
    WITH records AS (
        SELECT title, inp, count(*) AS records, split(inp, '|') AS fields,
               count(*) OVER (PARTITION BY title, fields[1], if(title = 'revision', fields[2], '')) AS rivals
        FROM ({_LOADER_RECORDS}) GROUP BY title, inp
    )
    SELECT 'extra_delimiter' AS fault, title, inp, records FROM records
    WHERE len(fields) > if(title = 'status', 2, 3)
    UNION ALL
    SELECT 'line_break', title, inp, records FROM records
    WHERE contains(inp, chr(10)) OR contains(inp, chr(13))
    UNION ALL
    SELECT 'conflict', title, inp, records FROM records WHERE rivals > 1
"""

NEW_ITEMS = f"""
    SELECT DISTINCT tc_id, alternateid, revision, rev_creation_date, name, description, uom, item_status
    FROM (
        SELECT regexp_replace(COLUMNS(lambda c: c NOT LIKE '%date'), {CONTROL}, ' ', 'g'), rev_creation_date
        FROM {STAGE} WHERE tc_id IS NOT NULL AND tc_id NOT IN {MASTER_IDS}
    )
"""

_PATCHED_STAGE = f"""(
    SELECT s.* REPLACE ({clean_id("tc_id")} AS tc_id, coalesce(symbol, uom) AS uom)
    FROM {STAGE} s
    LEFT JOIN (SELECT code, max(symbol) AS symbol FROM ({checks.ALLOWED_UNITS}) GROUP BY code)
        ON code = uom
)"""

PATCH_ROW_COUNTS = union_all(
    *(
        f"""SELECT {check_no} AS check_no, {_count_rows(sql)} AS rows_before,
                   {_count_rows(sql.replace(STAGE, _PATCHED_STAGE))} AS rows_after"""
        for check_no, sql in (
            (4, checks.STAGED_DUPLICATES),
            (5, checks.EXISTS_IN_MASTER),
            (18, f"FROM ({checks.ITEM_ID_FORMAT}) WHERE check_no = 18"),
            (43, f"FROM ({checks.INVALID_UNITS}) WHERE check_no = 43"),
            (54, checks.DELTA_UOM),
        )
    )
)
