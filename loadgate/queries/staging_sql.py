"""DuckDB reference queries for the staging table jobs."""

from __future__ import annotations

from collections.abc import Sequence

from loadgate.queries.duckdb_terms import (
    CONTROL,
    MASTER,
    MASTER_IDS,
    STAGE,
    clean_id,
    clean_status,
    blanks_to_null,
    parse_date,
    union_all,
)


def _cleaned(
    table: str, id_columns: Sequence[str], status_columns: Sequence[str] = ()
) -> str:
    expressions = [
        f"{clean_id(name)} AS {name}" for name in ("loadidentifier", *id_columns)
    ]
    expressions += [f"{clean_status(name)} AS {name}" for name in status_columns]
    return f"(SELECT * REPLACE ({', '.join(expressions)}), t.loadidentifier AS batch FROM {blanks_to_null(table)} t)"


CLEANED_TABLES = {
    "item_stage": _cleaned(
        "item_stage", ["tc_id", "alternateid"], ["item_status", "revision_status"]
    ),
    "bom_stage": _cleaned(
        "bom_stage", ["parent_tc_id", "parent_gid_id", "child_tc_id", "child_gid_id"]
    ),
    "doc_stage": _cleaned(
        "doc_stage", ["doc_id"], ["revision_status", "document_status"]
    ),
    "relation_stage": _cleaned("relation_stage", ["item_id", "doc_id"]),
}


def _select_cutover_batch(table: str) -> str:
    return f"SELECT DISTINCT * EXCLUDE (batch) FROM {CLEANED_TABLES[table]} WHERE batch = 'LD-CUTOVER'"


def _convert_dates_if_all_valid(column: str) -> str:
    parsed_date = parse_date(column)
    return f"""CASE WHEN count({parsed_date}) OVER () = count({column}) OVER ()
                    THEN strftime({parsed_date}, '%Y-%m-%d %H:%M:%S') ELSE {column} END AS {column}"""


CUTOVER_ITEMS = _select_cutover_batch("item_stage")

CUTOVER_BOMS = _select_cutover_batch("bom_stage")

CUTOVER_DOCUMENTS = f"""
    SELECT * REPLACE ({_convert_dates_if_all_valid("rev_creation_date")},
                      {_convert_dates_if_all_valid("rev_release_date")})
    FROM ({_select_cutover_batch("doc_stage")})
"""

BATCH_ROW_COUNTS = union_all(
    *(
        f"""SELECT '{table}' AS source_table, batch AS loadidentifier, count(*) AS rows_read,
                   count(DISTINCT cleaned) AS rows_kept, rows_read - rows_kept AS duplicates_dropped
            FROM {subquery} cleaned WHERE batch IS NOT NULL GROUP BY batch"""
        for table, subquery in CLEANED_TABLES.items()
    )
)

INACTIVE_PARTS = f"""
    SELECT tc_id, item_status, concat(tc_id, '/', revision) AS item_revision,
           CASE WHEN tc_id LIKE '%:%' THEN nullif(split_part(tc_id, ':', 1), '') END AS base_id,
           upper(coalesce(name2, name)) AS display_name, length(name)::INT AS name_length
    FROM {STAGE} WHERE item_status <> 'ACTIVE' AND (ends_with(tc_id, ':P') OR uom IS NULL)
"""

COMBINATION_COUNTS = f"""
    SELECT owninggroup, engineering_type, uom, count(*) AS cnt FROM {STAGE} GROUP BY ALL
"""

COLUMN_DESCRIPTIONS = union_all(
    *(
        f"""SELECT '{table}' AS table_name, (cid + 1)::INT AS column_no, c.name AS column_name,
                   CASE WHEN type = 'VARCHAR' THEN 'string' ELSE 'timestamp' END AS data_type,
                   true AS nullable, count(cell) AS filled,
                   max(CASE WHEN type = 'VARCHAR' THEN length(cell) END)::INT AS longest
            FROM pragma_table_info('{table}') c
            LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {blanks_to_null(table)})
                       ON COLUMNS(*) INTO NAME field VALUE cell) ON field = c.name
            GROUP BY cid, c.name, type"""
        for table in CLEANED_TABLES
    )
)

CLEANED_STORAGE_TYPES = union_all(
    *(
        f"""SELECT '{table}' AS table_name, c.name AS column_name,
                   CASE WHEN c.name LIKE '%date%'
                        THEN if(count({parse_date("cell")}) = count(cell), 'TIMESTAMP', 'TEXT')
                        WHEN count(cell) > 0 THEN 'VARCHAR(' || (max(length(cell)) + 5) || ')'
                        ELSE if(c.name = 'description', 'VARCHAR(555)', 'VARCHAR(55)') END AS storage_type
            FROM pragma_table_info('{table}') c
            LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {subquery})
                       ON COLUMNS(*) INTO NAME field VALUE cell) ON field = c.name
            WHERE type = 'VARCHAR' GROUP BY c.name"""
        for table, subquery in CLEANED_TABLES.items()
    )
)

LEGACY_ITEMS_RENAMED = f"""
    SELECT * REPLACE (
        CASE WHEN item_status = 'LEGACY' THEN concat(s.tc_id, '-DEMO') ELSE s.tc_id END AS tc_id,
        CASE WHEN item_status = 'LEGACY' THEN s.tc_id ELSE alternateid END AS alternateid)
    FROM {STAGE} s
"""

NAME_SPLIT_PREVIEW = f"""
    SELECT tc_id, revision, name AS name_before, name[:30] AS name_after,
           name2 AS name2_before, name[31:] AS name2_after
    FROM {STAGE} WHERE length(name) > 30
"""

GATE_VERDICTS = f"""
    SELECT *, CASE WHEN failed_checks IS NULL THEN 'accepted' ELSE 'quarantined' END AS verdict
    FROM (
        SELECT loadidentifier, tc_id, revision, nullif(concat_ws(',',
            CASE WHEN tc_id IS NULL THEN 0 END,
            CASE WHEN tc_id IN {MASTER_IDS} THEN 5 END,
            CASE WHEN revision IS NULL THEN 14 END,
            CASE WHEN length(tc_id) > 30 THEN 16 END,
            CASE WHEN length(tc_id) > 32 THEN 17 END,
            CASE WHEN length(alternateid) > 32 THEN 23 END,
            CASE WHEN alternateid LIKE '%:%' THEN 27 END,
            CASE WHEN name IS NULL THEN 28 END,
            CASE WHEN regexp_matches(concat(name, description), {CONTROL}) THEN 38 END
        ), '') AS failed_checks
        FROM (SELECT DISTINCT * EXCLUDE (batch) FROM {CLEANED_TABLES["item_stage"]})
    )
"""

MERGED_MASTER = f"""
    WITH winners AS (
        SELECT {clean_id("tc_id")} AS item, item_status, name, description FROM {STAGE}
        WHERE item IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY item
            ORDER BY staged_date DESC NULLS LAST, rev_creation_date DESC NULLS LAST,
                     name DESC NULLS LAST, description DESC NULLS LAST, item_status DESC NULLS LAST
        ) = 1
    )
    SELECT coalesce(m.tc_id, item) AS tc_id, puid, coalesce(item_status, m.status) AS status,
           coalesce(w.name, m.name) AS name, coalesce(w.description, m.description) AS description,
           CASE WHEN m.tc_id IS NULL AND item IS NOT NULL THEN 'inserted'
                WHEN item_status <> coalesce(m.status, '') OR w.name <> coalesce(m.name, '')
                     OR w.description <> coalesce(m.description, '') THEN 'updated'
                ELSE 'unchanged' END AS merge_action
    FROM {MASTER} m FULL JOIN winners w ON upper(m.tc_id) = item
"""
