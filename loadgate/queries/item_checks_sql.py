"""DuckDB reference queries for the item checks."""

from __future__ import annotations

from collections.abc import Mapping

from loadgate.queries.duckdb_terms import (
    CONTROL,
    MASTER,
    SPACE,
    STAGE,
    filter_standby_site,
    normalize_for_comparison,
    lookup,
    blanks_to_null,
    union_all,
)

_STAGE_MASTER_JOIN = f"{STAGE} s JOIN {MASTER} m ON upper(m.tc_id) = s.tc_id"
_HAS_CONTROL_CHARS = (
    f"regexp_matches(description, {CONTROL}) OR regexp_matches(name, {CONTROL})"
)


def _select_violations(select_list: str, conditions: Mapping[int, str]) -> str:
    return union_all(
        *(
            f"SELECT {check_no} AS check_no, {select_list} FROM {STAGE} WHERE {condition}"
            for check_no, condition in conditions.items()
        )
    )


def _id_pattern_conditions(column: str, first_check_no: int) -> dict[int, str]:
    patterns = (SPACE, f"{SPACE}$|{SPACE}:|:{SPACE}", r"""[/\\$#%~,"`?*)(|^!]""")
    return {
        check_no: f"regexp_matches({column}, '{pattern}')"
        for check_no, pattern in enumerate(patterns, first_check_no)
    }


def _has_non_ascii(column: str) -> str:
    return rf"strlen({column}) > length({column}) OR contains({column}, '\')"


def _escape_non_ascii(expr: str) -> str:
    escaped_char = r"""
        CASE WHEN unicode(c) > 65535
             THEN printf('\%04X\%04X', 55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024)
             WHEN unicode(c) > 127 OR c = '\' THEN printf('\%04X', unicode(c))
             ELSE c END"""
    return f"array_to_string([{escaped_char} FOR c IN regexp_extract_all({expr}, '(?s).')], '')"


ALLOWED_UNITS = f"""
    SELECT DISTINCT c.entry AS code, u.entry AS symbol
    FROM {lookup("value_list")} l
    JOIN {lookup("value_list_code")} c ON c.puid = l.puid
    JOIN {lookup("value_list_text")} t ON t.puid = c.puid AND t.seq = c.seq
    JOIN {lookup("unit")} u ON upper(u.entry) = upper(split_part(t.entry, ',', 1))
    WHERE l.entry = 'units' AND t.entry LIKE '%APPROVED%' AND t.entry LIKE '%,%'
"""

STAGE_TOTALS = f"""
    SELECT unnest([1, 2, 32, 35, 39, 40]) AS check_no,
           unnest([count(*), count(DISTINCT tc_id), count(*) - count(name2),
                   count(*) - count(description), count(*) - count(rev_release_date),
                   count(*) - count(rev_creation_date)]) AS cnt
    FROM {STAGE}
"""

STAGED_DUPLICATES = f"""
    SELECT *, count(*) OVER (PARTITION BY upper(tc_id), upper(revision)) AS cnt
    FROM {STAGE} QUALIFY cnt > 1
"""

EXISTS_IN_MASTER = f"""
    SELECT s.tc_id, m.tc_id AS master_tc_id, m.puid, m.status, m.name, m.description FROM {_STAGE_MASTER_JOIN}
"""

EXISTS_AT_SITE = f"""
    SELECT site, count(tc_id) AS cnt
    FROM {blanks_to_null("site_items")}
    LEFT JOIN {STAGE} ON CASE WHEN owning_site IS NULL THEN upper(item_id) END = tc_id
    GROUP BY site
"""

ALTID_EXISTS = f"""
    SELECT tc_id, alternateid AS given_altid, context AS cxt, item_id AS actual_related_item,
           item_group, local_site
    FROM {STAGE} JOIN {blanks_to_null("alt_ids")} ON upper(alt_id) = alternateid
"""

ALTID_DIFFERS = f"""
    SELECT tc_id, alternateid, alt_id AS current_altid
    FROM {STAGE} JOIN {blanks_to_null("alt_ids")} ON upper(item_id) = tc_id WHERE alt_id <> alternateid
"""

SUFFIX_COUNTS = rf"""
    SELECT coalesce(nullif(regexp_extract(tc_id, ':[^\n]*'), ''), 'None') AS suffix, count(*) AS cnt
    FROM {STAGE} GROUP BY suffix
"""

SUFFIX_VIOLATIONS = f"""
    SELECT DISTINCT *
    FROM ({_select_violations("tc_id", {10: "tc_id LIKE '%:%:%'", 11: "tc_id NOT LIKE '%:%P'"})})
"""

MULTIPLE_REVISIONS = f"""
    SELECT tc_id, count(DISTINCT revision) AS rev_count,
           string_agg(revision, ', ' ORDER BY revision) AS revision_list
    FROM {STAGE} GROUP BY tc_id HAVING rev_count > 1
"""

REVISIONS_SAME_DATE = f"""
    SELECT tc_id, rev_creation_date, count(DISTINCT revision) AS cnt_revs_same_date,
           string_agg(DISTINCT revision, ', ' ORDER BY revision) AS revisions_samedate
    FROM {STAGE} GROUP BY tc_id, rev_creation_date HAVING cnt_revs_same_date > 1
"""

REQUIRED_FIELDS = union_all(
    _select_violations("'revision' AS column_name, tc_id", {14: "revision IS NULL"}),
    _select_violations("'name' AS column_name, tc_id", {28: "name IS NULL"}),
)

VALUE_COUNTS = union_all(
    *(
        f"SELECT {check_no} AS check_no, {column} AS field_value, count(*) AS cnt FROM {STAGE} GROUP BY 2"
        for check_no, column in (
            (15, "revision"),
            (46, "item_status"),
            (47, "revision_status"),
        )
    )
)

_ITEM_ID_CHECKS = {
    16: "length(tc_id) > 30",
    17: "length(tc_id) > 32",
    **_id_pattern_conditions("tc_id", 18),
}

ITEM_ID_FORMAT = _select_violations(
    "tc_id, length(tc_id)::INT AS id_length", _ITEM_ID_CHECKS
)

ALTID_CONFLICTS = f"""
    SELECT 21 AS check_no, upper(tc_id) AS id_value, count(DISTINCT alternateid) AS cnt
    FROM {STAGE} GROUP BY 2 HAVING cnt > 1
    UNION ALL
    SELECT 22, upper(alternateid), count(DISTINCT tc_id) AS cnt
    FROM {STAGE} WHERE alternateid IS NOT NULL GROUP BY 2 HAVING cnt > 1
"""

_ALTID_CHECKS = {
    23: "length(alternateid) > 32",
    **_id_pattern_conditions("alternateid", 24),
    27: "alternateid LIKE '%:%'",
}

ALTID_FORMAT = _select_violations(
    "alternateid, length(alternateid)::INT AS id_length", _ALTID_CHECKS
)

TEXT_LENGTHS = union_all(
    *(
        _select_violations(
            f"tc_id, {column} AS field_value, length({column})::INT AS text_length",
            {check_no: f"length({column}) > {max_length}"},
        )
        for check_no, column, max_length in (
            (29, "name", 30),
            (30, "name", 32),
            (33, "name2", 30),
            (36, "description", 240),
        )
    )
)

NON_ASCII = union_all(
    *(
        _select_violations(
            f"tc_id, {column} AS field_value, {_escape_non_ascii(column)} AS escaped",
            {check_no: _has_non_ascii(column)},
        )
        for check_no, column in ((31, "name"), (34, "name2"))
    )
)

LOADER_UNSAFE_CHARS = union_all(
    _select_violations(
        "tc_id, description, NULL AS cleaned_description",
        {37: "description LIKE '%|%'"},
    ),
    _select_violations(
        f"tc_id, description, regexp_replace(description, {CONTROL}, ' ', 'g')",
        {38: _HAS_CONTROL_CHARS},
    ),
)

DATE_DECADES = union_all(
    *(
        f"""SELECT {check_no} AS check_no, concat(left(year({column})::VARCHAR, 3), '0s') AS decade,
                   count(*) AS cnt
            FROM {STAGE} GROUP BY 2"""
        for check_no, column in ((41, "rev_release_date"), (42, "rev_creation_date"))
    )
)

INVALID_UNITS = union_all(
    *(
        f"""SELECT {check_no} AS check_no, uom AS given_uom, count(DISTINCT tc_id) AS cnt
            FROM {STAGE} s ANTI JOIN ({ALLOWED_UNITS}) a ON s.uom = a.{unit_column} GROUP BY uom"""
        for check_no, unit_column in ((43, "symbol"), (44, "code"))
    )
)

OWNING_GROUPS = f"""
    SELECT DISTINCT primary_site, business_unit, parent_name, owninggroup AS grp, erps,
           count(*) OVER (PARTITION BY owninggroup) AS cnt
    FROM {STAGE} LEFT JOIN {lookup("group_master")} ON upper(entry) = upper(owninggroup)
"""

DELTA_REVISION = f"""
    SELECT concat(m.tc_id, '|', revision_id, '|', revision) AS inp, s.tc_id,
           revision_id AS rev_current, revision AS rev_new
    FROM {_STAGE_MASTER_JOIN} JOIN {filter_standby_site("item_revisions")} ON item_puid = m.puid
    WHERE revision <> revision_id
"""

EXISTING_MANY_REVISIONS = f"""
    SELECT s.tc_id, revision_id AS rev_current, count(*) OVER (PARTITION BY s.tc_id) AS cnt
    FROM {_STAGE_MASTER_JOIN} JOIN {filter_standby_site("item_revisions")} ON item_puid = m.puid QUALIFY cnt > 1
"""

DELTA_STATUS = f"""
    SELECT concat(m.tc_id, '|', item_status) AS inp, s.tc_id, m.status AS status_current,
           item_status AS status_new
    FROM {_STAGE_MASTER_JOIN}
    LEFT JOIN (SELECT puid, unnest(status_puids) AS link FROM {filter_standby_site("site_items")}) i
        ON i.puid = m.puid
    LEFT JOIN {lookup("status")} l ON l.puid = i.link
    WHERE nullif(upper(trim(item_status, ' ')), '') IS DISTINCT FROM upper(l.entry)
"""

DELTA_NAME = f"""
    SELECT concat(m.tc_id, '|', s.name, '|IGNORE') AS inp, s.tc_id,
           m.name AS name_current, length(m.name)::INT AS length_current,
           s.name AS name_new, length(s.name)::INT AS length_new
    FROM {_STAGE_MASTER_JOIN} JOIN {filter_standby_site("site_items")} i ON i.puid = m.puid
    WHERE {normalize_for_comparison("s.name")} <> {normalize_for_comparison("i.name")}
"""

DELTA_DESCRIPTION = f"""
    SELECT concat(m.tc_id, '|IGNORE|', s.description) AS inp, s.tc_id,
           m.description AS description_current, s.description AS description_new
    FROM {_STAGE_MASTER_JOIN} JOIN {filter_standby_site("site_items")} i ON i.puid = m.puid
    WHERE {normalize_for_comparison("s.description")} <> {normalize_for_comparison("i.description")}
"""

DELTA_ITEM_TYPE = f"""
    WITH forms AS (
        SELECT primary_puid,
               unnest(CASE WHEN coalesce(type_a, type_b) IS NULL THEN [NULL]
                           ELSE list_distinct([type_a, type_b]) END) AS type_current
        FROM {filter_standby_site("item_forms")}
        WHERE data_puid IS NOT NULL
          AND type_puid IN (SELECT puid FROM {lookup("relation_type")} WHERE entry = 'master_form')
    )
    SELECT s.tc_id, type_current, engineering_type AS type_new
    FROM {_STAGE_MASTER_JOIN} JOIN forms ON primary_puid = m.puid
    WHERE type_current IS DISTINCT FROM engineering_type
"""

DELTA_UOM = f"""
    SELECT s.tc_id, u.entry AS uom_current, uom AS uom_new
    FROM {_STAGE_MASTER_JOIN}
    JOIN {filter_standby_site("site_items")} i ON i.puid = m.puid
    JOIN {lookup("unit")} u ON u.puid = i.unit_puid
    WHERE u.entry IS DISTINCT FROM uom
"""

_ROW_CHECKS = {
    "tc_id": {10: "tc_id LIKE '%:%:%'", 11: "tc_id NOT LIKE '%:%P'", **_ITEM_ID_CHECKS},
    "revision": {14: "revision IS NULL"},
    "alternateid": _ALTID_CHECKS,
    "name": {
        28: "name IS NULL",
        29: "length(name) > 30",
        30: "length(name) > 32",
        31: _has_non_ascii("name"),
    },
    "name2": {33: "length(name2) > 30", 34: _has_non_ascii("name2")},
    "description": {
        36: "length(description) > 240",
        37: "description LIKE '%|%'",
        38: _HAS_CONTROL_CHARS,
    },
}
_ALL_ROW_VIOLATIONS = union_all(
    *(
        _select_violations(
            f"loadidentifier, tc_id, '{column}' AS column_name, {column} AS field_value",
            conditions,
        )
        for column, conditions in _ROW_CHECKS.items()
    )
)

WORKLIST = f"""
    SELECT loadidentifier, tc_id, check_no,
           CASE WHEN check_no IN (14, 16, 17, 23, 27, 28, 38) THEN 'ISSUE' ELSE 'INFO' END AS severity,
           column_name, field_value, count(*) AS staged_rows
    FROM ({_ALL_ROW_VIOLATIONS}) GROUP BY ALL
"""
