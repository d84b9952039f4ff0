"""DuckDB reference queries for the spreadsheet jobs."""

from __future__ import annotations

from loadgate.plans.conform import LOAD_TYPES
from loadgate.queries.duckdb_terms import (
    MASTER,
    MASTER_IDS,
    clean_id,
    clean_status,
    normalize_for_comparison,
    normalize_header,
    lookup,
    parse_date,
    strip_whitespace,
)

_HEADERS_CTE = f"""
    headers AS (
        SELECT *, {normalize_header("raw_header")} AS column_name
        FROM (SELECT workbook_id, sheet_index, sheet_name, unnest(cells) AS raw_header,
                     generate_subscripts(cells, 1)::INT AS column_no
              FROM sheet_rows WHERE row_no = 1)
    )"""

# A column without data rows keeps one cell whose row_no is null.
_CELLS_CTES = f"""{_HEADERS_CTE},
    repeating AS (
        SELECT workbook_id, sheet_name FROM headers GROUP BY ALL
        HAVING count(column_name) > count(DISTINCT column_name)
    ),
    all_cells AS (
        SELECT h.*, row_no, nullif(cells[column_no], '') AS typed,
               CASE WHEN column_name LIKE '%PUID%' THEN nullif(cells[column_no], '')
                    WHEN column_name LIKE '%ID%' THEN {clean_id("cells[column_no]")}
                    WHEN column_name LIKE '%STATUS%' THEN {clean_status("cells[column_no]")}
                    ELSE nullif(cells[column_no], '') END AS cleaned
        FROM headers h
        LEFT JOIN (FROM sheet_rows WHERE row_no > 1) USING (workbook_id, sheet_index)
        WHERE column_name IS NOT NULL
    ),
    cells AS (
        SELECT *, {parse_date("cleaned")} AS moment FROM all_cells
        WHERE workbook_id NOT IN (SELECT workbook_id FROM repeating)
    )"""

_STACKED_CTES = f"""{_CELLS_CTES},
    converted AS (
        SELECT workbook_id, sheet_index, row_no, column_name,
               CASE WHEN column_name LIKE '%DATE%'
                         AND bool_and(moment IS NOT NULL) OVER (PARTITION BY workbook_id, column_name)
                    THEN strftime(moment, '%Y-%m-%d %H:%M:%S') ELSE cleaned END AS cell_value
        FROM cells WHERE cleaned IS NOT NULL
    ),
    first_rows AS (
        FROM (SELECT workbook_id, sheet_index, row_no,
                     list([column_name, cell_value] ORDER BY column_name) AS content
              FROM converted GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY workbook_id, content ORDER BY sheet_index, row_no) = 1
    ),
    stacked AS (FROM converted SEMI JOIN first_rows USING (workbook_id, sheet_index, row_no))"""


def _select_requests(*columns: str) -> str:
    positions = {name: f"list_position(names, '{name.upper()}')" for name in columns}
    return f"""(
        SELECT modified_at, workbook_id, sheet_index, row_no,
               {", ".join(f"nullif(cells[{position}], '') AS {name}" for name, position in positions.items())}
        FROM sheet_rows
        JOIN (SELECT workbook_id, sheet_index, [{normalize_header("cell")} FOR cell IN cells] AS names
              FROM sheet_rows WHERE row_no = 1) USING (workbook_id, sheet_index)
        WHERE row_no > 1 AND {" AND ".join(f"{position} > 0" for position in positions.values())}
    )"""


def _qualify_latest(partition_key: str) -> str:
    return f"""QUALIFY row_number() OVER (
        PARTITION BY {partition_key} ORDER BY modified_at DESC, workbook_id DESC, sheet_index DESC, row_no DESC
    ) = 1"""


HEADER_RULES = f"""
    WITH {_HEADERS_CTE}
    SELECT workbook_id, sheet_index, column_no, raw_header, column_name,
           CASE WHEN column_name LIKE '%PUID%' THEN 'none' WHEN column_name LIKE '%ID%' THEN 'id'
                WHEN column_name LIKE '%STATUS%' THEN 'status'
                WHEN column_name IS NOT NULL THEN 'none' END AS cleaning_rule,
           count(column_name) OVER (PARTITION BY workbook_id, sheet_index, column_name) > 1 AS collides
    FROM headers
"""

_LOAD_TYPES = ", ".join(
    f"('{name}', {list(columns)})" for name, columns in LOAD_TYPES.items()
)

CONFORMANCE = f"""
    WITH sheets AS (
        SELECT workbook_id, sheet_index, count(*) FILTER (row_no > 1) AS data_rows,
               any_value(cells) FILTER (row_no = 1) AS first_row
        FROM sheet_rows GROUP BY ALL
    ),
    named AS (
        SELECT *, list_distinct([replace(lower({strip_whitespace("c")}), ' ', '_') FOR c IN first_row]) AS names
        FROM sheets
    )
    SELECT workbook_id, sheet_index, load_type,
           list_aggregate(list_sort([c FOR c IN expected IF NOT list_contains(names, c)]), 'string_agg')
               AS missing_columns,
           list_aggregate(list_sort([c FOR c IN names IF NOT list_contains(expected, c)]), 'string_agg')
               AS extra_columns,
           list_has_all(names, expected) AS conforms, data_rows
    FROM named JOIN (VALUES {_LOAD_TYPES}) types(load_type, expected) ON list_has_any(names, expected)
"""

DATE_DECISIONS = f"""
    WITH {_CELLS_CTES},
    dates AS (SELECT *, {parse_date("typed")} AS day FROM cells WHERE column_name LIKE '%DATE%')
    SELECT workbook_id, column_name, count(typed) AS filled, filled - count(day) AS unparsable,
           unparsable = 0 AS converted, CASE WHEN converted THEN min(day) END AS earliest,
           CASE WHEN converted THEN max(day) END AS latest, min(typed) FILTER (day IS NULL) AS first_bad
    FROM dates GROUP BY workbook_id, column_name
"""

STORAGE_TYPES = f"""
    WITH {_CELLS_CTES}
    SELECT workbook_id, column_name, coalesce(max(length(cleaned)), 0)::INT AS longest,
           CASE WHEN column_name LIKE '%DATE%' AND count(moment) = count(cleaned) THEN 'TIMESTAMP'
                WHEN column_name LIKE '%DATE%' THEN 'TEXT'
                WHEN column_name LIKE '%CLOB%' THEN 'CLOB'
                WHEN longest > 0 THEN 'VARCHAR(' || (longest + 5) || ')'
                WHEN column_name LIKE '%DESCRIPTION%' THEN 'VARCHAR(555)'
                ELSE 'VARCHAR(55)' END AS storage_type
    FROM cells GROUP BY workbook_id, column_name
"""

STACKED_VALUES = f"WITH {_STACKED_CTES} FROM stacked"

EXPORT_CONTENTS = f"""
    WITH {_STACKED_CTES},
    first_places AS (
        SELECT workbook_id, column_name, min((sheet_index, column_no)) AS place FROM cells GROUP BY ALL
    ),
    header_lines AS (
        SELECT workbook_id, string_agg(column_name, ',' ORDER BY place) AS line
        FROM first_places GROUP BY ALL
    )
    SELECT workbook_id, workbook_id || '.xlsx' AS file_name, coalesce(line, '') AS headers,
           count(DISTINCT (sheet_index, row_no)) FILTER (row_no IS NOT NULL) AS data_rows,
           count(cell_value) AS filled_cells,
           coalesce(sum(length(cell_value)) FILTER (column_name NOT LIKE '%DATE%'), 0)::BIGINT
               AS text_length
    FROM (SELECT workbook_id FROM sheet_rows EXCEPT SELECT workbook_id FROM repeating)
    LEFT JOIN header_lines USING (workbook_id) LEFT JOIN stacked USING (workbook_id)
    GROUP BY workbook_id, line
"""

JOINED_SHEETS = f"""
    WITH {_CELLS_CTES},
    usable AS (
        SELECT workbook_id FROM headers
        WHERE sheet_name IN ('names', 'units', 'states') AND column_name = 'TC_ID'
        GROUP BY ALL HAVING count(DISTINCT sheet_name) = 3
        EXCEPT SELECT workbook_id FROM repeating WHERE sheet_name IN ('names', 'units', 'states')
    ),
    wide AS (
        SELECT workbook_id, sheet_name, coalesce(max(cleaned) FILTER (column_name = 'TC_ID'), '') AS id,
               max(cleaned) FILTER (column_name = 'NAME') AS name,
               max(cleaned) FILTER (column_name = 'DESCRIPTION') AS description,
               max(cleaned) FILTER (column_name = 'UOM') AS uom,
               max(cleaned) FILTER (column_name = 'ITEM_STATUS') AS item_status
        FROM all_cells JOIN usable USING (workbook_id) WHERE cleaned IS NOT NULL
        GROUP BY workbook_id, sheet_name, row_no
    )
    SELECT DISTINCT workbook_id, nullif(id, '') AS tc_id, n.name AS name_x, n.description,
           u.name AS name_y, u.uom, s.item_status
    FROM (FROM wide WHERE sheet_name = 'names') n
    FULL JOIN (FROM wide WHERE sheet_name = 'units') u USING (workbook_id, id)
    FULL JOIN (FROM wide WHERE sheet_name = 'states') s USING (workbook_id, id)
"""

STATUS_RECORDS = f"""
    WITH requests AS (
        SELECT workbook_id, {clean_id("tc_id")} AS id, {clean_status("status_new")} AS wanted
        FROM {_select_requests("tc_id", "status_new")}
        WHERE id IS NOT NULL AND wanted IS NOT NULL {_qualify_latest("id")}
    )
    SELECT m.tc_id || '|' || wanted AS inp, id AS tc_id, workbook_id, status AS status_current,
           wanted AS status_new
    FROM requests JOIN {MASTER} m ON upper(m.tc_id) = id
    WHERE status IS NULL OR upper(status) <> upper(wanted)
"""

TEXT_RECORDS = f"""
    WITH requests AS (
        SELECT {clean_id("tc_id")} AS id, name1, description
        FROM {_select_requests("tc_id", "name1", "description")} {_qualify_latest("id")}
    ),
    compared AS (
        SELECT m.tc_id AS master_id, id,
               CASE WHEN {normalize_for_comparison("name1")} <> coalesce({normalize_for_comparison("m.name")}, '') THEN name1 END
                   AS name_new,
               CASE WHEN {normalize_for_comparison("r.description")} <> coalesce({normalize_for_comparison("m.description")}, '')
                    THEN r.description END AS description_new
        FROM requests r JOIN {MASTER} m ON upper(m.tc_id) = id
    )
    SELECT concat_ws('|', master_id, coalesce(name_new, 'IGNORE'), coalesce(description_new, 'IGNORE'))
               AS inp,
           id AS tc_id, name_new, description_new
    FROM compared WHERE name_new IS NOT NULL OR description_new IS NOT NULL
"""

OWNERSHIP_OUTCOMES = f"""
    WITH requests AS (
        SELECT * REPLACE ({clean_id("tc_id")} AS tc_id),
               CASE WHEN upper(grp_new) IN (SELECT upper(entry) FROM {lookup("group_master")})
                    THEN upper(grp_new) END AS known_group
        FROM {_select_requests("tc_id", "grp_old", "grp_new")}
    )
    SELECT workbook_id, sheet_index, row_no, tc_id, grp_old, grp_new,
           CASE WHEN tc_id IS NULL OR tc_id NOT IN {MASTER_IDS} THEN 'unknown_item'
                WHEN known_group IS NULL THEN 'unknown_group'
                WHEN count(DISTINCT known_group) OVER (PARTITION BY tc_id) > 1 THEN 'conflict'
                WHEN upper(grp_old) = known_group THEN 'no_change' ELSE 'ok' END AS outcome
    FROM requests WHERE coalesce(tc_id, grp_old, grp_new) IS NOT NULL
"""

RESOLVED_SUPERSEDE_CHAINS = f"""
    WITH RECURSIVE links AS (
        SELECT {clean_id("sup_id")} AS old, {clean_id("sur_id")} AS new
        FROM {_select_requests("sup_id", "sur_id")} WHERE old IS NOT NULL AND new IS NOT NULL {_qualify_latest("old")}
    ),
    ending(old, final_id, hops) AS (
        SELECT old, new, 1 FROM links WHERE new NOT IN (SELECT old FROM links)
        UNION ALL
        SELECT links.old, final_id, hops + 1 FROM links JOIN ending ON ending.old = links.new
    )
    SELECT old AS sup_id, new AS sur_id, final_id, hops FROM links LEFT JOIN ending USING (old)
"""
