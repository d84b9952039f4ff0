"""Brute-force DuckDB reference queries for the integrity jobs."""

from __future__ import annotations

from loadgate.queries.duckdb_terms import (
    filter_standby_site,
    clean_id,
    blanks_to_null,
    parse_date,
)
from loadgate.queries.staging_sql import GATE_VERDICTS


def _with_clean_ids(table: str, *id_columns: str) -> str:
    replacements = ", ".join(f"{clean_id(column)} AS {column}" for column in id_columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {blanks_to_null(table)})"


_STAGED_ITEMS = _with_clean_ids("item_stage", "tc_id")
_MASTER_ITEMS = _with_clean_ids("item_master", "tc_id")
_KNOWN_ITEMS = (
    f"(SELECT tc_id FROM {_STAGED_ITEMS} UNION SELECT tc_id FROM {_MASTER_ITEMS})"
)
_BOM_LINES = _with_clean_ids("bom_stage", "parent_tc_id", "child_tc_id")
_EDGES_CTE = f"""
    links AS (
        SELECT DISTINCT parent_tc_id AS parent, child_tc_id AS child FROM {_BOM_LINES}
        WHERE parent IS NOT NULL AND child IS NOT NULL
    )"""
_REACHABILITY_CTES = f"""{_EDGES_CTE},
    reach(origin, node) AS (
        FROM links UNION SELECT origin, child FROM reach JOIN links ON parent = node
    )"""

BOM_VIOLATIONS = rf"""
    WITH lines AS (
        SELECT *, parent_tc_id IN {_KNOWN_ITEMS} AS parent_known,
               child_tc_id IN {_KNOWN_ITEMS} AS child_known,
               count(DISTINCT child_tc_id) OVER (PARTITION BY parent_tc_id, parent_revision, seq_no)
                   AS children
        FROM {_BOM_LINES}
    )
    FROM (
        SELECT unnest([
                   CASE WHEN parent_known IS NOT TRUE THEN 'unknown_parent' END,
                   CASE WHEN child_known IS NOT TRUE THEN 'unknown_child' END,
                   CASE WHEN parent_tc_id = child_tc_id THEN 'self_reference' END,
                   CASE WHEN quantity IS NULL OR NOT regexp_full_match(quantity, '\d+(\.\d+)?')
                             OR trim(quantity, '0.') = '' THEN 'bad_quantity' END,
                   CASE WHEN parent_tc_id || parent_revision || seq_no IS NOT NULL AND children > 1
                        THEN 'line_conflict' END
               ]) AS fault,
               parent_tc_id, parent_revision, seq_no, child_tc_id, quantity
        FROM lines
    ) WHERE fault IS NOT NULL
"""

DOCUMENT_VIOLATIONS = f"""
    WITH documents AS (
        SELECT *, {parse_date("rev_creation_date")} AS created,
               {parse_date("rev_release_date")} AS released,
               count(doc_id || revision) OVER (PARTITION BY doc_id, upper(revision)) AS times
        FROM {_with_clean_ids("doc_stage", "doc_id")}
    )
    FROM (
        SELECT unnest([
                   CASE WHEN doc_id || revision IS NULL THEN 'missing_key' END,
                   CASE WHEN dataset_name || path_location IS NULL THEN 'missing_file' END,
                   CASE WHEN times > 1 THEN 'staged_twice' END,
                   CASE WHEN (created IS NULL) <> (rev_creation_date IS NULL)
                             OR (released IS NULL) <> (rev_release_date IS NULL) THEN 'bad_date' END,
                   CASE WHEN released < created THEN 'released_before_created' END
               ]) AS fault,
               loadidentifier, doc_id, revision
        FROM documents
    ) WHERE fault IS NOT NULL
"""

ORPHANED_RELATIONS = f"""
    WITH revisions AS (
        SELECT tc_id, revision FROM {_STAGED_ITEMS}
        UNION SELECT tc_id, revision_id FROM {_MASTER_ITEMS} JOIN {filter_standby_site("item_revisions")} ON item_puid = puid
    ),
    links AS (
        SELECT item_id, revision, doc_id, count(*) AS staged_rows
        FROM {_with_clean_ids("relation_stage", "item_id", "doc_id")} GROUP BY ALL
    )
    FROM (
        SELECT *, (item_id IN {_KNOWN_ITEMS}) IS TRUE AS item_known,
               EXISTS (FROM revisions r WHERE r.tc_id = item_id AND r.revision = links.revision)
                   AS revision_known,
               (doc_id IN (SELECT doc_id FROM {_with_clean_ids("doc_stage", "doc_id")})) IS TRUE AS doc_known
        FROM links
    ) WHERE NOT (item_known AND revision_known AND doc_known)
"""

LOAD_ORDER = f"""
    WITH RECURSIVE {_REACHABILITY_CTES},
    items AS (SELECT parent AS tc_id FROM links UNION SELECT child FROM links),
    blocked AS (SELECT origin FROM reach WHERE node IN (SELECT node FROM reach WHERE origin = node)),
    free_links AS (FROM links WHERE parent NOT IN (FROM blocked)),
    heights(tc_id, height) AS (
        SELECT tc_id, 0 FROM items WHERE tc_id NOT IN (SELECT parent FROM links)
        UNION SELECT parent, height + 1 FROM heights JOIN free_links ON child = tc_id
    )
    SELECT tc_id, (SELECT count(*) FROM links WHERE parent = items.tc_id) AS children,
           (SELECT max(height) FROM heights WHERE heights.tc_id = items.tc_id) AS load_level
    FROM items
"""

CYCLES = f"""
    WITH RECURSIVE {_REACHABILITY_CTES}
    SELECT there.origin AS tc_id, min(there.node) AS cycle_id, count(*) AS cycle_size
    FROM reach there JOIN reach back ON back.origin = there.node AND back.node = there.origin
    GROUP BY there.origin
"""

BOM_EXPLOSION = f"""
    WITH RECURSIVE {_EDGES_CTE},
    needs(top_id, component_id, depth) USING KEY (top_id, component_id) AS (
        SELECT parent, child, 1 FROM links WHERE parent NOT IN (SELECT child FROM links)
        UNION ALL
        SELECT DISTINCT n.top_id, child, n.depth + 1
        FROM needs n JOIN links ON parent = n.component_id
        ANTI JOIN recurring.needs seen ON seen.top_id = n.top_id AND seen.component_id = child
    )
    SELECT *, component_id IN (SELECT upper(tc_id) FROM item_master) AS in_master FROM needs
"""

BLOCKED_ASSEMBLIES = f"""
    WITH RECURSIVE {_EDGES_CTE},
    gate AS ({GATE_VERDICTS}),
    unavailable(id) AS (
        (SELECT parent FROM links UNION SELECT child FROM links)
        EXCEPT (SELECT upper(tc_id) FROM item_master UNION SELECT tc_id FROM gate WHERE verdict = 'accepted')
    ),
    ways(tc_id, blocker_id, distance) USING KEY (tc_id, blocker_id) AS (
        SELECT id, id, 0 FROM unavailable
        UNION ALL
        SELECT DISTINCT parent, w.blocker_id, w.distance + 1
        FROM ways w JOIN links ON child = w.tc_id
        ANTI JOIN recurring.ways seen ON seen.tc_id = parent AND seen.blocker_id = w.blocker_id
    )
    SELECT tc_id, bom_lines, CASE WHEN blocker_id IS NULL THEN 'complete' ELSE 'held' END AS verdict,
           blocker_id, distance,
           CASE WHEN blocker_id IN (SELECT tc_id FROM gate) THEN 'quarantined'
                WHEN blocker_id IS NOT NULL THEN 'unknown' END AS reason
    FROM (SELECT parent_tc_id AS tc_id, count(*) AS bom_lines FROM {_BOM_LINES}
          WHERE parent_tc_id IS NOT NULL AND child_tc_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN ways USING (tc_id)
    QUALIFY row_number() OVER (PARTITION BY tc_id ORDER BY distance, blocker_id) = 1
"""

ALTID_CLUSTERS = f"""
    WITH RECURSIVE claims AS (
        FROM (SELECT tc_id, alternateid FROM {_with_clean_ids("item_stage", "tc_id", "alternateid")}
              UNION SELECT item_id, alt_id FROM {_with_clean_ids("alt_ids", "item_id", "alt_id")})
        WHERE tc_id IS NOT NULL AND alternateid <> 'N/A'
    ),
    ties AS (
        SELECT a.tc_id AS one, b.tc_id AS other
        FROM claims a JOIN claims b USING (alternateid) WHERE a.tc_id <> b.tc_id
    ),
    reach(tc_id, node) AS (FROM ties UNION SELECT tc_id, other FROM reach JOIN ties ON one = node)
    SELECT tc_id, min(node) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY tc_id
"""

_WORDS = r"list_sort(list_distinct([upper(w) FOR w IN regexp_extract_all(description, '[\pL\pN]+')]))"

NEAR_DUPLICATES = f"""
    WITH stored AS (SELECT DISTINCT tc_id, {_WORDS} AS words FROM {_MASTER_ITEMS} WHERE tc_id IS NOT NULL),
    new AS (
        SELECT DISTINCT tc_id, {_WORDS} AS words FROM {_STAGED_ITEMS}
        WHERE tc_id IS NOT NULL AND tc_id NOT IN (SELECT tc_id FROM stored)
    ),
    scores AS (
        SELECT n.tc_id, s.tc_id AS master_tc_id, count(*) AS shared, n.size + s.size - shared AS either
        FROM (SELECT tc_id, row_number() OVER () AS no, len(words) AS size, unnest(words) AS word
              FROM new) n
        JOIN (SELECT tc_id, row_number() OVER () AS no, len(words) AS size, unnest(words) AS word
              FROM stored) s USING (word)
        GROUP BY n.no, n.tc_id, n.size, s.no, s.tc_id, s.size
    )
    SELECT tc_id, master_tc_id, max(shared / either) AS similarity
    FROM scores WHERE shared > 0 AND shared * 5 >= either * 4 GROUP BY ALL
"""
