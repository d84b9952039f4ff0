"""DuckDB reference queries for site extracts and cross-site reconciliation."""

from __future__ import annotations

from loadgate.queries.duckdb_terms import (
    OPERATING_SITES,
    STAGE,
    filter_standby_site,
    clean_id,
    normalize_for_comparison,
    blanks_to_null,
)

ALL_ITEMS = f"""
    SELECT puid, item_id, name, description, weight_kg, modified_date
    FROM site_items WHERE site IN {OPERATING_SITES}
"""

OWNED_REVISIONS = f"""
    SELECT i.site, item_id, revision_id, weight_kg, modified_date
    FROM {blanks_to_null("site_items")} i
    JOIN {blanks_to_null("item_revisions")} r ON r.site = i.site AND item_puid = puid
    WHERE i.site IN {OPERATING_SITES} AND owning_site IS NULL
"""

SITE_DISCREPANCIES = f"""
    SELECT puid, string_agg(site, ',' ORDER BY site) AS sites, count(*) AS copies,
           count(*) - count(owning_site) AS owners,
           count(DISTINCT {normalize_for_comparison("name")}) AS name_variants,
           count(DISTINCT {normalize_for_comparison("description")}) AS description_variants,
           count(DISTINCT unit_puid) AS unit_variants
    FROM {blanks_to_null("site_items")} WHERE site IN {OPERATING_SITES} GROUP BY puid
    HAVING owners <> 1 OR name_variants > 1 OR description_variants > 1 OR unit_variants > 1
"""

REVISION_RECONCILIATION = f"""
    WITH staged AS (
        SELECT {clean_id("tc_id")} AS id, revision, count(*) AS staged_rows FROM {STAGE}
        WHERE id IS NOT NULL AND revision IS NOT NULL GROUP BY ALL
    )
    SELECT id AS tc_id, revision, staged_rows,
           CASE WHEN count(puid) = 0 THEN 'item_missing' WHEN count(revision_id) > 0 THEN 'loaded'
                ELSE 'revision_missing' END AS outcome
    FROM staged
    LEFT JOIN {filter_standby_site("site_items")} ON upper(item_id) = id
    LEFT JOIN {filter_standby_site("item_revisions")} ON item_puid = puid AND revision_id = revision
    GROUP BY id, revision, staged_rows
"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN p.{column} IS DISTINCT FROM s.{column} THEN '{column}' END"
    for column in "item_id unit_puid owning_site name description status_puids weight_kg modified_date".split()
)

STANDBY_DRIFT = f"""
    FROM (
        SELECT puid, coalesce(p.item_id, s.item_id) AS item_id,
               CASE WHEN s.site IS NULL THEN 'missing' WHEN p.site IS NULL THEN 'surplus'
                    ELSE 'stale' END AS state,
               CASE WHEN state = 'stale' THEN concat_ws(',', {_DIFFERING_COLUMNS}) END AS differing_columns
        FROM (FROM {blanks_to_null("site_items")} WHERE site = 'primary') p
        FULL JOIN {filter_standby_site("site_items")} s USING (puid)
    ) WHERE differing_columns IS DISTINCT FROM ''
"""
