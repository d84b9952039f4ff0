"""Reconcile items across sites, and between a site and its staged data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.functions.text import blank_to_null, clean_id, essence
from loadgate.operators.cleaning import blanks_to_null
from loadgate.operators.joins import flag_members, salted_join
from loadgate.sources.master import MasterData
from loadgate.sources.sites import Site


def find_site_discrepancies(site_items_df: DataFrame) -> DataFrame:
    """Find items without exactly one owning site, or whose name, description or unit differs across sites.

    ``site_items_df`` holds the ``site_items`` of the sites to compare. An item appears at most once per
    site, so group size is bounded by the number of sites.
    """
    items_df = site_items_df.groupBy(blank_to_null("puid").alias("puid")).agg(
        F.expr("array_join(sort_array(collect_list(site)), ',') AS sites"),
        F.expr("count(*) AS copies"),
        F.expr("count_if(nullif(owning_site, '') IS NULL) AS owners"),
        F.expr("collect_set(name) AS name_variants"),
        F.expr("collect_set(description) AS description_variants"),
        F.expr("bigint(size(collect_set(nullif(unit_puid, '')))) AS unit_variants"),
    )
    # Values usually match across sites, so normalize the text only after deduplicating it.
    for column in ("name_variants", "description_variants"):
        variants = F.array_distinct(
            F.array_compact(F.transform(column, lambda text: essence(text)))
        )
        items_df = items_df.withColumn(column, F.size(variants).cast("bigint"))
    return items_df.where(
        "owners <> 1 OR greatest(name_variants, description_variants, unit_variants) > 1"
    )


def reconcile_staged_revisions(stage_df: DataFrame, master: MasterData) -> DataFrame:
    """Check whether each staged item revision exists at the master data's site.

    ``outcome`` is ``loaded``, ``revision_missing`` or ``item_missing``.
    """
    items_df = master.table("site_items").selectExpr(
        "upper(item_id) AS tc_id", "puid AS item_puid"
    )
    item_revisions_df = salted_join(
        master.table("item_revisions"), items_df, ["item_puid"]
    )
    revision_keys_df = item_revisions_df.select("tc_id", "revision_id")
    outcome_sql = """
        CASE WHEN has_revision THEN 'loaded' WHEN has_item THEN 'revision_missing'
             ELSE 'item_missing' END AS outcome"""
    return (
        stage_df.groupBy(clean_id("tc_id").alias("tc_id"), "revision")
        .agg(F.expr("count(*) AS staged_rows"))
        .where("tc_id IS NOT NULL AND revision <> ''")
        .transform(flag_members, ["tc_id"], items_df.select("tc_id"), "has_item")
        .transform(
            flag_members, ["tc_id", "revision"], revision_keys_df, "has_revision"
        )
        .selectExpr("tc_id", "revision", "staged_rows", outcome_sql)
    )


def find_replica_drift(replica: Site, primary: Site) -> DataFrame:
    """Find items that differ between a replica and its primary, which could change check results.

    ``state`` is ``missing`` (primary only), ``surplus`` (replica only) or ``stale`` (see ``differing_columns``).
    """
    primary_df = blanks_to_null(primary.read("site_items"))
    compared_columns = [
        name for name in primary_df.columns if name not in ("site", "puid")
    ]
    struct_sql = f"struct({', '.join(compared_columns)})"
    replica_df = blanks_to_null(replica.read("site_items")).selectExpr(
        "puid", f"{struct_sql} AS copy"
    )
    column_diff_sql = ", ".join(
        f"if(live.{name} <=> copy.{name}, NULL, '{name}')" for name in compared_columns
    )
    state_sql = "CASE WHEN copy IS NULL THEN 'missing' WHEN live IS NULL THEN 'surplus' ELSE 'stale' END"
    return (
        primary_df.selectExpr("puid", f"{struct_sql} AS live")
        .join(replica_df, "puid", "full")
        .where("live IS DISTINCT FROM copy")
        .withColumn("state", F.expr(state_sql))
        .selectExpr(
            "puid",
            "coalesce(live.item_id, copy.item_id) AS item_id",
            "state",
            f"if(state = 'stale', concat_ws(',', {column_diff_sql}), NULL) AS differing_columns",
        )
    )
