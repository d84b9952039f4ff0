"""Site extracts and cross-site reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadgate.plans.consolidate import Landscape, consolidate
from loadgate.plans.reconcile import (
    reconcile_staged_revisions,
    find_replica_drift,
    find_site_discrepancies,
)
from loadgate.queries.workspace import Workspace
from loadgate.sinks.workbooks import WorkbookExports
from loadgate.sources.sites import OPERATING_SITES, build_replicated_sites

ALL_ITEMS = (
    "SELECT puid, item_id, name, description, weight_kg, modified_date FROM site_items"
)

OWNED_REVISIONS = """
    SELECT item.site, nullif(item_id, '') AS item_id, nullif(revision_id, '') AS revision_id,
           weight_kg, modified_date
    FROM site_items AS item JOIN item_revisions ON item_puid = nullif(puid, '')
    WHERE owning_site IS NULL OR owning_site = ''
"""


def consolidate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the items of all operating sites into one table without transforming them."""
    workspace = Workspace(spark, data_dir)
    landscape = Landscape(
        build_replicated_sites(workspace), {"warehouse": workspace.warehouse}
    )
    consolidate(landscape, ALL_ITEMS, "warehouse", "all_items")
    return workspace.warehouse.read("all_items")


def consolidate_to_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the revisions of the items each site owns to workbooks and read them back."""
    workspace = Workspace(spark, data_dir)
    exports = WorkbookExports(spark, workspace.output)
    landscape = Landscape(build_replicated_sites(workspace), {"workbooks": exports})
    consolidate(landscape, OWNED_REVISIONS, "workbooks", "owned_revisions")
    return exports.read("owned_revisions")


def reconcile_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that differ across operating sites or do not have exactly one owner."""
    site_items_df = Workspace(spark, data_dir).read("site_items")
    return find_site_discrepancies(
        site_items_df.where(site_items_df.site.isin(*OPERATING_SITES))
    )


def standby_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replica drift between the primary and the standby, which checks read by default."""
    sites = build_replicated_sites(Workspace(spark, data_dir))
    return find_replica_drift(sites["standby"], sites["primary"])


def verify_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each staged item revision was loaded into the default site."""
    workspace = Workspace(spark, data_dir)
    return reconcile_staged_revisions(workspace.read("item_stage"), workspace.master)
