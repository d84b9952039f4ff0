"""Jobs that clone, profile, update, validate and merge the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.frames import union_by_name
from loadgate.functions.text import substring_before, concat_fields
from loadgate.operators.cleaning import clean_table
from loadgate.operators.profiling import profile_table, storage_type
from loadgate.plans import adhoc, estimates
from loadgate.plans.clone import clone_batch, clone_all_sources
from loadgate.plans.gate import apply_quality_gate
from loadgate.plans.merge import merge_items
from loadgate.queries.workspace import Workspace, lowercase_column_names
from loadgate.sources.tables import STAGING_TABLES

CUTOVER_BATCH = "LD-CUTOVER"


def clone_item_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the cutover batch of items, cleaned and deduplicated."""
    return _clone_cutover_batch(Workspace(spark, data_dir), "items")


def clone_bom_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the cutover batch of bill-of-material lines, cleaned and deduplicated."""
    return _clone_cutover_batch(Workspace(spark, data_dir), "boms")


def clone_document_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the cutover batch of documents, returning dates as strings whether or not they parsed."""
    documents_df = _clone_cutover_batch(Workspace(spark, data_dir), "documents")
    date_columns = ("rev_creation_date", "rev_release_date")
    return documents_df.withColumns(
        {name: F.expr(f"string({name})") for name in date_columns}
    )


def clone_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone every batch of the four staging tables and return row counts per batch."""
    workspace = Workspace(spark, data_dir)
    return clone_all_sources(
        workspace, workspace.warehouse, run_id=workspace.scratch.name
    )


def stage_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad hoc query for non-active items that are plain parts (``:P`` suffix) or have no unit."""
    expressions = [
        "tc_id",
        "item_status",
        concat_fields("/", "tc_id", "revision").alias("item_revision"),
        substring_before("tc_id", ":").alias("base_id"),
        "upper(coalesce(name2, name)) AS display_name",
        "length(name) AS name_length",
    ]
    condition = "item_status <> 'ACTIVE' AND (tc_id LIKE '%:P' OR uom IS NULL)"
    return adhoc.select(
        Workspace(spark, data_dir), "item_stage", expressions, condition
    )


def stage_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by owning group, engineering type and unit."""
    columns = ["owninggroup", "engineering_type", "uom"]
    return adhoc.distinct_counts(Workspace(spark, data_dir), "item_stage", columns)


def stage_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and maximum length of each staging table column."""
    workspace = Workspace(spark, data_dir)
    return union_by_name(
        adhoc.describe_table(workspace, table) for table in STAGING_TABLES
    )


def profile_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the storage type of each string column in the staging tables after cleaning."""
    workspace = Workspace(spark, data_dir)
    return union_by_name(
        profile_table(clean_table(workspace.read(table)))
        .where("data_type = 'string'")
        .select(F.lit(table).alias("table_name"), "column_name", storage_type())
        for table in STAGING_TABLES
    )


def stage_update_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign legacy items a new id in a copy of ``item_stage``, keeping the old one as the alternate id."""
    warehouse = Workspace(spark, data_dir).working_copy("item_stage")
    assignments = {"tc_id": "concat_ws('', tc_id, '-DEMO')", "alternateid": "tc_id"}
    adhoc.update(
        warehouse, "item_stage", assignments, "item_status = 'LEGACY'", commit=True
    )
    return warehouse.read("item_stage")


def stage_update_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview moving the overflow of names longer than 30 characters into ``name2``, without committing."""
    warehouse = Workspace(spark, data_dir).working_copy("item_stage")
    assignments = {"name": "left(name, 30)", "name2": "substr(name, 31)"}
    preview_df = adhoc.update(
        warehouse, "item_stage", assignments, "length(name) > 30"
    ).preview
    return preview_df.select(
        "tc_id", "revision", "name_before", "name_after", "name2_before", "name2_after"
    )


def gate_item_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each distinct cleaned item row as accepted or quarantined and list its failed checks."""
    workspace = Workspace(spark, data_dir)
    validated_df = apply_quality_gate(
        workspace.read("item_stage"), workspace.master, workspace.warehouse, "items"
    )
    return validated_df.select(
        "loadidentifier", "tc_id", "revision", "failed_checks", "verdict"
    )


def upsert_item_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged values into a copy of the item master and return the result."""
    workspace = Workspace(spark, data_dir)
    return merge_items(
        workspace.read("item_stage"),
        workspace.working_copy("item_master"),
        "item_master",
    ).rows


def approx_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load batch's row count and approximate distinct counts of items and alternate ids."""
    return estimates.profile_batches(Workspace(spark, data_dir).read("item_stage"))


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of about 0.5% or more in an id column of the staging tables."""
    return estimates.find_frequent_ids(Workspace(spark, data_dir))


def _clone_cutover_batch(workspace: Workspace, source: str) -> DataFrame:
    staged = clone_batch(
        workspace, source, CUTOVER_BATCH, workspace.warehouse, f"cutover_{source}"
    )
    return lowercase_column_names(workspace.warehouse.read(staged.table))
