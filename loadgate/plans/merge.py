"""Upsert the latest staged record for each item into the item master."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loadgate.functions.text import clean_id
from loadgate.operators.cleaning import blanks_to_null, clean_columns
from loadgate.operators.joins import max_per_key, lookup_join
from loadgate.sinks.warehouse import Warehouse
from loadgate.snapshots import create_snapshot

logger = logging.getLogger(__name__)

ACTIONS = ("inserted", "updated", "unchanged")

# Maps each master column to its source column in the staging table.
_MASTER_TO_STAGE_COLUMNS = {
    "status": "item_status",
    "name": "name",
    "description": "description",
}
_RECENCY_ORDER = (
    "staged_date",
    "rev_creation_date",
    "name",
    "description",
    "item_status",
)


@dataclass(frozen=True)
class MergeResult:
    """The merged master with each row's ``merge_action``, and the row count per action."""

    rows: DataFrame
    counts: dict[str, int]


def build_merged_master(master_df: DataFrame, stage_df: DataFrame) -> DataFrame:
    """Return the master with the latest staged record for each item upserted.

    A staged null never overwrites an existing value. Inserted items have no ``puid`` yet.
    """
    master_df = blanks_to_null(master_df)
    source_df = clean_columns(stage_df, {"tc_id": clean_id}).where("tc_id IS NOT NULL")
    latest_df = max_per_key(source_df, ["tc_id"], _RECENCY_ORDER).selectExpr(
        "tc_id AS item",
        *(
            f"{stage_col} AS new_{master_col}"
            for master_col, stage_col in _MASTER_TO_STAGE_COLUMNS.items()
        ),
    )
    target_df = master_df.selectExpr("*", "upper(tc_id) AS item")
    has_changes = " OR ".join(
        f"NOT coalesce(new_{name}, {name}) <=> {name}"
        for name in _MASTER_TO_STAGE_COLUMNS
    )
    existing_df = lookup_join(
        target_df, latest_df, ["item"], hot_in=target_df
    ).selectExpr(
        *(
            f"coalesce(new_{c}, {c}) AS {c}" if c in _MASTER_TO_STAGE_COLUMNS else c
            for c in master_df.columns
        ),
        f"if({has_changes}, 'updated', 'unchanged') AS merge_action",
    )
    inserted_df = latest_df.join(
        target_df.select("item").distinct(), "item", "left_anti"
    ).selectExpr(
        "item AS tc_id",
        *(f"new_{name} AS {name}" for name in _MASTER_TO_STAGE_COLUMNS),
        "'inserted' AS merge_action",
    )
    return existing_df.unionByName(inserted_df, allowMissingColumns=True)


def merge_items(stage_df: DataFrame, warehouse: Warehouse, table: str) -> MergeResult:
    """Upsert ``stage_df`` into the master ``table`` by rewriting it. The merge is idempotent."""
    master_df = warehouse.read(table)
    count_exprs = {action: f"count_if(merge_action = '{action}')" for action in ACTIONS}
    merged = create_snapshot(
        build_merged_master(master_df, stage_df), warehouse.folder(table), **count_exprs
    )
    counts = {action: merged.metrics[action] for action in ACTIONS}
    warehouse.adopt(table, merged.folder.path, master_df.schema, counts)
    logger.info("%s: %s", table, counts)
    return MergeResult(merged.rows, counts)
