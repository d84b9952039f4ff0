"""Validation of staged bills of materials (BOMs), documents, item-document relations and loader records.

IDs are normalized before comparison, since they are loaded in normalized form.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.checks import item_load
from loadgate.checks.model import CheckInputs
from loadgate.frames import union_by_name
from loadgate.functions.dates import parsed_date
from loadgate.functions.records import DELIMITER
from loadgate.functions.text import clean_id
from loadgate.operators.cleaning import clean_columns
from loadgate.operators.joins import flag_members, salted_join
from loadgate.snapshots import create_snapshot
from loadgate.sources.master import MasterData

# An unsigned decimal number with at least one non-zero digit.
_VALID_QUANTITY_PATTERN = r"\A(?=.*[1-9])\d+(\.\d+)?\z"


class _FieldCounts(NamedTuple):
    """A loader record's total field count and the number of leading fields that identify its target."""

    total: int
    target: int


_RECORD_FIELD_COUNTS = {
    "revision": _FieldCounts(3, 2),
    "status": _FieldCounts(2, 1),
    "name": _FieldCounts(3, 1),
    "description": _FieldCounts(3, 1),
}


def validate_boms(boms: DataFrame, items: DataFrame, master: MasterData) -> DataFrame:
    """Return one row per BOM line and ``fault``. An item is known if it is staged or in the master."""
    known_items = _with_clean_ids(
        union_by_name(
            [items.select("tc_id"), master.table("item_master").select("tc_id")]
        ),
        "tc_id",
    )
    line_key = ["parent_tc_id", "parent_revision", "seq_no"]
    bom_lines = _with_clean_ids(
        boms.select(*line_key, "child_tc_id", "quantity"), "parent_tc_id", "child_tc_id"
    )
    conflicting_keys = (
        bom_lines.groupBy(*line_key)
        .agg(F.expr("min(child_tc_id) < max(child_tc_id) AS several_children"))
        .where("several_children")
        .select(*line_key)
    )
    flagged = (
        bom_lines.transform(
            flag_members, line_key, conflicting_keys, "contested", hot_in=bom_lines
        )
        .transform(
            flag_members,
            ["parent_tc_id"],
            known_items,
            "parent_known",
            hot_in=bom_lines,
        )
        .transform(
            flag_members, ["child_tc_id"], known_items, "child_known", hot_in=bom_lines
        )
    )
    conditions = {
        "unknown_parent": "NOT parent_known",
        "unknown_child": "NOT child_known",
        "self_reference": "parent_tc_id = child_tc_id",
        "bad_quantity": f"(quantity RLIKE r'{_VALID_QUANTITY_PATTERN}') IS NOT TRUE",
        "line_conflict": "contested",
    }
    return _explode_violations(flagged, conditions, *bom_lines.columns)


def validate_documents(documents: DataFrame) -> DataFrame:
    """Return one row per staged document revision and ``fault``."""
    revision_key = ["doc_id", "folded_revision"]
    normalized = _with_clean_ids(documents, "doc_id").withColumns(
        {
            "folded_revision": F.upper("revision"),
            "created": parsed_date("rev_creation_date"),
            "released": parsed_date("rev_release_date"),
        }
    )
    duplicate_keys = (
        normalized.groupBy(*revision_key)
        .count()
        .where("count > 1")
        .select(*revision_key)
    )
    conditions = {
        "missing_key": "doc_id IS NULL OR revision IS NULL",
        "missing_file": "dataset_name IS NULL OR path_location IS NULL",
        "staged_twice": "repeated",
        "bad_date": """rev_creation_date IS NOT NULL AND created IS NULL
                       OR rev_release_date IS NOT NULL AND released IS NULL""",
        "released_before_created": "released < created",
    }
    flagged = flag_members(
        normalized, revision_key, duplicate_keys, "repeated", hot_in=normalized
    )
    return _explode_violations(
        flagged, conditions, "loadidentifier", "doc_id", "revision"
    )


def find_orphaned_relations(
    relations: DataFrame, items: DataFrame, documents: DataFrame, master: MasterData
) -> DataFrame:
    """Return distinct relations that reference an unknown item, item revision or document.

    Items and revisions may be staged or in the master; documents must be staged.
    """
    staged_items = _with_clean_ids(items.select("tc_id", "revision"), "tc_id")
    master_items = _with_clean_ids(
        master.table("item_master").select("tc_id", "puid"), "tc_id"
    )
    site_revisions = master.table("item_revisions").selectExpr(
        "item_puid AS puid", "revision_id AS revision"
    )
    master_revisions = salted_join(site_revisions, master_items, ["puid"])
    known_items = union_by_name(
        [staged_items.select("tc_id"), master_items.select("tc_id")]
    )
    known_revisions = union_by_name(
        [staged_items, master_revisions.select("tc_id", "revision")]
    )
    normalized = _with_clean_ids(relations, "item_id", "doc_id")
    return (
        normalized.groupBy("item_id", "revision", "doc_id")
        .agg(F.expr("count(*) AS staged_rows"))
        .transform(flag_members, ["item_id"], known_items, "item_known", normalized)
        .transform(
            flag_members,
            ["item_id", "revision"],
            known_revisions,
            "revision_known",
            normalized,
        )
        .transform(
            flag_members,
            ["doc_id"],
            documents.select(clean_id("doc_id")),
            "doc_known",
            normalized,
        )
        .where("NOT (item_known AND revision_known AND doc_known)")
    )


def loader_record_faults(inputs: CheckInputs) -> DataFrame:
    """Return malformed or conflicting load utility records, with their ``fault``.

    The utility does not support escaping, so a delimiter in a value shifts the fields and a line break
    ends the record early. If different records update the same target, the last write wins.
    """
    records = union_by_name(
        check.result(inputs).selectExpr(
            f"'{check.title}' AS title",
            "inp",
            f"size(split(inp, '[{DELIMITER}]')) > {_RECORD_FIELD_COUNTS[check.title].total} AS shifted",
            f"substring_index(inp, '{DELIMITER}', {_RECORD_FIELD_COUNTS[check.title].target}) AS target",
        )
        for check in item_load.UTILITY_INPUT_PACKAGE.checks.values()
    )
    deduplicated = create_snapshot(
        records.groupBy(*records.columns).agg(F.expr("count(*) AS records"))
    ).rows
    conflicting_keys = (
        deduplicated.groupBy("title", "target").count().where("count > 1").drop("count")
    )
    conditions = {
        "extra_delimiter": "shifted",
        "line_break": r"inp RLIKE '[\r\n]'",
        "conflict": "contested",
    }
    flagged = flag_members(
        deduplicated,
        ["title", "target"],
        conflicting_keys,
        "contested",
        hot_in=deduplicated,
    )
    return _explode_violations(flagged, conditions, "title", "inp", "records")


def _with_clean_ids(df: DataFrame, *id_columns: str) -> DataFrame:
    return clean_columns(df, dict.fromkeys(id_columns, clean_id))


def _explode_violations(
    df: DataFrame, conditions: Mapping[str, str], *output_columns: str
) -> DataFrame:
    violation_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return df.selectExpr(
        f"explode(array({violation_exprs})) AS fault", *output_columns
    ).where("fault IS NOT NULL")
