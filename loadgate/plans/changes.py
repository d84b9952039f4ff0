"""Process status, text, ownership and supersede change requests submitted as spreadsheets.

Input sheet rows must include their workbook's ``modified_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.frames import union_by_name
from loadgate.functions.records import format_loader_record, ignore_if_missing
from loadgate.functions.text import clean_id, clean_status, essence
from loadgate.operators.graphs import follow_chains
from loadgate.operators.joins import flag_members, max_per_key, lookup_join
from loadgate.operators.sheets import select_by_headers
from loadgate.sinks.loader_text import write_loader_text
from loadgate.sinks.warehouse import Warehouse
from loadgate.sources.master import MasterData


def resolve_status_requests(rows: DataFrame, master: MasterData) -> DataFrame:
    """Join each item's latest status request to the master rows it would change.

    Requests for items missing from the master data are kept, with a null loader record ``inp``.
    """
    requests = select_by_headers(rows, ["tc_id", "status_new"]).withColumns(
        {"tc_id": clean_id("tc_id"), "status_new": clean_status("status_new")}
    )
    return (
        _get_latest_requests(
            requests.dropna(subset=["tc_id", "status_new"]), "tc_id", ["status_new"]
        )
        .transform(_left_join_master, master)
        .where("upper(status) IS DISTINCT FROM upper(status_new)")
        .withColumn("inp", _loader_record_if_matched("status_new"))
        .selectExpr("inp", "tc_id", "source", "status AS status_current", "status_new")
    )


def resolve_text_requests(rows: DataFrame, master: MasterData) -> DataFrame:
    """Join each item's latest name and description request to the master rows it would change.

    Text that differs only in case, whitespace or punctuation counts as unchanged and is not updated by the
    loader record ``inp``. Requests for items missing from the master data are kept, with a null ``inp``.
    """

    def value_if_changed(requested_column: str, current_column: str) -> Column:
        return F.when(
            essence(requested_column) != F.coalesce(essence(current_column), F.lit("")),
            F.col(requested_column),
        )

    requests = (
        select_by_headers(rows, ["tc_id", "name1", "description"])
        .withColumnRenamed("description", "description1")
        .withColumn("tc_id", clean_id("tc_id"))
        .where("tc_id IS NOT NULL")
    )
    return (
        _get_latest_requests(requests, "tc_id", ["name1", "description1"])
        .transform(_left_join_master, master)
        .withColumn("name_new", value_if_changed("name1", "name"))
        .withColumn("description_new", value_if_changed("description1", "description"))
        .where(
            "master_tc_id IS NULL OR coalesce(name_new, description_new) IS NOT NULL"
        )
        .withColumn(
            "inp",
            _loader_record_if_matched(
                ignore_if_missing("name_new"), ignore_if_missing("description_new")
            ),
        )
        .select("inp", "tc_id", "source", "name_new", "description_new")
    )


def publish_requests(requests: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Write resolved requests to the warehouse and return those that have a loader record.

    Overwrites the tables ``name`` and ``<name>_unknown_items``, and the loader text ``<name>_input``.
    """
    tables_by_partition = {"true": name, "false": f"{name}_unknown_items"}
    partition_dirs = warehouse.write_parts(
        name, requests.withColumn("known", F.isnotnull("inp")), "known"
    )
    for partition_value, table in tables_by_partition.items():
        warehouse.adopt(table, partition_dirs.get(partition_value), requests.schema)
    changes = warehouse.read(name)
    with warehouse.export(f"{name}_input") as export_dir:
        write_loader_text(changes.select("inp"), export_dir)
    return changes


def validate_ownership_requests(rows: DataFrame, master: MasterData) -> DataFrame:
    """Label each request to move an item to another group with the first matching ``outcome``.

    In order: ``unknown_item``, ``unknown_group``, ``conflict`` (the item's requests name multiple
    known groups), ``no_change``, otherwise ``ok``. Group comparison is case-insensitive.
    """
    known_groups = master.lookup("group_master").select(F.upper("entry"))
    requests = (
        select_by_headers(rows, ["tc_id", "grp_old", "grp_new"])
        .withColumns({"tc_id": clean_id("tc_id"), "new_group": F.upper("grp_new")})
        .dropna(how="all", subset=["tc_id", "grp_old", "grp_new"])
        .transform(flag_members, ["new_group"], known_groups, "group_known")
    )
    requested_groups = requests.where("group_known").select("tc_id", "new_group")
    items = (
        union_by_name(
            [
                requested_groups,
                master.item_ids().selectExpr("tc_id", "tc_id AS in_master"),
            ]
        )
        .groupBy("tc_id")
        .agg(
            F.expr("count(in_master) AS master_rows"),
            F.expr("(min(new_group) < max(new_group)) IS TRUE AS contested"),
        )
        .where("master_rows > 0")
    )
    outcome_expr = """
        CASE WHEN contested IS NULL THEN 'unknown_item'
             WHEN NOT group_known THEN 'unknown_group'
             WHEN contested THEN 'conflict'
             WHEN upper(grp_old) = new_group THEN 'no_change'
             ELSE 'ok' END AS outcome"""
    return lookup_join(requests, items, ["tc_id"], hot_in=requests).selectExpr(
        "source", "sheet_index", "row_no", "tc_id", "grp_old", "grp_new", outcome_expr
    )


def resolve_supersede_chains(rows: DataFrame) -> DataFrame:
    """Follow each item's latest supersede request to the final item in its chain.

    ``final_id`` and ``hops`` are null if the chain contains a cycle.
    """
    requests = select_by_headers(rows, ["sup_id", "sur_id"]).withColumns(
        {"parent": clean_id("sup_id"), "child": clean_id("sur_id")}
    )
    edges = _get_latest_requests(
        requests.dropna(subset=["parent", "child"]), "parent", ["child"]
    )
    return follow_chains(edges).toDF("sup_id", "sur_id", "final_id", "hops")


def _get_latest_requests(
    requests: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    recency_columns = ["modified_at", "source", "sheet_index", "row_no"]
    return max_per_key(requests, [key], [*recency_columns, *value_columns])


def _left_join_master(requests: DataFrame, master: MasterData) -> DataFrame:
    """Left join requests to master items, as an inner join plus an anti join to handle skewed master IDs."""
    items = master.items()
    unmatched_requests = requests.join(
        master.item_ids().distinct(), "tc_id", "left_anti"
    )
    return union_by_name(
        [
            lookup_join(items, requests, ["tc_id"], "inner", hot_in=items),
            unmatched_requests,
        ]
    )


def _loader_record_if_matched(*fields: Column | str) -> Column:
    return F.when(
        F.isnotnull("master_tc_id"), format_loader_record("master_tc_id", *fields)
    )
