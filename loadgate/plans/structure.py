"""Graph analysis of the staged bills of materials (BOMs) across all batches and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.frames import with_column_no_inline, union_by_name
from loadgate.functions.text import clean_id
from loadgate.operators import graphs
from loadgate.operators.joins import flag_members, lookup_join
from loadgate.plans.gate import validate_items
from loadgate.sinks.warehouse import TableStore
from loadgate.snapshots import Snapshot, create_snapshot
from loadgate.sources.master import MasterData


def compute_load_order(boms_df: DataFrame) -> DataFrame:
    """Return each item's number of ``children`` and its topological ``load_level``.

    Loading by ascending level puts every component before its assemblies. An item that is part of a
    cycle, or depends on one, cannot be loaded and has a null level.
    """
    edges_df = _snapshot_edges(boms_df).rows
    nodes_df = (
        edges_df.selectExpr("stack(2, parent, 1, child, 0) AS (node, as_parent)")
        .groupBy("node")
        .agg(F.expr("sum(as_parent) AS children"))
    )
    return nodes_df.join(graphs.levels(edges_df), "node", "left").selectExpr(
        "node AS tc_id", "children", "if(children = 0, 0, level) AS load_level"
    )


def find_cycles(boms_df: DataFrame) -> DataFrame:
    """Find items that are part of a BOM cycle, grouped by strongly connected component."""
    with _snapshot_edges(boms_df) as edges:
        return graphs.rings(edges.rows).toDF("tc_id", "cycle_id", "cycle_size")


def explode_boms(boms_df: DataFrame, master: MasterData) -> DataFrame:
    """Return the transitive components of each top-level assembly, flagging those that exist in the master."""
    components_df = create_snapshot(
        graphs.reachable_from_tops(_snapshot_edges(boms_df).rows).toDF(
            "top_id", "component_id", "depth"
        )
    ).rows
    return flag_members(
        components_df,
        ["component_id"],
        master.item_ids(),
        "in_master",
        hot_in=components_df,
    )


def hold_blocked_assemblies(
    boms_df: DataFrame,
    items_df: DataFrame,
    master: MasterData,
    store: TableStore,
    table: str,
) -> DataFrame:
    """Hold back every assembly that is unavailable or transitively depends on an unavailable item.

    An item is available if it is in the master or the quality gate accepts one of its rows. Returns each assembly
    with its ``verdict``, nearest ``blocker_id``, ``distance`` to that blocker and ``reason``. Overwrites
    ``<table>_complete`` and ``<table>_held`` with the BOM lines, and ``<table>_unassigned`` with lines missing either id.
    """
    lines_df = boms_df.withColumns(
        {"parent": clean_id("parent_tc_id"), "child": clean_id("child_tc_id")}
    )
    assigned_df = lines_df.dropna(subset=["parent", "child"])
    with _snapshot_edges(boms_df) as edges, create_snapshot(
        _find_unavailable_items(edges.rows, items_df, master)
    ) as unavailable:
        blockers_df = graphs.nearest_marked(edges.rows, unavailable.rows.select("node"))
        blocker_reasons_df = lookup_join(
            blockers_df,
            unavailable.rows.toDF("mark", "reason"),
            ["mark"],
            hot_in=blockers_df,
        )
        assemblies_df = (
            assigned_df.groupBy(F.expr("parent AS node"))
            .count()
            .join(blocker_reasons_df, "node", "left")
        )
        verdict_sql = "nvl2(mark, 'held', 'complete') AS verdict"
        output_exprs = (
            "node AS tc_id",
            "count AS bom_lines",
            verdict_sql,
            "mark AS blocker_id",
            "distance",
            "reason",
        )
        store.replace(table, assemblies_df.selectExpr(*output_exprs))

    blocked_df = (
        store.read(table)
        .selectExpr("tc_id AS parent", "blocker_id", "distance", "reason")
        .dropna()
    )
    for suffix, join_type in (("complete", "left_anti"), ("held", "inner")):
        store.replace(
            f"{table}_{suffix}",
            lookup_join(
                assigned_df, blocked_df, ["parent"], join_type, assigned_df
            ).drop("parent", "child"),
        )
    store.replace(
        f"{table}_unassigned",
        lines_df.where("parent IS NULL OR child IS NULL").drop("parent", "child"),
    )
    return store.read(table)


def _find_unavailable_items(
    edges_df: DataFrame, items_df: DataFrame, master: MasterData
) -> DataFrame:
    flag_dfs = [
        edges_df.selectExpr("explode(array(parent, child)) AS node", "true AS needed"),
        validate_items(items_df, master).selectExpr(
            "tc_id AS node", "verdict = 'accepted' AS available"
        ),
        master.item_ids().selectExpr("tc_id AS node", "true AS available"),
    ]
    return (
        union_by_name(flag_dfs)
        .groupBy("node")
        .agg(F.expr("any(needed) AS needed"), F.expr("any(available) AS available"))
        .where("needed AND available IS NOT TRUE")
        .selectExpr("node", "nvl2(available, 'quarantined', 'unknown') AS reason")
    )


def _snapshot_edges(boms_df: DataFrame) -> Snapshot:
    edge = F.struct(
        clean_id("parent_tc_id").alias("parent"), clean_id("child_tc_id").alias("child")
    )
    return create_snapshot(
        with_column_no_inline(boms_df, "link", edge)
        .select("link.*")
        .dropna()
        .distinct()
    )
