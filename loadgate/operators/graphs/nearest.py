"""Find the nearest marked descendant of each node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.frames import union_by_name
from loadgate.operators.graphs.passes import STEPS_PER_PASS, checkpoint_state
from loadgate.operators.joins import lookup_join
from loadgate.snapshots import create_snapshot


def nearest_marked(edges: DataFrame, marked_nodes: DataFrame) -> DataFrame:
    """Return ``(node, distance, mark)`` for each node that is marked or can reach a marked node.

    ``marked_nodes`` must be distinct. Ties are broken by the smallest mark. Runs a multi-source
    breadth-first search from the marked nodes to their ancestors, pruning the edges of visited parents.
    """
    settled = create_snapshot(
        marked_nodes.toDF("node").selectExpr(
            "node", "struct(0 AS distance, node AS mark) AS way"
        )
    )
    results = [settled.rows]
    remaining = None
    depth = 0
    while settled.count:
        active_edges = remaining.rows if remaining else edges
        active_edges = lookup_join(
            active_edges,
            settled.rows.selectExpr("node AS parent"),
            ["parent"],
            "left_anti",
            edges,
        )
        remaining = (
            checkpoint_state(remaining, active_edges)
            if remaining
            else create_snapshot(active_edges)
        )
        frontiers = [settled.rows.where(f"way.distance = {depth}")]
        for _ in range(STEPS_PER_PASS):
            incoming_edges = lookup_join(
                remaining.rows,
                frontiers[-1].toDF("child", "way"),
                ["child"],
                "inner",
                edges,
            )
            extended_path = (
                "struct(way.distance + 1 AS distance, way.mark AS mark) AS way"
            )
            frontiers.append(
                _select_shortest_paths(
                    incoming_edges.selectExpr("parent AS node", extended_path)
                )
            )
        settled = create_snapshot(_select_shortest_paths(union_by_name(frontiers[1:])))
        depth = depth + STEPS_PER_PASS
        results.append(settled.rows)
    if remaining:
        remaining.discard()
    return union_by_name(results).select("node", "way.*")


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("node").agg(F.min("way").alias("way"))
