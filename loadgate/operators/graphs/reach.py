"""Shortest paths from the root nodes of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.frames import union_by_name
from loadgate.operators.graphs.passes import STEPS_PER_PASS
from loadgate.operators.joins import lookup_join, salted_join
from loadgate.snapshots import create_snapshot

# Shortcut edges are costly, so they are only built once the search exceeds this depth.
_SHORTCUT_DEPTH_THRESHOLD = 24
_PAIR_KEYS = ["top", "node"]


def reachable_from_tops(edges: DataFrame) -> DataFrame:
    """Return ``(top, node, depth)`` for every descendant of each root (a node with no parent).

    ``depth`` is the shortest path length in edges. The search starts from all roots at once and visits
    only non-leaf nodes; the far more numerous leaves are attached by a single join at the end.
    """
    parents = edges.select("parent").distinct()
    children = edges.select("child").distinct()
    roots = lookup_join(parents, children.toDF("parent"), ["parent"], "left_anti")
    frontier = create_snapshot(
        roots.selectExpr("parent AS top", "parent AS node", "0L AS depth")
    ).rows
    internal_edges = lookup_join(
        edges, parents.toDF("child"), ["child"], "left_semi", hot_in=edges
    )
    edge_snapshots = [
        create_snapshot(
            internal_edges.selectExpr("parent AS node", "child", "1L AS length")
        )
    ]
    # A node with many parents is reached from many roots, which makes it a hot join key.
    visited = [frontier]
    hot_key_source = edge_snapshots[0].rows.selectExpr("child AS node")
    while True:
        with create_snapshot(
            _expand_frontier(
                frontier,
                union_by_name(snapshot.rows for snapshot in edge_snapshots),
                hot_key_source,
            )
        ) as candidates:
            paths = create_snapshot(
                _filter_improved_paths(candidates.rows, union_by_name(visited)),
                open="count_if(open)",
            )
        visited.append(paths.rows.drop("open"))
        if not paths.metrics["open"]:
            break
        frontier = paths.rows.where("open").drop("open")
        if (
            len(visited) * STEPS_PER_PASS > _SHORTCUT_DEPTH_THRESHOLD
            and edge_snapshots[-1].count
        ):
            edge_snapshots.append(
                create_snapshot(
                    _build_shortcut_edges(
                        edge_snapshots[-1].rows, longest=edge_snapshots[0].count
                    )
                )
            )
    for snapshot in edge_snapshots:
        snapshot.discard()
    descendants = _expand_one_hop(
        union_by_name(visited),
        edges.selectExpr("parent AS node", "child", "1 AS length"),
    )
    return descendants.withColumn("depth", F.expr("int(depth)"))


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, hot_key_source: DataFrame
) -> DataFrame:
    """Expand the frontier by ``STEPS_PER_PASS`` hops; ``open`` flags paths that still need expanding."""
    paths = []
    for step in range(1, STEPS_PER_PASS + 1):
        frontier = _expand_one_hop(frontier, edges, hot_key_source)
        paths.append(frontier.withColumn("followed", F.lit(step < STEPS_PER_PASS)))
    is_open_expr = (
        "min(depth) IS DISTINCT FROM min(depth) FILTER (WHERE followed) AS open"
    )
    return (
        union_by_name(paths)
        .groupBy(*_PAIR_KEYS)
        .agg(F.expr("min(depth) AS depth"), F.expr(is_open_expr))
    )


def _filter_improved_paths(paths: DataFrame, visited: DataFrame) -> DataFrame:
    """Keep paths that reach a new ``(top, node)`` pair or are shorter than its best known path.

    Visited pairs are semi-joined to the materialized paths, so small late passes scan them without a shuffle.
    """
    known_depths = (
        visited.join(paths, _PAIR_KEYS, "left_semi")
        .groupBy(*_PAIR_KEYS)
        .agg(F.expr("min(depth) AS known"))
    )
    return (
        paths.join(known_depths, _PAIR_KEYS, "left")
        .where("known IS NULL OR depth < known")
        .drop("known")
    )


def _expand_one_hop(
    paths: DataFrame, edges: DataFrame, hot_key_source: DataFrame | None = None
) -> DataFrame:
    return (
        salted_join(paths, edges, ["node"], hot_key_source)
        .groupBy("top", F.expr("child AS node"))
        .agg(F.expr("min(depth + length) AS depth"))
    )


def _build_shortcut_edges(edges: DataFrame, longest: int) -> DataFrame:
    """Build at most one shortcut per node, spanning four input edges, to traverse deep graphs faster."""
    first_edge = F.expr("min(struct(child, length)) AS arc")
    selected_edges = shortcuts = (
        edges.groupBy("node").agg(first_edge).select("node", "arc.*")
    )
    for _ in range(3):
        shortcuts = lookup_join(
            shortcuts,
            selected_edges.toDF("child", "further", "more"),
            ["child"],
            "inner",
        )
        shortcuts = shortcuts.selectExpr(
            "node", "further AS child", "length + more AS length"
        )
    return shortcuts.where(f"length <= {longest}")
