"""Connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.operators.graphs.passes import (
    to_bidirectional_edges,
    assign_group_ids,
    checkpoint_state,
    random_rank,
)
from loadgate.operators.joins import lookup_join
from loadgate.snapshots import Snapshot, create_snapshot


def connected_groups(edges: DataFrame) -> DataFrame:
    """Return ``(node, group_id, group_size)`` for each node connected to another, ignoring edge direction.

    ``group_id`` is the smallest node in the component. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each node merges into its neighbour with the smallest hash, which removes a
    constant fraction of the nodes per pass regardless of graph topology.
    """
    remaining_edges = create_snapshot(_to_undirected_edges(edges))
    merges: list[Snapshot] = []
    while remaining_edges.count or not merges:
        merges.append(
            create_snapshot(_find_merge_targets(remaining_edges.rows, seed=len(merges)))
        )
        contracted = remaining_edges.rows
        for endpoint in ("parent", "child"):
            contracted = _remap_to_targets(contracted, endpoint, merges[-1].rows)
        remaining_edges = checkpoint_state(
            remaining_edges, _to_undirected_edges(contracted)
        )
    remaining_edges.discard()

    # Compose the merges in reverse order, so that each join is only as large as its own pass.
    members = merges[-1].rows
    for merge in reversed(merges[:-1]):
        members = _remap_to_targets(merge.rows, "target", members)
    return assign_group_ids(members.toDF("node", "label"))


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("least(parent, child) AS parent", "greatest(parent, child) AS child")
    return edges.where("parent <> child").selectExpr(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    target_expr = f"min(least({random_rank('node', seed)}, {random_rank('neighbour', seed)})).id AS target"
    targets = to_bidirectional_edges(edges).groupBy("node").agg(F.expr(target_expr))
    return _remap_to_targets(
        _remap_to_targets(targets, "target", targets), "target", targets
    )


def _remap_to_targets(df: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """Replace each value of ``column`` with its target, leaving unmapped values unchanged."""
    joined = lookup_join(df, targets.toDF(column, "redirected"), [column])
    return joined.withColumn(column, F.coalesce("redirected", column)).drop(
        "redirected"
    )
