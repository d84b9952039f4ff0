"""Strongly connected components."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.frames import union_by_name
from loadgate.operators.graphs.passes import (
    STEPS_PER_PASS,
    to_bidirectional_edges,
    assign_group_ids,
    checkpoint_state,
    random_rank,
)
from loadgate.operators.joins import lookup_join
from loadgate.snapshots import Snapshot, create_snapshot

# Keep trimming while each pass shrinks the edge count by this factor. Long paths are cheaper to label.
_MIN_SHRINK_FACTOR = 8


def rings(edges: DataFrame) -> DataFrame:
    """Return ``(node, group_id, group_size)`` for each node on a cycle.

    Each group is a strongly connected component. Every iteration labels each node with its minimum-rank
    descendant and minimum-rank ancestor. If both are the same node, it belongs to that node's component.
    Nodes in a component always share the same label pair, so edges between different pairs cannot be on a
    cycle. Dropping them quickly splits up the graph that remains for the next iteration.
    """
    self_loops = create_snapshot(
        edges.where("parent = child").selectExpr("parent AS node")
    )
    remaining = _trim_sources_and_sinks(edges.where("parent <> child"))
    members = [self_loops.rows.selectExpr("node", "node AS label", "false AS shared")]
    for seed in count():
        if not remaining.count:
            break
        label_pairs = _find_min_rank_reachable(remaining.rows, seed)
        members.append(
            label_pairs.where("ahead = behind").selectExpr(
                "node", "ahead AS label", "true AS shared"
            )
        )
        unassigned = label_pairs.where("ahead <> behind")
        same_label_edges = lookup_join(
            lookup_join(
                remaining.rows,
                unassigned.withColumnRenamed("node", "parent"),
                ["parent"],
                "inner",
                remaining.rows,
            ),
            unassigned.toDF("child", "child_ahead", "child_behind"),
            ["child"],
            "inner",
            remaining.rows,
        ).where("ahead = child_ahead AND behind = child_behind")
        with remaining:
            remaining = _trim_sources_and_sinks(
                same_label_edges.select("parent", "child")
            )
    remaining.discard()

    labelled = (
        union_by_name(members)
        .groupBy("node")
        .agg(
            F.expr("max_by(label, shared) AS label"),
            F.expr("NOT every(shared) AS looped"),
        )
    )
    return assign_group_ids(labelled).where("looped OR group_size > 1").drop("looped")


def _trim_sources_and_sinks(edges: DataFrame) -> Snapshot:
    """Drop source and sink nodes until a pass shrinks the edge count by less than ``_MIN_SHRINK_FACTOR``."""
    snapshot = create_snapshot(edges)
    while snapshot.count:
        previous_count = snapshot.count
        arcs = active_arcs = to_bidirectional_edges(snapshot.rows)
        for _ in range(STEPS_PER_PASS):
            active_nodes = active_arcs.groupBy("node").agg(
                F.expr("min(forward) < max(forward) AS alive")
            )
            active_nodes = active_nodes.where("alive").selectExpr("node AS neighbour")
            active_arcs = lookup_join(
                arcs, active_nodes, ["neighbour"], "left_semi", hot_in=arcs
            )
        trimmed = lookup_join(
            active_arcs.where("forward"),
            active_nodes.toDF("node"),
            ["node"],
            "left_semi",
            hot_in=arcs,
        )
        snapshot = checkpoint_state(
            snapshot, trimmed.selectExpr("node AS parent", "neighbour AS child")
        )
        if snapshot.count * _MIN_SHRINK_FACTOR > previous_count:
            break
    return snapshot


def _find_min_rank_reachable(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's minimum-rank descendant (``ahead``) and ancestor (``behind``), including itself.

    Ranks propagate to a node from its neighbours, its current best node and a ``far`` pointer whose
    distance multiplies with each pass. These shortcuts let long cycles converge in few passes.
    """
    arcs = to_bidirectional_edges(edges)
    initial_state = (
        arcs.groupBy("node")
        .agg(
            F.expr("min(if(forward, neighbour, NULL)) AS next"),
            F.expr("min(if(forward, NULL, neighbour)) AS previous"),
        )
        .selectExpr(
            "node",
            "stack(2, true, nvl(next, node), false, nvl(previous, node)) AS (forward, far)",
        )
        .withColumn("best", F.expr(random_rank("node", seed)))
    )
    state = create_snapshot(initial_state, changed="count(*)")
    while state.metrics["changed"]:
        shortcuts = (
            "stack(3, node, false, best.id, false, far, true) AS (neighbour, is_far)"
        )
        propagation_arcs = union_by_name(
            [arcs, state.rows.selectExpr("node", "forward", shortcuts)]
        )
        min_ranks = state.rows
        for _ in range(STEPS_PER_PASS):
            min_ranks = _aggregate_min_ranks(propagation_arcs, min_ranks, arcs)
        state = checkpoint_state(state, min_ranks, changed="count_if(improved)")
    return state.rows.groupBy("node").agg(
        F.expr("min(if(forward, best.id, NULL)) AS ahead"),
        F.expr("min(if(forward, NULL, best.id)) AS behind"),
    )


def _aggregate_min_ranks(
    propagation_arcs: DataFrame, min_ranks: DataFrame, arcs: DataFrame
) -> DataFrame:
    neighbour_ranks = min_ranks.selectExpr(
        "node AS neighbour", "forward", "best", "far"
    )
    return (
        lookup_join(
            propagation_arcs,
            neighbour_ranks,
            ["neighbour", "forward"],
            "inner",
            hot_in=arcs,
        )
        .groupBy("node", "forward")
        .agg(
            F.expr("min(best) AS best"),
            F.expr("min(if(is_far, far, NULL)) AS far"),
            F.expr("min(best) < min(if(node = neighbour, best, NULL)) AS improved"),
        )
    )
