"""Shared helpers for the iterative graph algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.operators.joins import lookup_join
from loadgate.snapshots import Snapshot, create_snapshot

STEPS_PER_PASS = 4


def checkpoint_state(previous: Snapshot, rows: DataFrame, **metrics: str) -> Snapshot:
    """Checkpoint the state for the next pass and discard the previous snapshot."""
    with previous:
        return create_snapshot(rows, **metrics)


def assign_group_ids(members: DataFrame) -> DataFrame:
    groups = members.groupBy("label").agg(
        F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    )
    return lookup_join(members, groups, ["label"], "inner").drop("label")


def random_rank(node_column: str, seed: int) -> str:
    """Return SQL for a seeded pseudorandom total order, avoiding the worst case of ids sorted along a path."""
    return f"struct(xxhash64({node_column}, {seed}) AS rank, {node_column} AS id)"


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, parent, child, true, child, parent, false) AS (node, neighbour, forward)"
    )
