"""Topological levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.operators.graphs.passes import checkpoint_state
from loadgate.operators.joins import flag_members, lookup_join
from loadgate.snapshots import create_snapshot

# Weights double indefinitely around a cycle, so cap them at the maximum 32-bit integer.
_MAX_WEIGHT = 2**31 - 1


def levels(edges: DataFrame) -> DataFrame:
    """Return ``(node, level)`` for each parent, where ``level`` is the length of its longest path to a leaf.

    Nodes that are on a cycle or can reach one have no level and are excluded. As in tree contraction
    (Miller and Reif, 1985), resolved children are merged into their parents (rake) and nodes with a single
    unresolved child are bypassed (compress), so long chains take few passes.
    """
    # Each row means level(node) >= base and, until the child is merged, level(node) >= weight + level(child).
    initial_bounds = flag_members(
        edges, ["child"], edges.select("parent"), "waits", hot_in=edges
    ).selectExpr(
        "parent AS node",
        "if(waits, child, NULL) AS child",
        "1L AS weight",
        "1L AS base",
        "true AS folded",
    )
    metrics = {"waiting": "count(child)", "folded": "count_if(folded)"}
    bounds = create_snapshot(initial_bounds.distinct(), **metrics)
    while bounds.metrics["waiting"] and bounds.metrics["folded"]:
        bounds = checkpoint_state(bounds, _contract_bounds(bounds.rows), **metrics)
    return (
        _find_contractible_nodes(bounds.rows)
        .where("via IS NULL")
        .selectExpr("node", "int(known) AS level")
    )


def _find_contractible_nodes(bounds: DataFrame) -> DataFrame:
    """Return nodes with at most one unresolved child, for which level = max(known, via_weight + level(via))."""
    return (
        bounds.groupBy("node")
        .agg(
            F.expr("max(base) AS known"),
            F.expr("min(child) AS via"),
            F.expr("max(child) AS last_via"),
            F.expr("max(nvl2(child, weight, NULL)) AS via_weight"),
        )
        .where("via <=> last_via")
        .drop("last_via")
    )


def _contract_bounds(bounds: DataFrame) -> DataFrame:
    """Rewrite each bound that depends on a contractible child by substituting that child's own bound."""
    contractible = _find_contractible_nodes(bounds).withColumnRenamed("node", "child")
    rewritten = lookup_join(
        bounds.where("child IS NOT NULL"), contractible, ["child"]
    ).selectExpr(
        "node",
        "nvl2(known, via, child) AS child",
        f"least(weight + coalesce(via_weight, 0), {_MAX_WEIGHT}) AS weight",
        "greatest(base, weight + known) AS base",
        "known IS NOT NULL AND via IS NULL AS folded",
    )
    return rewritten.unionByName(
        bounds.where("child IS NULL").withColumn("folded", F.lit(False))
    )
