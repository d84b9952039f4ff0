"""Resolve single-successor chains to their terminal nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadgate.operators.graphs.passes import STEPS_PER_PASS, checkpoint_state
from loadgate.operators.joins import lookup_join
from loadgate.snapshots import create_snapshot


def follow_chains(edges: DataFrame) -> DataFrame:
    """Add the chain's terminal node (``last``) and its distance (``hops``) to edges with one child per parent.

    Both are null if the chain enters a cycle. Pointer jumping multiplies the distance covered in
    each pass, so the number of passes is logarithmic in the length of the longest chain.
    """
    metrics = {"open": "count_if(NOT ended)"}
    initial_state = edges.selectExpr(
        "parent", "child", "child AS last", "1L AS hops", "false AS ended"
    )
    state = create_snapshot(initial_state, **metrics)
    while active_count := state.metrics["open"]:
        jump_targets = state.rows.selectExpr(
            "parent AS last",
            "last AS further",
            "hops AS more_hops",
            "ended AS further_ended",
        )
        active_paths = state.rows.where("NOT ended")
        for _ in range(STEPS_PER_PASS):
            active_paths = lookup_join(active_paths, jump_targets, ["last"]).selectExpr(
                "parent",
                "child",
                "coalesce(further, last) AS last",
                "hops + coalesce(more_hops, 0) AS hops",
                "coalesce(further_ended, true) AS ended",
            )
        state = checkpoint_state(
            state, state.rows.where("ended").unionByName(active_paths), **metrics
        )
        # Chain lengths are contiguous, so if no path terminated in this pass, none will in a later one.
        if state.metrics["open"] == active_count:
            break
    return state.rows.selectExpr(
        "parent",
        "child",
        "if(ended, last, NULL) AS last",
        "int(if(ended, hops, NULL)) AS hops",
    )
