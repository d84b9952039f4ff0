"""Iterative graph algorithms built from joins and aggregations over distinct ``(parent, child)`` edges.

Each pass checkpoints a snapshot to the shared directory. This truncates the lineage, survives executor
loss, and gives the planner up-to-date size statistics. Most passes run several steps to amortize the cost
of the write. No step collects a node's adjacency list, so high-degree nodes are safe. There is no depth
limit: the loops run until convergence.
"""

from loadgate.operators.graphs.chains import follow_chains
from loadgate.operators.graphs.components import connected_groups
from loadgate.operators.graphs.cycles import rings
from loadgate.operators.graphs.layering import levels
from loadgate.operators.graphs.nearest import nearest_marked
from loadgate.operators.graphs.reach import reachable_from_tops

__all__ = [
    "connected_groups",
    "follow_chains",
    "levels",
    "nearest_marked",
    "reachable_from_tops",
    "rings",
]
