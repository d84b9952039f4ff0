"""An exact similarity self-join in Jaccard space by recursive partitioning (after Silva and Reed, 2012).

Jaccard distance (one minus the similarity) is a metric. An oversized region is partitioned by selecting
pivots and assigning each member to the Voronoi cell of its nearest pivot. Two members within ``radius`` of
each other either share a cell or, by the triangle inequality, each is at most ``2 * radius`` farther from
the other's pivot than from its own. Members in this boundary window are replicated to a region for that
pair of cells. Cells and windows are split recursively until each can be joined in a single task.

Pivots cannot split a region whose members are all similar, so it is divided into tiles of bounded size
instead. Its core (the members linked to the most central member) is already connected, so comparisons
within the core can be skipped.

The ``apart`` column holds exclusion markers. Two members that share a marker also occur together in another
region and are compared there, so every link is counted once.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.frames import union_by_name
from loadgate.llm.runtime import materialize
from loadgate.snapshots import Snapshot

_MEMBER_COLUMNS = ("set_id", "copies", "centrality", "shingles")
_MEMBERS_PER_SLICE = 64
# A split must eliminate a quarter of the comparisons, which also bounds the recursion depth.
_MAX_SPLIT_RATIO = 0.75
_EPSILON = 1e-9
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JoinLimits:
    """Size limits that control how the join is partitioned. They never affect the result.

    A region is split using ``pivots`` pivots if it exceeds ``region_sets`` or ``block_shingles``.
    A tile joins two blocks, each limited to roughly ``block_sets`` sets and ``block_shingles`` shingles.
    """

    pivots: int = 8
    region_sets: int = 64
    block_sets: int = 512
    block_shingles: int = 500_000


@dataclass(frozen=True)
class MetricJoin:
    """Self-join that links sets whose Jaccard similarity is at least ``percent``."""

    percent: int
    count_links: bool
    limits: JoinLimits

    @property
    def window(self) -> float:
        return 2 * (1 - self.percent / 100) + _EPSILON

    def run(self, members: DataFrame) -> Snapshot:
        """Return ``(set_id, peer, links)``: edges spanning each component, with partial link counts per set.

        ``members`` has one row per set and region, with columns ``region``, ``region_sets``,
        ``region_shingles``, ``set_id``, ``copies``, ``centrality``, ``shingles`` and ``apart``. Link counts
        are complete only with ``count_links``, which disables skipping comparisons within a core.
        """
        is_oversized = f"region_sets > {self.limits.region_sets} OR region_shingles > {self.limits.block_shingles}"
        leaves, core_links = [], []
        with ExitStack() as stack:
            for level in count():
                snapshot = stack.enter_context(
                    materialize(members, crowded=f"count_if({is_oversized})")
                )
                leaves.append(snapshot.rows.where(f"NOT ({is_oversized})"))
                if not snapshot.metrics["crowded"]:
                    break
                assigned = stack.enter_context(
                    materialize(self._place(snapshot.rows.where(is_oversized)))
                ).rows
                core_links.append(
                    assigned.where("core").selectExpr("set_id", "centre AS peer")
                )
                members = self._descend(assigned, level)
            return materialize(
                union_by_name(
                    [_join_leaves(union_by_name(leaves), self.percent), *core_links]
                )
            )

    def _place(self, members: DataFrame) -> DataFrame:
        """Assign each member its ``home`` cell and the ``cells`` whose window contains it, including ``home``."""
        radius = 1 - self.percent / 100
        return (
            _join_region_info(members, self._pivots(members))
            .withColumn(
                "distances",
                F.expr(
                    f"transform(pivots, p -> {_jaccard_distance_expr('shingles', 'p.shingles')})"
                ),
            )
            .withColumn("nearest", F.array_min("distances"))
            .selectExpr(
                *members.columns,
                "int(array_position(distances, nearest)) - 1 AS home",
                f"filter(sequence(0, size(pivots) - 1), n -> distances[n] - nearest <= {self.window}) AS cells",
                "pivots[0].set_id AS centre",
                f"{not self.count_links} AND distances[0] < {radius - _EPSILON} AS core",
            )
        )

    def _pivots(self, members: DataFrame) -> DataFrame:
        """Select each region's pivots: the most central member plus a random sample.

        Pivots too close to an earlier one to separate any members are dropped.
        """
        sample_hash = "xxhash64(region, set_id)"
        pivot_slots = f"stack(2, 0L, -centrality, 1 + pmod({sample_hash}, {self.limits.pivots - 1}), double({sample_hash}))"
        is_redundant = f"exists(slice(elected, 1, n), q -> {_jaccard_distance_expr('p.shingles', 'q.shingles')} <= {self.window})"
        return (
            members.selectExpr("*", f"{pivot_slots} AS (seat, merit)")
            .groupBy("region", "region_sets", "seat")
            .agg(
                F.expr(
                    "min_by(struct(seat, set_id, shingles), struct(merit, set_id)) AS pivot"
                )
            )
            .groupBy("region", "region_sets")
            .agg(F.expr("sort_array(collect_list(pivot)) AS elected"))
            .selectExpr(
                "region",
                "region_sets",
                f"filter(elected, (p, n) -> NOT {is_redundant}) AS pivots",
            )
        )

    def _plans(self, assigned: DataFrame) -> DataFrame:
        """Plan each region's split: the cells and windows that can contain a link, and fallback block counts."""
        limits = self.limits
        part_conditions = {
            "rim": "low = high AND NOT core",
            "core": "low = high AND core",
        }
        size_exprs = {"sets": "1", "shingles": "size(shingles)"}
        subregions = (
            assigned.selectExpr("*", "explode(cells) AS cell")
            .selectExpr("*", "least(home, cell) AS low", "greatest(home, cell) AS high")
            .groupBy("region", "region_sets", "low", "high")
            .agg(
                F.expr(
                    "count(*) > 1 AND min(home) = low AND max(home) = high AS viable"
                ),
                *(
                    F.expr(f"sum({size_expr}) AS {unit}")
                    for unit, size_expr in size_exprs.items()
                ),
                *(
                    F.expr(f"sum(if({condition}, {size_expr}, 0)) AS {part}_{unit}")
                    for part, condition in part_conditions.items()
                    for unit, size_expr in size_exprs.items()
                ),
            )
        )
        block_count_exprs = (
            f"least(sum({part}_sets), ceil(greatest(sum({part}_sets) / {limits.block_sets},"
            f" sum({part}_shingles) / {limits.block_shingles}))) AS {part}_blocks"
            for part in part_conditions
        )
        return subregions.groupBy("region", "region_sets").agg(
            F.expr(
                "collect_list(struct(low, high, sets, shingles)) FILTER (WHERE viable) AS subregions"
            ),
            F.expr(
                f"sum(if(viable, pow(sets, 2), 0)) < {_MAX_SPLIT_RATIO} * pow(region_sets, 2) AS splits"
            ),
            *map(F.expr, block_count_exprs),
        )

    def _descend(self, assigned: DataFrame, level: int) -> DataFrame:
        """Build the members of the next recursion level. Tiles get size 0 so they are never split."""
        subregions = "filter(subregions, r -> home IN (r.low, r.high) AND array_contains(cells, r.low + r.high - home))"
        block = "if(core, rim_blocks + pmod(xxhash64(set_id), core_blocks), pmod(xxhash64(set_id), rim_blocks))"
        paired_blocks = "filter(sequence(-1, rim_blocks + if(core, 0, core_blocks) - 1), n -> n >= 0)"
        tile = "struct(int(least(side, n)) AS low, int(greatest(side, n)) AS high, 0L AS sets, 0L AS shingles)"
        same_side_marker = f"bigint(-1 - {2 * level} - int(side = next.low))"
        return (
            _join_region_info(assigned, self._plans(assigned))
            .withColumn("side", F.expr(f"if(splits, home, {block})"))
            .withColumn(
                "next",
                F.expr(
                    f"explode(if(splits, {subregions}, transform({paired_blocks}, n -> {tile})))"
                ),
            )
            .selectExpr(
                "concat(region, '/', next.low, '-', next.high) AS region",
                "next.sets AS region_sets",
                "next.shingles AS region_shingles",
                *_MEMBER_COLUMNS,
                f"if(next.low = next.high, apart, array_append(apart, {same_side_marker})) AS apart",
            )
        )


def _jaccard_distance_expr(left: str, right: str) -> str:
    return f"(2 - (size({left}) + size({right})) / size(array_union({left}, {right})))"


def _join_region_info(members: DataFrame, region_info: DataFrame) -> DataFrame:
    """Join members to their region's metadata row, salting the join key so a large region spans many tasks."""
    num_salts = f"ceil(region_sets / {_MEMBERS_PER_SLICE})"
    members = members.withColumn(
        "slice", F.expr(f"pmod(xxhash64(set_id, region), {num_salts})")
    )
    region_info = region_info.withColumn(
        "slice", F.expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    return members.join(region_info, ["region", "region_sets", "slice"])


def _join_leaves(leaves: DataFrame, percent: int) -> DataFrame:
    def join_region(region: pa.Table) -> pa.Table:
        shingles = region["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy()
        overlaps = _intersection_sizes(shingles)
        adjacency = 100 * overlaps >= percent * (sizes[:, None] - overlaps + sizes)
        adjacency &= _intersection_sizes(region["apart"].combine_chunks()) == 0
        np.fill_diagonal(adjacency, False)
        ids = region["set_id"].to_numpy()
        link_counts = adjacency @ region["copies"].to_numpy()
        return pa.table(
            {
                "set_id": ids,
                "peer": ids[_find_component_roots(adjacency)],
                "links": link_counts,
            }
        ).filter(link_counts > 0)

    join_input = leaves.select("region", "set_id", "copies", "shingles", "apart")
    return join_input.groupBy("region").applyInArrow(
        join_region, "set_id long, peer long, links long"
    )


def _intersection_sizes(lists: pa.Array) -> np.ndarray:
    """Count the values shared by each pair of different lists, using blockwise incidence matrix products."""
    values = lists.flatten().to_numpy()
    list_indices = lists.value_parent_indices().to_numpy()
    order = np.argsort(values)
    is_repeat = np.concatenate([[False], np.diff(values[order]) == 0, [False]])[
        : len(order) + 1
    ]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = list_indices[order][is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    counts = np.zeros((len(lists), len(lists)))
    width = max(1, _MAX_MATRIX_CELLS // len(lists))
    for start in range(0, columns.max(initial=-1) + 1, width):
        block = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(lists), columns[block][-1] - start + 1), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        counts += incidence @ incidence.T
    return counts


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, using breadth-first search."""
    roots = np.where(adjacency.any(axis=1), -1, np.arange(len(adjacency)))
    for node in np.flatnonzero(roots < 0):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
