"""Approximate nearest neighbours with a permutation index (Amato and Savino, 2008).

Nearby vectors rank a fixed set of pivots by distance in nearly the same order. Each vector is therefore
represented by an ordered list of its nearest pivots and added to the posting list of each of them.
A query scans only the posting lists of its own nearest pivots, ranks the candidates by Spearman's footrule,
and computes exact distances for the top ones.

The index is sharded by vector, not by pivot: every shard has its own inverted index. A popular pivot or
a vector with millions of duplicates thus causes no task skew, and the vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgate.frames import quoted
from loadgate.llm.runtime import bounded_sample, write_side_table
from loadgate.llm.words import expand_ranges, sizes_to_offsets

# Footrule differences below this fraction of the maximum do not indicate which vector is nearer.
_DISTANCE_TOLERANCE = 0.03
# A vector is a near-duplicate of a pivot if it is within this fraction of the typical inter-pivot distance.
_NEAR_DUPLICATE_THRESHOLD = 0.5


@dataclass(frozen=True)
class PermutationIndex:
    """A permutation index whose ``entries`` hold ``(id, vector, permutation)`` for every valid row."""

    pivots: np.ndarray
    depth: int
    entries: DataFrame


def build_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    max_pivots: int = 1024,
    depth: int = 128,
) -> PermutationIndex:
    """Index every row by its ``depth`` nearest pivots. Up to ``max_pivots`` are chosen from a sample twice that size.

    A row is skipped if its id is null, or its vector is null, zero, contains a null or non-finite
    component, or does not have the most common dimension. Other columns are ignored.
    """
    vectors = _filter_valid_vectors(df, id_column, vector_column)
    dimension = (
        vectors.select(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    )
    sample = bounded_sample(
        vectors.where(F.size("vector") == dimension), 2 * max_pivots, "id", "vector"
    )
    pivots = _select_pivots(
        _to_matrix(sample.toArrow()["vector"].combine_chunks(), dimension),
        depth,
        max_pivots,
    )
    depth = max(1, min(depth, len(pivots)))
    return PermutationIndex(pivots, depth, _with_permutations(vectors, pivots, depth))


def search(
    index: PermutationIndex,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = 10,
    rerank_factor: int = 25,
    shard_rows: int = 4096,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``(query_id, rank, neighbour_id, distance)``.

    Rows with the query's own id are excluded. In each shard, the top ``k * rerank_factor`` candidates by
    footrule are reranked by double-precision Euclidean distance, along with any that the footrule cannot
    distinguish from the top ``k``, such as near-duplicates.

    Ties are broken by the smaller id, and duplicate rows count once. Queries that could not be indexed
    return no rows, and queries with the same id share one result list. Shards read the queries in blocks.
    """
    read_query_blocks = write_side_table(
        _with_permutations(
            _filter_valid_vectors(queries, id_column, vector_column),
            index.pivots,
            index.depth,
        ),
        4096,
    )
    (pivot_count, dimension), depth = index.pivots.shape, index.depth

    def to_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _to_matrix(batch["vector"], dimension)
        permutations = _to_matrix(batch["permutation"], depth)
        return batch["id"].to_numpy(), vectors, permutations

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), shard_rows):
                shard = _Shard(*to_arrays(batch.slice(start, shard_rows)), pivot_count)
                for block in read_query_blocks():
                    results = [
                        shard.nearest(*query, k, k * rerank_factor)
                        for query in zip(*to_arrays(block))
                    ]
                    columns = [np.concatenate(column) for column in zip(*results)]
                    yield pa.record_batch(
                        columns, ["query_id", "neighbour_id", "distance"]
                    )

    rank_window = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (
        index.entries.mapInArrow(
            search_partition, "query_id long, neighbour_id long, distance double"
        )
        .select(
            "query_id",
            F.dense_rank().over(rank_window).alias("rank"),
            "neighbour_id",
            "distance",
        )
        .where(F.col("rank") <= k)
        .distinct()
    )


class _Shard:
    """Vectors sorted by id, with one posting list of ``(member, position)`` per pivot."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        permutations: np.ndarray,
        pivot_count: int,
    ):
        _, unique_indices = np.unique(
            np.column_stack([ids, vectors.view(np.int64)]), axis=0, return_index=True
        )
        self.ids = ids[unique_indices]
        self.vectors = vectors[unique_indices]
        self.depth = permutations.shape[1]
        postings = permutations[unique_indices].ravel()
        self.members, self.positions = np.divmod(
            np.argsort(postings, kind="stable"), self.depth
        )
        self.files = sizes_to_offsets(np.bincount(postings, minlength=pivot_count))

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule distance to every member; a missing pivot has position ``depth``."""
        query_positions, posting_indices = expand_ranges(
            self.files[permutation], self.files[permutation + 1]
        )
        agreement = self.depth - np.maximum(
            query_positions, self.positions[posting_indices]
        )
        max_footrule = self.depth * (self.depth + 1)
        return max_footrule - 2 * np.bincount(
            self.members[posting_indices], agreement, len(self.ids)
        )

    def nearest(
        self,
        query_id: int,
        vector: np.ndarray,
        permutation: np.ndarray,
        k: int,
        rerank_count: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(self.ids != query_id)
        if len(candidates) > rerank_count:
            footrules = self.footrule(permutation)[candidates]
            sorted_footrules = np.sort(footrules)
            tolerance = _DISTANCE_TOLERANCE * self.depth * (self.depth + 1)
            candidates = candidates[
                footrules
                <= max(
                    sorted_footrules[rerank_count - 1],
                    sorted_footrules[k - 1] + tolerance,
                )
            ]
        distances = np.sqrt(np.square(self.vectors[candidates] - vector).sum(axis=1))
        top_k = np.lexsort((candidates, distances))[:k]
        return (
            np.full(len(top_k), query_id),
            self.ids[candidates[top_k]],
            distances[top_k],
        )


def _select_pivots(sample: np.ndarray, min_pivots: int, max_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, stopping after ``min_pivots`` if only near-duplicates remain.

    Near-duplicate pivots would dominate the permutations of nearby vectors and displace informative pivots.
    """
    sq_norms = np.square(sample).sum(axis=1)
    min_sq_dists = np.full(len(sample), np.inf)
    selected, selected_sq_dists = [], []
    while len(selected) < max_pivots and (sq_dist := min_sq_dists.max(initial=0)) > 0:
        if (
            len(selected) > min_pivots
            and sq_dist
            < _NEAR_DUPLICATE_THRESHOLD**2 * selected_sq_dists[len(selected) // 2]
        ):
            break
        selected.append(farthest := min_sq_dists.argmax())
        selected_sq_dists.append(sq_dist)
        min_sq_dists = np.minimum(
            min_sq_dists,
            sq_norms + sq_norms[farthest] - 2 * (sample @ sample[farthest]),
        )
        min_sq_dists[farthest] = 0
    return sample[selected]


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.selectExpr(
        f"bigint({quoted(id_column)}) AS id",
        f"CAST({quoted(vector_column)} AS array<double>) AS vector",
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return vectors.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )


def _with_permutations(vectors: DataFrame, pivots: np.ndarray, depth: int) -> DataFrame:
    @F.arrow_udf("array<int>")
    def compute_permutations(batch: pa.Array) -> pa.Array:
        sq_norms = np.square(pivots).sum(axis=1)
        nearest_pivots = [
            np.argsort(sq_norms - 2 * block @ pivots.T, axis=1, kind="stable")[
                :, :depth
            ].astype(np.int32)
            for block in np.array_split(
                _to_matrix(batch, pivots.shape[1]), len(batch) // 512 + 1
            )
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * depth, np.concatenate(nearest_pivots).ravel()
        )

    return vectors.where(F.size("vector") == pivots.shape[1]).withColumn(
        "permutation", compute_permutations("vector")
    )


def _to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)
