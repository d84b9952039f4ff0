"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

Links come from the metric-space join in ``metric_join``. Unrelated documents are all at distance 1 from
each other and from any pivot, so starting from a single global region would replicate every document to
every window. Three preprocessing steps build suitable initial regions without losing any links:

1. Pruning: documents with too many shingles that occur in no other document are excluded from the join.
2. Exact deduplication: documents with identical shingle sets are collapsed into one set.
3. Prefix filtering: a set is assigned to the region of each of its rarest shingles. Linked sets always
   share one of those.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_128_digest

from loadgate.llm.metric_join import JoinLimits, MetricJoin
from loadgate.llm.runtime import (
    ROW_KEY,
    materialize,
    iter_chunk_slices,
    row_key,
    make_text_udf,
    sanitize_text_column,
)
from loadgate.llm.shingles import compute_shingle_sets
from loadgate.operators.graphs import connected_groups
from loadgate.operators.joins import lookup_join

_PROFILE_SCHEMA = "struct<n_shingles: long, digest: binary, shingles: array<long>>"
_CANONICAL_SORT_KEY = "struct(id IS NULL AS unnamed, id, text_hash)"


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size (``words``) and the minimum Jaccard similarity (``percent``) that links two documents."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the similarity is 1 to 100 percent"
            )

    def overlap(self, size: int) -> int:
        """Return the minimum overlap with a matching set, which is also the minimum size of such a set."""
        return -(-size * self.percent // 100)

    def evidence(self, size: int) -> int:
        return -(-self.overlap(size) // 8)

    def probes(self, size: int) -> int:
        """Return the prefix length: any match shares at least ``evidence`` of this many smallest hashes."""
        return size - self.overlap(size) + self.evidence(size)

    def may_link(self, size: int, unshared_count: int) -> bool:
        """Return whether a set can have a match, given how many of its prefix hashes are in no other prefix.

        Of two linked sets, the one whose prefix ends first has ``evidence`` hashes in the other's prefix.
        """
        return size > 0 and self.probes(size) - unshared_count >= self.evidence(
            self.overlap(size)
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    limits: JoinLimits = JoinLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(id, n_shingles, component_id)`` for every document.

    ``component_id`` is the smallest id in the document's connected component. ``count_links`` adds
    ``n_links``, the number of other rows linked to this one. This requires comparing all pairs within a
    near-duplicate group, which grouping alone does not.

    Null, empty and blank texts have no shingles and never match. Long texts are not truncated, and the
    threshold is inclusive. Duplicate rows count as copies of each other. Rows that share only their id are
    evaluated independently, and ``component_id`` is null only if every id in the group is null. Other
    columns are ignored.
    """
    grouped = _assign_groups(
        docs, similarity, count_links, limits, id_column, text_column
    )
    columns = [
        F.col("id").alias(id_column),
        "n_shingles",
        F.col("leader.id").alias("component_id"),
    ]
    return grouped.select(*columns, *(["n_links"] if count_links else []))


def remove_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    limits: JoinLimits = JoinLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row, with the smallest id and all its columns, per group from ``find_near_duplicate_groups``."""
    grouped = _assign_groups(docs, similarity, False, limits, id_column, text_column)
    canonical_keys = grouped.where(f"leader = {_CANONICAL_SORT_KEY}").select(
        F.struct(*ROW_KEY).alias("key")
    )
    keyed_docs = docs.select(
        F.struct(*row_key(id_column, text_column)).alias("key"),
        F.struct("*").alias("row"),
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys, "key", "semi")
        .select("row.*")
    )


def _assign_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    limits: JoinLimits,
    *columns: str,
) -> DataFrame:
    texts = docs.select(
        *row_key(*columns), sanitize_text_column(columns[1]).alias("text")
    )
    profiles = materialize(_compute_shingle_profiles(texts, similarity)).rows
    sets = materialize(_deduplicate_shingle_sets(profiles)).rows
    with materialize(_assign_root_regions(sets, similarity)) as root_regions:
        links = (
            MetricJoin(similarity.percent, count_links, limits)
            .run(_build_region_members(root_regions.rows, sets))
            .rows
        )

    groups = connected_groups(links.selectExpr("set_id AS parent", "peer AS child"))
    labelled_sets = materialize(
        lookup_join(
            sets.drop("shingles"),
            groups.selectExpr("node AS set_id", "group_id"),
            ["set_id"],
        ).withColumn("group_id", F.coalesce("group_id", "set_id"))
    ).rows
    canonical_keys = labelled_sets.groupBy("group_id").agg(
        F.min("senior").alias("leader")
    )
    set_assignments = lookup_join(
        labelled_sets, canonical_keys, ["group_id"], hot_in=labelled_sets
    )
    if count_links:
        set_assignments = lookup_join(
            set_assignments,
            links.groupBy("set_id").agg(F.sum("links").alias("links")),
            ["set_id"],
        )
    doc_assignments = lookup_join(
        profiles.drop("shingles"),
        set_assignments.drop("n_shingles"),
        ["digest"],
        hot_in=profiles,
    )
    if count_links:
        doc_assignments = doc_assignments.withColumn(
            "n_links", F.expr("coalesce(copies - 1, 0) + coalesce(links, 0)")
        )
    return doc_assignments.withColumn(
        "leader", F.expr(f"coalesce(leader, {_CANONICAL_SORT_KEY})")
    )


def _compute_shingle_profiles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each document's shingle count, set digest and, if it can have a match, its shingle set."""

    def compute_prefixes(batch: pa.Array) -> list[np.ndarray]:
        return [
            shingles[: similarity.probes(len(shingles))]
            for shingles in compute_shingle_sets(batch, similarity.words)
        ]

    profile_type = to_arrow_type(DataType.fromDDL(_PROFILE_SCHEMA))

    @F.arrow_udf(_PROFILE_SCHEMA)
    def compute_profiles(batch: pa.Array, unshared_counts: pa.Array) -> pa.Array:
        sets = (
            shingles
            for chunk in iter_chunk_slices(batch)
            for shingles in compute_shingle_sets(batch[chunk], similarity.words)
        )
        rows = [
            (
                len(shingles),
                xxh3_128_digest(shingles.tobytes()),
                (
                    shingles
                    if similarity.may_link(len(shingles), unshared_count)
                    else None
                ),
            )
            for shingles, unshared_count in zip(
                sets, unshared_counts.fill_null(0).to_pylist()
            )
        ]
        return pa.array(rows, profile_type)

    unshared_by_doc = (
        texts.select(
            *ROW_KEY,
            F.explode(make_text_udf(compute_prefixes, "array<long>")("text")).alias(
                "shingle"
            ),
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in ROW_KEY),
        )
        .where("holders = 1")
        .groupBy(*ROW_KEY)
        .agg(F.count("*").alias("private"))
    )
    profiled = lookup_join(texts, unshared_by_doc, ROW_KEY).withColumn(
        "profile", compute_profiles("text", "private")
    )
    return profiled.select(*ROW_KEY, "profile.*")


def _deduplicate_shingle_sets(profiles: DataFrame) -> DataFrame:
    sets = profiles.where("shingles IS NOT NULL").groupBy("digest", "n_shingles")
    agg_exprs = (
        f"min({_CANONICAL_SORT_KEY}) AS senior",
        "count(*) AS copies",
        "first(shingles) AS shingles",
    )
    return sets.agg(*map(F.expr, agg_exprs)).withColumn(
        "set_id", F.monotonically_increasing_id()
    )


def _assign_root_regions(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign sets to their initial regions by prefix filtering, returning one row per set and region.

    With shingles sorted by ascending frequency, the suffix starting at the first shingle that two linked
    sets share is at least as long as their overlap. A shingle's region is keyed by the smallest ``set_id``
    containing it, so near-duplicates share one region rather than getting one per shingle.
    """
    postings = sets.selectExpr("set_id", "n_shingles", "explode(shingles) AS shingle")
    frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("anchor")
    )
    suffix_length = (
        "sum(count) OVER (PARTITION BY set_id ORDER BY holders DESC, anchor DESC)"
    )
    return (
        lookup_join(postings, frequencies.where("holders > 1"), ["shingle"], "inner")
        .groupBy("set_id", "n_shingles", "holders", "anchor")
        .count()
        .withColumn(
            "rare",
            F.expr(f"100 * {suffix_length} >= {similarity.percent} * n_shingles"),
        )
        .groupBy("set_id", "n_shingles")
        .agg(
            F.expr("sort_array(collect_set(anchor) FILTER (WHERE rare)) AS anchors"),
            F.expr("sum(holders * count) / n_shingles AS centrality"),
        )
        .selectExpr("*", "posexplode(anchors) AS (earlier, anchor)")
        .selectExpr(
            "string(anchor) AS region",
            "set_id",
            "n_shingles",
            "centrality",
            "slice(anchors, 1, earlier) AS apart",
        )
    )


def _build_region_members(root_regions: DataFrame, sets: DataFrame) -> DataFrame:
    agg_exprs = ("count(*) AS region_sets", "sum(n_shingles) AS region_shingles")
    region_sizes = (
        root_regions.groupBy("region")
        .agg(*map(F.expr, agg_exprs))
        .where("region_sets > 1")
    )
    members = lookup_join(
        root_regions.drop("n_shingles"),
        region_sizes,
        ["region"],
        "inner",
        hot_in=root_regions,
    )
    return members.join(sets.select("set_id", "copies", "shingles"), "set_id")
