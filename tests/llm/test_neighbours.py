import numpy as np
import pytest

from loadgate.llm import queries
from loadgate.llm.neighbours import _Shard, build_index, search
from tests.helpers import make_df
from tests.llm.corpus import read_sample_rows, with_conflicting_columns


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>", *rows)
    )


def recall_at_10(results, rows):
    """Return recall@10 against brute-force search, asserting that distances are exact and sorted."""
    ids = np.array([row[0] for row in rows])
    vectors = np.float64(np.float32([row[1] for row in rows]))
    hits = []
    for query_id, vector in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0]):
        distances = dict(zip(ids, np.linalg.norm(vectors - vector, axis=1)))
        true_neighbours = sorted(set(ids) - {query_id}, key=distances.get)[:10]
        _, ranks, neighbours, scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(
            [distances[neighbour_id] for neighbour_id in neighbours], rel=1e-12
        )
        hits += [neighbour_id in true_neighbours for neighbour_id in neighbours]
    return np.mean(hits)


def test_recall_on_sample_data(spark, data_dir):
    results = queries.nearest_neighbours(spark, data_dir).collect()
    assert (
        recall_at_10(
            results, read_sample_rows(data_dir, "embeddings", "vec_id", "embedding")
        )
        >= 0.9
    )


@pytest.mark.parametrize("clusters", [1, 30])
def test_recall_with_full_shards(spark, clusters):
    rng = np.random.default_rng(clusters)
    centroids = rng.normal(size=(clusters, 64)) * (clusters > 1)
    vectors = rng.normal(size=(8192, 64)) + centroids[rng.integers(clusters, size=8192)]
    rows = list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )
    df = make_embeddings(spark, rows).coalesce(1)
    assert (
        recall_at_10(
            search(build_index(df), df.where("vec_id % 100 = 0")).collect(), rows
        )
        >= 0.9
    )


@pytest.mark.parametrize("noise", [1e-4, 1e-2])
def test_recall_with_one_third_near_duplicates(spark, noise):
    vectors = np.random.default_rng(2).normal(size=(4096, 64))
    vectors[::3] = vectors[0] + noise * vectors[::3]
    rows = list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )
    df = make_embeddings(spark, rows).coalesce(1)
    assert (
        recall_at_10(
            search(build_index(df), df.where("vec_id % 100 = 0")).collect(), rows
        )
        >= 0.9
    )


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    query, *permutations = (rng.permutation(12)[:5] for _ in range(41))
    shard = _Shard(np.arange(40), rng.normal(size=(40, 2)), np.array(permutations), 12)

    def rank_pivots(permutation):
        return np.array([[*permutation, pivot].index(pivot) for pivot in range(12)])

    assert shard.footrule(query).tolist() == [
        abs(rank_pivots(query) - rank_pivots(p)).sum() for p in permutations
    ]


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 1.0]),
        (5, [1.0, 1.0]),
        (4, [1.0, -1.0]),
        (9, [1.0, 0.0]),
    ]
    df = make_embeddings(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 100)]
    )
    result_df = search(build_index(df), df.where("vec_id = 0 OR vec_id >= 100"))
    assert sorted(result_df.collect()) == [
        (0, 1, 9, 0.0),
        (0, 2, 4, 1.0),
        (0, 3, 5, 1.0),
    ]


def test_identical_vectors_are_ranked_by_id(spark):
    df = make_embeddings(
        spark,
        [(n, [1.0, 2.0] if n % 3 == 0 else [n, 1.0]) for n in range(1999, -1, -1)],
    )
    result_df = search(build_index(df.coalesce(1)), df.where("vec_id = 900"), k=3)
    assert [row.neighbour_id for row in sorted(result_df.collect())] == [0, 3, 6]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = make_embeddings(spark, rows)
    assert search(build_index(df), df).collect() == []
