import random
from collections import Counter, defaultdict

import pytest

from loadgate.llm import metric_join, queries
from loadgate.llm.metric_join import JoinLimits
from loadgate.llm.near_duplicates import (
    SimilarityConfig,
    remove_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_sample_rows, words

SMALL_JOIN_LIMITS = JoinLimits(pivots=6, region_sets=10, block_sets=12)


def brute_force_near_duplicates(rows, similarity=SimilarityConfig()):
    """Yield ``(doc_id, n_shingles, component_id, n_links)`` using exact Jaccard similarity of shingle sets."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for index, (_, text) in enumerate(rows):
        terms = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            {
                terms[n : n + similarity.words]
                for n in range(max(len(terms) - similarity.words + 1, bool(terms)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(index)
    adjacency = []
    for index, terms in enumerate(shingle_sets):
        overlaps = Counter(
            other
            for shingle in terms
            for other in inverted_index[shingle]
            if other != index
        )
        adjacency.append(
            {
                n
                for n, overlap in overlaps.items()
                if 100 * overlap >= similarity.percent * len(terms | shingle_sets[n])
            }
        )
    for index, (doc_id, _) in enumerate(rows):
        component, frontier = set(), {index}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(adjacency[member] for member in frontier)) - component
            )
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        yield doc_id, len(shingle_sets[index]), min(ids, default=None), len(
            adjacency[index]
        )


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = words(rng, 1)[0]
    return tokens


def make_shuffled_rows(rng, texts):
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


@pytest.fixture
def leaves(monkeypatch):
    """Record the size of each leaf region that is joined, keyed by region name."""
    region_sizes = {}
    original_join = metric_join._join_leaves

    def spy_join_leaves(members, percent):
        region_sizes.update(members.groupBy("region").count().collect())
        return original_join(members, percent)

    monkeypatch.setattr(metric_join, "_join_leaves", spy_join_leaves)
    return region_sizes


def test_matches_brute_force_on_sample_data(spark, data_dir):
    expected = brute_force_near_duplicates(
        read_sample_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.near_duplicates(spark, data_dir), [row[:3] for row in expected]
    )


def test_recursive_partitioning_finds_each_link_once(spark, leaves):
    # Random walks over a small vocabulary, so the sets overlap and chains of links cross cell boundaries.
    rng, texts = random.Random(0), []
    for _ in range(12):
        text = words(rng, 24, vocabulary=90)
        for _ in range(20):
            texts.append(text := [*text[2:], *words(rng, 2, vocabulary=90)])
    rows = make_shuffled_rows(rng, texts + texts[:9])
    similarity = SimilarityConfig(words=1)
    result_df = find_near_duplicate_groups(
        make_documents(spark, rows),
        similarity,
        count_links=True,
        limits=SMALL_JOIN_LIMITS,
    )
    assert_same_rows(result_df, brute_force_near_duplicates(rows, similarity))
    assert max(region.count("/") for region in leaves) >= 2


@pytest.mark.parametrize("count_links", [False, True])
def test_large_group_near_threshold_is_split_into_blocks(spark, leaves, count_links):
    rng = random.Random(1)
    original = words(rng, 150)
    rows = make_shuffled_rows(
        rng, [apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(120)]
    )
    result_df = find_near_duplicate_groups(
        make_documents(spark, rows), count_links=count_links, limits=SMALL_JOIN_LIMITS
    )
    assert_same_rows(
        result_df, [row[: 3 + count_links] for row in brute_force_near_duplicates(rows)]
    )
    assert max(leaves.values()) < 50


def test_boilerplate_and_dense_cluster_skip_pairwise_comparisons(spark, leaves):
    rng = random.Random(2)
    original = words(rng, 300)
    boilerplate = words(rng, 60)
    texts = [[*original, *words(rng, 25)] for _ in range(200)] + [
        boilerplate + words(rng, 40) for _ in range(200)
    ]
    rows = make_shuffled_rows(rng, texts)
    assert_same_rows(
        find_near_duplicate_groups(make_documents(spark, rows)),
        [row[:3] for row in brute_force_near_duplicates(rows)],
    )
    assert not leaves


def test_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(3)
    text = words(rng, 104)
    other_text = words(rng, 104)
    long_text = words(rng, 300_000)
    texts = [
        text,
        text[:79],
        other_text,
        other_text[:78],
        long_text,
        long_text[5000:],
        ["ONE"],
        ["a", "b"],
        ["a\tb\n"],
        ["b", "a"],
    ]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(" ".join, texts)])]
    rows += [rows[3], (3, "the same id"), (None, "one"), (None, "no id at all")]
    assert_same_rows(
        find_near_duplicate_groups(make_documents(spark, rows), count_links=True),
        brute_force_near_duplicates(rows),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [(1, "a b"), (4, None), (5, None), (6, "c"), (6, "d"), (None, "e")]
    docs_df = make_documents(spark, [*expected, (1, "a b"), (2, "A  B"), (None, "c")])
    assert_same_rows(remove_near_duplicates(docs_df), make_documents(spark, expected))


def test_empty_table(spark):
    assert (
        find_near_duplicate_groups(
            make_documents(spark, []), count_links=True
        ).collect()
        == []
    )
