import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from loadgate.operators import joins
from tests.helpers import assert_same_rows, make_df, settings

# Thresholds scaled down so that a few thousand rows behave like a large table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame of 30,000 distinct rows, a third of which share one hot key."""
    with settings(spark, LARGE_TABLE_CONF):
        key_expr = "if(id % 3 = 0, 'hot', string(id)) AS key"
        yield spark.range(0, 30_000, 1, 16).selectExpr(
            key_expr, "md5(string(id)) AS payload"
        )


def largest_partition_fraction(df):
    partition_sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.length("payload"))
    )
    sizes = [size for _, size in partition_sizes_df.collect()]
    return max(sizes) / sum(sizes)


def test_group_size_join_splits_hot_key(skewed):
    result_df = joins.with_group_size(skewed, {"group": F.col("key")}, "size")
    assert largest_partition_fraction(result_df.where("size > 0")) < 0.1


@pytest.mark.parametrize("how", ["salted", "inner", "left", "left_semi", "left_anti"])
def test_salting_splits_hot_keys_without_aqe_and_preserves_results(spark, skewed, how):
    df = skewed.selectExpr("if(key LIKE '%1', NULL, key) AS key", "payload")
    lookup_df = make_df(
        spark, "key string, note int", ("hot", 1), ("2", 2), ("absent", 3), (None, 4)
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        if how == "salted":
            duplicated_df = lookup_df.union(lookup_df)
            joined_df, expected_df = joins.salted_join(
                df, duplicated_df, ["key"]
            ), df.join(duplicated_df, "key")
        else:
            joined_df = joins.lookup_join(df, lookup_df, ["key"], how, hot_in=df)
            expected_df = joins.lookup_join(df, lookup_df, ["key"], how)
        assert largest_partition_fraction(joined_df) < 0.2
        assert_same_rows(joined_df, expected_df)


def test_aqe_splits_skewed_lookup_join(skewed):
    joined_df = joins.lookup_join(
        skewed, skewed.groupBy("key").count(), ["key"], "inner"
    )
    assert largest_partition_fraction(joined_df) < 0.1


def test_sort_splits_hot_key(skewed):
    sorted_rows = (
        joins.sort_balanced(skewed, F.col("key"))
        .select("key", F.spark_partition_id())
        .collect()
    )
    assert [key for key, _ in sorted_rows] == sorted(key for key, _ in sorted_rows)
    assert len({partition_id for key, partition_id in sorted_rows if key == "hot"}) > 5


def test_full_outer_join_splits_hot_key(spark, skewed):
    right_df = make_df(spark, "key string, note string", ("hot", "x"))
    assert (
        largest_partition_fraction(
            joins.outer_join_all([skewed, right_df], ["key"], slice_rows=200)
        )
        < 0.1
    )


@pytest.mark.parametrize("slice_rows", [1, 3, 1000])
def test_outer_join_returns_each_combination_once(spark, slice_rows):
    rng = random.Random(slice_rows)
    keys = [None, "hot", "hot", "hot", *"abcdefgh"]
    sides = [
        {(rng.choice(keys), rng.choice([None, *range(9)])) for _ in range(n)}
        for n in (9, 30, 5)
    ]
    expected = [
        (key, *values)
        for key in {key for side in sides for key, _ in side}
        for values in product(
            *([v for k, v in side if k == key] or [None] for side in sides)
        )
    ]
    dfs = [
        make_df(spark, f"key string, v{n} int", *side) for n, side in enumerate(sides)
    ]
    assert_same_rows(joins.outer_join_all(dfs, ["key"], slice_rows), expected)


def test_membership_ignores_duplicates_and_never_matches_null(spark):
    df = make_df(spark, "id string", ("a",), ("a",), ("b",), (None,))
    members_df = make_df(spark, "other_name string", ("a",), ("a",), (None,))
    flagged_df = joins.flag_members(df, ["id"], members_df, "known")
    assert_same_rows(
        flagged_df, [("a", True), ("a", True), ("b", False), (None, False)]
    )


def test_max_per_key_ranks_nulls_lowest(spark):
    rows = [(1, None, "z"), (1, 0, None), (1, 0, "a"), (2, None, None)]
    df = make_df(spark, "key int, a int, b string", *rows)
    assert_same_rows(
        joins.max_per_key(df, ["key"], ["a", "b"]), [(1, 0, "a"), (2, None, None)]
    )
