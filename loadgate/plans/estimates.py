"""Approximate profiling with fixed-size sketches, for cases where an exact count would shuffle every id."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.frames import union_by_name
from loadgate.functions.text import clean_id
from loadgate.operators.cleaning import blanks_to_null
from loadgate.sources.tables import TableSource

ID_COLUMNS = {
    "item_stage": ("tc_id", "alternateid"),
    "bom_stage": ("child_tc_id",),
    "relation_stage": ("item_id", "doc_id"),
}

# 2**14 registers give a standard error of 0.8%; small counts are nearly exact.
_HLL_PRECISION_BITS = 14
# With this many counters, the error in a frequent value's count is below 0.04% of the total count.
_SKETCH_COUNTERS = 10_000
# Per-partition sketches are merged in two stages because a single task could not handle them all.
_NUM_MERGE_TASKS = 256


def profile_batches(stage_df: DataFrame) -> DataFrame:
    """Return each load batch's row count and approximate distinct counts of items and alternate ids."""

    def estimate_distinct_count(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _HLL_PRECISION_BITS))

    return (
        blanks_to_null(stage_df.select("loadidentifier", "tc_id", "alternateid"))
        .groupBy("loadidentifier")
        .agg(
            F.count("*").alias("staged_rows"),
            estimate_distinct_count("tc_id").alias("approx_items"),
            estimate_distinct_count("alternateid").alias("approx_altids"),
        )
    )


def find_frequent_ids(
    tables: TableSource,
    columns_by_table: Mapping[str, Sequence[str]] = ID_COLUMNS,
    min_support: float = 0.005,
) -> DataFrame:
    """Find cleaned ids, such as placeholders, that make up at least ``min_support`` of a column's non-null values.

    To avoid false negatives, ids whose estimated frequency reaches 75% of the threshold are also returned.
    """
    cutoff = min_support * 0.75
    return union_by_name(
        _find_frequent_ids_in_table(tables.read(table), table, columns, cutoff)
        for table, columns in columns_by_table.items()
    )


def _find_frequent_ids_in_table(
    df: DataFrame, table: str, columns: Sequence[str], cutoff: float
) -> DataFrame:
    # At most 1 / cutoff values can reach the cutoff; reserve one extra slot for null.
    top_k = math.ceil(1 / cutoff) + 1
    num_counters = max(_SKETCH_COUNTERS, 30 * top_k)
    partial_aggs = [F.expr(f"count({name}) AS {name}_filled") for name in columns]
    partial_aggs += [
        F.expr(f"approx_top_k_accumulate({name}, {num_counters}) AS {name}")
        for name in columns
    ]
    sketches_sql = ", ".join(
        f"""struct('{table}.{name}' AS id_column, sum({name}_filled) AS filled,
                   approx_top_k_estimate(approx_top_k_combine({name}, {num_counters}), {top_k}) AS top)"""
        for name in columns
    )
    return (
        df.select(*(clean_id(name).alias(name) for name in columns))
        .groupBy(F.expr(f"spark_partition_id() % {_NUM_MERGE_TASKS} AS merger"))
        .agg(*partial_aggs)
        .groupBy(F.lit(table))
        .agg(F.expr(f"array({sketches_sql}) AS sketches"))
        .selectExpr("inline(sketches)")
        .selectExpr("*", "inline(top) AS (id_value, approx_rows)")
        .where(f"id_value IS NOT NULL AND approx_rows >= filled * {cutoff}D")
        .select("id_column", "id_value", "filled", "approx_rows")
    )
