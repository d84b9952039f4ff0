"""Skew-resistant joins and sorts for data in which one key holds a large share of the rows.

Join skew is handled in two ways. Adaptive query execution (AQE) splits partitions that are large in
bytes. That misses narrow rows with the same key, which compress to almost nothing, so joins of raw rows
also detect hot keys up front and salt them. Spark broadcasts a side when its measured size allows; only
the bounded-size Bloom filter in ``prefilter_by_keys`` has a broadcast hint.
"""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from loadgate.frames import quoted, union_by_name

_SALT_COLUMN = "_salt"
# Slices (salt buckets) are hash-partitioned, so many small ones are needed to fill partitions evenly.
_SLICES_PER_PARTITION = 32
_MAX_SLICES = 4096
# A key is hot above this share of the rows, so there are at most 200 hot keys.
_HOT_KEY_THRESHOLD = 0.005
_MAX_TRACKED_KEYS = 2000
_NUM_SKETCHES = 64
# Size in 64-bit words. With three bits per key, ten million keys give a false positive rate of about 1 in 17.
_BLOOM_FILTER_WORDS = 1 << 20
_HOT_KEY_CACHE: WeakKeyDictionary[DataFrame, tuple[threading.Lock, dict]] = (
    WeakKeyDictionary()
)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Inner join with salting to spread the hot keys of ``rows`` across many tasks.

    Hot key detection scans the key columns of ``hot_in`` (``rows`` by default), so that DataFrame
    should be cheap to compute.
    """
    rows, other, keys = _salt_hot_keys(
        rows, other, keys, rows if hot_in is None else hot_in
    )
    return rows.join(other, keys).drop(_SALT_COLUMN)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table that has one row per key, using null-safe equality.

    AQE splits a skewed partition only if both sides come directly from a shuffle. A lookup table
    that was just grouped by its keys would keep that partitioning and pin a hot key to one task;
    null-safe equality forces a separate shuffle. Keys that are hot in ``hot_in``, the raw rows
    that ``rows`` is derived from, are also salted.
    """
    if hot_in is not None:
        rows, lookup, keys = _salt_hot_keys(rows, lookup, keys, hot_in)
    aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined = rows.join(lookup.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(_SALT_COLUMN, *aliases.values())


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``keys`` may occur in ``other``, without shuffling them. Null keys match.

    Use before an exact join to keep wide unmatched rows out of its shuffle. The keys of ``other`` go
    into a bounded-size Bloom filter: no match is dropped, but false positives grow with the key count.
    """
    key_hash = _key_hash_expr(rows, keys)
    word_index = f"({key_hash} & {_BLOOM_FILTER_WORDS - 1})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 48, 56)
    )
    bloom_filter = other.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"_word = {word_index} AND (_bits | {bit_mask}) = _bits"),
        "left_semi",
    )


def flag_members(
    rows: DataFrame,
    keys: Sequence[str],
    members: DataFrame,
    flag_column: str,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether a row's ``keys`` appear in ``members``.

    The columns of ``members`` are matched by position and its duplicates are ignored. A key that
    contains a null is never a member.
    """
    keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    member_keys = (
        members.toDF(*keys)
        .distinct()
        .selectExpr("*", f"{keys_not_null} AS {flag_column}")
    )
    return lookup_join(rows, member_keys, keys, hot_in=hot_in).withColumn(
        flag_column, F.expr(f"{flag_column} IS TRUE")
    )


def with_group_size(
    rows: DataFrame, keys: Mapping[str, Column], size_column: str, at_least: int = 1
) -> DataFrame:
    """Add each row's group size as ``size_column``, keeping groups with ``at_least`` rows or more.

    Aggregates first and joins the counts back, because a window would sort each group in one task.
    """
    keyed = rows.withColumns(dict(keys))
    group_sizes = (
        keyed.groupBy(*keys)
        .agg(F.expr(f"count(*) AS {size_column}"))
        .where(f"{size_column} >= {at_least}")
    )
    candidates = (
        prefilter_by_keys(keyed, group_sizes, list(keys)) if at_least > 1 else keyed
    )
    return lookup_join(candidates, group_sizes, list(keys), "inner", hot_in=keyed).drop(
        *keys
    )


def max_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` columns of the highest-sorting row for each key. Nulls sort lowest.

    Unlike a ranking window, this is partially aggregated before the shuffle.
    """
    max_struct = F.max(F.struct(*order_by)).alias("_winner")
    aggregated = rows.groupBy(*keys).agg(max_struct, *aggregates)
    return aggregated.select(*keys, "_winner.*", *aggregated.columns[len(keys) + 1 :])


def sort_balanced(rows: DataFrame, *order_by: Column) -> DataFrame:
    """Sort globally, breaking ties by input partition so that a hot value can span many tasks."""
    return rows.orderBy(*order_by, F.spark_partition_id())


def sort_and_deduplicate(
    rows: DataFrame, leading_columns: Sequence[str], hot_in: DataFrame
) -> DataFrame:
    """Deduplicate and sort globally by ``leading_columns``, then the remaining columns, in one shuffle.

    Sorting sends all duplicates of a row to one task. If an entire row is hot in ``hot_in``, the raw
    rows that ``rows`` is derived from, duplicates are dropped first at the cost of a second shuffle.
    """
    if _estimate_hot_key_shares(hot_in, "xxhash64(*)"):
        rows = rows.distinct()
    sort_columns = [
        quoted(name) for name in dict.fromkeys([*leading_columns, *rows.columns])
    ]
    row_number = F.row_number().over(
        Window.partitionBy(sort_columns).orderBy(sort_columns[0])
    )
    numbered = rows.repartitionByRange(*sort_columns).withColumn("_copy_no", row_number)
    return (
        numbered.where("_copy_no = 1")
        .drop("_copy_no")
        .sortWithinPartitions(sort_columns)
    )


def outer_join_all(
    tables: Sequence[DataFrame], keys: Sequence[str], slice_rows: int = 20_000
) -> DataFrame:
    """Full outer join tables that share only the ``keys`` columns and contain no duplicate rows.

    Null keys match each other, and duplicate keys produce a Cartesian product. Spark never splits
    a hot key in a full outer join, so it is salted: the table with the most rows for the key is split
    into slices of about ``slice_rows`` output rows, and the other tables' rows are replicated to each.
    """
    key_columns = [quoted(key) for key in keys]
    output_row_count = (
        "reduce(sort_array(collect_list(count)), 1D, (product, n) -> product * n)"
    )
    hot_keys = (
        union_by_name(
            table.selectExpr(*key_columns, f"{table_index} AS _sliced")
            for table_index, table in enumerate(tables)
        )
        .groupBy(*key_columns, "_sliced")
        .count()
        .groupBy(*key_columns)
        .agg(
            F.expr("max(struct(count, _sliced))._sliced AS _sliced"),
            F.expr(
                f"int(ceil(least(max(count), {output_row_count} / {slice_rows}))) AS _slices"
            ),
        )
        .where("_slices > 1")
    )
    salted_tables = (
        _add_sliced_join_key(table, table_index, keys, hot_keys)
        for table_index, table in enumerate(tables)
    )
    joined = reduce(lambda left, right: left.join(right, "_key", "full"), salted_tables)
    # A slice that no row hashed to contains only replicas, which must not be emitted as unmatched rows.
    original_flags = [f"_original_{table_index}" for table_index in range(len(tables))]
    return (
        joined.where(" OR ".join(original_flags))
        .select("_key.*", "*")
        .drop("_key", "_slice", *original_flags)
    )


def _add_sliced_join_key(
    table: DataFrame, table_index: int, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Prepare one side of ``outer_join_all`` by packing its keys and slice into a null-safe ``_key`` struct."""
    value_columns = [quoted(name) for name in table.columns if name not in keys]
    slice_ids = f"""
        CASE WHEN _slices IS NULL THEN array(0)
             WHEN _sliced = {table_index} THEN array(pmod(hash({", ".join(["0", *value_columns])}), _slices))
             ELSE sequence(0, _slices - 1) END"""
    return (
        lookup_join(table, hot_keys, keys)
        .selectExpr("*", f"explode({slice_ids}) AS _slice")
        .selectExpr(
            f"struct({', '.join(map(quoted, keys))}, _slice) AS _key",
            f"coalesce(_sliced = {table_index}, true) AS _original_{table_index}",
            *value_columns,
        )
    )


def _salt_hot_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], hot_in: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and the join keys, with a salt column added if there are hot keys.

    A hot row's salt is a hash of a few of its values and its input partition ID, which spreads even
    identical rows. Unlike a random salt, it stays the same when a lost task is retried. The other
    side's rows for that key are replicated once per salt value.
    """
    key_hash = _key_hash_expr(rows, keys)
    if not (hot_key_shares := _estimate_hot_key_shares(hot_in, key_hash)):
        return rows, other, list(keys)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices_by_hash = ", ".join(
        f"{hash_value}L, {min(math.ceil(share * num_partitions * _SLICES_PER_PARTITION), _MAX_SLICES)}"
        for hash_value, share in hot_key_shares.items()
    )
    num_slices = f"coalesce(map({slices_by_hash})[{key_hash}], 1)"
    atomic_columns = (
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    )
    value_columns = [quoted(name) for name in atomic_columns if name not in keys][:3]
    salt_expr = f"pmod(hash({', '.join(['spark_partition_id()', *value_columns])}), {num_slices})"
    return (
        rows.withColumn(_SALT_COLUMN, F.expr(salt_expr)),
        other.withColumn(
            _SALT_COLUMN, F.expr(f"explode(sequence(0, {num_slices} - 1))")
        ),
        [*keys, _SALT_COLUMN],
    )


def _key_hash_expr(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL that hashes ``keys`` cast to their types in ``rows``, so both join sides hash identically."""
    cast_keys = (
        f"CAST({quoted(key)} AS {rows.schema[key].dataType.simpleString()})"
        for key in keys
    )
    return f"xxhash64({', '.join(cast_keys)})"


def _estimate_hot_key_shares(rows: DataFrame, key_hash: str) -> dict[int, float]:
    """Map each hot key's hash to its estimated share of rows. Errors affect balance, never correctness.

    A single scan sketches every row's key, regardless of the source or its size. The result is cached
    for the lifetime of the DataFrame, so all joins that use the same DataFrame share that scan.
    """
    lock, cached_shares = _HOT_KEY_CACHE.setdefault(rows, (threading.Lock(), {}))
    with lock:
        if key_hash not in cached_shares:
            top_k_expr = F.expr(
                f"approx_top_k({key_hash}, {round(1 / _HOT_KEY_THRESHOLD)}, {_MAX_TRACKED_KEYS})"
            )
            sketches = rows.groupBy(F.spark_partition_id() % _NUM_SKETCHES).agg(
                F.count("*"), top_k_expr
            )
            total_rows, counts = 0, Counter()
            for _, row_count, top_keys in sketches.collect():
                total_rows += row_count
                counts.update(dict(top_keys))
            threshold = max(1, total_rows * _HOT_KEY_THRESHOLD)
            cached_shares[key_hash] = {
                hash_value: count / total_rows
                for hash_value, count in counts.items()
                if count > threshold
            }
        return cached_shares[key_hash]
