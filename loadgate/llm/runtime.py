"""Spark utilities for the corpus operators: materialized intermediates, bounded batches and side inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector
from pyarrow.parquet import ParquetFile
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loadgate.files import task_filesystem
from loadgate.frames import quoted
from loadgate.snapshots import Snapshot, create_snapshot

T = TypeVar("T")

# Bytes of text a task processes at a time. Working memory is roughly 20 times this size.
CHUNK_BYTES = 4 << 20
# Composite key that distinguishes rows even when an id is null or shared by different texts.
ROW_KEY = ("id", "text_hash")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to suit executors with a few gigabytes of memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(CHUNK_BYTES))


def sanitize_text_column(name: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(quoted(name))), F.lit(""))


def row_key(id_column: str, text_column: str) -> list[Column]:
    """Build the column expressions for ``ROW_KEY``."""
    return [
        F.col(quoted(id_column)).alias("id"),
        F.hash(sanitize_text_column(text_column)).alias("text_hash"),
    ]


def materialize(df: DataFrame, **metrics: str) -> Snapshot:
    """Snapshot ``df`` and immediately clean up its shuffle files, which are no longer needed.

    This limits a multi-step job's local disk usage to that of its largest step rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return create_snapshot(df, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``keys``, so the result is independent of partitioning."""
    hash_fraction = F.pmod(F.xxhash64(*keys), F.lit(1 << 53)) / (1 << 53)
    # Prefilter so that each partition does not contribute ``max_rows`` candidates to the top-k merge.
    return (
        df.where(hash_fraction * df.count() < 1.2 * max_rows + 50)
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


def write_side_table(
    df: DataFrame, block_rows: int
) -> Callable[[], Iterator[pa.RecordBatch]]:
    """Write ``df`` to the shared folder and return a function that reads it in batches within a task.

    Unlike a broadcast, the data is not collected in a single process and does not need to fit in memory.
    """
    filesystem, folder = task_filesystem(materialize(df).folder)

    def read_batches() -> Iterator[pa.RecordBatch]:
        for entry in filesystem.get_file_info(FileSelector(folder)):
            if entry.base_name.startswith("part-"):
                with ParquetFile(entry.path, filesystem=filesystem) as file:
                    yield from file.iter_batches(block_rows, use_threads=False)

    return read_batches


def broadcast_with_worker_cache(
    spark: SparkSession, build: Callable[[Any], T], data: Any
) -> Callable[[], T]:
    """Broadcast ``data`` and return a getter for ``build(data)``, computed once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that divide ``texts`` into chunks of about ``CHUNK_BYTES`` without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array | list], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF with the given ``return_type`` that applies ``func`` to bounded chunks of texts."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(texts[chunk]), arrow_type)
                for chunk in iter_chunk_slices(texts)
            ]
        )

    return apply_in_chunks
