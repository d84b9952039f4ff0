"""Helpers for reading staging tables as streams and writing micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadgate.sinks.warehouse import Warehouse
from loadgate.sources.tables import SCHEMAS

# By default Spark ignores a new file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "3650000d"


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under ``folder``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        **file_stream_options(files_per_batch)
    )
    return reader.parquet(folder)


def file_stream_options(files_per_batch: int | None) -> dict[str, Any]:
    """Return file stream options that include every file, regardless of age or directory depth."""
    options = {"recursiveFileLookup": True, "maxFileAge": _MAX_FILE_AGE}
    return (
        options | {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else options
    )


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch and its ID to ``write_batch``.

    Triggers every ``interval`` or, if none is given, processes all available data and stops. The
    checkpoint is stored with ``table``, so a restart resumes from it. Spark replays an interrupted
    batch with the same ID, which ``write_batch`` uses to make the write idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", (warehouse.folder(table) / "_checkpoint").path)
        .trigger(**trigger)
        .start()
    )


def append_batch(
    warehouse: Warehouse,
    table: str,
    batch_df: DataFrame,
    batch_id: int,
    compact_after: int = 100,
) -> None:
    """Write a batch as a part named after its ID, and periodically compact earlier batches.

    Only the latest batch can be replayed, so only that batch must remain a separate part.
    """
    warehouse.append(table, batch_df, part=str(batch_id))
    earlier_parts = [
        part
        for part in warehouse.version(table).parts
        if part.isdigit() and int(part) < batch_id
    ]
    if len(earlier_parts) >= compact_after:
        warehouse.compact(table, earlier_parts, into=f"before-{batch_id}")
