"""Ingest workbooks as they arrive in a drop folder.

Spark's file stream source skips the same files as its batch reader and tracks all paths on the driver.
Here the stream is only a trigger: each run lists the folder on executors and loads files not yet in the report.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadgate.operators.profiling import profile_table, storage_type, with_storage_types
from loadgate.plans.load import OWN_COLUMNS, LoadOptions, SheetLoad, report_table
from loadgate.sinks.warehouse import Warehouse
from loadgate.snapshots import create_snapshot
from loadgate.sources.folders import WORKBOOK_EXTENSION, DropFolder
from loadgate.sources.workbooks import DEFAULT_SHEET, SheetSelector, read_workbook_rows
from loadgate.streaming.common import append_batch, start


def watch_folder(
    folder: str,
    warehouse: Warehouse,
    table: str,
    columns: Sequence[str],
    sheets: SheetSelector = DEFAULT_SHEET,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each new workbook to ``table`` exactly once and record its load status in ``<table>_report``.

    Files must arrive atomically, for example by being moved in. They are loaded in batches of about
    ``files_per_batch``. Values are stored as strings because later files can change the inferred
    types; ``read_ingested_table`` applies the types on read.
    """
    spark = warehouse.spark
    report_name = report_table(table)
    options = LoadOptions(columns, typed=False)
    drop_folder = DropFolder(spark, folder)

    def load_batch(files_df: DataFrame) -> None:
        # Write the report last. If the job stops between the writes, the retry reuses the ID and overwrites the rows.
        batch_id = 1 + max(
            (
                int(part)
                for part in warehouse.version(report_name).parts
                if part.isdigit()
            ),
            default=-1,
        )
        with create_snapshot(
            read_workbook_rows(drop_folder.pick(files_df), sheets)
        ) as decoded, SheetLoad(decoded.rows, options) as sheet_load:
            append_batch(warehouse, table, sheet_load.table(), batch_id)
            append_batch(
                warehouse,
                report_name,
                sheet_load.report(warehouse.read(table, [str(batch_id)])),
                batch_id,
            )

    def load_new_files(trigger_df: DataFrame, trigger_id: int) -> None:
        files_df = drop_folder.listing(WORKBOOK_EXTENSION)
        if warehouse.exists(report_name):
            files_df = files_df.join(
                warehouse.read(report_name).selectExpr("source AS file_path"),
                "file_path",
                "left_anti",
            )
        with create_snapshot(files_df) as new_files:
            num_batches = (
                math.ceil(new_files.count / files_per_batch)
                if files_per_batch
                else min(new_files.count, 1)
            )
            for batch_index in range(num_batches):
                load_batch(
                    new_files.rows.where(
                        f"pmod(hash(file_path), {num_batches}) = {batch_index}"
                    )
                )

    trigger_stream_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start(trigger_stream_df, warehouse, table, load_new_files, interval)


def read_ingested_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the rows ingested by ``watch_folder``, with the types and widths a batch load would infer."""
    raw_df = warehouse.read(table)
    types_df = profile_table(raw_df.drop(*OWN_COLUMNS)).select(
        "column_name", storage_type()
    )
    return with_storage_types(raw_df, dict(types_df.collect()))
