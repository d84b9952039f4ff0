"""Copy load batches from the shared staging tables into cleaned tables."""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.frames import estimate_size_bytes, sql_string, union_by_name
from loadgate.operators.cleaning import (
    DEFAULT_RULES,
    blanks_to_null,
    clean_table,
    normalize_column_names,
)
from loadgate.operators.joins import sort_and_deduplicate
from loadgate.plans.stage import StagingResult, stage_table
from loadgate.session import run_concurrently
from loadgate.sinks.warehouse import TableStore, Warehouse
from loadgate.sources.tables import TableSource

# Maps each source system to its staging table.
SOURCES = {
    "items": "item_stage",
    "boms": "bom_stage",
    "documents": "doc_stage",
    "relations": "relation_stage",
}

# Staged data has already been stored in a database, so every string column of a clone gets a bounded width.
_CLONE_RULES = replace(DEFAULT_RULES, unbounded=())

_PART_BYTES = 1 << 30
_MIN_PARTS, _MAX_PARTS = 4, 4096


def clone_batch(
    staging: TableSource,
    source: str,
    load_id: str,
    store: TableStore,
    table: str,
    clean: bool = True,
    sources: Mapping[str, str] = SOURCES,
) -> StagingResult:
    """Overwrite ``table`` with the deduplicated rows of one load batch, cleaned unless ``clean`` is false."""
    if source not in sources:
        raise ValueError(
            f"Unknown source {source!r}; choose one of {', '.join(sources)}"
        )
    batch_df = staging.read(sources[source]).where(
        f"loadidentifier = {sql_string(load_id)}"
    )
    df = (
        clean_table(normalize_column_names(batch_df))
        if clean
        else blanks_to_null(batch_df)
    )
    return stage_table(df, store, table, _CLONE_RULES)


class BatchClones:
    """Manage ``<table>_clean``, a cleaned copy of all batches in one staging table.

    ``load_batch`` holds the raw load id. Batches are too numerous and too skewed for one partition each,
    so they are hashed into a fixed number of partitions and sorted within each file. Reading or
    reprocessing a batch touches one partition. Rows without a load id go to ``<table>_unassigned``.
    """

    def __init__(self, staging: TableSource, source_table: str, warehouse: Warehouse):
        self.source_table = source_table
        self.table = f"{source_table}_clean"
        self._staged = staging.read(source_table)
        self._warehouse = warehouse

    def clone_all(self, run_id: str, parts: int | None = None) -> None:
        """Clone every batch, unless an earlier attempt with the same ``run_id`` has already committed.

        The partition count, ``parts``, is derived from the size of the staging table by default.
        """
        if self._warehouse.version(self.table).notes.get("run_id") == run_id:
            return
        parts = parts or min(
            _MIN_PARTS + estimate_size_bytes(self._staged) // _PART_BYTES, _MAX_PARTS
        )
        unassigned_df = self._staged.where(
            "loadidentifier IS NULL OR loadidentifier = ''"
        )
        self._warehouse.replace(f"{self.source_table}_unassigned", unassigned_df)
        cleaned_df = self._cleaned("loadidentifier <> ''")
        # Range partitioning on all columns limits the partitions each task writes, colocates small batches and splits large ones.
        bucketed_df = cleaned_df.selectExpr("*", f"crc32(load_batch) % {parts} AS part")
        sorted_df = sort_and_deduplicate(
            bucketed_df, ["part", "load_batch"], hot_in=self._staged
        )
        partition_dirs = self._warehouse.write_parts(self.table, sorted_df, "part")
        self._warehouse.commit(
            self.table,
            partition_dirs,
            cleaned_df.schema,
            {"run_id": run_id, "parts": parts},
        )

    def clone_again(self, load_id: str) -> None:
        """Refresh one batch from the staging table, leaving all other batches unchanged."""
        partition = self._part_of(load_id)
        load_id_literal = sql_string(load_id)
        other_batches_df = self._warehouse.read(self.table, [partition]).where(
            f"load_batch <> {load_id_literal}"
        )
        partition_df = other_batches_df.unionByName(
            self._cleaned(f"loadidentifier = {load_id_literal}").distinct()
        )
        self._warehouse.append(self.table, partition_df, partition)

    def read_batch(self, load_id: str) -> DataFrame:
        partition_df = self._warehouse.read(self.table, [self._part_of(load_id)])
        return partition_df.where(f"load_batch = {sql_string(load_id)}")

    def row_marks(self) -> DataFrame:
        """Return an indicator row for each staged row and each written row, for per-batch counts."""
        input_df = self._staged.where("loadidentifier <> ''").selectExpr(
            "loadidentifier", "1 AS read"
        )
        output_df = self._warehouse.read(self.table).selectExpr(
            "load_batch AS loadidentifier", "1 AS kept"
        )
        return union_by_name([input_df, output_df]).withColumn(
            "source_table", F.lit(self.source_table)
        )

    def _cleaned(self, condition: str) -> DataFrame:
        filtered_df = self._staged.where(condition).selectExpr(
            "*", "loadidentifier AS load_batch"
        )
        return clean_table(filtered_df)

    def _part_of(self, load_id: str) -> str:
        return str(
            zlib.crc32(load_id.encode())
            % self._warehouse.version(self.table).notes["parts"]
        )


def clone_all_sources(
    staging: TableSource,
    warehouse: Warehouse,
    run_id: str,
    sources: Mapping[str, str] = SOURCES,
) -> DataFrame:
    """Clone all batches of all sources and return row counts per batch.

    After an interruption, rerunning with the same ``run_id`` skips the sources that have completed.
    """
    clones = [
        BatchClones(staging, table, warehouse)
        for table in dict.fromkeys(sources.values())
    ]
    run_concurrently(warehouse.spark, lambda clone: clone.clone_all(run_id), clones)
    return (
        union_by_name(clone.row_marks() for clone in clones)
        .groupBy("source_table", "loadidentifier")
        .agg(F.expr("count(read) AS rows_read"), F.expr("count(kept) AS rows_kept"))
        .selectExpr("*", "rows_read - rows_kept AS duplicates_dropped")
    )
