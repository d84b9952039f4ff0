"""List and read drop folders, the landing directories where users place files for ingestion.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, fail on paths with a colon, and
hold all paths on the driver. Files are therefore listed and opened on executors through Arrow file systems.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadgate.files import Location, task_filesystem
from loadgate.frames import sql_string, create_status_df

# Only files with this case-sensitive suffix are treated as workbooks.
WORKBOOK_EXTENSION = "xlsx"

_ENTRY_SCHEMA = (
    "file_path string, modified_at timestamp, file_size bigint, is_folder boolean"
)
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class Files:
    """Files that are opened lazily, one at a time, by the tasks that process them.

    ``paths`` has a ``file_path`` column. ``content`` returns a file's bytes, or None if it is missing or inaccessible.
    """

    paths: DataFrame
    content: Callable[[str], bytes | None]


class DropFolder:
    """All files under a folder, regardless of name, or a single file. Paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, path: str):
        if not Location(spark, path).exists():
            raise FileNotFoundError(f"There is no file or folder {path}")
        self.spark = spark
        self.filesystem, self.root = task_filesystem(Location(spark, path))
        self._top = ("", None, None, True)
        if (entry := self.filesystem.get_file_info(self.root)).is_file:
            self.root = posixpath.dirname(self.root)
            self._top = (entry.base_name, entry.mtime, entry.size, False)

    def listing(self, suffix: str = "") -> DataFrame:
        """List files as ``(file_path, modified_at, file_size)``, scanning subfolders in parallel."""
        top_level_df = self._open_folders(
            create_status_df(self.spark, [self._top], _ENTRY_SCHEMA), recursive=False
        )
        entries_df = self._open_folders(self.dealt_out(top_level_df), recursive=True)
        return entries_df.where(
            f"NOT is_folder AND endswith(file_path, {sql_string(suffix)})"
        ).drop("is_folder")

    def pick(self, files_df: DataFrame) -> Files:
        """Return the given files from the listing as ``Files``, repartitioned for parallel reading."""
        filesystem, root = self.filesystem, self.root

        def read_bytes(path: str) -> bytes | None:
            try:
                with filesystem.open_input_file(f"{root}/{path}") as file:
                    return file.read()
            except (FileNotFoundError, PermissionError):
                return None

        return Files(self.dealt_out(files_df.select("file_path")), read_bytes)

    def read(self, files_df: DataFrame) -> DataFrame:
        """Read the given files as ``(file_path, file_bytes)``, with null bytes for missing or inaccessible files."""
        selected_files = self.pick(files_df)
        read_bytes = selected_files.content

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                contents, buffered_bytes = [], 0
                for files_read, path in enumerate(
                    batch["file_path"].to_pylist(), start=1
                ):
                    contents.append(read_bytes(path))
                    buffered_bytes += len(contents[-1] or b"")
                    if buffered_bytes >= _BATCH_BYTES or files_read == len(batch):
                        batch_slice = batch[files_read - len(contents) : files_read]
                        yield batch_slice.append_column(
                            "file_bytes", pa.array(contents, pa.binary())
                        )
                        contents, buffered_bytes = [], 0

        return selected_files.paths.mapInArrow(
            read_partition, "file_path string, file_bytes binary"
        )

    def dealt_out(self, df: DataFrame) -> DataFrame:
        """Repartition to a fixed count so that partitions are not coalesced by size.

        A row that references a file is small but expensive to process.
        """
        return df.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")))

    def _open_folders(self, entries_df: DataFrame, recursive: bool) -> DataFrame:
        """Replace each folder entry with the entries it contains."""
        filesystem = self.filesystem
        root = self.root
        schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

        def list_folder(folder: str) -> Iterator[tuple]:
            for entry in filesystem.get_file_info(
                FileSelector(f"{root}/{folder}".rstrip("/"), recursive=recursive)
            ):
                yield entry.path[
                    len(root) + 1 :
                ], entry.mtime, entry.size, entry.type == FileType.Directory

        def expand_folders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(*batch.to_pydict().values())
                if entries := [
                    entry
                    for row in rows
                    for entry in (list_folder(row[0]) if row[-1] else [row])
                ]:
                    yield pa.record_batch(list(zip(*entries)), schema=schema)

        return entries_df.mapInArrow(expand_folders, _ENTRY_SCHEMA)


def read_files(spark: SparkSession, folder: str, suffix: str = "") -> Files:
    """Return the files under ``folder``, or the single file it points to, for reading on executors."""
    drop_folder = DropFolder(spark, folder)
    return drop_folder.pick(drop_folder.listing(suffix))


def is_workbook() -> Column:
    return F.expr(f"endswith(file_path, '{WORKBOOK_EXTENSION}')")


def get_latest_workbooks(files_df: DataFrame) -> DataFrame:
    """Return the most recently modified workbook per folder, with the table name derived from its file name.

    Ties are broken by the smallest path. A folder without a workbook gets nulls.
    """
    age_expr = "timestampdiff(MICROSECOND, modified_at, TIMESTAMP_NTZ '1970-01-01')"
    if files_df.schema["modified_at"].dataType.typeName() == "timestamp":
        age_expr = "-unix_micros(modified_at)"
    candidate = F.when(
        is_workbook(), F.expr(f"struct({age_expr}, file_path, modified_at)")
    )
    return (
        files_df.groupBy(
            F.regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("folder")
        )
        .agg(F.min(candidate).alias("newest"))
        .select("folder", "newest.file_path", "newest.modified_at")
        .withColumn("table_name", table_name_for("file_path"))
    )


def find_latest_workbook(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Return the path and default table name of the latest workbook in ``folder``, excluding subfolders."""
    latest = (
        get_latest_workbooks(DropFolder(spark, folder).listing(WORKBOOK_EXTENSION))
        .where("folder = ''")
        .first()
    )
    if latest is None:
        raise FileNotFoundError(f"There is no workbook in {folder}")
    return (Location(spark, folder) / latest.file_path).path, latest.table_name


def table_name_for(path_column: str) -> Column:
    """Return a workbook's default table name: its lowercase file name without ``.xlsx``."""
    return F.expr(f"replace(lower(substring_index({path_column}, '/', -1)), '.xlsx')")
