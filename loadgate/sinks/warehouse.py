"""Versioned Parquet tables with atomic overwrites.

Overwriting a Parquet folder in place loses the table if the job fails mid-write, and is not
possible while the job reads from it. Instead, every write goes to a new folder, and a small version
file, committed last, lists the folders that make up the table::

    <root>/<table>/rows-<unique>/part-*.parquet
    <root>/<table>/_versions/0000000002.json

Earlier versions stay readable for jobs that are still using them. Cleanup is left to the
storage retention policy; ``superseded`` lists the folders that are no longer referenced.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadgate.files import TempLocation, Location, safe_file_name
from loadgate.frames import observe_row_count
from loadgate.sources.tables import TableSource

WHOLE = "whole"


class TableStore(TableSource, Protocol):
    """A store whose tables can be overwritten, such as a warehouse, database or workbook export."""

    def replace(
        self, name: str, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> int:
        """Overwrite the table with ``df`` and return the number of rows written.

        ``notes`` holds lineage metadata, which is persisted if the store supports it.
        """


@dataclass(frozen=True)
class Version:
    """A table snapshot mapping part names to folders. Version 0 means the table does not exist yet."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    schema: dict[str, Any] | None = None
    notes: dict[str, Any] = field(default_factory=dict)


class Warehouse:
    """A folder of tables. Names are lowercased. Only appends may run concurrently on a table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root).qualified()

    def folder(self, name: str) -> Location:
        if not name or safe_file_name(name) != name:
            raise ValueError(f"{name!r} cannot be a table name")
        return self.root / name.lower()

    def version(self, name: str) -> Version:
        """Return the current version, found by binary search since version numbers are contiguous."""

        def is_missing(version_number: int) -> bool:
            return not self._version_file(name, version_number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            Version(**json.loads(self._version_file(name, latest).read_text()))
            if latest
            else Version()
        )

    def exists(self, name: str) -> bool:
        return self._version_file(name, 1).exists()

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version of a table, optionally limited to ``parts``."""
        version = self.version(name)
        if version.schema is None:
            raise LookupError(f"There is no table {name!r} in {self.root.path}")
        return self.read_version(version, parts)

    def read_version(
        self, version: Version, parts: Collection[str] | None = None
    ) -> DataFrame:
        selected_paths = (
            path
            for part, path in version.parts.items()
            if parts is None or part in parts
        )
        folders = [Location(self.spark, path).as_pattern() for path in selected_paths]
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *folders
        )

    def replace(
        self, name: str, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> int:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        folder, row_count = self._write(name, df)
        self.adopt(name, folder, df.schema, notes)
        return row_count

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists(name):
            self.commit(name, {}, schema)

    def append(self, name: str, df: DataFrame, part: str | None = None) -> int:
        """Append rows, creating the table if it does not exist.

        Writing a named ``part`` again replaces it, which makes retries idempotent.
        """
        if (schema_json := self.version(name).schema) is not None:
            expected_schema = StructType.fromJson(schema_json).simpleString()
            if expected_schema != df.schema.simpleString():
                raise ValueError(
                    f"Cannot append {df.schema.simpleString()} to {name}, which is {expected_schema}"
                )
        folder, row_count = self._write(name, df)
        new_parts = {part or uuid.uuid4().hex: folder}
        while True:
            current = self.version(name)
            with suppress(FileExistsError):
                self.commit(
                    name,
                    current.parts | new_parts,
                    df.schema,
                    current.notes,
                    follows=current,
                )
                return row_count

    def compact(
        self,
        name: str,
        parts: Collection[str],
        into: str,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact ``parts`` into a single part so that frequent appends do not slow down reads."""
        current = self.version(name)
        df = self.read_version(current, [*parts, into])
        folder, _ = self._write(name, reduce(df) if reduce else df)
        remaining_parts = {
            part: path for part, path in current.parts.items() if part not in parts
        }
        schema = StructType.fromJson(current.schema)
        self.commit(
            name,
            remaining_parts | {into: folder},
            schema,
            current.notes,
            follows=current,
        )

    def write_parts(
        self, name: str, df: DataFrame, partition_column: str
    ) -> dict[str, str]:
        """Write ``df`` in one pass, partitioned by ``partition_column``, and return the uncommitted parts."""
        with TempLocation(self.folder(name), "rows") as output_dir:
            df.write.partitionBy(partition_column).parquet(output_dir.path)
        return {
            entry.partition("=")[2]: (output_dir / entry).path
            for entry in output_dir.names()
        }

    def commit(
        self,
        name: str,
        parts: Mapping[str, str],
        schema: StructType | None = None,
        notes: Mapping[str, Any] | None = None,
        follows: Version | None = None,
    ) -> None:
        """Commit fully written folders as the next table version, without copying them.

        Raises ``FileExistsError`` if another writer has committed since ``follows`` was read.
        """
        version_number = (follows or self.version(name)).number + 1
        version = Version(
            version_number,
            dict(parts),
            schema and schema.jsonValue(),
            dict(notes or {}),
        )
        self._version_file(name, version_number).publish_text(
            json.dumps(asdict(version))
        )

    def adopt(
        self,
        name: str,
        folder: str | None,
        schema: StructType | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit one fully written folder as the entire table, or an empty table if no folder is given."""
        self.commit(name, {WHOLE: folder} if folder else {}, schema, notes)

    @contextmanager
    def export(
        self,
        name: str,
        schema: StructType | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Iterator[TempLocation]:
        """Yield a new folder for files of any format; it replaces the export ``name`` if the block succeeds."""
        with TempLocation(self.folder(name), "files") as output_dir:
            yield output_dir
        self.adopt(name, output_dir.path, schema, notes)

    def location(self, name: str) -> Location:
        """Return the current folder of a table or export that was committed as a single folder."""
        if (path := self.version(name).parts.get(WHOLE)) is None:
            raise LookupError(f"There is no export {name!r} in {self.root.path}")
        return Location(self.spark, path)

    def superseded(self, name: str) -> list[str]:
        """List the table's folders that no current table version in this warehouse references."""
        active_paths = [
            f"{path}/"
            for table in self.root.names()
            for path in self.version(table).parts.values()
        ]
        folders = (
            (self.folder(name) / entry).path for entry in self.folder(name).names()
        )
        return [
            path
            for path in folders
            if not any(active.startswith(f"{path}/") for active in active_paths)
        ]

    def _version_file(self, name: str, version_number: int) -> Location:
        return self.folder(name) / "_versions" / f"{version_number:010d}.json"

    def _write(self, name: str, df: DataFrame) -> tuple[str, int]:
        observed_df, observation = observe_row_count(df)
        with TempLocation(self.folder(name), "rows") as output_dir:
            observed_df.write.parquet(output_dir.path)
        return output_dir.path, observation.get["rows"]
