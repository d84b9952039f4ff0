"""Utilities for directories and small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import threading
import uuid
from functools import cached_property
from typing import Self
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

_MOVE_LOCK = threading.Lock()


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._handle.getParent().toString() or ".")

    def qualified(self) -> Location:
        """Return the location with a scheme and absolute path, so it resolves the same on every node."""
        return Location(self.spark, self._fs.makeQualified(self._handle).toString())

    def resolved(self) -> Location:
        """Resolve an existing path to its physical location, following any mount table."""
        return Location(self.spark, self._fs.resolvePath(self._handle).toString())

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped, so Spark readers treat them literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._fs.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._handle).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._handle)

    def read_text(self) -> str:
        stream = self._fs.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._handle)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically. It must not already exist."""
        with TempLocation(self.parent, "_pending") as temp_file:
            temp_file.write_text(text)
            temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename without overwriting.

        HDFS guarantees this across processes; on other file systems the lock only guarantees it across threads.
        """
        with _MOVE_LOCK:
            if not target.exists() and self._fs.rename(self._handle, target._handle):
                return
        if target.exists():
            raise FileExistsError(target.path)
        raise OSError(f"Cannot move {self.path} to {target.path}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TempLocation(Location):
    """A uniquely named temporary file or directory.

    These are the only paths the library deletes: the name is generated here, so everything under
    it was written by this run. When used as a context manager, it is deleted if the block raises.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._fs.delete(self._handle, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is not None:
            self.discard()


def safe_file_name(title: str) -> str:
    """Replace characters that are special in file names or glob patterns with hyphens."""
    return re.sub(r'^[._]|[\\/:*?"<>|\[\]{}\x00-\x1f]', "-", title)


def task_filesystem(location: Location) -> tuple[fs.FileSystem, str]:
    """Return an Arrow file system and path that Python tasks can use to write to an existing directory."""
    scheme, _, path = location.resolved().path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")
