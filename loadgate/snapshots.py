"""Intermediate results materialized to shared storage, so they survive executor loss."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame

from loadgate.files import TempLocation, Location
from loadgate.frames import observe_row_count
from loadgate.session import get_shared_folder


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame read back from Parquet, with truncated lineage and accurate size statistics for the planner.

    When used as a context manager, the snapshot is deleted on exit.
    """

    rows: DataFrame
    metrics: dict[str, Any]
    folder: TempLocation

    @property
    def count(self) -> int:
        return self.metrics["rows"]

    def discard(self) -> None:
        self.folder.discard()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self.discard()


def create_snapshot(
    rows: DataFrame, parent: Location | None = None, **metrics: str
) -> Snapshot:
    """Materialize ``rows`` to a new folder under ``parent``, which defaults to the shared folder.

    ``metrics`` maps names to SQL aggregate expressions that are computed during the write.
    """
    spark = rows.sparkSession
    observed_df, observation = observe_row_count(rows, **metrics)
    with TempLocation(
        parent or Location(spark, get_shared_folder(spark)) / "loadgate", "rows"
    ) as folder:
        observed_df.write.parquet(folder.path)
    snapshot_df = spark.read.schema(rows.schema).parquet(folder.as_pattern())
    return Snapshot(snapshot_df, observation.get, folder)
