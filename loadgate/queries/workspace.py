"""Input tables and a scratch warehouse for running a predefined job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from loadgate.files import TempLocation, Location
from loadgate.operators.sheets import as_sheet_rows
from loadgate.session import get_shared_folder
from loadgate.sinks.warehouse import Warehouse
from loadgate.sources.master import MasterData
from loadgate.sources.tables import TableFolder


class Workspace(TableFolder):
    """A folder of input tables paired with a new scratch location for output."""

    @cached_property
    def scratch(self) -> Location:
        return TempLocation(
            Location(self.spark, get_shared_folder(self.spark)) / "loadgate", "run"
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, (self.scratch / "tables").path)

    @cached_property
    def output(self) -> str:
        return (self.scratch / "output").path

    @cached_property
    def master(self) -> MasterData:
        return MasterData(self)

    def sheet_rows(self) -> DataFrame:
        return as_sheet_rows(self.read("sheet_rows"))

    def working_copy(self, table: str) -> Warehouse:
        """Return the warehouse with a shallow clone of ``table``, which shares its files until replaced."""
        self.warehouse.adopt(table, self.path(table), self.read(table).schema)
        return self.warehouse


def lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def rename_source_to_workbook_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("source", "workbook_id")
