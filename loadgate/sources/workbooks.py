"""Decode workbooks into sheet rows. Each task processes one file at a time and streams its rows."""

from __future__ import annotations

import io
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadgate import xlsx
from loadgate.operators.joins import lookup_join
from loadgate.operators.sheets import SHEET_ROW_SCHEMA
from loadgate.sources.folders import Files

# Pickle these modules by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALL_SHEETS = "all"
DEFAULT_SHEET = "clean"
SheetSelector = str | int | Sequence[str] | Sequence[int]

_BATCH_ROWS = 5_000


def parse_sheet_selector(sheets: SheetSelector) -> list[str | int] | None:
    """Return the selected sheet names or indexes, or None for all sheets."""
    if isinstance(sheets, str | int):
        return None if str(sheets).lower() == ALL_SHEETS else [sheets]
    return list(sheets)


def read_workbook_rows(
    files: Files | DataFrame, sheets: SheetSelector = ALL_SHEETS
) -> DataFrame:
    """Read the selected sheets as sheet rows, with the file path as their ``source``.

    ``sheets`` is ``"all"``, or one or more names or zero-based indexes. Every sheet has a row 1,
    even if it is empty. A file that is unreadable or lacks a selected sheet yields a row with a
    ``problem``; the caller must discard any rows emitted before the error was detected.

    ``files`` is a ``Files`` or a DataFrame of ``(file_path, file_bytes)``. A binary column is passed to
    tasks in batches of many files, so prefer ``Files`` for workbooks in a folder.
    """
    if isinstance(files, Files):
        input_df = files.paths
        iter_contents = partial(_iter_contents_from_paths, files.content)
    else:
        input_df = files.select("file_path", "file_bytes")
        iter_contents = _iter_inline_contents
    schema = StructType.fromDDL(SHEET_ROW_SCHEMA)
    return input_df.mapInArrow(
        partial(
            _decode_batches,
            iter_contents,
            parse_sheet_selector(sheets),
            to_arrow_schema(schema),
        ),
        schema,
    )


def get_decode_errors(df: DataFrame) -> DataFrame:
    """Return the files that could not be decoded, as ``(source, problem)``."""
    return df.where("problem IS NOT NULL").select("source", "problem")


def get_non_empty_cells(df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell with its address, excluding files with decode errors."""
    valid_df = lookup_join(
        df, get_decode_errors(df).select("source"), ["source"], "left_anti"
    )
    return (
        valid_df.selectExpr("*", "posexplode(cells) AS (position, cell_text)")
        .where("cell_text <> ''")
        .selectExpr(
            "source",
            "sheet_index",
            "sheet_name",
            "row_no",
            "position + 1 AS column_no",
            "cell_text",
        )
    )


def _iter_contents_from_paths(
    read_bytes: Callable[[str], bytes | None], batch: pa.RecordBatch
) -> Iterator[tuple]:
    return ((path, read_bytes(path)) for path in batch["file_path"].to_pylist())


def _iter_inline_contents(batch: pa.RecordBatch) -> Iterator[tuple]:
    return ((path.as_py(), content.as_py()) for path, content in zip(*batch.columns))


def _decode_batches(
    iter_contents: Callable[[pa.RecordBatch], Iterator[tuple]],
    selected_sheets: Sequence[str | int] | None,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in iter_contents(batch))
    rows = (
        row
        for path, content in files
        for row in _parse_workbook(path, content, selected_sheets)
    )
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _parse_workbook(
    path: str, content: bytes | None, selected_sheets: Sequence[str | int] | None
) -> Iterator[tuple]:
    try:
        if not content:
            raise ValueError(
                "the file cannot be opened" if content is None else "the file is empty"
            )
        workbook = xlsx.Workbook(io.BytesIO(content))
        sheets = list(enumerate(workbook.sheet_names))
        if missing := [
            str(selector)
            for selector in selected_sheets or []
            if not any(selector in sheet for sheet in sheets)
        ]:
            yield path, None, None, None, None, f"no sheet {', '.join(missing)}"
            return
        for index, name in (
            sheet
            for sheet in sheets
            if selected_sheets is None or set(sheet) & set(selected_sheets)
        ):
            has_header = False
            for row_no, cells in workbook.rows(index):
                has_header |= row_no == 1
                yield path, index, name, row_no, cells, None
            if not has_header:
                yield path, index, name, 1, [], None
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise almost any exception from the zip, deflate or XML layers.
        yield path, None, None, None, None, f"unreadable: {error}"
