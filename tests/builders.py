"""Builders for synthetic test workbooks, sheets and tables."""

import io
import os
import zipfile
from xml.sax.saxutils import escape

from pyspark.sql.types import StructType

from loadgate.operators.sheets import as_sheet_rows
from loadgate.sources.tables import SCHEMAS
from tests.helpers import make_df

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
STYLES = """<numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>
<xf numFmtId="14"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""

# File paths, without extensions, that Spark's built-in file sources skip or fail on.
EDGE_CASE_PATHS = ("_a", "_dir/b", ".c", "d 10:30", "e:/f/.g/[h]")


def make_workbook(sheets, shared_strings="", properties=""):
    """Build a workbook and return its bytes. Each sheet is a list of string rows or raw row XML."""
    parts = {"styles": f"<styleSheet {MAIN_XMLNS}>{STYLES}</styleSheet>"}
    parts["sharedStrings"] = f"<sst {MAIN_XMLNS}>{shared_strings}</sst>"
    rels = [
        f'<Relationship Id="{p}" Type="{RELATIONSHIPS_URI}/{p}" Target="{p}.xml"/>'
        for p in parts
    ]
    sheet_elements = []
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"sheet{len(sheets) - index}"
        xml = rows if isinstance(rows, str) else _rows_xml(rows)
        parts[part] = (
            f"<worksheet {MAIN_XMLNS}><sheetData>{xml}</sheetData></worksheet>"
        )
        rels.append(
            f'<Relationship Id="{part}" Type="{RELATIONSHIPS_URI}/worksheet" Target="{part}.xml"/>'
        )
        sheet_elements.append(
            f'<sheet name="{name}" sheetId="{index + 7}" r:id="{part}"/>'
        )
    parts["workbook"] = (
        f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_URI}">{properties}<sheets>{"".join(sheet_elements)}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part, xml in parts.items():
            archive.writestr(f"xl/{part}.xml", xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{''.join(rels)}</Relationships>",
        )
    return buffer.getvalue()


def _rows_xml(rows):
    def render_cell(address, text):
        return (
            f'<c r="{address}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            if text
            else ""
        )

    return "".join(
        f'<row r="{row_no}">{"".join(render_cell(f"{_column_letters(i)}{row_no}", text) for i, text in enumerate(row))}</row>'
        for row_no, row in enumerate(rows, start=1)
    )


def _column_letters(index):
    return (_column_letters(index // 26 - 1) if index > 25 else "") + chr(
        65 + index % 26
    )


def drop(directory, files, mtime=None):
    """Write ``{relative path: bytes}`` files to a directory and return the directory's path."""
    for path, content in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content)
        if mtime is not None:
            os.utime(directory / path, (mtime, mtime))
    return str(directory)


def sheet_rows(spark, workbooks):
    """Build sheet rows from ``{workbook id: {sheet name: rows}}``."""
    rows = (
        (workbook_id, None, index, name, row_no, cells)
        for workbook_id, sheets in workbooks.items()
        for index, (name, sheet) in enumerate(sheets.items())
        for row_no, cells in enumerate(sheet, start=1)
    )
    return as_sheet_rows(make_df(spark, SCHEMAS["sheet_rows"], *rows))


def rows(columns, *values, **common_fields):
    """Build dicts from tuples, keyed by the space-separated ``columns``, adding ``common_fields`` to each."""
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in values
    ]


def table(spark, name, *rows):
    """Build a DataFrame from dicts using the table's declared schema. Missing columns are null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return make_df(
        spark, SCHEMAS[name], *(tuple(map(row.get, columns)) for row in rows)
    )


class InMemoryTables:
    """Table source backed by dicts. Declared tables default to empty."""

    def __init__(self, spark, **rows):
        self.spark = spark
        self.rows = rows

    def read(self, name):
        return table(self.spark, name, *self.rows.get(name, []))
