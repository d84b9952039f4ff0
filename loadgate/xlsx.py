"""Read and write the cell text of a single ``.xlsx`` file (ECMA-376). Runs inside Spark tasks.

Sheets are streamed row by row; only a workbook's shared strings are held in memory.
"""

from __future__ import annotations

import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from datetime import datetime, timedelta
from io import TextIOWrapper
from itertools import product
from string import ascii_uppercase
from typing import BinaryIO
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring

MAX_DATA_ROWS = 1_048_575
_MAX_COLUMNS = 16_384
_CHUNK_BYTES = 8 << 10

_EPOCH = datetime(1899, 12, 30)
_FIRST_SERIAL_DAY = datetime(1900, 3, 1)
_BUILT_IN_DATE_FORMATS = {"14", "15", "16", "17", "22"}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_ESCAPE = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE = re.compile(r"[&<>\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


class Workbook:
    """Streaming workbook reader. ``sheet_names`` are in tab order."""

    def __init__(self, file: BinaryIO):
        self._archive = zipfile.ZipFile(file)
        root = fromstring(self._archive.read("xl/workbook.xml"))
        self._ns = ns = root.tag.removesuffix("workbook")
        self._value_tag = f"{ns}v"
        self._text_tag = f"{ns}t"
        self._run_tag = f"{ns}r"

        parts = self._linked_parts()
        sheets = list(root.iter(f"{ns}sheet"))
        self.sheet_names = [sheet.get("name") for sheet in sheets]
        rel_ids = (
            value
            for sheet in sheets
            for key, value in sheet.items()
            if key.endswith("}id")
        )
        self._sheet_parts = [parts[rel_id] for rel_id in rel_ids]

        date1904_flags = {
            properties.get("date1904") for properties in root.iter(f"{ns}workbookPr")
        }
        self._epoch = datetime(1904, 1, 1) if date1904_flags & {"1", "true"} else _EPOCH
        self._strings = [
            self._text(item) for item in self._children(parts.get("sharedStrings"), "*")
        ]
        self._date_styles = self._read_date_styles(parts.get("styles"))

    def rows(self, sheet_index: int) -> Iterator[tuple[int, list[str | None]]]:
        """Yield each stored row's number and cell texts, starting at column A. Empty cells are None."""
        row_no, cell_tag = 0, f"{self._ns}c"
        for row in self._children(
            self._sheet_parts[sheet_index], f"*/{self._ns}sheetData"
        ):
            row_no = int(row.get("r", row_no + 1))
            cells: list[str | None] = []
            for cell in row.findall(cell_tag):
                gap = _column_number(cell.get("r", "")) - 1 - len(cells)
                if gap > 0:
                    cells += [None] * gap
                cells.append(self._cell_text(cell) or None)
            yield row_no, cells

    def _cell_text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell))
        if not (value := cell.findtext(self._value_tag)):
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            with suppress(OverflowError):
                return str(
                    self._epoch + timedelta(seconds=round(float(value) * 86_400))
                )
        return _unescape(value)

    def _text(self, item: Element) -> str:
        """Return a plain string or the concatenated rich-text runs, excluding phonetic hints."""
        text = item.findtext(self._text_tag, "")
        for run in item.findall(self._run_tag):
            text += run.findtext(self._text_tag, "")
        return _unescape(text)

    def _linked_parts(self) -> dict[str, str]:
        """Return archive member paths, keyed by both relationship ID and relationship type."""
        parts = {}
        for rel in fromstring(self._archive.read("xl/_rels/workbook.xml.rels")):
            path = posixpath.normpath(posixpath.join("xl", rel.get("Target"))).lstrip(
                "/"
            )
            parts[rel.get("Id")] = parts[rel.get("Type").rpartition("/")[2]] = path
        return parts

    def _read_date_styles(self, part: str | None) -> set[str]:
        if part is None:
            return set()
        styles = fromstring(self._archive.read(part))
        date_format_ids = _BUILT_IN_DATE_FORMATS | {
            custom_format.get("numFmtId")
            for custom_format in styles.iter(f"{self._ns}numFmt")
            if re.search(
                "[dyDY]", _FORMAT_LITERALS.sub("", custom_format.get("formatCode"))
            )
        }
        cell_styles = enumerate(styles.iterfind(f"{self._ns}cellXfs/{self._ns}xf"))
        return {
            str(index)
            for index, style in cell_styles
            if style.get("numFmtId") in date_format_ids
        }

    def _children(self, part: str | None, path: str) -> Iterator[Element]:
        """Stream the children of the element at ``path``, releasing them once yielded to limit memory use."""
        if part is None:
            return
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{path}/*")


def _column_letters() -> Iterator[str]:
    for width in (1, 2, 3):
        yield from map("".join, product(ascii_uppercase, repeat=width))


def _column_number(address: str) -> int:
    """Return the 1-based column number of an address such as ``AB12``, or 0 if it has no column."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if number > _MAX_COLUMNS:
        raise ValueError(f"{address} lies outside the sheet")
    return number


def _unescape(text: str) -> str:
    return (
        _ESCAPE.sub(lambda found: chr(int(found[1], 16)), text)
        if "_x" in text
        else text
    )


_SCHEMAS = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_SCHEMAS}/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = f'xmlns="{_SCHEMAS}/package/2006/relationships"'
_RELATIONSHIP_TYPE = f"{_SCHEMAS}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_SHEET_MEDIA_TYPE_PREFIX = f"{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

# Static parts shared by every single-sheet workbook. Style 1 is the datetime format.
_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_SCHEMAS}/package/2006/content-types">
<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="{_SHEET_MEDIA_TYPE_PREFIX}.sheet.main+xml"/>
<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_SHEET_MEDIA_TYPE_PREFIX}.worksheet+xml"/>
<Override PartName="/xl/styles.xml" ContentType="{_SHEET_MEDIA_TYPE_PREFIX}.styles+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships {_RELATIONSHIPS_XMLNS}>
<Relationship Id="rId1" Type="{_RELATIONSHIP_TYPE}/officeDocument" Target="xl/workbook.xml"/>
</Relationships>""",
    "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIP_TYPE}">
<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships {_RELATIONSHIPS_XMLNS}>
<Relationship Id="rId1" Type="{_RELATIONSHIP_TYPE}/worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="{_RELATIONSHIP_TYPE}/styles" Target="styles.xml"/></Relationships>""",
    "xl/styles.xml": f"""<styleSheet {_MAIN_XMLNS}>
<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>
<fills count="1"><fill><patternFill patternType="none"/></fill></fills>
<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>
<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs>
</styleSheet>""",
}
_SHEET_START = f"""{_XML_DECLARATION}<worksheet {_MAIN_XMLNS}><sheetViews><sheetView workbookViewId="0">
<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/></sheetView></sheetViews>
<sheetData>"""

TEXT, NUMBER, DATE = "t", "n", "d"


def write_workbook(
    file: BinaryIO,
    headers: Sequence[str],
    column_types: str,
    rows: Iterable[Sequence[str | None]],
) -> int:
    """Write one sheet with a frozen header row and return the number of data rows.

    ``column_types`` has one type code per column (TEXT, NUMBER or DATE) that sets how its cells are stored.
    """
    columns = [letters for letters, _ in zip(_column_letters(), headers)]
    row_no = 1
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, content in _FIXED_PARTS.items():
            archive.writestr(name, _XML_DECLARATION + content)
        with TextIOWrapper(
            archive.open("xl/worksheets/sheet1.xml", "w"), "utf-8", newline=""
        ) as xml:
            xml.write(_SHEET_START + _row_xml(1, columns, TEXT * len(headers), headers))
            for row_no, cells in enumerate(rows, start=2):
                xml.write(_row_xml(row_no, columns, column_types, cells))
            xml.write("</sheetData></worksheet>")
    return row_no - 1


def _row_xml(
    row_no: int, columns: list[str], column_types: str, cells: Sequence[str | None]
) -> str:
    non_empty_cells = (
        f'<c r="{column}{row_no}"{_cell_xml(kind, text)}</c>'
        for column, kind, text in zip(columns, column_types, cells)
        if text
    )
    return f'<row r="{row_no}">{"".join(non_empty_cells)}</row>'


def _cell_xml(kind: str, text: str) -> str:
    """Return the cell XML after its address. Values Excel would round or cannot display are stored as text."""
    if (
        kind == NUMBER
        and text[-1].isdigit()
        and len(text.lstrip("-").replace(".", "")) <= 15
    ):
        return f"><v>{text}</v>"
    if (
        kind == DATE
        and (timestamp := datetime.fromisoformat(text)) >= _FIRST_SERIAL_DAY
    ):
        return f' s="1"><v>{(timestamp - _EPOCH) / timedelta(days=1)!r}</v>'
    escaped = _NEEDS_ESCAPE.sub(_escape, text)
    return f' t="inlineStr"><is><t xml:space="preserve">{escaped}</t></is>'


def _escape(found: re.Match) -> str:
    return _ENTITIES.get(found[0]) or f"_x{ord(found[0]):04X}_"
