"""Pure-Python, per-file reference implementation of the load rules, used to verify the Spark jobs."""

import csv
import io
import re
import zipfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby
from xml.dom import minidom

DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"\d\d?/\d\d?/\d{4} \d\d:\d\d:\d\d": "%m/%d/%Y %H:%M:%S",
}


def parse_date(text):
    for pattern, date_format in DATE_FORMATS.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.strptime(text, date_format)
            except ValueError:
                return None
    return None


def clean_status(text):
    text = text.strip()
    if text.upper() in "ACTIVE LEGACY INACTIVE STOP MFG ENG".split():
        return text.upper()
    return "".join("".join(run).capitalize() for _, run in groupby(text, str.isalpha))


def clean_value(column, text):
    if "PUID" in column:
        return text
    if "ID" in column:
        return text.strip().upper()
    return clean_status(text) if "STATUS" in column else text


def records(sheet):
    """Return the normalized headers and the cleaned rows as dicts of their non-empty values."""
    columns = [
        (cell or "").strip().upper().replace(" ", "_") for cell in sheet.get(1, [])
    ]
    rows = []
    for row_no, cells in sheet.items():
        values = {
            name: clean_value(name, cell or "")
            for name, cell in zip(columns, cells)
            if name
        }
        if row_no > 1 and any(values.values()):
            rows.append({name: value for name, value in values.items() if value})
    return [name for name in columns if name], rows


def count_row_occurrences(columns, rows):
    """Count the occurrences of each row after normalizing date columns in place."""
    for name in (name for name in columns if "DATE" in name):
        non_null_rows = [row for row in rows if name in row]
        if all(parse_date(row[name]) for row in non_null_rows):
            for row in non_null_rows:
                row[name] = str(parse_date(row[name]))
    return Counter(frozenset(row.items()) for row in rows)


def load(sheet):
    """Return the deduplicated rows as dicts and the duplicate count, or None if a header is duplicated."""
    columns, rows = records(sheet)
    if len(set(columns)) < len(columns):
        return None
    row_counts = count_row_occurrences(columns, rows)
    return [dict(row) for row in row_counts], len(rows) - len(row_counts)


def join(sheets, join_keys):
    """Count row occurrences after a full outer join; empty if a join key is missing or a header is duplicated."""
    columns, rows = list(join_keys), []
    for sheet_columns, sheet_rows in map(records, sheets):
        conflicts = set(columns) & set(sheet_columns) - set(join_keys)
        left_aliases, right_aliases = (
            {
                name: name + suffix * (name in conflicts)
                for name in columns + sheet_columns
            }
            for suffix in ("_X", "_Y")
        )
        columns = [left_aliases[name] for name in columns] + [
            right_aliases[name] for name in sheet_columns if name not in join_keys
        ]
        if set(join_keys) - set(sheet_columns) or any(
            len(set(names)) < len(names) for names in (columns, sheet_columns)
        ):
            return Counter()
        rows_by_key = defaultdict(lambda: ([], []))
        for side, (aliases, side_rows) in enumerate(
            [(left_aliases, rows), (right_aliases, sheet_rows)]
        ):
            for row in side_rows:
                rows_by_key[tuple(map(row.get, join_keys))][side].append(
                    {aliases[name]: row[name] for name in row}
                )
        rows = [
            a | b
            for left_rows, right_rows in rows_by_key.values()
            for a in left_rows or [{}]
            for b in right_rows or [{}]
        ]
    return count_row_occurrences(columns, rows)


def parse_csv(content):
    """Return CSV records keyed by 1-based record number."""
    text = io.StringIO(content.decode("utf-8-sig"), newline="")
    return dict(enumerate(csv.reader(text), start=1))


def parse_workbook(content):
    """Return cell texts keyed by sheet name and row number, or None if the file is not a ZIP archive."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part, tag):
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def extract_text(element, tag):
        raw_text = "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )
        return re.sub(
            "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), raw_text
        )

    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    styles = find_elements("xl/styles.xml", "cellXfs")[0].getElementsByTagName("xf")
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {rel.getAttribute("Id"): rel.getAttribute("Target") for rel in rels}

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        value = extract_text(cell, "v")
        if cell_type in ("s", "inlineStr"):
            return (
                shared_strings[int(value)]
                if cell_type == "s"
                else extract_text(cell, "t")
            )
        style = styles[int(cell.getAttribute("s") or 0)]
        if not cell_type and style.getAttribute("numFmtId") in ("14", "22"):
            return str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86400))
            )
        return value

    def parse_row(row):
        cells = {}
        for cell in row.getElementsByTagName("c"):
            letters = re.match("[A-Z]+", cell.getAttribute("r"))[0]
            column_no = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(letters[::-1])
            )
            cells[column_no] = parse_cell(cell)
        return [
            cells.get(column_no) for column_no in range(1, max(cells, default=0) + 1)
        ]

    return {
        sheet.getAttribute("name"): {
            int(row.getAttribute("r")): parse_row(row)
            for row in find_elements("xl/" + targets[sheet.getAttribute("r:id")], "row")
        }
        for sheet in find_elements("xl/workbook.xml", "sheet")
    }


def load_workbook(content):
    sheets = parse_workbook(content)
    return load(sheets["clean"]) if sheets and "clean" in sheets else None
