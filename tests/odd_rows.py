"""Synthetic edge-case rows that the query tests append to the sample tables."""

from datetime import datetime
from decimal import Decimal
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadgate.sources.tables import SCHEMAS

# Synthetic test strings, deliberately malformed.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\N{IDEOGRAPHIC SPACE}\N{NO-BREAK SPACE}",
    "ODD:P",
    "odd:p",
    "ODD:P\n",
    "ODD\n:P",
    ":",
    "A:B\nC:P",
    "none",
    "N/A",
    "---",
    "_x000D_",
    "a\r\nb|c\x00",
    "<&>'\"`${spark.app.name}",
    "back\\slash \N{WRENCH}",
    "\N{WRENCH}" * 31,
    "in_WORK 2nd",
    "0.00",
    "1.",
    "2021-02-30",
    "2/3/2021",
    "2021-02-03 24:00:00",
    "LEGACY",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2023, 3, 12, 2, 30),
    datetime(1899, 1, 1),
    datetime(2099, 12, 31, 23, 59, 59),
]

ITEM_HEADERS = [
    " tc id",
    "Name",
    None,
    "ITEM STATUS",
    "valid date",
    "PUID",
    "_source",
    "a.`b`",
]
WORKBOOKS = {
    -1: {"empty": [[]]},
    -2: {
        "headers only": [ITEM_HEADERS],
        "blank headers": [[None, " "], ["lost", "cells"]],
    },
    -3: {
        "fine": [["tc_id"], ["A"]],
        "repeats": [["tc id", "TC_ID", "status_new"], ["odd:p", "x", "mfg"]],
    },
    -4: {
        "one": [
            ITEM_HEADERS,
            [" a ", "n", "x", "stop", " 1/2/2020", " p ", "s", "t", "beyond"],
            [],
            [None],
        ],
        "two": [
            ITEM_HEADERS[::-1],
            ["t", "s", " p ", "2020-01-02", "STOP", "y", "n", "A"],
        ],
    },
    -5: {
        "texts": [
            ["description", "due date"],
            *([text, text] for text in EDGE_CASE_STRINGS),
        ]
    },
    -6: {
        "states": [["TC_ID", "item_status"], [None, "eng"], ["only here", "new"]],
        "names": [
            ["TC_ID", "name", "note"],
            ["a", "1"],
            ["A ", "2"],
            ["", None, "only a note"],
        ],
        "units": [["uom", "TC_ID"], ["EA", "a"], ["FT", "a"], ["FT", "a"]],
    },
    -7: {
        "ring": [
            ["sup_id", "sur_id"],
            ["r1", "r2"],
            ["r2", "r1"],
            ["r0", "r1"],
            ["me", "me"],
            ["x", " "],
        ]
    },
    -8: {
        "moves": [
            ["tc_id", "grp_old", "grp_new"],
            [None, "a"],
            [" "],
            ["odd:p", None, "design_plant01"],
        ]
    },
    -9: {"texts": [["tc_id", "name1", "description"], ["odd:p", "---", "new text"]]},
    -10: {"no first row": [None, ["orphan"]]},
}


def _combine_edge_case_values(schema, **overrides):
    """Cycle each column not in ``overrides`` through its edge-case values, twice aligned and twice staggered."""
    rows = []
    for offset in (0, 0, 1, 7):
        columns = {
            field.name: islice(
                cycle(
                    EDGE_CASE_STRINGS
                    if field.type == pa.string()
                    else EDGE_CASE_TIMESTAMPS
                ),
                offset * n,
                None,
            )
            for n, field in enumerate(schema)
            if field.name not in overrides
        }
        rows += [
            {name: next(values) for name, values in columns.items()} | overrides
            for _ in EDGE_CASE_STRINGS
        ]
    return rows


def _build_edge_case_rows(table_name, schema):
    if table_name.endswith("_stage"):
        known_item_rows = (
            _combine_edge_case_values(schema, tc_id="ODD:P")
            if table_name == "item_stage"
            else []
        )
        return (
            _combine_edge_case_values(schema)
            + _combine_edge_case_values(schema, loadidentifier="LD-CUTOVER")
            + known_item_rows
        )
    if table_name == "sheet_rows":
        return [
            dict(
                zip(
                    schema.names,
                    (
                        workbook_id,
                        datetime(2024, 1, 1),
                        sheet_index,
                        sheet_name,
                        row_no,
                        cells,
                    ),
                )
            )
            for workbook_id, sheets in WORKBOOKS.items()
            for sheet_index, (sheet_name, rows) in enumerate(sheets.items())
            for row_no, cells in enumerate(rows, start=1)
            if cells is not None
        ]
    base_site_item = {
        "puid": "odd",
        "item_id": "odd:p",
        "weight_kg": Decimal("-999999999.999"),
    }
    return {
        "item_master": [
            {
                "tc_id": tc_id,
                "puid": puid,
                "status": text,
                "name": text,
                "description": text,
            }
            for tc_id, puid, text in [
                ("odd:p", "odd", ""),
                ("ODD:P", "Odd", "---"),
                ("", "", "x"),
            ]
            * 2
        ],
        "site_items": [
            base_site_item
            | {
                "site": "standby",
                "owning_site": "",
                "name": "None",
                "status_puids": ["", None, "?"],
            },
            base_site_item
            | {
                "site": "east",
                "name": "",
                "status_puids": [],
                "modified_date": EDGE_CASE_TIMESTAMPS[1],
            },
            base_site_item | {"site": "moon", "status_puids": []},
        ],
        "item_revisions": [
            {"site": site, "item_puid": "odd", "revision_id": revision}
            for site in ("standby", "east")
            for revision in ("", " ", "007", "007", "a\r\nb")
        ],
        "alt_ids": _combine_edge_case_values(schema),
    }.get(table_name, [])


def copy_with_edge_case_rows(source_dir, target_dir):
    """Copy the Parquet tables from ``source_dir`` to ``target_dir``, appending the edge-case rows for each."""
    for table_name in SCHEMAS:
        sample = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
        edge_cases = pa.Table.from_pylist(
            _build_edge_case_rows(table_name, sample.schema), sample.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]),
            Path(target_dir, f"{table_name}.parquet"),
        )
    return str(target_dir)
