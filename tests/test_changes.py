"""Tests for change requests and master data comparisons, using datasets small enough to verify manually."""

from pathlib import Path

import pytest

from loadgate.checks import item_load
from loadgate.checks.model import CheckInputs
from loadgate.plans import changes
from loadgate.sources.master import MasterData, MasterNames
from tests.builders import InMemoryTables, sheet_rows
from tests.helpers import assert_same_rows

ITEM_MASTER_ROWS = [
    {
        "tc_id": "a:p",
        "puid": "p1",
        "status": "Active",
        "name": "Hex-Bolt",
        "description": "old",
    }
]


@pytest.fixture
def master(spark):
    return MasterData(InMemoryTables(spark, item_master=ITEM_MASTER_ROWS))


def read_loader_lines(warehouse, name):
    folder = Path(warehouse.location(name).path.removeprefix("file:"))
    return [
        line
        for file in folder.glob("part-*")
        for line in file.read_bytes().split(b"\r\n")[:-1]
    ]


def test_publishes_latest_status_request_and_reports_unknown_items(
    spark, master, warehouse
):
    def publish(*requests):
        sheet_df = sheet_rows(spark, {1: {"s": [["Tc Id", "status new"], *requests]}})
        changes.publish_requests(
            changes.resolve_status_requests(sheet_df, master), warehouse, "statuses"
        )

    publish(["a:p", "stop"], [" A:P", "phase-out"], ["a:p", " "], ["nobody", "stop"])
    assert read_loader_lines(warehouse, "statuses_input") == [
        b"INPUT",
        b"a:p|Phase-Out",
    ]
    assert_same_rows(
        warehouse.read("statuses_unknown_items").select("tc_id"), [("NOBODY",)]
    )

    publish(["a:p", "stop"], ["a:p", "active"])
    assert read_loader_lines(warehouse, "statuses_input") == [b"INPUT"]


def test_text_request_ignores_fields_unchanged_after_normalization(spark, master):
    sheet_df = sheet_rows(
        spark,
        {1: {"s": [["tc_id", "name1", "description"], ["a:p", "hex bolt", "new"]]}},
    )
    assert_same_rows(
        changes.resolve_text_requests(sheet_df, master).select("inp"),
        [("a:p|IGNORE|new",)],
    )


def test_name_check_compares_with_selected_site_but_reports_master_name(spark):
    tables = InMemoryTables(
        spark,
        item_stage=[
            {"tc_id": "A:P", "name": "nut"},
            {"tc_id": "a:p", "name": "never matches"},
        ],
        item_master=ITEM_MASTER_ROWS,
        site_items=[
            {"site": "east", "puid": "p1", "name": "N.U.T."},
            {"site": "west", "puid": "p1", "name": "washer"},
        ],
    )
    name_change_check = item_load.REPORT_PACKAGE.checks[51]
    assert name_change_check.result(
        CheckInputs.of(tables, "item_stage", "east")
    ).isEmpty()
    assert_same_rows(
        name_change_check.result(CheckInputs.of(tables, "item_stage", "west")),
        [("a:p|nut|IGNORE", "A:P", "Hex-Bolt", 8, "nut", 3)],
    )


def test_unit_list_name_and_marker_are_configurable(spark):
    text_by_code = {"EA": "each,x,OK", "FT": "foot OK", "BX": "each,ok"}
    lookups = [{"kind": "value_list", "puid": "l", "entry": "measures"}]
    lookups += [
        {"kind": "unit", "entry": symbol} for symbol in ("Each", "EACH", "Foot")
    ]
    for seq, entries in enumerate(text_by_code.items()):
        for kind, entry in zip(("value_list_code", "value_list_text"), entries):
            lookups.append({"kind": kind, "puid": "l", "seq": seq, "entry": entry})
    master = MasterData(
        InMemoryTables(spark, master_lookups=lookups),
        names=MasterNames("measures", "OK"),
    )
    assert_same_rows(master.allowed_units(), [("EA", "Each"), ("EA", "EACH")])
