import zipfile
from pathlib import Path

import pytest
from loadgate.plans import conform
from loadgate.plans.export import export_cleaned, summarize_export
from loadgate.snapshots import create_snapshot
from loadgate.sources.folders import DropFolder
from loadgate.sources.workbooks import read_workbook_rows
from tests import by_hand
from tests.builders import drop, sheet_rows
from tests.helpers import assert_same_rows

ITEMS = [
    [" Tc Id ", "item status", "due date", "description"],
    [" a:p ", "phase-out", "1/2/2020"],
    ["A:P", "Phase-Out", "2020-01-02 00:00:00"],
    ["", " "],
    ["b:p", "mfg"],
]


def test_reads_only_selected_files_without_shuffling_their_bytes(
    spark, tmp_path, capsys
):
    folder = DropFolder(spark, drop(tmp_path, {"old.xlsx": b"old", "new.xlsx": b"new"}))
    listing_df = create_snapshot(folder.listing()).rows
    # Replace the unselected file with a directory so that any attempt to open it fails.
    (tmp_path / "old.xlsx").unlink()
    (tmp_path / "old.xlsx").mkdir()
    selected_df = folder.read(listing_df.where("file_path = 'new.xlsx'"))
    read_workbook_rows(selected_df).explain()
    assert "file_bytes" not in capsys.readouterr().out.partition("Exchange")[2]
    assert selected_df.collect() == [("new.xlsx", b"new")]


def test_export_preserves_row_order_and_splits_files_at_max_rows(spark, warehouse):
    numbers = [[str(number)] for number in range(7)]
    workbooks = {
        1: {"a": ITEMS, "b": [["new", "tc_id"], ["x", "c"]]},
        2: {"long": [["n"], *numbers]},
    }
    folder = export_cleaned(
        sheet_rows(spark, workbooks), warehouse, "cleaned", max_rows=3
    )

    files = sorted(Path(folder.path.removeprefix("file:")).glob("*.xlsx"))
    sheets = {
        file.name: by_hand.parse_workbook(file.read_bytes())["Sheet1"] for file in files
    }
    assert {name: list(sheet.values()) for name, sheet in sheets.items()} == {
        "1.xlsx": [
            ["TC_ID", "ITEM_STATUS", "DUE_DATE", "DESCRIPTION", "NEW"],
            ["A:P", "Phase-Out", "2020-01-02 00:00:00"],
            ["B:P", "MFG"],
            ["C", None, None, None, "x"],
        ],
        "2.xlsx": [["N"], *numbers[:3]],
        "2~2.xlsx": [["N"], *numbers[3:6]],
        "2~3.xlsx": [["N"], *numbers[6:]],
    }
    with zipfile.ZipFile(files[0]) as archive:
        assert b'<c r="C2" s="1"><v>43832' in archive.read("xl/worksheets/sheet1.xml")

    row_counts_df = summarize_export(folder).select("file_name", "data_rows")
    assert_same_rows(
        row_counts_df, [("1.xlsx", 3), ("2.xlsx", 3), ("2~2.xlsx", 3), ("2~3.xlsx", 1)]
    )
    files[2].write_bytes(b"")
    with pytest.raises(ValueError, match="2~2.xlsx is unreadable"):
        summarize_export(folder)


def test_export_parts_respect_max_rows_when_rows_are_counted_in_chunks(
    spark, warehouse
):
    sheet = [["n"], *([str(number) if number % 7 else ""] for number in range(1000))]
    folder = export_cleaned(
        sheet_rows(spark, {1: {"s": sheet}}), warehouse, "cleaned", max_rows=320
    )

    files = sorted(Path(folder.path.removeprefix("file:")).glob("*.xlsx"))
    parts = [
        list(by_hand.parse_workbook(file.read_bytes())["Sheet1"].values())[1:]
        for file in files
    ]
    assert list(map(len, parts)) == [320, 320, 217]
    assert [row for part in parts for row in part] == [
        row for row in sheet[1:] if row != [""]
    ]


def test_conforming_sheets_are_written_with_load_type_schema(spark, warehouse):
    workbooks = {
        1: {"fits": [["Status New", "note", " TC ID"], ["stop", "x", "a"], [""]]},
        2: {"incomplete": [["tc_id", "grp_old"], ["b", "g"]]},
    }
    conform.write_conforming_sheets(
        sheet_rows(spark, workbooks), warehouse, conform.select_load_types("p")
    )
    assert warehouse.read("phase_out").columns[-2:] == ["tc_id", "status_new"]
    assert_same_rows(
        warehouse.read("phase_out"), [(1, 0, 2, "a", "stop"), (1, 0, 3, None, None)]
    )
    assert warehouse.read("ownership").count() == 0
    assert not warehouse.exists("obsolete")


def test_selects_load_types_by_substring():
    assert len(conform.select_load_types("all")) == 10
    assert list(conform.select_load_types("load")) == [
        "docload",
        "itemload",
        "bomload",
        "relationload",
    ]
    with pytest.raises(ValueError, match="No load type"):
        conform.select_load_types("nothing")
