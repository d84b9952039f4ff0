import json
from pathlib import Path

import pytest

from loadgate.cli import main
from tests import by_hand
from tests.builders import drop, make_workbook

SHEETS = {
    "clean": [["tc id", "revision"], ["a:p"], ["b:p", "A"]],
    "units": [["tc id", "uom"], ["a:p", "EA"]],
}


@pytest.fixture
def run(warehouse, small_data_dir, tmp_path, capsys):
    def run_cli(*args, exit_code=0):
        path_args = ["--tables", small_data_dir, "--warehouse", warehouse.root.path]
        assert main([*path_args, "--output", str(tmp_path / "out"), *args]) == exit_code
        return capsys.readouterr().out

    return run_cli


def test_load_describe_update_and_report(run, warehouse, tmp_path):
    run("load", drop(tmp_path / "in", {"Demo.xlsx": make_workbook(SHEETS)}), "--newest")
    assert "revision" in run("describe", "demo")
    assert "ISSUE - No Revision - Rows 1" in run("report", "demo", "basic")

    run("update", "demo", "revision='A'", "--where", "revision IS NULL", "--commit")
    assert "|A       |2  |" in run("select", "demo", "revision", "--distinct")
    assert warehouse.read("demo").schema["TC_ID"].metadata == {
        "storage_type": "VARCHAR(8)"
    }
    assert "|1       |NULL |2  |" in run("report", "demo", "basic", "--summary")
    assert warehouse.read("audit_log").count() == 3


def test_load_joins_and_exports_sheets_selected_by_index(run, tmp_path):
    input_dir = drop(tmp_path / "in", {"a.xlsx": make_workbook(SHEETS)})
    export_dir = run(
        "load", input_dir, "joined", "--sheets", "0,1", "--join-on", "tc id", "--export"
    ).split()[-1]
    sheet = by_hand.parse_workbook(
        Path(export_dir.removeprefix("file:"), "a.xlsx").read_bytes()
    )["Sheet1"]
    assert list(sheet.values()) == [
        ["TC_ID", "REVISION", "UOM"],
        ["A:P", None, "EA"],
        ["B:P", "A"],
    ]


def test_csv_load_rejects_workbook_options(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(
            "load",
            drop(tmp_path / "in", {"a.csv": b"a\n1\n"}),
            "items",
            "--csv",
            "--export",
        )
    assert "do not go with --csv" in capsys.readouterr().err


def test_partial_failures_return_nonzero_exit_code(run, warehouse):
    run("clone", "documents", "LD-CUTOVER", "documents")
    assert "fail" in run("report", "documents", "basic", "--no-log", exit_code=1)
    assert "unknown" in run(
        "consolidate",
        "FROM site_items",
        "items",
        "--sites",
        "east",
        "moon",
        exit_code=1,
    )
    assert warehouse.exists("items") and not warehouse.exists("audit_log")


def test_staging_tables_can_be_stored_in_jdbc_database(run, warehouse, tmp_path):
    config_path = tmp_path / "databases.json"
    config_path.write_text(
        json.dumps(
            {"db": {"url": "jdbc:derby:memory:cli;create=true", "connections": 1}}
        )
    )
    database_args = ["--databases", str(config_path), "--store", "db"]
    run(*database_args, "clone", "relations", "LD-CUTOVER", "links")
    assert "LD-CUTOVER" in run(*database_args, "select", "links", "*")
    assert not warehouse.exists("links")


def test_list_commands_and_usage_errors(run, tmp_path, capsys):
    assert (
        run(
            "packages",
            drop(tmp_path / "own", {"mine/report.sql": b"", "notes/a.txt": b""}),
        )
        == "mine\n"
    )
    assert run("packages").split() == ["basic", "bom_load", "intake", "item_load"]
    assert run("columns", "super") == "supersede: sup_id, sur_id\n"
    with pytest.raises(SystemExit):
        run("report", "item_stage", "basic", "--site", "moon")
    assert "Unknown site" in capsys.readouterr().err
