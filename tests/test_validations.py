"""Tests for validation, merge and reconciliation logic against hand-computed expected rows."""

from datetime import datetime

from loadgate.checks.model import CheckInputs
from loadgate.plans.gate import validate_items
from loadgate.plans.merge import build_merged_master
from loadgate.plans.reconcile import (
    reconcile_staged_revisions,
    find_replica_drift,
    find_site_discrepancies,
)
from loadgate.plans.validate import (
    validate_boms,
    validate_documents,
    loader_record_faults,
)
from loadgate.queries.item_checks import item_worklist
from loadgate.queries.staging import profile_widths
from loadgate.sources.master import MasterData
from loadgate.sources.sites import build_replicated_sites
from loadgate.sources.tables import STAGING_TABLES
from tests.builders import InMemoryTables, rows, table
from tests.helpers import assert_same_rows


def test_validate_boms_returns_one_row_per_violation(spark):
    bom_rows = rows(
        "parent_tc_id parent_revision seq_no child_tc_id quantity",
        ("A", "1", "10", "B", "0.5"),
        (" a", "1", "10", "b\u00a0", "007"),
        ("A", "1", "10", "", "1"),
        ("A", "1", "20", "B", "1"),
        ("a", "1", "20", "A", "1"),
        ("A", "1", "020", "B", "0.00"),
        ("A", "1", "020", "B", "0.00"),
        ("A", "", "30", "B", "1\n"),
        ("A", None, "30", "X", "1"),
        (None, "1", "40", None, "1,5"),
    )
    master = MasterData(
        InMemoryTables(spark, item_master=[{"tc_id": " b"}, {"tc_id": "B"}])
    )
    items_df = table(spark, "item_stage", {"tc_id": "a "}, {"tc_id": None})
    assert_same_rows(
        validate_boms(table(spark, "bom_stage", *bom_rows), items_df, master),
        [
            ("unknown_child", "A", "1", "10", None, "1"),
            ("line_conflict", "A", "1", "20", "B", "1"),
            ("line_conflict", "A", "1", "20", "A", "1"),
            ("self_reference", "A", "1", "20", "A", "1"),
            *[("bad_quantity", "A", "1", "020", "B", "0.00")] * 2,
            ("bad_quantity", "A", None, "30", "B", "1\n"),
            ("unknown_child", "A", None, "30", "X", "1"),
            *(
                (violation, None, "1", "40", None, "1,5")
                for violation in ("unknown_parent", "unknown_child", "bad_quantity")
            ),
        ],
    )


def test_validate_documents_returns_one_row_per_violation(spark):
    document_rows = rows(
        "loadidentifier doc_id revision rev_creation_date rev_release_date dataset_name",
        ("one", "d1", "a", "2020-01-02", "1/2/2020 00:00:00", "file"),
        ("two", " D1", "A", None, "", "file"),
        ("one", "D2", "", None, None, "file"),
        ("one", "D2", None, None, None, ""),
        ("one", "D3", "A", "2020-01-02 00:00:01", "1/2/2020", "file"),
        ("one", "D4", "A", "2021-02-30", "2020-01-01", "file"),
        ("one", "D4", "A ", None, " 2020-01-01", "file"),
        path_location="folder",
    )
    assert_same_rows(
        validate_documents(table(spark, "doc_stage", *document_rows)),
        [
            ("staged_twice", "one", "D1", "a"),
            ("staged_twice", "two", "D1", "A"),
            *[("missing_key", "one", "D2", None)] * 2,
            ("missing_file", "one", "D2", None),
            ("released_before_created", "one", "D3", "A"),
            ("bad_date", "one", "D4", "A"),
            ("bad_date", "one", "D4", "A "),
        ],
    )


def test_detects_extra_delimiters_line_breaks_and_conflicts_in_loader_records(spark):
    staged_items = [
        ("A", "x|y"),
        ("A", "x|y"),
        ("B", "two\nlines"),
        ("C", "one"),
        ("C", "other"),
        ("D", "sound"),
    ]
    tables = InMemoryTables(
        spark,
        item_stage=rows("tc_id name", *staged_items),
        item_master=rows("tc_id puid", *zip("ABCD", "abcd")),
        site_items=rows(
            "item_id puid",
            *zip("ABCD", "abcd"),
            site="standby",
            name="old",
            status_puids=[],
        ),
    )
    assert_same_rows(
        loader_record_faults(CheckInputs.of(tables, "item_stage")),
        [
            ("extra_delimiter", "name", "A|x|y|IGNORE", 2),
            ("line_break", "name", "B|two\nlines|IGNORE", 1),
            ("conflict", "name", "C|one|IGNORE", 1),
            ("conflict", "name", "C|other|IGNORE", 1),
        ],
    )


def test_worklist_counts_findings_per_batch_and_item(spark, tmp_path):
    staged_items = [
        ("one", "1:P", "A", None),
        *[("one", "2:P", "", None)] * 2,
        ("two", "2:P", None, "a|b"),
    ]
    item_rows = rows(
        "loadidentifier tc_id revision description", *staged_items, name="Nut"
    )
    table(spark, "item_stage", *item_rows).write.parquet(
        str(tmp_path / "item_stage.parquet")
    )
    assert_same_rows(
        item_worklist(spark, str(tmp_path)),
        [
            ("one", "2:P", 14, "ISSUE", "revision", None, 2),
            ("two", "2:P", 14, "ISSUE", "revision", None, 1),
            ("two", "2:P", 37, "INFO", "description", "a|b", 1),
        ],
    )


def test_validate_items_returns_one_verdict_per_distinct_cleaned_row(spark):
    item_rows = rows(
        "tc_id alternateid revision name",
        ("new", "", "1", "Nut"),
        (" NEW", None, "1", "Nut"),
        ("old ", None, "1", "Nut"),
        ("😀" * 30, None, "1", "Nut"),
        ("X" * 33, "A:B", "1", "Nut\x85"),
        (" ", None, "", None),
    )
    master = MasterData(
        InMemoryTables(spark, item_master=rows("tc_id", ("Old",), ("OLD",), ("NEW ",)))
    )
    assert_same_rows(
        validate_items(table(spark, "item_stage", *item_rows), master).select(
            "tc_id", "copies", "failed_checks", "verdict"
        ),
        [
            ("NEW", 2, None, "accepted"),
            ("OLD", 1, "5", "quarantined"),
            ("😀" * 30, 1, None, "accepted"),
            ("X" * 33, 1, "16,17,27,38", "quarantined"),
            (None, 1, "0,14,28", "quarantined"),
        ],
    )


def test_merge_upserts_latest_staged_row_without_overwriting_with_nulls(spark):
    earlier_date = datetime(2023, 1, 1)
    later_date = datetime(2024, 1, 1)
    item_rows = rows(
        "tc_id staged_date name description",
        ("A", earlier_date, "Older", "Older"),
        (" a", later_date, "Newer", ""),
        ("A", None, "Undated", "Undated"),
        ("B", later_date, "Same", None),
        ("c", later_date, "Z", None),
        ("C", later_date, "a", None),
        (" ", later_date, "No key", None),
    )
    master_rows = rows(
        "tc_id puid",
        ("a", "1"),
        ("A", "2"),
        ("B", "3"),
        ("C ", "4"),
        name="Same",
        description="Kept",
    )
    assert_same_rows(
        build_merged_master(
            table(spark, "item_master", *master_rows),
            table(spark, "item_stage", *item_rows),
        ),
        [
            ("a", "1", None, "Newer", "Kept", "updated"),
            ("A", "2", None, "Newer", "Kept", "updated"),
            ("B", "3", None, "Same", "Kept", "unchanged"),
            ("C ", "4", None, "Same", "Kept", "unchanged"),
            ("C", None, None, "a", None, "inserted"),
        ],
    )


def test_site_discrepancies_compare_normalized_text(spark):
    site_item_rows = rows(
        "puid site owning_site name description unit_puid",
        ("agreed", "east", "", "Hex nut", "?!", "kg"),
        ("agreed", "west", "east", "HEX-NUT", "Steel", ""),
        ("AGREED", "west", "east", "Other", None, None),
        ("split", "west", None, "Nut é", "a_b", "kg"),
        ("split", "east", None, "Nut", "ab", "KG"),
    )
    assert_same_rows(
        find_site_discrepancies(table(spark, "site_items", *site_item_rows)),
        [("AGREED", "west", 1, 0, 1, 0, 0), ("split", "east,west", 2, 2, 2, 2, 2)],
    )


def test_reconcile_marks_revision_loaded_only_on_exact_site_match(spark):
    staged_items = [
        ("a", "1"),
        (" A", "1"),
        ("A", "b"),
        ("A", "2"),
        ("B", "1"),
        ("C", "1"),
        ("A", ""),
        (" ", "1"),
    ]
    site_items = [
        ("standby", "p1", "a"),
        ("standby", "p2", "A"),
        ("standby", "p3", "B "),
        ("east", "p4", "C"),
    ]
    revisions = [
        *[("standby", "p2", "1")] * 2,
        ("standby", "p1", "B"),
        ("east", "p1", "2"),
        ("standby", "P1", "2"),
    ]
    tables = InMemoryTables(
        spark,
        item_stage=rows("tc_id revision", *staged_items),
        site_items=rows("site puid item_id", *site_items),
        item_revisions=rows("site item_puid revision_id", *revisions),
    )
    assert_same_rows(
        reconcile_staged_revisions(tables.read("item_stage"), MasterData(tables)),
        [
            ("A", "1", 2, "loaded"),
            ("A", "b", 1, "revision_missing"),
            ("A", "2", 1, "revision_missing"),
            ("B", "1", 1, "item_missing"),
            ("C", "1", 1, "item_missing"),
        ],
    )


def test_replica_drift_reports_missing_surplus_and_stale_items(spark):
    primary_rows = rows(
        "puid item_id name",
        ("1", "A", ""),
        ("2", "B", "Nut"),
        ("p", "C", None),
        site="primary",
    )
    replica_rows = rows(
        "puid item_id name",
        ("1", "A", None),
        ("2", "b", None),
        ("P", "D", None),
        site="standby",
    )
    sites = build_replicated_sites(
        InMemoryTables(spark, site_items=primary_rows + replica_rows)
    )
    assert_same_rows(
        find_replica_drift(sites["standby"], sites["primary"]),
        [
            ("2", "B", "stale", "item_id,name"),
            ("p", "C", "missing", None),
            ("P", "D", "surplus", None),
        ],
    )


def test_profile_widths_uses_cleaned_values(spark, tmp_path):
    item_rows = rows(
        "tc_id name description item_status",
        (" ab ", " 😀x ", "", " active "),
        ("c", None, None, ""),
    )
    document_rows = rows(
        "rev_creation_date rev_release_date",
        ("2021-02-28", "2021-02-28"),
        ("3/1/2021", "2021-02-30"),
    )
    tables = InMemoryTables(spark, item_stage=item_rows, doc_stage=document_rows)
    for name in STAGING_TABLES:
        tables.read(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = {
        ("item_stage", "tc_id"): "VARCHAR(7)",
        ("item_stage", "name"): "VARCHAR(9)",
        ("item_stage", "item_status"): "VARCHAR(11)",
        ("item_stage", "description"): "VARCHAR(555)",
        ("item_stage", "uom"): "VARCHAR(55)",
        ("item_stage", "rev_creation_date"): None,
        ("doc_stage", "rev_creation_date"): "TIMESTAMP",
        ("doc_stage", "rev_release_date"): "TEXT",
        ("bom_stage", "quantity"): "VARCHAR(55)",
    }
    actual = {
        (name, column.lower()): sql_type
        for name, column, sql_type in profile_widths(spark, str(tmp_path)).collect()
    }
    assert {column: actual.get(column) for column in expected} == expected
