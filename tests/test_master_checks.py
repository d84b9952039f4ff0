"""Test the master data checks against manually computed expected rows."""

import pytest

from loadgate.checks import item_load
from loadgate.checks.model import CheckInputs
from loadgate.plans.structure import hold_blocked_assemblies
from loadgate.plans.validate import find_orphaned_relations
from tests.builders import InMemoryTables, rows, table
from tests.helpers import assert_same_rows

# Only A and B match the master: master IDs are upper-cased, while staged IDs are compared as is.
TABLES = {
    "item_stage": rows(
        "tc_id alternateid revision name description uom engineering_type item_status owninggroup",
        (
            "A",
            "OLD-1",
            "2",
            "Hex nut",
            "Zinc, plated!",
            "EA",
            "Part",
            " active ",
            "design",
        ),
        ("B", None, None, None, "Steel", None, None, None, "design"),
        ("a", "old-1", "9", "Other", "Other", "Each", "Other", "Other", "nobody"),
        ("NEW", None, "1", "New", None, "ea", None, None, None),
    ),
    "item_master": rows(
        "tc_id puid status name description",
        ("a", "pa", "Old", "Central nut", "Central zinc"),
        ("B", "pb", None, None, "Central steel"),
        ("NEW ", "pn", None, None, None),
    ),
    "site_items": rows(
        "site puid item_id unit_puid owning_site name description status_puids",
        (
            "standby",
            "pa",
            "a",
            "u-kg",
            "",
            "Hex bolt",
            "zinc plated",
            ["s-active", "s-stop", "unknown"],
        ),
        ("standby", "pb", "B", "u-each", "east", "Washer", "Brass", []),
        ("standby", "PB", "C", "u-kg", None, "Other case", "Other case", ["s-stop"]),
        ("east", "pb", "B", "u-kg", None, "Elsewhere", "Elsewhere", ["s-stop"]),
    ),
    "item_revisions": rows(
        "item_puid revision_id",
        ("pa", "1"),
        ("pa", "1"),
        ("pa", "2"),
        ("pb", "1"),
        site="standby",
    ),
    "item_forms": rows(
        "primary_puid type_puid data_puid type_a type_b",
        ("pa", "form", "d1", "Part", "Kit"),
        ("pa", "form", None, "No form", None),
        ("pa", "other", "d2", "No master form", None),
        ("pb", "form", "d3", None, None),
        ("pb", "form", "d4", "Tool", "Tool"),
        site="standby",
    ),
    "alt_ids": rows("alt_id item_id", ("old-1", "a"), ("OLD-2", "B")),
    "master_lookups": rows(
        "kind puid seq entry",
        ("status", "s-active", None, "Active"),
        ("status", "s-stop", None, "Stop"),
        ("unit", "u-kg", None, "kg"),
        ("unit", "u-each", None, "Each"),
        ("relation_type", "form", None, "master_form"),
        ("value_list", "list", None, "units"),
        ("value_list_code", "list", 1, "EA"),
        ("value_list_text", "list", 1, "EACH,APPROVED"),
        ("group_master", None, None, "Design"),
        ("group_master", None, None, "DESIGN"),
    ),
}

EXPECTED_FINDINGS = {
    5: [
        ("A", "a", "pa", "Old", "Central nut", "Central zinc"),
        ("B", "B", "pb", None, None, "Central steel"),
    ],
    6: [(1,)],
    7: [("A", "OLD-1", None, "a", None, None)],
    8: [("A", "OLD-1", "old-1")],
    43: [("EA", 1), ("ea", 1), (None, 1)],
    44: [("Each", 1), ("ea", 1), (None, 1)],
    45: [
        (None, None, None, group, None, count)
        for group, count in (("design", 4), ("nobody", 1), (None, 1))
    ],
    48: [("a|1|2", "A", "1", "2")] * 2,
    49: [("A", "1", 3), ("A", "1", 3), ("A", "2", 3)],
    50: [("a| active ", "A", "Old", " active ")] * 2,
    51: [("a|Hex nut|IGNORE", "A", "Central nut", 11, "Hex nut", 7)],
    52: [("B|IGNORE|Steel", "B", "Central steel", "Steel")],
    53: [("A", "Kit", "Part"), ("B", "Tool", None)],
    54: [("A", "kg", "EA"), ("B", "Each", None)],
}


@pytest.fixture(scope="module")
def inputs(spark):
    return CheckInputs.of(InMemoryTables(spark, **TABLES), "item_stage")


@pytest.mark.parametrize("number", EXPECTED_FINDINGS)
def test_check_returns_expected_findings(inputs, number):
    assert_same_rows(
        item_load.REPORT_PACKAGE.checks[number].result(inputs),
        EXPECTED_FINDINGS[number],
    )


def test_relations_are_orphaned_unless_item_revision_and_document_exist(spark, inputs):
    records = rows(
        "item_id revision doc_id",
        (" a", "1", "d"),
        ("A", "3", "D"),
        ("a", "3", "D"),
        ("X", None, "E"),
    )
    relations_df = table(spark, "relation_stage", *records)
    documents_df = table(spark, "doc_stage", {"doc_id": "d "})
    assert_same_rows(
        find_orphaned_relations(
            relations_df, inputs.stage, documents_df, inputs.master
        ),
        [
            ("A", "3", "D", 2, True, False, True),
            ("X", None, "E", 1, False, False, False),
        ],
    )


def test_held_assemblies_report_nearest_blocker(spark, inputs, warehouse):
    chain = [f"L{level}" for level in range(10)]
    items_df = table(
        spark,
        "item_stage",
        {"tc_id": "NAMELESS"},
        *rows("tc_id", *zip(chain), revision="1", name="n"),
    )
    short_cycle = [("A", "B"), ("b ", "a"), ("A", "B")]
    long_cycle = [*zip(chain[1:], chain), ("L0", "L9")]
    edges = [
        *short_cycle,
        *long_cycle,
        ("L0", "NAMELESS"),
        ("L0", "UNKNOWN"),
        ("GHOST", "A"),
        ("A", " "),
    ]
    boms_df = table(spark, "bom_stage", *rows("parent_tc_id child_tc_id", *edges))
    assert_same_rows(
        hold_blocked_assemblies(boms_df, items_df, inputs.master, warehouse, "boms"),
        [
            ("A", 2, "complete", None, None, None),
            ("B", 1, "complete", None, None, None),
            ("GHOST", 1, "held", "GHOST", 0, "unknown"),
            *(
                (item, 1 if n else 3, "held", "NAMELESS", n + 1, "quarantined")
                for n, item in enumerate(chain)
            ),
        ],
    )
    assert [
        warehouse.read(f"boms_{suffix}").count()
        for suffix in ("complete", "held", "unassigned")
    ] == [3, 13, 1]
