"""Test batch cloning, ad hoc updates, the quality gate and upserts."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from loadgate.operators.cleaning import normalize_column_names
from loadgate.plans import adhoc
from loadgate.plans.clone import BatchClones, clone_batch, clone_all_sources
from loadgate.plans.gate import apply_quality_gate
from loadgate.plans.merge import merge_items
from loadgate.sources.master import MasterData
from tests.builders import InMemoryTables, table
from tests.helpers import assert_same_rows, make_df, settings

DOCUMENTS = [
    {"loadidentifier": "it's 1", "doc_id": " d1", "rev_creation_date": "1/2/2020"},
    {
        "loadidentifier": "it's 1",
        "doc_id": "D1",
        "rev_creation_date": "1/2/2020",
        "name": "",
    },
    {"loadidentifier": "it's 1", "doc_id": "D1", "rev_creation_date": "2020-01-02"},
    {"loadidentifier": "it's 1", "doc_id": "D1234", "rev_release_date": "TBD"},
    {"loadidentifier": "IT'S 1", "doc_id": "other batch", "rev_creation_date": "never"},
    {"loadidentifier": "", "doc_id": "no batch"},
    {"doc_id": "no batch"},
]


def test_clone_sizes_columns_and_deduplicates_before_casting(spark, warehouse):
    result = clone_batch(
        InMemoryTables(spark, doc_stage=DOCUMENTS),
        "documents",
        "it's 1",
        warehouse,
        "Docs",
    )

    assert (result.table, result.rows_kept, result.duplicates_dropped) == ("docs", 3, 1)
    assert result.text_date_columns == ["REV_RELEASE_DATE"]
    cloned_df = warehouse.read("docs")
    storage_types = [
        cloned_df.schema[name].metadata["storage_type"]
        for name in ("DOC_ID", "NAME", "DESCRIPTION")
    ]
    assert storage_types == ["VARCHAR(10)", "VARCHAR(55)", "VARCHAR(555)"]
    assert_same_rows(
        cloned_df.select("doc_id", "rev_creation_date", "rev_release_date"),
        [("D1", datetime(2020, 1, 2), None)] * 2 + [("D1234", None, "TBD")],
    )


def test_rejects_duplicate_column_names_after_normalization(spark):
    with pytest.raises(ValueError, match="TC_ID"):
        normalize_column_names(make_df(spark, "`tc id` string, ` TC_ID` string"))


def test_clone_can_skip_cleaning_and_rejects_unknown_source(spark, warehouse):
    staging = InMemoryTables(spark, doc_stage=DOCUMENTS)
    assert (
        clone_batch(
            staging, "documents", "it's 1", warehouse, "docs", clean=False
        ).rows_kept
        == 4
    )
    assert clone_batch(staging, "documents", "absent", warehouse, "docs").rows_read == 0
    assert warehouse.read("docs").count() == 0
    with pytest.raises(ValueError, match="Unknown source"):
        clone_batch(staging, "drawings", "1", warehouse, "docs")


def test_recloning_overwrites_only_target_batch(spark, warehouse):
    BatchClones(
        InMemoryTables(spark, doc_stage=DOCUMENTS), "doc_stage", warehouse
    ).clone_all("run", parts=1)
    assert warehouse.read("doc_stage_unassigned").count() == 2

    corrected_rows = [
        {"loadidentifier": "it's 1", "doc_id": "new"},
        {"loadidentifier": "IT'S 1"},
    ]
    clones = BatchClones(
        InMemoryTables(spark, doc_stage=corrected_rows), "doc_stage", warehouse
    )
    clones.clone_again("it's 1")
    assert_same_rows(
        warehouse.read(clones.table).select("doc_id"), [("NEW",), ("OTHER BATCH",)]
    )


@pytest.mark.parametrize(("copies", "shuffles"), [(2, 1), (500, 2)])
def test_clone_splits_large_batch_and_shuffles_once_unless_duplicates_are_skewed(
    spark, warehouse, monkeypatch, capsys, copies, shuffles
):
    unique_rows = [
        ("huge" if i % 2 else f"small {i % 10}", f"D{i}") for i in range(1000)
    ] + [("huge", None)]
    rows = unique_rows + [("huge", " d1"), ("huge", "")] * copies
    staging = InMemoryTables(
        spark,
        doc_stage=[
            {"loadidentifier": batch, "doc_id": doc_id} for batch, doc_id in rows
        ],
    )
    write_parts = warehouse.write_parts

    def explain_and_write(name, df, column):
        df.explain()
        return write_parts(name, df, column)

    monkeypatch.setattr(warehouse, "write_parts", explain_and_write)
    clones = BatchClones(staging, "doc_stage", warehouse)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        clones.clone_all("run")
    assert capsys.readouterr().out.count("Exchange") == shuffles
    assert_same_rows(
        warehouse.read(clones.table).select("load_batch", "doc_id"), unique_rows
    )
    assert (
        len(set(clones.read_batch("huge").selectExpr("input_file_name()").collect()))
        > 2
    )


def test_clone_all_sources_resumes_after_failure(spark, warehouse):
    sources = {"documents": "doc_stage", "items": "item_stage"}
    staging = InMemoryTables(
        spark, doc_stage=DOCUMENTS, item_stage=[{"loadidentifier": "é"}] * 2
    )

    class FailingTables(InMemoryTables):
        def read(self, name):
            df = staging.read(name).repartition(1)
            return df.where("rand() / 0 > 0") if name == "item_stage" else df

    with pytest.raises(PySparkException):
        clone_all_sources(FailingTables(spark), warehouse, "run", sources=sources)
    row_counts = clone_all_sources(staging, warehouse, "run", sources=sources)

    assert_same_rows(
        row_counts,
        [
            ("doc_stage", "it's 1", 4, 3, 1),
            ("doc_stage", "IT'S 1", 1, 1, 0),
            ("item_stage", "é", 2, 1, 1),
        ],
    )
    assert warehouse.version("doc_stage_clean").number == 1
    assert BatchClones(staging, "item_stage", warehouse).read_batch("é").count() == 1


@pytest.fixture
def pairs(spark, warehouse):
    warehouse.replace(
        "pairs", make_df(spark, "a string, b string", ("x", "y"), ("", "z"), ("k", "1"))
    )
    return warehouse


def test_update_assignments_use_original_values(pairs):
    result = adhoc.update(pairs, "pairs", {"A": "b", "b": "a"}, "a <> 'k'", commit=True)
    assert result.affected_rows == 1
    assert_same_rows(result.preview, [("x", "y", "y", "x")])
    assert_same_rows(pairs.read("pairs"), [("y", "x"), (None, "z"), ("k", "1")])


def test_uncommitted_or_failed_update_leaves_table_unchanged(pairs):
    assert adhoc.update(pairs, "pairs", {"a": "''"}).affected_rows == 3
    with pytest.raises(PySparkException):
        adhoc.update(pairs, "pairs", {"a": "int(b)"}, commit=True)
    with pytest.raises(ValueError, match="no column c"):
        adhoc.update(pairs, "pairs", {"c": "1"}, commit=True)
    assert pairs.version("pairs").number == 1


def test_adhoc_queries_treat_blanks_as_null(pairs):
    assert_same_rows(adhoc.select(pairs, "pairs", ["upper(b)"], "a IS NULL"), [("Z",)])
    assert_same_rows(
        adhoc.distinct_counts(pairs, "pairs", ["length(a)"]), [(1, 2), (None, 1)]
    )


def test_quality_gate_writes_accepted_and_quarantined_rows_and_reconciles_counts(
    spark, warehouse
):
    valid_row = {"loadidentifier": "b1", "tc_id": "new:p", "revision": "A", "name": "n"}
    rows = [
        valid_row,
        valid_row | {"tc_id": " NEW:P"},
        valid_row | {"tc_id": "old:p", "name": "a\tb"},
        {},
    ]
    master = MasterData(InMemoryTables(spark, item_master=[{"tc_id": "Old:P"}] * 2))
    stage_df = table(spark, "item_stage", *rows)
    apply_quality_gate(stage_df, master, warehouse, "items")

    assert warehouse.read("items_accepted").columns == stage_df.columns
    assert_same_rows(warehouse.read("items_accepted").select("tc_id"), [("NEW:P",)])
    quarantined_df = warehouse.read("items_quarantined").select(
        "tc_id", "failed_checks"
    )
    assert_same_rows(quarantined_df, [("OLD:P", "5,38"), (None, "0,14,28")])
    assert_same_rows(
        warehouse.read("items_report"), [("B1", 3, 1, 1, 1), (None, 1, 0, 0, 1)]
    )

    apply_quality_gate(
        table(spark, "item_stage", valid_row), master, warehouse, "items"
    )
    assert warehouse.read("items_quarantined").count() == 0


def test_merge_items_is_idempotent(spark, warehouse):
    master_rows = [
        {"tc_id": "a:p", "puid": "1", "name": "old", "status": "kept"},
        {"tc_id": "B", "puid": "2"},
    ]
    warehouse.replace("master", table(spark, "item_master", *master_rows))
    staged_rows = [
        {"tc_id": " A:P", "name": "newest", "staged_date": datetime(2024, 1, 1)},
        {"tc_id": "A:P", "name": "undated", "item_status": "lost"},
        {"tc_id": "c", "name": "new"},
        {"tc_id": " "},
    ]
    stage_df = table(spark, "item_stage", *staged_rows)

    assert merge_items(stage_df, warehouse, "master").counts == {
        "inserted": 1,
        "updated": 1,
        "unchanged": 1,
    }
    assert merge_items(stage_df, warehouse, "master").counts == {
        "inserted": 0,
        "updated": 0,
        "unchanged": 3,
    }
    assert_same_rows(
        warehouse.read("master").drop("description"),
        [
            ("a:p", "1", "kept", "newest"),
            ("B", "2", None, None),
            ("C", None, None, "new"),
        ],
    )
