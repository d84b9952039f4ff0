from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from loadgate.session import run_concurrently, get_shared_folder
from loadgate.sinks.warehouse import Warehouse
from loadgate.snapshots import create_snapshot
from tests.helpers import assert_same_rows


def test_replace_from_same_table_is_visible_to_new_instance(spark, warehouse):
    warehouse.replace("Numbers", spark.range(3))
    original_df = warehouse.read("numbers")
    assert warehouse.replace("numbers", original_df.where("id > 0")) == 2

    assert_same_rows(
        Warehouse(spark, warehouse.root.path).read("NUMBERS"), [(1,), (2,)]
    )
    assert original_df.count() == 3
    assert len(warehouse.superseded("numbers")) == 1


def test_failed_write_preserves_table_and_leaves_no_orphan_files(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "numbers", spark.range(0, 9, 1, 1).selectExpr("1 DIV (id - 8) AS id")
        )
    assert warehouse.read("numbers").count() == 3
    assert warehouse.superseded("numbers") == []


def test_append_overwrites_existing_part(spark, warehouse):
    for part, row_count in [("a", 1), ("b", 2), ("a", 3), (None, 1), (None, 1)]:
        warehouse.append("numbers", spark.range(row_count), part)
    assert warehouse.version("numbers").number == 5
    assert warehouse.read("numbers").count() == 7
    assert warehouse.read("numbers", ["b"]).count() == 2
    assert warehouse.read("numbers", ["absent"]).count() == 0


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.append("numbers", spark.range(1))
    with pytest.raises(ValueError, match="Cannot append"):
        warehouse.append("numbers", spark.range(1).toDF("other"))


def test_concurrent_appends_preserve_all_rows(spark, warehouse):
    run_concurrently(
        spark, lambda n: warehouse.append("log", spark.range(n, n + 1, 1, 1)), range(8)
    )
    assert_same_rows(warehouse.read("log"), [(n,) for n in range(8)])


def test_folder_names_are_not_treated_as_glob_patterns(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "loads [2024] 100%"))
    warehouse.replace("new items", spark.range(2))
    assert warehouse.read("new items").count() == 2
    assert create_snapshot(spark.range(2), warehouse.root).rows.count() == 2


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden"])
def test_replace_rejects_unsafe_table_names(spark, warehouse, name):
    with pytest.raises(ValueError, match="table name"):
        warehouse.replace(name, spark.range(1))


def test_read_missing_table_raises_lookup_error(warehouse):
    assert not warehouse.exists("absent")
    with pytest.raises(LookupError, match="absent"):
        warehouse.read("absent")


def test_snapshot_is_stored_in_shared_folder_and_deleted_on_context_exit(spark):
    with create_snapshot(spark.range(5), largest="max(id)") as snapshot:
        assert (snapshot.count, snapshot.metrics["largest"]) == (5, 4)
        assert snapshot.folder.path.startswith(get_shared_folder(spark))
        assert snapshot.folder.exists()
    assert not snapshot.folder.exists()


def test_shared_folder_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
