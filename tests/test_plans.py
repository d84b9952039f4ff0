"""Test the physical plan properties that jobs need to scale to large tables."""

import re
from dataclasses import replace

import pytest

from loadgate.checks import item_load
from loadgate.checks.model import CheckInputs
from loadgate.plans import adhoc
from loadgate.plans.clone import clone_batch
from loadgate.queries import item_checks, reports, staging
from loadgate.sources.tables import TableFolder
from tests.builders import InMemoryTables
from tests.helpers import assert_same_rows, settings


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_item_checks_avoid_cross_joins_python_udfs_and_staging_table_windows(
    spark, small_data_dir, plan_of
):
    inputs = CheckInputs.of(TableFolder(spark, small_data_dir), "item_stage")
    for check in item_load.REPORT_PACKAGE.checks.values():
        plan = plan_of(check.result(inputs))
        assert not re.search(
            "Cartesian|NestedLoop|Python|Arrow|Window.*(tc_id|owninggroup)", plan
        ), check


def test_grouped_row_checks_use_single_scan_with_column_pruning(
    spark, small_data_dir, plan_of
):
    plan = plan_of(item_checks.check_item_id_format(spark, small_data_dir))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<tc_id:string>"]
    assert "Exchange" not in plan


def test_site_filter_is_pushed_down(spark, small_data_dir, plan_of):
    plan = plan_of(item_checks.check_delta_name(spark, small_data_dir))
    assert re.search(
        r"EqualTo\(site,standby\).*ReadSchema: struct<site:\w+,puid:\w+,name:\w+>", plan
    )


def test_batch_filter_is_pushed_down(spark, small_data_dir, plan_of):
    plans = []

    class PlanCapturingWarehouse:
        def replace(self, name, df):
            plans.append(plan_of(df))
            return 0

    clone_batch(
        TableFolder(spark, small_data_dir),
        "items",
        "LD-1",
        PlanCapturingWarehouse(),
        "items",
    )
    assert "EqualTo(loadidentifier,LD-1)" in plans[0]
    assert plans[0].count("Exchange") == 1


def test_staging_filters_are_pushed_down_and_treat_blanks_as_null(
    spark, small_data_dir, plan_of
):
    select_plan = plan_of(staging.stage_select(spark, small_data_dir))
    assert re.search(
        r"PushedFilters: .*Not\(EqualTo\(item_status,ACTIVE\)\)", select_plan
    )
    check_plan = plan_of(reports.report_parameterized_check(spark, small_data_dir))
    assert re.search(
        r"PushedFilters: .*EqualTo\(owninggroup,Design_Plant01\)", check_plan
    )

    tables = InMemoryTables(
        spark, item_stage=[{"tc_id": "blank", "uom": ""}, {"tc_id": "one", "uom": "1"}]
    )
    for condition, expected_id in (
        ("uom IS NULL", "blank"),
        ("uom <> 'EA'", "one"),
        ("int(uom) = 1", "one"),
    ):
        assert adhoc.select(tables, "item_stage", ["tc_id"], condition).collect() == [
            (expected_id,)
        ]


def get_shuffle_bytes(df, capsys):
    """Return the total uncompressed shuffle size in bytes. The DataFrame must already have been collected."""
    df.explain("formatted")
    sizes = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w+)", capsys.readouterr().out
    )
    return sum(
        float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit) for size, unit in sizes
    )


def test_wide_rows_are_not_shuffled_unless_duplicated_or_in_master(spark, capsys):
    inputs = CheckInputs.of(
        InMemoryTables(spark, item_master=[{"tc_id": "k7"}]), "item_stage"
    )
    columns = (
        "'K' || id % 2000 AS tc_id",
        "string(NULL) AS revision",
        "repeat(md5(string(id)), 32) AS description",
    )
    inputs = replace(inputs, stage=spark.range(2002).selectExpr(*columns))
    checks = item_load.REPORT_PACKAGE.checks
    stage_bytes = 2002 * 1024
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        duplicates_df = checks[4].result(inputs)
        existing_df = checks[5].shared_pass(inputs, {})
        assert [(row.tc_id, row.cnt) for row in duplicates_df.collect()] == [
            ("K0", 2),
            ("K0", 2),
            ("K1", 2),
            ("K1", 2),
        ]
        assert [row.tc_id for row in existing_df.collect()] == ["K7"]
        assert 0 < get_shuffle_bytes(duplicates_df, capsys) < stage_bytes / 5
        assert 0 < get_shuffle_bytes(existing_df, capsys) < stage_bytes / 5


def nulls_last_key(value):
    return value is None, value or ""


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (item_checks.check_staged_twice, lambda row: nulls_last_key(row.tc_id)),
        (item_checks.check_revisions_same_date, lambda row: nulls_last_key(row.tc_id)),
        (
            item_checks.check_value_counts,
            lambda row: (row.check_no, nulls_last_key(row.field_value)),
        ),
        (
            item_checks.check_invalid_units,
            lambda row: (row.check_no, nulls_last_key(row.given_uom)),
        ),
        (item_checks.check_date_decades, lambda row: (row.check_no, row.decade)),
        (item_checks.check_owning_groups, lambda row: -row.cnt),
    ],
)
def test_ordered_checks_return_sorted_rows(spark, data_dir, query, key):
    keys = [key(row) for row in query(spark, data_dir).collect()]
    assert keys == sorted(keys)
