"""End-to-end package runs: reports, loader inputs, and fault injection and restart scenarios."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.checks import item_load
from loadgate.checks.master_checks import BULK_LOADER_COLUMNS
from loadgate.checks.model import CheckInputs, Package
from loadgate.checks.runner import AUDIT_TABLE, RunOptions, run_package
from loadgate.checks.sql_checks import SqlCheck, sql_checks
from loadgate.frames import union_by_name, create_status_df
from loadgate.functions.text import clean_id
from loadgate.plans.adhoc import update
from loadgate.plans.batch_reports import report_each_batch
from loadgate.plans.clone import BatchClones
from loadgate.plans.report import report, summary
from loadgate.plans.validate import loader_record_faults
from loadgate.queries.workspace import Workspace
from loadgate.sinks.loader_text import record_bytes
from loadgate.sinks.workbooks import read_workbooks
from loadgate.snapshots import create_snapshot

# Three of these checks fail by design: a missing column, a missing table and a runtime data error.
FAULT_INJECTION_SCRIPT = r"""
-- ISSUE - No Revision
SELECT * FROM IDENTIFIER(:table) WHERE revision IS NULL;
-- ISSUE - No First Name
SELECT * FROM IDENTIFIER(:table) WHERE name1 IS NULL;
-- ISSUE - Long Id
SELECT * FROM IDENTIFIER(:table) WHERE length(tc_id) > 30;
-- ISSUE - Retired Item
SELECT * FROM IDENTIFIER(:table) LEFT SEMI JOIN retired_item_master USING (tc_id);
-- INFO - Positive Id
SELECT * FROM IDENTIFIER(:table)
WHERE if(tc_id NOT RLIKE r'\A[+-]?\d+\z', raise_error('No whole number: ' || tc_id), double(tc_id) > 0);
-- INFO - Units
SELECT DISTINCT uom FROM IDENTIFIER(:table);
"""

GROUP_ITEMS_AT_SITE = SqlCheck(
    "INFO - Items Of A Group That The Site Holds",
    """
    -- only: owninggroup = :owner
    SELECT staged.tc_id, staged.revision, held.puid
    FROM IDENTIFIER(:table) AS staged
    JOIN site_items AS held ON upper(held.item_id) = staged.tc_id
    WHERE held.site = :site
    """,
)


def report_item_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 54 item checks, write their findings, log the run, and return its scorecard."""
    workspace = Workspace(spark, data_dir)
    run = report(
        workspace, "item_stage", item_load.NAME, _options_with_output_and_log(workspace)
    )
    return run.scorecard().selectExpr(
        "seq AS check_no",
        "severity",
        "title",
        "result_rows",
        "output_name IS NOT NULL AS written",
    )


def clone_and_report_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone all item batches, run the 54 checks on each separately, and return every batch's scorecard."""
    workspace = Workspace(spark, data_dir)
    clones = BatchClones(workspace, "item_stage", workspace.warehouse)
    clones.clone_all(run_id=workspace.scratch.name)
    scorecards = report_each_batch(
        clones,
        workspace.warehouse,
        item_load.REPORT_PACKAGE,
        workspace.master,
        _options_with_output_and_log(workspace),
    )
    return scorecards.toDF("loadidentifier", "check_no", "severity", "result_rows")


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics from the item package's 17 count checks without writing any output."""
    return summary(Workspace(spark, data_dir), "item_stage", item_load.NAME)


def report_sql_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a package defined as a file of titled SQL statements on the staged bills of materials."""
    workspace = Workspace(spark, data_dir)
    run = report(
        workspace, "bom_stage", "bom_load", _options_with_output_and_log(workspace)
    )
    return run.scorecard().select(
        "seq", "title", "severity", "result_rows", "output_name"
    )


def report_fault_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a package in which half the checks raise errors; the others still produce results."""
    workspace = Workspace(spark, data_dir)
    package = Package.of("fault_drill", sql_checks(FAULT_INJECTION_SCRIPT))
    run = run_package(
        package,
        CheckInputs.of(workspace, "item_stage"),
        _options_with_output_and_log(workspace),
    )
    return run.scorecard().select("seq", "outcome", "result_rows", "error_text")


def report_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the basic package on items and documents with consecutive run dates, and return the audit log."""
    workspace = Workspace(spark, data_dir)
    for table, run_date in (
        ("item_stage", datetime(2025, 1, 1)),
        ("doc_stage", datetime(2025, 1, 2)),
    ):
        report(
            workspace,
            table,
            "basic",
            RunOptions(log=workspace.warehouse, clock=lambda now=run_date: now),
        )
    return workspace.warehouse.read(AUDIT_TABLE).drop("run_id", "attempt", "error_text")


def report_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a four-check run after the second check, resume it, and return the audit log."""
    workspace = Workspace(spark, data_dir)
    package = Package.of(
        "restart_drill",
        [item_load.REPORT_PACKAGE.checks[check_no] for check_no in (28, 4, 5, 36)],
    )
    inputs = CheckInputs.of(workspace, "item_stage")
    options = _options_with_output_and_log(workspace)
    partial_run = run_package(package, inputs, replace(options, stop_after=2))
    run_package(package, inputs, replace(options, run_id=partial_run.run_id))
    audit_log = workspace.warehouse.read(AUDIT_TABLE)
    return audit_log.selectExpr(
        "int(seq) AS seq", "attempt", "bigint(result) AS result_rows"
    )


def report_parameterized_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one SQL check with three parameter sets. Quotes in a value cannot cause SQL injection."""
    workspace = Workspace(spark, data_dir)
    param_sets = (
        ("east", "Design_Plant01"),
        ("standby", "Sourcing_Plant01"),
        ("standby", "x' or 'a'='a"),
    )
    results = (
        GROUP_ITEMS_AT_SITE.result(
            CheckInputs.of(workspace, "item_stage", site, {"owner": group})
        )
        for site, group in param_sets
    )
    return union_by_name(
        df.selectExpr(f"{run_no} AS run_no", "*")
        for run_no, df in enumerate(results, start=1)
    )


def loader_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the load utility's four update files and return their names and sizes."""
    workspace = Workspace(spark, data_dir)
    run = report(
        workspace,
        "item_stage",
        item_load.NAME,
        _options_with_output_and_log(workspace),
        mode="input_util",
    )
    run.raise_on_failure()
    file_stats = [
        (
            (
                outcome.title,
                outcome.output_name,
                outcome.rows,
                record_bytes(run.folder / outcome.output_name),
            )
            if outcome.rows
            else (outcome.title, None, 0, 0)
        )
        for outcome in run.outcomes
    ]
    schema = "title string, output_name string, records bigint, record_bytes bigint"
    return create_status_df(spark, file_stats, schema)


def validate_loader_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load utility update records that are malformed or conflict with each other."""
    return loader_record_faults(
        CheckInputs.of(Workspace(spark, data_dir), "item_stage")
    )


def loader_bulk_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write items missing from the master to workbooks, and return the workbook contents."""
    workspace = Workspace(spark, data_dir)
    run = report(
        workspace,
        "item_stage",
        item_load.NAME,
        _options_with_output_and_log(workspace),
        mode="input_bulk",
    )
    run.raise_on_failure()
    template = workspace.read("item_stage").select(*BULK_LOADER_COLUMNS)
    output_name = run.outcomes[0].output_name
    return (
        read_workbooks(run.folder / output_name, template.schema)
        if output_name
        else template.limit(0)
    )


def patch_and_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for five checks before and after cleaning IDs and mapping unit codes to symbols."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.working_copy("item_stage")

    def count_result_rows() -> dict[int, int]:
        inputs = CheckInputs.of(warehouse, "item_stage", workspace.master)
        run = run_package(
            item_load.REPORT_PACKAGE.only(4, 5, 18, 43, 54),
            inputs,
            RunOptions(log=warehouse),
        )
        run.raise_on_failure()
        return {outcome.seq: outcome.rows for outcome in run.outcomes}

    counts_before = count_result_rows()
    needs_cleaning = ~clean_id("tc_id").eqNullSafe(F.col("tc_id"))
    update(
        warehouse,
        "item_stage",
        {"tc_id": clean_id("tc_id")},
        needs_cleaning,
        commit=True,
    )
    unit_lookup = workspace.master.allowed_units().groupBy("code").agg(F.max("symbol"))
    # Materialize the lookup so Spark knows its size and can broadcast it instead of shuffling the staging table.
    with create_snapshot(unit_lookup.toDF("uom", "symbol")) as snapshot:
        is_unit_code = "symbol IS NOT NULL"
        update(
            warehouse,
            "item_stage",
            {"uom": "symbol"},
            is_unit_code,
            commit=True,
            lookup=snapshot.rows,
        )
    counts_after = count_result_rows()

    row_counts = [
        (check_no, counts_before[check_no], counts_after[check_no])
        for check_no in counts_before
    ]
    return create_status_df(
        spark, row_counts, "check_no int, rows_before bigint, rows_after bigint"
    )


def _options_with_output_and_log(workspace: Workspace) -> RunOptions:
    return RunOptions(output=workspace.output, log=workspace.warehouse)
