"""Validate each load batch separately, using the same scans as a single whole-table report."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadgate.checks.model import BATCH_COLUMN, CheckInputs, Package
from loadgate.checks.runner import (
    AUDIT_SCHEMA,
    AUDIT_TABLE,
    RunOptions,
    audit_rows,
    run_package,
)
from loadgate.frames import union_by_name, create_status_df
from loadgate.plans.clone import BatchClones
from loadgate.sinks.warehouse import Warehouse
from loadgate.sources.master import MasterData


def report_each_batch(
    clones: BatchClones,
    warehouse: Warehouse,
    package: Package,
    master: MasterData,
    options: RunOptions,
) -> DataFrame:
    """Run a package of built-in checks on each cloned batch and overwrite ``<table>_scorecards``.

    That table has one row per batch and check, with a null ``result_rows`` if the check failed to run. Each
    check's result is written to ``options.output`` as Parquet with the batch in ``_BATCH``. The audit log
    gets one row per batch and check, with ``<table>/<batch>`` as the table name.
    """
    if not options.output or options.table_format != "parquet":
        raise ValueError(
            "Reports by batch need an output folder and the format parquet"
        )
    spark = warehouse.spark
    scorecard_table = f"{clones.table}_scorecards"
    staging_df = warehouse.read(clones.table).withColumnRenamed(
        "load_batch", BATCH_COLUMN
    )
    run = run_package(
        package,
        CheckInputs(clones.table, staging_df, master),
        replace(options, log=None),
    )

    check_seqs = F.lit([outcome.seq for outcome in run.outcomes])
    count_inputs = [
        staging_df.select(BATCH_COLUMN)
        .distinct()
        .select(BATCH_COLUMN, F.explode(check_seqs).alias("seq"), F.expr("0 AS found"))
    ]
    for outcome in (outcome for outcome in run.outcomes if outcome.rows):
        result_df = spark.read.parquet((run.folder / outcome.output_name).as_pattern())
        count_inputs.append(
            result_df.selectExpr(BATCH_COLUMN, f"{outcome.seq} AS seq", "1 AS found")
        )
    counts = (
        union_by_name(count_inputs)
        .groupBy(BATCH_COLUMN, "seq")
        .agg(F.sum("found").alias("found"))
        .join(run.scorecard(), "seq")
    )
    result_rows_expr = "if(outcome = 'ok', found, NULL) AS result_rows"
    warehouse.replace(
        scorecard_table,
        counts.selectExpr(
            f"{BATCH_COLUMN} AS load_batch", "seq", "severity", result_rows_expr
        ),
    )

    if options.log:
        audit_entries = create_status_df(
            spark,
            audit_rows(package, clones.table, run.run_id, run.outcomes),
            AUDIT_SCHEMA,
        )
        batch_overrides = {
            "table_name": F.concat_ws("/", "table_name", "load_batch"),
            "result": F.expr("double(result_rows)"),
        }
        audit_df = (
            warehouse.read(scorecard_table)
            .join(audit_entries, "seq")
            .withColumns(batch_overrides)
        )
        options.log.append(
            AUDIT_TABLE,
            audit_df.to(StructType.fromDDL(AUDIT_SCHEMA)),
            f"{scorecard_table}/{run.run_id}",
        )
    return warehouse.read(scorecard_table)
