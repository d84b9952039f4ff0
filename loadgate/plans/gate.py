"""Data quality gate that splits staged items into accepted and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.checks import item_load
from loadgate.checks.row_checks import get_row_checks
from loadgate.operators.cleaning import clean_table
from loadgate.operators.joins import flag_members
from loadgate.sinks.warehouse import Warehouse
from loadgate.sources.master import MasterData

# In addition to the package's row checks, a row must have an id and its item must not be in the master yet.
NO_ITEM_ID = 0
ALREADY_IN_MASTER = 5


def validate_items(stage_df: DataFrame, master: MasterData) -> DataFrame:
    """Clean, deduplicate and validate staged rows, adding ``copies``, ``failed_checks`` and ``verdict``."""
    failure_conditions = {
        NO_ITEM_ID: F.isnull("tc_id"),
        ALREADY_IN_MASTER: F.col("in_master"),
    } | {
        check_id: check.fails()
        for check_id, check in get_row_checks(item_load.REPORT_PACKAGE).items()
        if check.severity == "ISSUE"
    }
    failed_checks = F.concat_ws(
        ",",
        *(
            F.when(failure_conditions[check_id], str(check_id))
            for check_id in sorted(failure_conditions)
        ),
    )
    cleaned_df = clean_table(stage_df)
    return (
        cleaned_df.groupBy(*stage_df.columns)
        .agg(F.expr("count(*) AS copies"))
        .transform(
            flag_members, ["tc_id"], master.item_ids(), "in_master", hot_in=cleaned_df
        )
        .withColumn("failed", failed_checks)
        .selectExpr(
            "* EXCEPT (in_master, failed)",
            "nullif(failed, '') AS failed_checks",
            "if(failed = '', 'accepted', 'quarantined') AS verdict",
        )
    )


def apply_quality_gate(
    stage_df: DataFrame, master: MasterData, warehouse: Warehouse, table: str
) -> DataFrame:
    """Overwrite ``<table>_accepted``, ``<table>_quarantined`` and the per-batch ``<table>_report``.

    Accepted and quarantined rows are written in a single pass. Returns both, with each row's ``verdict``.
    """
    validated_df = validate_items(stage_df, master)
    partition_dirs = warehouse.write_parts(
        table, validated_df.withColumn("side", F.col("verdict")), "side"
    )
    warehouse.commit(table, partition_dirs, validated_df.schema)
    columns_by_verdict = {
        "accepted": stage_df.columns,
        "quarantined": [*stage_df.columns, "failed_checks"],
    }
    for verdict, columns in columns_by_verdict.items():
        warehouse.adopt(
            f"{table}_{verdict}",
            partition_dirs.get(verdict),
            validated_df.select(*columns).schema,
        )

    result_df = warehouse.read(table)
    report_df = result_df.groupBy("loadidentifier").agg(
        F.expr("sum(copies) AS rows_read"),
        F.expr("sum(copies - 1) AS repeated"),
        F.expr("count_if(verdict = 'accepted') AS accepted"),
        F.expr("count_if(verdict = 'quarantined') AS quarantined"),
    )
    warehouse.replace(f"{table}_report", report_df)
    return result_df
