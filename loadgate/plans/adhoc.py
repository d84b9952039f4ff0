"""Ad hoc queries and updates on staging tables. Expressions and conditions are Spark SQL."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.frames import quoted, sql_string
from loadgate.operators.cleaning import blanks_to_null, has_blank_expr
from loadgate.operators.joins import lookup_join
from loadgate.operators.profiling import (
    WIDTH_PADDING,
    profile_table,
    record_storage_types,
    get_storage_types,
)
from loadgate.sinks.warehouse import TableStore
from loadgate.snapshots import create_snapshot
from loadgate.sources.tables import TableSource

logger = logging.getLogger(__name__)

Expression = Column | str


def select(
    tables: TableSource,
    table: str,
    expressions: Sequence[Expression],
    where: Expression = "true",
) -> DataFrame:
    """Select ``expressions`` from the rows that match the condition. Blank values are read as null."""
    source_df = tables.read(table)
    candidates = source_df.where(
        F.expr(has_blank_expr(source_df, str(where))) | _to_column(where)
    )
    # A nondeterministic condition such as "rand() < 0.1" must not be applied twice.
    is_deterministic = candidates._jdf.queryExecution().analyzed().deterministic()
    return (
        blanks_to_null(candidates if is_deterministic else source_df)
        .where(where)
        .select(*map(_to_column, expressions))
    )


def distinct_counts(
    tables: TableSource,
    table: str,
    expressions: Sequence[Expression],
    where: Expression = "true",
) -> DataFrame:
    """Count the rows for each distinct combination of ``expressions``."""
    rows = select(tables, table, expressions, where)
    return rows.groupBy(*map(quoted, rows.columns)).agg(F.expr("count(*) AS cnt"))


def describe_table(tables: TableSource, table: str) -> DataFrame:
    """Return each column's type, nullability, non-null count and maximum text length."""
    return profile_table(blanks_to_null(tables.read(table))).selectExpr(
        f"{sql_string(table.lower())} AS table_name",
        "column_no",
        "lower(column_name) AS column_name",
        "data_type",
        "nullable",
        "filled",
        "longest",
    )


@dataclass(frozen=True)
class UpdateResult:
    """The affected row count and a preview with ``_before`` and ``_after`` values per assigned column."""

    affected_rows: int
    preview: DataFrame


def update(
    store: TableStore,
    table: str,
    assignments: Mapping[str, Expression],
    where: Expression = "true",
    commit: bool = False,
    lookup: DataFrame | None = None,
) -> UpdateResult:
    """Apply column assignments to the rows that match the condition.

    The condition and all expressions are evaluated on pre-update values. They may also reference
    ``lookup``, which is joined on the columns it shares with the table and must have one row per key.
    Without ``commit`` this is a dry run. With it the table is replaced atomically, so an interrupted
    update leaves the old table intact.
    """
    target_df = store.read(table)
    fields = {field.name.lower(): field for field in target_df.schema}
    if unknown_columns := [name for name in assignments if name.lower() not in fields]:
        raise ValueError(f"{table} has no column {', '.join(unknown_columns)}")
    new_values = {
        fields[name.lower()].name: _to_column(value).cast(fields[name.lower()].dataType)
        for name, value in assignments.items()
    }
    rows = blanks_to_null(target_df)
    if lookup is not None:
        rows = lookup_join(
            rows, lookup, [name for name in lookup.columns if name.lower() in fields]
        )
    rows = rows.withColumn("_matched", _to_column(where))

    preview = _preview_update(rows, target_df.columns, new_values)
    if commit:
        # Snapshot the preview first, because not every store retains the rows being replaced.
        storage_types = get_storage_types(target_df)
        varchar_columns = [
            name
            for name in new_values
            if storage_types.get(name, "").startswith("VARCHAR")
        ]
        length_metrics = {
            f"longest_{n}": f"max(length({quoted(name + '_after')}))"
            for n, name in enumerate(varchar_columns)
        }
        snapshot = create_snapshot(preview, **length_metrics)
        for name, metric in zip(varchar_columns, length_metrics):
            required_width = (snapshot.metrics[metric] or 0) + WIDTH_PADDING
            storage_types[name] = (
                f"VARCHAR({max(int(re.sub('[^0-9]', '', storage_types[name])), required_width)})"
            )
        store.replace(
            table,
            record_storage_types(
                _apply_update(rows, target_df.columns, new_values), storage_types
            ),
        )
        preview = snapshot.rows
        affected_rows = snapshot.count
    else:
        affected_rows = preview.count()
    logger.info(
        "%s: %d rows affected, %s",
        table,
        affected_rows,
        "committed" if commit else "rolled back",
    )
    return UpdateResult(affected_rows, preview)


def _preview_update(
    rows: DataFrame, columns: list[str], new_values: Mapping[str, Column]
) -> DataFrame:
    preview_columns: list[Column | str] = []
    for name, value in new_values.items():
        preview_columns += [
            F.col(quoted(name)).alias(f"{name}_before"),
            value.alias(f"{name}_after"),
        ]
    preview_columns += [quoted(name) for name in columns if name not in new_values]
    return blanks_to_null(rows.where("_matched").select(*preview_columns))


def _apply_update(
    rows: DataFrame, columns: list[str], new_values: Mapping[str, Column]
) -> DataFrame:
    updated_columns = {
        name: F.when(F.col("_matched"), value).otherwise(F.col(quoted(name)))
        for name, value in new_values.items()
    }
    return blanks_to_null(
        rows.withColumns(updated_columns).select(*map(quoted, columns))
    )


def _to_column(expression: Expression) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression
