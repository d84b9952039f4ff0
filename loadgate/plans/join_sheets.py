"""Join multiple sheets of each workbook on key columns and load the result."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.frames import sql_string, union_by_name
from loadgate.operators.cleaning import column_name
from loadgate.operators.joins import outer_join_all
from loadgate.operators.sheets import (
    SHEET_KEYS,
    build_cleaned_records,
    extract_sheet_headers,
    build_sheet_layouts,
)
from loadgate.plans.load import LoadOptions, load_sheets
from loadgate.sinks.warehouse import TableStore
from loadgate.snapshots import Snapshot, create_snapshot
from loadgate.sources.folders import WORKBOOK_EXTENSION, read_files
from loadgate.sources.workbooks import (
    SheetSelector,
    parse_sheet_selector,
    read_workbook_rows,
)

# Sheets to join, in order: all sheets, or names or indexes, optionally mapped to the columns to select.
JoinedSheets = SheetSelector | Mapping[str | int, Sequence[str]]


def join_workbooks(
    path: str,
    store: TableStore,
    table: str,
    sheets: JoinedSheets,
    join_keys: Sequence[str],
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Run ``join_sheets`` on all workbooks under ``path``, which may be a folder or a single file."""
    with create_snapshot(
        read_workbook_rows(read_files(store.spark, path, WORKBOOK_EXTENSION), sheets)
    ) as decoded:
        return join_sheets(decoded.rows, store, table, sheets, join_keys, options)


def join_sheets(
    rows_df: DataFrame,
    store: TableStore,
    table: str,
    sheets: JoinedSheets,
    join_keys: Sequence[str],
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load the output of ``build_joined_sheet`` as regular sheets, overwriting ``table``, and return the report."""
    with build_joined_sheet(rows_df, sheets, join_keys, options) as joined:
        return load_sheets(joined.rows, store, table, options)


def build_joined_sheet(
    rows_df: DataFrame,
    sheets: JoinedSheets,
    join_keys: Sequence[str],
    options: LoadOptions = LoadOptions(),
) -> Snapshot:
    """Clean each source's selected sheets and join them from left to right into a single sheet.

    Uses null-safe full outer joins, so duplicate keys produce every combination of matching rows. In each
    join, non-key columns present on both sides for that source get the suffixes ``_X`` and ``_Y``.
    A source that is missing a selected sheet or a join key gets a ``problem`` instead of data rows.
    """
    join_keys, selected_sheets = [
        column_name(key) for key in join_keys
    ], parse_sheet_selector(sheets)
    if not join_keys or selected_sheets == []:
        raise ValueError("A join needs at least one sheet and one key")
    with create_snapshot(
        _plans(rows_df, sheets, join_keys),
        sides="max(if(problem IS NULL, size(tabs), 1))",
    ) as join_plans:
        input_headers_df = rows_df.where("row_no = 1").join(
            positions_df := _map_column_positions(join_plans.rows),
            SHEET_KEYS,
            "left_semi",
        )
        layouts_df = build_sheet_layouts(input_headers_df, options.rules).join(
            positions_df, SHEET_KEYS
        )
        records_df = build_cleaned_records(rows_df, layouts_df, carry=["side", "slots"])
        with create_snapshot(
            _prepare_join_inputs(records_df, join_keys, options.keep_repeats)
        ) as join_inputs:
            output_headers_df = join_plans.rows.selectExpr(
                "source", "1L AS row_no", "header AS cells", "problem"
            )
            joined_df = union_by_name(
                [
                    output_headers_df,
                    _outer_join_sides(
                        join_inputs.rows, join_plans.metrics["sides"] or 1
                    ),
                ]
            )
            return create_snapshot(
                joined_df.selectExpr("*", "0 AS sheet_index", "'joined' AS sheet_name")
            )


def _plans(rows_df: DataFrame, sheets: JoinedSheets, join_keys: list[str]) -> DataFrame:
    """Build each source's join plan: ordered sheets (``tabs``), their selected columns (``taken``) and the output ``header``."""
    side_sql = "sheet_index"
    selected_columns_sql = "array_compact(names)"
    missing_sheet_sql = "NULL"
    if (selected_sheets := parse_sheet_selector(sheets)) is not None:
        sheet_id_sql = (
            "string(sheet_index)"
            if isinstance(selected_sheets[0], int)
            else "sheet_name"
        )
        side_sql = f"int(nullif(array_position({_sql_string_array(selected_sheets)}, {sheet_id_sql}), 0))"
        missing_sheet_sql = f"get(array_except({_sql_string_array(selected_sheets)}, collect_set({sheet_id_sql})), 0)"
    if isinstance(sheets, Mapping):
        column_arrays = (
            _sql_string_array([column_name(name) for name in names])
            for names in sheets.values()
        )
        selected_columns_sql = f"element_at(array({', '.join(column_arrays)}), side)"
    missing_key_sql = f"'sheet ' || sheet_name || ' lacks ' || get(array_except({_sql_string_array(join_keys)}, names), 0)"
    sheet_struct_sql = f"nvl2(side, struct(side, sheet_index, array_except({selected_columns_sql}, {_sql_string_array(join_keys)}) AS taken), NULL)"
    header_sql = """reduce(tabs, CAST(array() AS array<string>), (so_far, tab) -> concat(
        transform(so_far, name -> if(array_contains(tab.taken, name), name || '_X', name)),
        transform(tab.taken, name -> if(array_contains(so_far, name), name || '_Y', name))))"""
    headers_df = (
        extract_sheet_headers(rows_df)
        .withColumn("side", F.expr(side_sql))
        .where("side IS NOT NULL OR sheet_index IS NULL")
    )
    return (
        union_by_name([headers_df, rows_df.select("source").distinct()])
        .groupBy("source")
        .agg(
            F.expr(f"sort_array(collect_set({sheet_struct_sql})) AS tabs"),
            F.expr(
                f"coalesce(min(problem), min({missing_key_sql}), 'no sheet ' || {missing_sheet_sql}) AS problem"
            ),
        )
        .withColumn(
            "header", F.expr(f"concat({_sql_string_array(join_keys)}, {header_sql})")
        )
    )


def _map_column_positions(plans_df: DataFrame) -> DataFrame:
    """Return each valid sheet's join position (``side``) and its column names aligned to the joined header (``slots``)."""
    null_padding_sql = (
        "transform(flatten(slice(tabs.taken, 1, side)), name -> string(NULL))"
    )
    return (
        plans_df.where("problem IS NULL")
        .selectExpr("source", "tabs", "posexplode(tabs) AS (side, tab)")
        .selectExpr(
            "source",
            "tab.sheet_index",
            "side",
            f"concat({null_padding_sql}, tab.taken) AS slots",
        )
    )


def _prepare_join_inputs(
    records_df: DataFrame, join_keys: list[str], keep_duplicates: bool
) -> DataFrame:
    """Extract join keys and, unless ``keep_duplicates``, collapse duplicates into a count to avoid join fan-out."""
    array_columns = {
        column: F.expr(f"transform({names_sql}, name -> try_element_at(fields, name))")
        for column, names_sql in (
            ("keys", _sql_string_array(join_keys)),
            ("cells", "slots"),
        )
    }
    keyed_df = records_df.withColumn(
        "fields", F.map_from_entries("fields")
    ).withColumns(array_columns)
    grouped = keyed_df.groupBy(
        "source",
        "side",
        "keys",
        "cells",
        F.expr(f"if({keep_duplicates}, row_no, 0) AS apart"),
    )
    return grouped.agg(F.min("row_no").alias("row_no"), F.sum("copies").alias("copies"))


def _outer_join_sides(inputs_df: DataFrame, num_sides: int) -> DataFrame:
    side_columns = [f"side_{side}" for side in range(num_sides)]
    side_dfs = [
        inputs_df.where(f"side = {side}").selectExpr(
            "source", "keys", f"struct(row_no, cells, copies) AS {name}"
        )
        for side, name in enumerate(side_columns)
    ]
    merge_cells_sql = (
        "(merged, cells) -> zip_with(merged, cells, (a, b) -> coalesce(a, b))"
    )
    return (
        outer_join_all(side_dfs, ["source", "keys"])
        .withColumn("parts", F.array_compact(F.array(*side_columns)))
        .selectExpr(
            "source",
            "bigint(parts[0].row_no) AS row_no",
            f"concat(keys, reduce(parts.cells, CAST(array() AS array<string>), {merge_cells_sql})) AS cells",
            "reduce(parts.copies, 1L, (product, copies) -> product * copies) AS copies",
        )
    )


def _sql_string_array(values: Sequence[str | int]) -> str:
    return f"CAST(array({', '.join(sql_string(str(value)) for value in values)}) AS array<string>)"
