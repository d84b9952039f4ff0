"""Validate sheet headers against the expected columns of each load type."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadgate.frames import with_column_no_inline, sql_string
from loadgate.functions.text import strip_to_null
from loadgate.operators.joins import salted_join
from loadgate.operators.sheets import SHEET_KEYS
from loadgate.session import run_concurrently
from loadgate.sinks.warehouse import Warehouse

# Required spreadsheet columns for each load type.
_EXPECTED_COLUMNS = {
    "namedesc": "tc_id name1 name2 description",
    "obsolete": "tc_id status_new",
    "supersede": "sup_id sur_id",
    "ownership": "tc_id grp_old grp_new",
    "active": "tc_id status_new",
    "phase out": "tc_id status_new",
    "docload": """
        doc_id name description revision revision_status rev_creation_date rev_release_date
        document_status document_category document_type dataset_name path_location""",
    "itemload": """
        tc_id alternateid revision rev_creation_date name name2 description uom engineering_type
        item_status revision_status rev_release_date traceability""",
    "bomload": """
        parent_tc_id parent_gid_id parent_revision child_tc_id child_gid_id seq_no quantity
        refdefcomments""",
    "relationload": "item_id revision doc_id relationship_type",
}
LOAD_TYPES = {
    name: tuple(columns.split()) for name, columns in _EXPECTED_COLUMNS.items()
}

# The owning group is optional in an item load, but the item checks use it.
ITEM_COLUMNS = (*LOAD_TYPES["itemload"], "owninggroup")

LoadTypes = Mapping[str, Sequence[str]]


def select_load_types(name_filter: str = "all") -> LoadTypes:
    """Return the load types whose name contains ``name_filter``, with their columns. ``all`` selects every type."""
    selected = {
        name: columns
        for name, columns in LOAD_TYPES.items()
        if name_filter == "all" or name_filter in name
    }
    if not selected:
        raise ValueError(
            f"No load type matches {name_filter!r}; there are {', '.join(LOAD_TYPES)}"
        )
    return selected


def check_conformance(
    rows_df: DataFrame, load_types: LoadTypes = LOAD_TYPES
) -> DataFrame:
    """Report missing and extra columns for each sheet and load type that share at least one column."""

    def column_diff_sql(left: str, right: str) -> str:
        return f"nullif(array_join(sort_array(array_except({left}, {right})), ','), '')"

    row_counts_df = rows_df.groupBy(*SHEET_KEYS).agg(
        F.expr("count_if(row_no > 1) AS data_rows")
    )
    return (
        _match_load_types(rows_df, load_types)
        .join(row_counts_df, SHEET_KEYS)
        .selectExpr(
            *SHEET_KEYS,
            "load_type",
            f"{column_diff_sql('expected', 'names')} AS missing_columns",
            f"{column_diff_sql('names', 'expected')} AS extra_columns",
            "conforms",
            "data_rows",
        )
    )


def write_conforming_sheets(
    rows_df: DataFrame, warehouse: Warehouse, load_types: LoadTypes = LOAD_TYPES
) -> None:
    """Overwrite each load type's table with the rows of the sheets that have all its required columns.

    All tables are written in a single pass. Blanks become null; other values are left unchanged.
    """
    columns = list(
        dict.fromkeys(name for names in load_types.values() for name in names)
    )
    position_sql = (
        "if(array_contains(expected, name), int(array_position(names, name)) - 1, NULL)"
    )
    conforming_sheets_df = (
        _match_load_types(rows_df, load_types)
        .where("conforms")
        .selectExpr(
            *SHEET_KEYS,
            "replace(load_type, ' ', '_') AS table_name",
            f"transform({_sql_array(columns)}, name -> {position_sql}) AS places",
        )
    )
    cell_exprs = (
        f"nullif(get(cells, places[{i}]), '') AS {name}"
        for i, name in enumerate(columns)
    )
    data_df = salted_join(rows_df.where("row_no > 1"), conforming_sheets_df, SHEET_KEYS)
    output_df = data_df.selectExpr(*SHEET_KEYS, "row_no", *cell_exprs, "table_name")
    partition_dirs = warehouse.write_parts("conforming_sheets", output_df, "table_name")

    def commit_table(load_type: str) -> None:
        table_name = load_type.replace(" ", "_")
        schema = StructType(
            [
                output_df.schema[c]
                for c in (*SHEET_KEYS, "row_no", *load_types[load_type])
            ]
        )
        warehouse.adopt(table_name, partition_dirs.get(table_name), schema)

    run_concurrently(warehouse.spark, commit_table, load_types)


def _match_load_types(rows_df: DataFrame, load_types: LoadTypes) -> DataFrame:
    map_entries_sql = ", ".join(
        f"{sql_string(name)}, {_sql_array(columns)}"
        for name, columns in load_types.items()
    )
    normalized_headers = F.transform(
        "cells", lambda cell: F.translate(F.lower(strip_to_null(cell)), " ", "_")
    )
    return (
        with_column_no_inline(rows_df.where("row_no = 1"), "names", normalized_headers)
        .selectExpr("*", f"explode(map({map_entries_sql})) AS (load_type, expected)")
        .where("arrays_overlap(names, expected)")
        .selectExpr("*", "size(array_except(expected, names)) = 0 AS conforms")
    )


def _sql_array(values: Sequence[str]) -> str:
    return f"array({', '.join(map(sql_string, values))})"
