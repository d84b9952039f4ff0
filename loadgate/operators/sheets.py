"""Convert rows of untyped cells to cleaned records, for any number of workbooks at once.

*Sheet rows* have a ``source`` (the workbook or file), ``sheet_index``, ``sheet_name``, ``row_no``,
``cells``, and a ``problem`` if the source could not be decoded. Row 1 of a sheet is its header.
Headers vary by sheet, so they are treated as data rather than schema: each header row is parsed into a
layout once and joined to its sheet's rows. No sheet or workbook is ever collected in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.frames import with_column_no_inline, sql_string
from loadgate.functions.dates import canonical_date, parsed_date
from loadgate.functions.text import blank_to_null, clean_id, clean_status, header_name
from loadgate.operators.cleaning import (
    DEFAULT_RULES,
    NamingRules,
    column_name,
    contains_keyword_expr,
)
from loadgate.operators.joins import lookup_join, salted_join

SHEET_ROW_SCHEMA = """
    source string, sheet_index int, sheet_name string, row_no bigint, cells array<string>,
    problem string"""
SHEET_KEYS = ["source", "sheet_index"]

# A workbook position is encoded as one number, sheet_index * _SHEET_STRIDE + row or column, because
# min() can use hash aggregation on a number but not on a struct.
_SHEET_STRIDE = 1 << 40


def as_sheet_rows(table: DataFrame, source_column: str = "workbook_id") -> DataFrame:
    """Convert a table of already decoded cells to the sheet row schema."""
    return table.withColumnRenamed(source_column, "source").selectExpr(
        "*", "string(NULL) AS problem"
    )


def extract_sheet_headers(rows: DataFrame) -> DataFrame:
    """Return one row per sheet with its column ``names`` from left to right; blank headers are null.

    ``problem`` is set for sheets with duplicate column names. Undecodable sources also get a row.
    """
    duplicate_error = "'sheet ' || sheet_name || ' repeats ' || get(repeated_names, 0)"
    return _parse_header_rows(rows).selectExpr(
        *SHEET_KEYS,
        "sheet_name",
        "names",
        f"coalesce(problem, {duplicate_error}) AS problem",
    )


def describe_headers(rows: DataFrame, rules: NamingRules = DEFAULT_RULES) -> DataFrame:
    """Return each header cell with its column name, cleaning rule and whether the name is duplicated."""
    return (
        _parse_header_rows(rows)
        .selectExpr("*", "posexplode(cells) AS (position, raw_header)")
        .selectExpr("*", "names[position] AS column_name")
        .withColumn("cleaning_rule", rules.cleaning_rule_of(F.col("column_name")))
        .selectExpr(
            *SHEET_KEYS,
            "position + 1 AS column_no",
            "raw_header",
            "column_name",
            "cleaning_rule",
            "array_contains(repeated_names, column_name) IS TRUE AS collides",
        )
    )


def select_by_headers(rows: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Return the data rows of sheets that contain all ``headers``, with one column per header.

    Duplicate headers resolve to the leftmost. Values are not cleaned; empty and missing cells are null.
    """
    header_positions = ", ".join(
        f"array_position(names, {sql_string(column_name(name))})" for name in headers
    )
    matching_sheets = (
        extract_sheet_headers(rows)
        .selectExpr(*SHEET_KEYS, f"array({header_positions}) AS places")
        .where("NOT array_contains(places, 0)")
    )
    cell_exprs = {
        name: F.expr(f"nullif(get(cells, int(places[{position}]) - 1), '')")
        for position, name in enumerate(headers)
    }
    data_rows = salted_join(rows.where("row_no > 1"), matching_sheets, SHEET_KEYS)
    return data_rows.withColumns(cell_exprs).drop("cells", "places")


def build_sheet_layouts(
    rows: DataFrame, rules: NamingRules = DEFAULT_RULES, skip_overlong: bool = False
) -> DataFrame:
    """Build each sheet's ``layout``: the name, position, cleaning rule and date flag of each column.

    A ``problem`` in one sheet propagates to all sheets of its source, which then yields no records.
    Cells beyond the header are ignored; with ``skip_overlong`` the entire row is skipped.
    """

    def build_column_spec(name: Column, position: Column) -> Column:
        return F.struct(
            name.alias("name"),
            position.alias("position"),
            rules.cleaning_rule_of(name).alias("rule"),
            contains_keyword_expr(name, rules.dates).alias("is_date"),
        )

    headers = extract_sheet_headers(rows)
    rejected_sources = (
        headers.dropna(subset="problem")
        .groupBy("source")
        .agg(F.expr("min(problem) AS reason"))
    )
    return (
        lookup_join(headers, rejected_sources, ["source"])
        .withColumn("layout", F.transform("names", build_column_spec))
        .selectExpr(
            *SHEET_KEYS,
            "sort_array(filter(layout, c -> c.name IS NOT NULL)) AS layout",
            f"if({skip_overlong}, array_size(names), NULL) AS max_cells",
            "reason AS problem",
        )
    )


def find_overlong_rows(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the rows that the layouts skip for having more cells than their header."""
    cell_limits = layouts.where("problem IS NULL").select(*SHEET_KEYS, "max_cells")
    return lookup_join(rows, cell_limits, SHEET_KEYS, "inner", hot_in=rows).where(
        "size(cells) > max_cells"
    )


def profile_columns(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Profile cleaned values across all sheets, returning one row per valid source and column.

    ``first_place`` orders columns by first appearance. ``filled`` is the non-null count and ``longest``
    the maximum length. For date-named columns, ``unparsable`` counts invalid dates, ``first_bad`` is
    the smallest invalid value, and ``earliest`` and ``latest`` give the range of valid dates.
    """
    value = _cleaned(
        F.expr("if(row_no > 1, get(cells, position), NULL)"), F.col("rule")
    )
    is_invalid_date = "is_date AND date IS NULL"
    return (
        _join_sheet_layouts(rows, layouts)
        .selectExpr("*", "inline(layout)")
        .withColumn("value", value)
        .withColumn("date", F.when(F.col("is_date"), parsed_date("value")))
        .groupBy("source", F.expr("name AS column_name"))
        .agg(
            F.expr(f"min(sheet_index * {_SHEET_STRIDE} + position) AS first_place"),
            F.expr("count(value) AS filled"),
            F.expr("max(length(value)) AS longest"),
            F.expr(f"count(if({is_invalid_date}, value, NULL)) AS unparsable"),
            F.expr(f"min(if({is_invalid_date}, value, NULL)) AS first_bad"),
            F.expr("min(date) AS earliest"),
            F.expr("max(date) AS latest"),
        )
    )


def build_cleaned_records(
    rows: DataFrame,
    layouts: DataFrame,
    profile: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Convert the data rows of valid sources to records, with ``fields`` sorted by ``name``.

    Records contain only non-null values, so rows from sheets with different columns compare equal
    exactly when they would after a union by name. All-null rows are dropped. Given a ``profile`` from
    ``profile_columns``, dates are normalized in each source's date columns where every value parses.
    Rows that already have a ``copies`` count were derived from records and are all kept.
    ``carry`` lists layout columns to pass through to the output.
    """
    should_convert = "false"
    if profile is not None:
        unparsable_columns = (
            profile.where("unparsable > 0")
            .groupBy("source")
            .agg(F.expr("collect_set(column_name) AS text_dates"))
        )
        layouts = lookup_join(layouts, unparsable_columns, ["source"])
        should_convert = "c.is_date AND array_contains(text_dates, c.name) IS NOT TRUE"
    column_spec_expr = (
        f"struct(c.name, c.position, c.rule, {should_convert} AS converts)"
    )
    layouts = layouts.withColumn(
        "layout", F.expr(f"transform(layout, c -> {column_spec_expr})")
    )

    def build_field(column_spec: Column) -> Column:
        value = _cleaned(F.get("cells", column_spec["position"]), column_spec["rule"])
        value = F.when(column_spec["converts"], canonical_date(value)).otherwise(value)
        return F.struct(column_spec["name"].alias("name"), value.alias("value"))

    fields = F.filter(
        F.transform("layout", build_field), lambda field: F.isnotnull(field["value"])
    )
    records = with_column_no_inline(
        _join_sheet_layouts(rows, layouts).where("row_no > 1"), "fields", fields
    )
    if "copies" not in rows.columns:
        records = records.where("size(fields) > 0").selectExpr("*", "1L AS copies")
    return records.dropna(subset="fields").select(
        *SHEET_KEYS, "row_no", "fields", "copies", *carry
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records within each source, keeping the first occurrence and summing ``copies``."""
    return (
        records.groupBy("source", "fields")
        .agg(
            F.expr(f"min(sheet_index * {_SHEET_STRIDE} + row_no) AS place"),
            F.expr("sum(copies) AS copies"),
        )
        .selectExpr(
            "source",
            f"int(place DIV {_SHEET_STRIDE}) AS sheet_index",
            f"place % {_SHEET_STRIDE} AS row_no",
            "fields",
            "copies",
        )
    )


def _parse_header_rows(rows: DataFrame) -> DataFrame:
    headers = rows.where("row_no = 1 OR problem IS NOT NULL")
    parsed_headers = with_column_no_inline(
        headers, "names", F.transform("cells", lambda cell: header_name(cell))
    )
    duplicate_names = (
        "filter(names, (name, index) -> array_position(names, name) <= index)"
    )
    return parsed_headers.withColumn("repeated_names", F.expr(duplicate_names))


def _join_sheet_layouts(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Left join rows to their sheet's layout. Rejected sheets get a null layout and so yield no values.

    With an inner join, Spark might broadcast the rows instead and process each sheet in one task.
    """
    valid_layouts = layouts.where("problem IS NULL").drop("problem")
    joined = lookup_join(rows, valid_layouts, SHEET_KEYS, hot_in=rows)
    return joined.where("(size(cells) > max_cells) IS NOT TRUE")


def _cleaned(cell: Column, rule: Column) -> Column:
    return (
        F.when(rule == "id", clean_id(cell))
        .when(rule == "status", clean_status(cell))
        .otherwise(blank_to_null(cell))
    )
