"""Column profiling and storage type inference."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loadgate.frames import quoted, sql_string
from loadgate.functions.dates import parsed_date
from loadgate.operators.cleaning import (
    DEFAULT_RULES,
    STORAGE_TYPE,
    NamingRules,
    contains_keyword,
    contains_keyword_expr,
    text_columns,
)

TIMESTAMP = "TIMESTAMP"
UNCONVERTED_DATE_TYPE = "TEXT"

# VARCHAR widths: padding added to the longest value, and defaults for all-null columns.
WIDTH_PADDING = 5
EMPTY_COLUMN_WIDTH = 55
LARGE_EMPTY_COLUMN_WIDTH = 555


def profile_table(table: DataFrame, rules: NamingRules = DEFAULT_RULES) -> DataFrame:
    """Profile a table in a single aggregation, returning one row per column.

    Reports position, name, type, nullability, ``table_rows``, ``filled`` (non-null count), ``longest``
    (maximum text length) and ``unparsable`` (invalid date count, for date-named text columns).
    """
    text_column_names = set(text_columns(table))
    renamed = table.toDF(*(f"c{position}" for position in range(len(table.columns))))
    parsed_dates, stats_exprs = {}, []
    for position, field in enumerate(table.schema):
        column = f"c{position}"
        max_length = "int(NULL)"
        unparsable_count = "bigint(NULL)"
        if field.name in text_column_names:
            max_length = f"max(length({column}))"
            if contains_keyword(field.name, rules.dates):
                parsed_dates[f"{column}_parsed"] = parsed_date(column)
                unparsable_count = f"count({column}) - count({column}_parsed)"
        data_type = field.dataType.simpleString().removesuffix("_ntz")
        stats_exprs.append(
            f"""struct({position + 1} AS column_no, {sql_string(field.name)} AS column_name,
                {sql_string(data_type)} AS data_type, {field.nullable} AS nullable,
                count(*) AS table_rows, count({column}) AS filled, {max_length} AS longest,
                {unparsable_count} AS unparsable)"""
        )
    profile = renamed.withColumns(parsed_dates).selectExpr(
        f"array({', '.join(stats_exprs)}) AS columns"
    )
    return profile.selectExpr("inline(columns)")


def storage_type(rules: NamingRules = DEFAULT_RULES) -> Column:
    """Infer a profiled text column's storage type from ``column_name``, ``longest`` and ``unparsable``.

    Date conversion is all-or-nothing: one unparsable value keeps a date-named column as text.
    """
    name = F.upper("column_name")
    default_width = F.when(
        contains_keyword_expr(name, rules.roomy), LARGE_EMPTY_COLUMN_WIDTH
    ).otherwise(EMPTY_COLUMN_WIDTH)
    width = F.coalesce(F.expr(f"longest + {WIDTH_PADDING}"), default_width)
    date_type = F.expr(f"if(unparsable > 0, '{UNCONVERTED_DATE_TYPE}', '{TIMESTAMP}')")
    return (
        F.when(contains_keyword_expr(name, rules.dates), date_type)
        .when(contains_keyword_expr(name, rules.unbounded), "CLOB")
        .otherwise(F.format_string("VARCHAR(%d)", width))
        .alias(STORAGE_TYPE)
    )


def with_storage_types(table: DataFrame, storage_types: Mapping[str, str]) -> DataFrame:
    """Convert the ``TIMESTAMP`` columns and record each given type in its column's metadata."""
    timestamp_columns = [
        name for name, type_name in storage_types.items() if type_name == TIMESTAMP
    ]
    converted = table.withColumns(
        {name: parsed_date(quoted(name)) for name in timestamp_columns}
    )
    return record_storage_types(converted, storage_types)


def record_storage_types(
    table: DataFrame, storage_types: Mapping[str, str]
) -> DataFrame:
    def annotate_field(field: StructField) -> StructField:
        if field.name not in storage_types:
            return field
        return StructField(
            field.name, field.dataType, True, {STORAGE_TYPE: storage_types[field.name]}
        )

    return table.to(StructType([annotate_field(field) for field in table.schema]))


def get_storage_types(table: DataFrame) -> dict[str, str]:
    return {
        f.name: f.metadata[STORAGE_TYPE]
        for f in table.schema
        if STORAGE_TYPE in f.metadata
    }
