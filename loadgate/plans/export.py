"""Export the cleaned union of each workbook's sheets as a new single-sheet workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate import xlsx
from loadgate.files import Location
from loadgate.frames import union_by_name
from loadgate.operators.cleaning import (
    DEFAULT_RULES,
    NamingRules,
    contains_keyword_expr,
)
from loadgate.operators.joins import lookup_join, salted_join
from loadgate.plans.load import LoadOptions, SheetLoad, report_table
from loadgate.sinks.warehouse import Warehouse
from loadgate.sinks.workbooks import write_named_workbooks
from loadgate.snapshots import create_snapshot
from loadgate.sources.folders import WORKBOOK_EXTENSION, read_files
from loadgate.sources.workbooks import get_decode_errors, read_workbook_rows

_ROWS_PER_TASK = 250_000


def export_cleaned(
    rows_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    options: LoadOptions = LoadOptions(),
    max_rows: int = xlsx.MAX_DATA_ROWS,
) -> Location:
    """Write ``<source>.xlsx`` for every source without errors and return the export folder.

    Columns are ordered by first appearance and rows keep their original order. Converted dates
    become date cells. A source with more than ``max_rows`` rows rolls over to ``<source>~2.xlsx``
    and so on, written by other tasks. ``<name>_report`` lists the skipped sources and their errors.
    """
    with SheetLoad(rows_df, options) as load, create_snapshot(
        load.records()
    ) as records:
        chunked_df = _assign_chunks(records.rows, max_rows)
        num_partitions = max(
            rows_df.sparkSession.sparkContext.defaultParallelism,
            records.count // _ROWS_PER_TASK,
        )
        file_rows_df = (
            _build_file_rows(
                chunked_df, _build_layouts(load, options.rules), hot_in=records.rows
            )
            .repartition(num_partitions, "file_name")
            .sortWithinPartitions("file_name", "sheet_index", "row_no")
        )
        with warehouse.export(name) as folder:
            write_named_workbooks(file_rows_df, folder)
        warehouse.replace(
            report_table(name), get_decode_errors(load.layouts).distinct()
        )
    return warehouse.location(name)


def summarize_export(folder: Location, rules: NamingRules = DEFAULT_RULES) -> DataFrame:
    """Read an export and return each file's ``headers``, ``data_rows``, ``filled_cells`` and ``text_length``.

    ``text_length`` excludes columns that match the date naming rules, since their cells may not be text.
    A corrupt file raises ``ValueError`` rather than being skipped.
    """
    files_df = read_files(folder.spark, folder.path, WORKBOOK_EXTENSION)
    decoded = create_snapshot(
        read_workbook_rows(files_df), damage="min(source || ' is ' || problem)"
    )
    if decoded.metrics["damage"]:
        raise ValueError(decoded.metrics["damage"])
    rows_df = decoded.rows
    headers_df = rows_df.where("row_no = 1").select(
        "source",
        F.array_join("cells", ",").alias("headers"),
        F.transform(
            "cells", lambda name: contains_keyword_expr(name, rules.dates)
        ).alias("is_date"),
    )
    lengths_sql = "zip_with(cells, is_date, (cell, date) -> if(date, 0, length(cell)))"
    return (
        salted_join(rows_df, headers_df, ["source"])
        .withColumn("cells", F.expr("if(row_no > 1, cells, array())"))
        .groupBy(F.expr("source AS file_name"), "headers")
        .agg(
            F.expr("count_if(row_no > 1) AS data_rows"),
            F.expr("sum(size(array_compact(cells))) AS filled_cells"),
            F.expr(
                f"sum(reduce({lengths_sql}, 0L, (total, n) -> total + nvl(n, 0))) AS text_length"
            ),
        )
    )


def _build_file_rows(
    chunked_df: DataFrame, layouts_df: DataFrame, hot_in: DataFrame
) -> DataFrame:
    """Build the header and data rows of each output file. Header rows have a null position, so they sort first."""
    data_df = (
        lookup_join(chunked_df, layouts_df, ["source"], "inner", hot_in)
        .withColumn("fields", F.map_from_entries("fields"))
        .withColumn(
            "cells", F.expr("transform(headers, name -> try_element_at(fields, name))")
        )
        .select("source", "piece", "sheet_index", "row_no", "cells")
    )
    overflow_chunks_df = (
        chunked_df.where("piece > 0").select("source", "piece").distinct()
    )
    header_dfs = [
        layouts_df.selectExpr("*", "0L AS piece"),
        layouts_df.join(overflow_chunks_df, "source"),
    ]
    stem_sql = r"regexp_replace(url_encode(string(source)), '\\.xlsx$', '')"
    file_name_sql = (
        f"{stem_sql} || if(piece = 0, '', '~' || string(piece + 1)) || '.xlsx'"
    )
    return union_by_name([*header_dfs, data_df]).withColumn(
        "file_name", F.expr(file_name_sql)
    )


def _build_layouts(load: SheetLoad, rules: NamingRules) -> DataFrame:
    """Return the ``headers`` and cell types (``kinds``) of each exportable source, including those without headers."""
    is_converted_date = contains_keyword_expr(
        F.col("column_name"), rules.dates
    ) & F.expr("unparsable = 0")
    columns_df = load.profile.withColumn(
        "kind", F.when(is_converted_date, xlsx.DATE).otherwise(xlsx.TEXT)
    )
    return (
        union_by_name(
            [
                load.sources(),
                columns_df.selectExpr(
                    "source", "struct(first_place, column_name, kind) AS column"
                ),
            ]
        )
        .groupBy("source")
        .agg(
            F.expr("sort_array(collect_list(column)) AS columns"),
            F.expr("count(problem) AS bad"),
        )
        .where("bad = 0")
        .selectExpr(
            "source",
            "columns.column_name AS headers",
            "array_join(columns.kind, '') AS kinds",
        )
    )


def _assign_chunks(records_df: DataFrame, max_rows: int) -> DataFrame:
    """Add each record's chunk index (``piece``) within its source, without ranking individual records.

    Consecutive row numbers are bucketed, and the running total is computed over the bucket counts only.
    A bucket is no larger than a chunk, so it contains at most one chunk boundary (``cut``).
    """
    bucket_keys = ["source", "sheet_index", "run"]
    bucketed_df = records_df.withColumn(
        "run", F.expr(f"row_no DIV {max(1, max_rows // 64)}")
    )
    offset_sql = "sum(count) OVER (PARTITION BY source ORDER BY sheet_index, run) - count AS before"
    overflow_df = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .selectExpr("*", offset_sql)
        .where(f"before + count > {max_rows}")
    )
    boundary_sql = f"get(sort_array(collect_list(row_no)), int({max_rows} - before % {max_rows})) AS cut"
    boundaries_df = (
        bucketed_df.join(overflow_df, bucket_keys)
        .groupBy(*bucket_keys, "before")
        .agg(F.expr(boundary_sql))
    )
    chunk_index_sql = f"coalesce(before DIV {max_rows}, 0) + if(row_no >= cut, 1, 0)"
    return lookup_join(
        bucketed_df, create_snapshot(boundaries_df).rows, bucket_keys
    ).withColumn("piece", F.expr(chunk_index_sql))
