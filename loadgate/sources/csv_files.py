"""Read CSV files, each with its own header, as sheet rows.

Spark's CSV reader applies one schema to all files, cannot distinguish missing fields from empty
ones, and cannot split a file across tasks in multiline mode. This reader instead reads files line
by line, in blocks of bounded size. A block alone does not show whether it starts inside a quoted
field, so each block is evaluated for both initial states. The actual state is then resolved from
one small summary row per block.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.frames import sql_string
from loadgate.snapshots import create_snapshot
from loadgate.sources.folders import DropFolder

CSV_EXTENSION = ".csv"
_BATCH_LINES = 10_000

# A quote opens a quoted section only at the start of a field. Quotes inside it are escaped by doubling.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES = sql_string(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')
_EACH_FIELD = sql_string(rf"\G,({_FIELD})")
_QUOTED_PART = sql_string(rf'\A"({_QUOTED_TEXT})"')

_BLOCK_KEYS = ["source", "block"]
_BLOCK_WINDOW = "PARTITION BY source, block, is_split"
_RUNNING_LINES_WINDOW = f"{_BLOCK_WINDOW} ORDER BY line ROWS UNBOUNDED PRECEDING"
_RUNNING_BLOCKS_WINDOW = "PARTITION BY source ORDER BY block"


def read_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all ``.csv`` files under ``folder``, numbered from 1 within each file.

    Files must be comma-separated UTF-8 with LF or CRLF line endings. Fields are returned as untrimmed
    strings. Invalid encoding and unclosed quotes are reported in the ``problem`` column. An empty
    file is read as one empty line.
    """
    drop_folder = DropFolder(spark, folder)
    block_bytes = spark._jconf.filesMaxPartitionBytes()
    blocks_df = create_snapshot(drop_folder.listing(CSV_EXTENSION)).rows.selectExpr(
        "file_path AS source",
        f"explode(sequence(0, greatest(file_size - 1, 0), {block_bytes})) AS block",
        f"(file_size > {block_bytes}) IS TRUE AS is_split",
    )
    lines_df, split_lines_df = (
        _read_block_lines(drop_folder, df, block_bytes)
        for df in (blocks_df, blocks_df.where("is_split"))
    )
    return _parse_records(
        _assign_row_numbers(
            _with_line_quote_state(lines_df),
            _resolve_block_starts(_with_line_quote_state(split_lines_df)),
        )
    )


def _read_block_lines(
    drop_folder: DropFolder, blocks_df: DataFrame, block_bytes: int
) -> DataFrame:
    """Read the lines that start in each block. A missing or inaccessible file yields a null line."""
    filesystem = drop_folder.filesystem
    root = drop_folder.root

    def iter_lines(source: str, offset: int) -> Iterator[bytes | None]:
        try:
            with io.BufferedReader(
                filesystem.open_input_file(f"{root}/{source}"), 1 << 20
            ) as file:
                file.seek(max(offset - 1, 0))
                first_line = file.readline()
                if not offset:
                    yield first_line.removeprefix(codecs.BOM_UTF8).removesuffix(b"\n")
                position = file.tell()
                while position < offset + block_bytes and (line := file.readline()):
                    position += len(line)
                    yield line.removesuffix(b"\n")
        except (FileNotFoundError, PermissionError):
            yield None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            block for batch in batches for block in zip(*batch.to_pydict().values())
        )
        rows = (
            (*block, *line)
            for block in blocks
            for line in enumerate(iter_lines(*block[:2]))
        )
        while chunk := list(islice(rows, _BATCH_LINES)):
            *metadata_columns, values = zip(*chunk)
            yield pa.record_batch(
                [*map(pa.array, metadata_columns), pa.array(values, pa.binary())],
                column_names,
            )

    column_names = [*blocks_df.columns, "line", "value"]
    schema = "source string, block bigint, is_split boolean, line bigint, value binary"
    return (
        drop_folder.dealt_out(blocks_df)
        .mapInArrow(read_partition, schema)
        .withColumn("value", F.expr("string(value)"))
    )


def _with_line_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add each line's quote state and the running count of completed records (``ended``).

    Both are computed for a block that starts outside quotes and for one that starts inside.
    """
    transitions_df = lines_df.selectExpr(
        "*",
        f"int(value RLIKE {_ENDS_IN_QUOTES}) AS from_outside",
        f"""int('"' || value RLIKE {_ENDS_IN_QUOTES}) AS from_inside""",
    )
    record_count_exprs = ", ".join(
        f"count_if(quoted[{initial_state}] = 0) OVER ({_RUNNING_LINES_WINDOW})"
        for initial_state in (0, 1)
    )
    return _track_quotes(transitions_df, _RUNNING_LINES_WINDOW).selectExpr(
        "*", f"array({record_count_exprs}) AS ended"
    )


def _assign_row_numbers(
    line_states_df: DataFrame, block_starts_df: DataFrame
) -> DataFrame:
    """Add the ``row_no`` of each line's record, and any read or parse error as ``problem``."""
    problem_expr = """
        CASE WHEN value IS NULL THEN 'unreadable: the file cannot be opened'
             WHEN NOT is_valid_utf8(value) THEN 'unreadable: not UTF-8'
             WHEN row_no > coalesce(records_in_file, records_in_block)
             THEN 'unreadable: a quote is never closed' END"""
    return (
        line_states_df.selectExpr(
            "*", f"max(ended[0]) OVER ({_BLOCK_WINDOW}) AS records_in_block"
        )
        .join(block_starts_df, _BLOCK_KEYS, "left")
        .fillna({"start": 0, "records_before": 0})
        .withColumn("row_no", F.expr("records_before + ended[start] + quoted[start]"))
        .withColumn("problem", F.expr(problem_expr))
    )


def _resolve_block_starts(line_states_df: DataFrame) -> DataFrame:
    """Return each block's initial quote state (``start``) and the record counts before it and in its file."""
    transitions_df = (
        line_states_df.groupBy(*_BLOCK_KEYS)
        .agg(
            F.expr("max_by(quoted, line) AS last"),
            F.expr("max_by(ended, line) AS ended"),
        )
        .selectExpr(
            *_BLOCK_KEYS, "last[0] AS from_outside", "last[1] AS from_inside", "ended"
        )
    )
    return (
        _track_quotes(transitions_df, _RUNNING_BLOCKS_WINDOW)
        .selectExpr(
            "*", f"lag(quoted[0], 1, 0) OVER ({_RUNNING_BLOCKS_WINDOW}) AS start"
        )
        .selectExpr(
            *_BLOCK_KEYS,
            "start",
            f"sum(ended[start]) OVER ({_RUNNING_BLOCKS_WINDOW}) - ended[start] AS records_before",
            "sum(ended[start]) OVER (PARTITION BY source) AS records_in_file",
        )
    )


def _track_quotes(transitions_df: DataFrame, window_spec: str) -> DataFrame:
    """Add ``quoted``: for each initial state (outside, inside), 1 if the row ends inside quotes.

    Each transition preserves the state, flips it or forces it to a fixed value. The current state is
    therefore the last forced state (or the initial state) plus the number of flips since, modulo 2.
    """
    forced_expr = "if(from_outside = from_inside, from_outside + flips, NULL)"
    state_exprs = ", ".join(
        f"int((coalesce(forced, {initial_state}) + flips) % 2)"
        for initial_state in (0, 1)
    )
    return (
        transitions_df.selectExpr(
            "*", f"count_if(from_outside > from_inside) OVER ({window_spec}) AS flips"
        )
        .selectExpr("*", f"last({forced_expr}, true) OVER ({window_spec}) AS forced")
        .selectExpr("*", f"array({state_exprs}) AS quoted")
    )


def _parse_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate each record's lines and split them into fields, omitting the text of lines with a ``problem``."""
    sorted_lines_expr = "sort_array(collect_list(nvl2(problem, NULL, struct(block, line, value)))).value"
    record_expr = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    unquoted_expr = f"""replace(regexp_extract(field, {_QUOTED_PART}), '""', '"')
                   || regexp_replace(field, {_QUOTED_PART}, '')"""
    cells_expr = f"""transform(regexp_extract_all(',' || {record_expr}, {_EACH_FIELD}),
                          field -> if(startswith(field, '"'), {unquoted_expr}, field))"""
    return (
        lines_df.groupBy("source", "row_no", "problem")
        .agg(F.expr(rf"array_join({sorted_lines_expr}, '\n') AS value"))
        .withColumn("cells", F.expr(cells_expr))
        .selectExpr(
            "source",
            "0 AS sheet_index",
            "'csv' AS sheet_name",
            "row_no",
            "cells",
            "problem",
        )
    )
