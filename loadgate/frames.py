"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Handles names with dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """Quote a string as a SQL literal. Also escapes ``$`` so Spark does not substitute ``${setting}``."""
    return (
        "'"
        + value.replace("\\", r"\\").replace("'", r"\'").replace("$", r"\u0024")
        + "'"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for plain scans."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def with_column_no_inline(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent an expensive expression from being inlined in later filters.

    Predicate pushdown would copy the expression into every filter that references the column. The
    optimizer does not do this for generator output.
    """
    return rows.withColumn(name, F.explode_outer(F.array(value)))


def create_status_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small status DataFrame as a local relation, which Spark reads without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def observe_row_count(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that records the row count as ``rows`` on the next action, with no extra pass.

    ``metrics`` maps names to additional SQL aggregates to collect.
    """
    observation = Observation()
    aggregates = {"rows": "count(*)", **metrics}
    observed_df = rows.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return observed_df, observation
