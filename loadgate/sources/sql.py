"""Run user-supplied Spark SQL against DataFrames."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def find_referenced_tables(table_names: Iterable[str], statement: str) -> list[str]:
    """Return the table names that appear as whole words in ``statement``, so the others need not be read."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    return [name for name in table_names if name.lower() in tokens]


def query_tables(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a query with ``tables`` available by name and ``parameters`` bound to ``:name`` markers.

    Table names are scoped to this statement, so queries for different sites can run concurrently.
    Parameters are bound as values and cannot inject SQL. Only queries are accepted: a
    command such as ``DROP TABLE`` raises a syntax error.
    """
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {view})" for name, view in views.items()
    )
    scoped_query = f"{'WITH ' + ctes if ctes else ''} SELECT * FROM (\n{statement}\n)"
    try:
        for name, view in views.items():
            tables[name].createTempView(view)
        return spark.sql(scoped_query, args=dict(parameters or {}))
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
