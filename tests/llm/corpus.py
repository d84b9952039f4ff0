"""Helpers for building small synthetic corpora and reading the sample tables as Python rows."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "text_hash",
    "spans",
    "score",
    "digest",
    "shingles",
    "vector",
    "host",
    "ids",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "ÉCOLE école 😀 a\u00a0b\u3000c\x00d",
    "x" * 200_000,
)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_documents(spark, rows, num_partitions=3):
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", *rows).repartition(num_partitions)
    )


def words(rng, count, vocabulary=100_000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def read_sample_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
