"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb

from loadgate.frames import create_status_df


def make_df(spark, schema, *rows):
    return create_status_df(spark, rows, schema)


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB on the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df, sql, data_dir):
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
