"""Entry points that run the library's jobs on a directory of migration tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Runs write to a new warehouse in the
session's shared directory, so ``data_dir`` is never modified. Each module has a matching ``*_sql``
module with equivalent DuckDB queries, which the tests use as a reference.
"""
