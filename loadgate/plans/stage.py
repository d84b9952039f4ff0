"""Final steps of every flat-table load: profile, deduplicate, cast dates and write."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loadgate.operators.cleaning import DEFAULT_RULES, NamingRules
from loadgate.operators.profiling import (
    UNCONVERTED_DATE_TYPE,
    profile_table,
    storage_type,
    with_storage_types,
)
from loadgate.sinks.warehouse import TableStore

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingResult:
    """Summary of a staged table. ``storage_types`` covers the input's string columns."""

    table: str
    rows_read: int
    rows_kept: int
    storage_types: dict[str, str]

    @property
    def duplicates_dropped(self) -> int:
        return self.rows_read - self.rows_kept

    @property
    def text_date_columns(self) -> list[str]:
        return [
            name
            for name, data_type in self.storage_types.items()
            if data_type == UNCONVERTED_DATE_TYPE
        ]


def stage_table(
    df: DataFrame,
    store: TableStore,
    table: str,
    rules: NamingRules = DEFAULT_RULES,
    keep_duplicates: bool = False,
) -> StagingResult:
    """Overwrite ``table`` with the already cleaned ``df``, using one pass to profile and one to write.

    Deduplication runs before date conversion, so rows that differ only in date format are both kept.
    """
    profile_df = profile_table(df, rules).select(
        "column_name", "data_type", "table_rows", storage_type(rules)
    )
    column_profiles = profile_df.collect()
    storage_types = {
        row.column_name: row.storage_type
        for row in column_profiles
        if row.data_type == "string"
    }
    rows_written = store.replace(
        table,
        with_storage_types(df if keep_duplicates else df.distinct(), storage_types),
    )

    result = StagingResult(
        table.lower(), column_profiles[0].table_rows, rows_written, storage_types
    )
    logger.info(
        "%s: %d rows, %d repeats dropped",
        result.table,
        rows_written,
        result.duplicates_dropped,
    )
    for name in result.text_date_columns:
        logger.warning(
            "%s: %s holds values that are no dates and stays text", result.table, name
        )
    return result
