"""Streaming jobs over staging tables that handle out-of-order and arbitrarily late data."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadgate.checks import item_load
from loadgate.functions.text import clean_id
from loadgate.operators.cleaning import blanks_to_null, clean_table
from loadgate.operators.joins import flag_members, max_per_key, lookup_join
from loadgate.sinks.warehouse import Warehouse
from loadgate.sources.master import MasterData
from loadgate.streaming.common import append_batch, start
from loadgate.streaming.running_table import IncrementalTable

# The checks of the item package whose findings are counted per day.
DAILY_CHECKS = {"no_revision": 14, "no_name": 28, "long_id": 16, "control_chars": 38}

_PERIODS = ("day", "week", "month")
_REVISION_KEY = ("tc_id", "revision")
_RECENCY_ORDER = ("staged_date", "name", "uom", "item_status")


def deduplicate_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    interval: str | None = None,
    period: str = "day",
    parts_per_period: int = 32,
) -> StreamingQuery:
    """Clean and deduplicate the stream into ``table``, no matter how late duplicates arrive.

    Streaming state would grow without bound, so batches are deduplicated against the table itself, which
    also makes replays idempotent. Duplicates share a ``staged_date``, so the table is partitioned by
    ``period`` and each batch reads only its own partitions. These are first semi-joined with the batch,
    which avoids shuffling them for a small batch. A partition is compacted at ``parts_per_period`` parts.

    A table's period cannot be changed. If every batch spans years, use week or month to avoid many small files.
    """
    if period not in _PERIODS:
        raise ValueError(f"The period is one of {', '.join(_PERIODS)}")
    partition_spec = {"period": period}
    if not warehouse.exists(table):
        warehouse.commit(table, {}, stream_df.schema, partition_spec)
    if warehouse.version(table).notes != partition_spec:
        raise ValueError(
            f"{table} is not stored by {period}, so its repeats would not be found"
        )
    period_expr = f"coalesce(string(date(date_trunc('{period}', staged_date))), 'undated') AS staged_period"

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        version = warehouse.version(table)
        batch_periods = {
            name for (name,) in batch_df.selectExpr(period_expr).distinct().collect()
        }
        matching_parts = {
            part: name
            for part in version.parts
            if (name := part.partition("/")[0]) in batch_periods
        }
        new_df = batch_df.distinct()
        if matching_parts:
            existing_df = lookup_join(
                warehouse.read_version(version, matching_parts),
                new_df,
                batch_df.columns,
                "left_semi",
            )
            new_df = lookup_join(new_df, existing_df, batch_df.columns, "left_anti")

        part_counts = Counter(matching_parts.values())
        parts_to_compact = {
            part
            for part, name in matching_parts.items()
            if part_counts[name] >= parts_per_period
        }
        output_df = new_df.unionByName(
            warehouse.read_version(version, parts_to_compact)
        ).selectExpr("*", period_expr)
        folders = warehouse.write_parts(
            table, output_df.hint("rebalance", "staged_period"), "staged_period"
        )
        retained_parts = {
            part: folder
            for part, folder in version.parts.items()
            if part not in parts_to_compact
        }
        new_parts = {
            f"{name}/{version.number}": folder for name, folder in folders.items()
        }
        warehouse.commit(
            table,
            retained_parts | new_parts,
            batch_df.schema,
            partition_spec,
            follows=version,
        )

    return start(clean_table(stream_df), warehouse, table, append_new_rows, interval)


def daily_findings_table(warehouse: Warehouse, table: str) -> IncrementalTable:
    """Return the table that ``count_daily_findings`` maintains, with one row per ``staged_day``."""
    return IncrementalTable(
        warehouse, table, lambda df: _sum_by_keys(df, "staged_day"), max_parts=1
    )


def count_daily_findings(
    stream_df: DataFrame,
    master: MasterData,
    counts_table: IncrementalTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Count staged item rows, their findings and their master data matches per staging day."""
    finding_flags = (
        F.when(item_load.REPORT_PACKAGE.checks[check_number].fails(), 1)
        .otherwise(0)
        .alias(name)
        for name, check_number in DAILY_CHECKS.items()
    )
    flagged_df = blanks_to_null(stream_df).select(
        F.expr("date(staged_date) AS staged_day"),
        "tc_id",
        F.expr("1 AS staged_rows"),
        *finding_flags,
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Semi-join the master data with the batch's IDs to avoid shuffling it for every small batch.
        master_ids_df = master.item_ids().join(
            batch_df.select("tc_id").distinct(), "tc_id", "left_semi"
        )
        # Pre-aggregate so that each item is joined once per day, regardless of its row count.
        items_df = flag_members(
            _sum_by_keys(batch_df, "staged_day", "tc_id"),
            ["tc_id"],
            master_ids_df,
            "known",
        )
        counts_df = items_df.selectExpr(
            "* EXCEPT (tc_id, known)", "if(known, staged_rows, 0) AS in_master"
        )
        counts_table.add(counts_df, batch_id)

    counts_table.create(flagged_df.selectExpr("* EXCEPT (tc_id)", "0 AS in_master"))
    return start(
        flagged_df, counts_table.warehouse, counts_table.name, update_counts, interval
    )


def current_revisions_table(warehouse: Warehouse, table: str) -> IncrementalTable:
    """Return the table that ``track_revisions`` maintains, with one row per item and revision."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        times_staged = F.expr("sum(times_staged) AS times_staged")
        return max_per_key(df, _REVISION_KEY, _RECENCY_ORDER, times_staged)

    return IncrementalTable(warehouse, table, get_latest_records, keys=_REVISION_KEY)


def track_revisions(
    stream_df: DataFrame, revisions_table: IncrementalTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each staged item revision. Late data never overwrites a newer record.

    Rows missing an ID or a revision are written to the ``<name>_quarantine`` table.
    """
    key_columns = {"tc_id": clean_id("tc_id"), "revision": F.upper("revision")}
    has_key = key_columns["tc_id"].isNotNull() & key_columns["revision"].isNotNull()

    def prepare_updates(df: DataFrame) -> DataFrame:
        return df.where(has_key).withColumns({**key_columns, "times_staged": F.lit(1)})

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            revisions_table.warehouse,
            f"{revisions_table.name}_quarantine",
            batch_df.where(~has_key),
            batch_id,
        )
        revisions_table.add(prepare_updates(batch_df), batch_id)

    revisions_table.create(prepare_updates(stream_df))
    return start(
        blanks_to_null(stream_df),
        revisions_table.warehouse,
        revisions_table.name,
        upsert_batch,
        interval,
    )


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    sum_exprs = (
        F.expr(f"sum({name}) AS {name}") for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*sum_exprs)
