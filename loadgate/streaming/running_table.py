"""A table with one row per key, updated incrementally by micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from loadgate.files import Location
from loadgate.operators.joins import lookup_join
from loadgate.sinks.warehouse import WHOLE, Version, Warehouse

# The base table is rewritten once the pending parts reach this fraction of its size.
_MERGE_THRESHOLD_RATIO = 0.25


class IncrementalTable:
    """A merge-on-read table of per-key aggregates.

    ``aggregate`` reduces rows to one per key and must be able to re-aggregate its own output, like sum or max.

    Merging every batch would rewrite the whole table each time. Instead, each batch is aggregated
    separately and appended as a pending part, and these are compacted when the table reaches
    ``max_parts`` parts. They are merged into the base table only once they reach a fixed fraction of
    its size, which keeps the amortized cost per row constant. If ``keys`` is given, merges and reads
    re-aggregate only the keys present in pending parts. No streaming state is held on executors, so
    no watermark is needed and late data is never dropped.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        aggregate: Callable[[DataFrame], DataFrame],
        max_parts: int = 16,
        keys: Sequence[str] = (),
    ):
        self.warehouse = warehouse
        self.name = name
        self._fold = aggregate
        self._max_parts = max_parts
        self._keys = keys

    def create(self, df: DataFrame) -> None:
        """Create the table so it is readable before the first batch. ``df`` is used only to derive the schema."""
        self.warehouse.create(self.name, self._fold(df).schema)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch idempotently: replaying the latest batch is a no-op."""
        version = self.warehouse.version(self.name)
        if batch_id <= _get_last_batch_no(version):
            return
        self.warehouse.append(self.name, self._fold(batch_df), part=str(batch_id))
        if len(version.parts) + 1 < self._max_parts:
            return
        parts = self.warehouse.version(self.name).parts
        part_sizes = {
            part: Location(self.warehouse.spark, path).size()
            for part, path in parts.items()
        }
        if (
            _MERGE_THRESHOLD_RATIO * part_sizes.pop(WHOLE, 0)
            <= sum(part_sizes.values())
            or len(part_sizes) == 1
        ):
            self.merge()
        else:
            self.warehouse.compact(
                self.name, part_sizes, into=str(batch_id), reduce=self._fold
            )

    def merge(self) -> None:
        """Rewrite the table with exactly one row per key, for consumers that do not merge on read."""
        version = self.warehouse.version(self.name)
        if set(version.parts) - {WHOLE}:
            self.warehouse.replace(
                self.name,
                self._current(version),
                {"merged_through": _get_last_batch_no(version)},
            )

    def read(self) -> DataFrame:
        return self._current(self.warehouse.version(self.name))

    def _current(self, version: Version) -> DataFrame:
        if len(version.parts) < 2:
            return self.warehouse.read_version(version)
        if not self._keys or WHOLE not in version.parts:
            return self._fold(self.warehouse.read_version(version))
        base_df = self.warehouse.read_version(version, [WHOLE])
        pending_df = self.warehouse.read_version(version, set(version.parts) - {WHOLE})
        pending_keys_df = pending_df.select(*self._keys)
        matched_df, unmatched_df = (
            lookup_join(base_df, pending_keys_df, self._keys, how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.unionByName(self._fold(matched_df.unionByName(pending_df)))


def _get_last_batch_no(version: Version) -> int:
    pending_batch_ids = (int(part) for part in version.parts if part != WHOLE)
    return max(pending_batch_ids, default=version.notes.get("merged_through", -1))
