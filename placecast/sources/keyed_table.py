"""A merge-on-read table that supports out-of-order upserts at a cost proportional to the number of changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from placecast.operators.upserts import apply_changes, get_latest_per_key
from placecast.sources import folders
from placecast.sources.snapshots import SnapshotTable
from placecast.sources.tables import read_parts

# Compact once pending changes exceed this fraction of the base table's size or reach this number of batches.
_COMPACTION_RATIO = 0.25
_COMPACTION_BATCHES = 200


class KeyedTable:
    """A table with schema ``ddl`` that keeps the latest record per ``keys``, ordered by ``recency``.

    Parquet cannot be updated in place, and a full rewrite would make the cost of every batch scale with
    table size. Batches are therefore written to ``changes`` and compacted into ``table`` once enough have
    accumulated. ``read`` applies any pending changes. Only one writer at a time is supported. Batches are
    atomic: if the writer fails, readers see the table as it was either before or after the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        ddl: str,
        keys: Sequence[str],
        recency: Sequence[str],
    ):
        self._spark = spark
        self._ddl = ddl
        self._keys = keys
        self._recency = recency
        self._table = SnapshotTable(spark, f"{table_dir}/table")
        self._changes = SnapshotTable(spark, f"{table_dir}/changes")

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._next_batch() > 0

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Duplicate and null keys are allowed, and null recency sorts as oldest."""
        self._table.publish(df, self._next_batch())

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Insert new keys and update existing ones.

        Conflicts are resolved by recency alone, so upserts are idempotent and order-independent.
        Streaming jobs pass their micro-batch ID as ``batch_id``.
        """
        batch_id = self._next_batch() if batch_id is None else batch_id
        self._changes.publish(
            get_latest_per_key(updates_df, self._keys, self._recency), batch_id
        )
        base, pending = self._paths()
        if len(pending) >= _COMPACTION_BATCHES or self._size(
            pending
        ) > _COMPACTION_RATIO * self._size(base):
            self._table.publish(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Read the base table with pending changes applied."""
        base, pending = self._paths()
        base_df, changes_df = (
            read_parts(self._spark, paths, self._ddl) for paths in (base, pending)
        )
        return (
            apply_changes(base_df, changes_df, self._keys, self._recency)
            if pending
            else base_df
        )

    def _next_batch(self) -> int:
        return 1 + max({self._table.latest(), self._changes.latest(), -1} - {None})

    def _paths(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest base snapshot, if any, and of the change batches written after it."""
        base_version = self._table.latest()
        if base_version is None:
            return [], list(map(self._changes.path, self._changes.versions()))
        return [self._table.path(base_version)], list(
            map(self._changes.path, self._changes.versions(after=base_version))
        )

    def _size(self, paths: list[str]) -> int:
        return sum(folders.size_in_bytes(self._spark, path) for path in paths)
