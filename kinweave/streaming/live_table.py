"""A keyed table that supports streaming upserts without a full rewrite on every micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kinweave.operators.changes import latest_rows
from kinweave.sources.layouts import Layout
from kinweave.sources.namespace import Namespace


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table of a snapshot plus later batches, resolved to the latest row per ``key`` by ``order_by``.

    Merging a batch writes only that batch. Every ``snapshot_every`` batches, the updates are compacted into a new
    snapshot, whose ID is that of the first batch it does not include. Snapshots are range-partitioned by key, so a
    batch reads only the partitions that contain its keys.
    """

    namespace: Namespace
    name: str
    key: str
    order_by: Sequence[str]
    snapshot_every: int = 20

    @property
    def _snapshots(self) -> str:
        return f"{self.name}/snapshots"

    @property
    def _updates(self) -> str:
        return f"{self.name}/updates"

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot if none exists."""
        if not self.namespace.exists(self._snapshots):
            self._store_snapshot(0, df)

    def merge(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch into the table and return the batch's stored rows. This operation is idempotent."""
        stored_df = self.namespace.append(self._updates, batch_id, batch_df)
        if (batch_id + 1) % self.snapshot_every == 0:
            self._store_snapshot(batch_id + 1, self.read())
        return stored_df

    def read(self) -> DataFrame:
        """Return the current rows. Snapshot rows without updates skip deduplication."""
        snapshot_id, updates_df = self._layers(before=None)
        snapshot_df = self.namespace.read(self._snapshots, snapshot_id)
        updated_keys_df = updates_df.select(self.key).distinct()
        versions_df = snapshot_df.join(
            updated_keys_df, self.key, "left_semi"
        ).unionByName(updates_df)
        return snapshot_df.join(updated_keys_df, self.key, "left_anti").unionByName(
            latest_rows(versions_df, self.key, self.order_by)
        )

    def look_up(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the rows for distinct keys as of just before batch ``before``, so a replay sees the same state."""
        snapshot_id, updates_df = self._layers(before)
        keys_df = keys_df.select(self.key)
        snapshot_df = self.namespace.look_up(self._snapshots, keys_df, snapshot_id)
        return latest_rows(
            snapshot_df.unionByName(updates_df.join(keys_df, self.key, "left_semi")),
            self.key,
            self.order_by,
        )

    def _store_snapshot(self, snapshot_id: int, df: DataFrame) -> None:
        self.namespace.append(
            self._snapshots, snapshot_id, df, Layout.of_ranges(df, self.key)
        )

    def _layers(self, before: int | None) -> tuple[int, DataFrame]:
        """Return the ID of the latest snapshot preceding batch ``before`` and the updates between the two."""
        snapshot_id = self.namespace.last_batch(self._snapshots, at_most=before)
        batch_ids = [
            batch_id
            for batch_id in self.namespace.finished(self._updates, snapshot_id)
            if before is None or batch_id < before
        ]
        if not batch_ids:
            return snapshot_id, self.namespace.read(self._snapshots, snapshot_id).limit(
                0
            )
        return snapshot_id, self.namespace.read_batches(self._updates, batch_ids)
