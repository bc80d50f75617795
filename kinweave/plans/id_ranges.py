"""Incrementally process one id range, at a cost proportional to the size of that range.

``records`` and ``record_blocks`` are range-partitioned by id, and ``block_sizes`` by block key. A job reads the
partitions that overlap its range and rewrites only those with changed rows. A table stored without a partition layout
is partitioned on first use, which is the only time it is fully rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinweave.distributed.scratch import discarding_scratch, materialize
from kinweave.operators.blocking import explode_block_entries, with_block_status
from kinweave.plans import tables
from kinweave.plans.compare import store_block_entries, store_block_sizes
from kinweave.plans.update import UpsertReport, upsert_records
from kinweave.settings import ComparisonSettings, TextRange
from kinweave.sources.layouts import Layout
from kinweave.sources.namespace import Namespace


def store_by_id_range(
    records: DataFrame, namespace: Namespace, settings: ComparisonSettings
) -> None:
    """Overwrite the records, block entries and block sizes as range-partitioned tables."""
    layout = Layout.of_ranges(records, "id")
    records = namespace.replace(tables.RECORDS, records, layout=layout)
    store_block_sizes(
        store_block_entries(records, namespace, layout), namespace, settings
    )


@discarding_scratch()
def rekey_range(
    records: DataFrame, namespace: Namespace, id_range: TextRange
) -> DataFrame:
    """Rebuild the stored block entries for an id range from the records, and return the entries in that range.

    Each block's size delta is written to ``block_size_changes`` for ``update_block_sizes`` to apply.
    """
    entries = explode_block_entries(records.filter(id_range.contains("id")))
    if not namespace.exists(tables.RECORD_BLOCKS):
        return namespace.replace(
            tables.RECORD_BLOCKS, entries, layout=Layout.of_ranges(records, "id")
        )
    _ensure_layout(namespace, tables.RECORD_BLOCKS, "id")
    namespace.settle(tables.RECORD_BLOCKS)
    stored_entries = namespace.read_range(tables.RECORD_BLOCKS, id_range)
    entry_deltas = materialize(
        entries.withColumn("growth", F.lit(1))
        .unionByName(stored_entries.withColumn("growth", F.lit(-1)))
        .groupBy(*entries.columns)
        .agg(F.sum("growth").alias("growth"))
        .filter(F.col("growth") != 0)
    )
    if entry_deltas.isEmpty():
        return stored_entries
    metadata = {"grew_from": namespace.revision(tables.RECORD_BLOCKS)}
    size_deltas = (
        entry_deltas.groupBy("block_key")
        .agg(F.sum("growth").alias("growth"))
        .filter(F.col("growth") != 0)
    )
    namespace.replace(
        tables.BLOCK_SIZE_CHANGES, size_deltas, notes=metadata, staged=False
    )
    changed_ids = materialize(entry_deltas.select("id").distinct())
    namespace.merge(
        tables.RECORD_BLOCKS,
        changed_ids,
        entries.join(changed_ids, "id", "left_semi"),
        metadata,
    )
    return namespace.read_range(tables.RECORD_BLOCKS, id_range)


@discarding_scratch()
def update_block_sizes(namespace: Namespace, settings: ComparisonSettings) -> None:
    """Synchronize ``block_sizes`` with the stored block entries, removing empty blocks.

    If the sizes are one ``rekey_range`` behind, its deltas are applied exactly once. Other stale sizes are recomputed.
    """
    current_revision = namespace.revision(tables.RECORD_BLOCKS)
    counted_revision = namespace.notes(tables.BLOCK_SIZES).get("counts")
    base_revisions = {
        namespace.notes(table_name).get("grew_from")
        for table_name in (tables.RECORD_BLOCKS, tables.BLOCK_SIZE_CHANGES)
    }
    if counted_revision == current_revision:
        namespace.settle(tables.BLOCK_SIZES)
    elif counted_revision is not None and base_revisions == {counted_revision}:
        _ensure_layout(namespace, tables.BLOCK_SIZES, "block_key")
        size_deltas = namespace.read(tables.BLOCK_SIZE_CHANGES)
        changed_keys = size_deltas.select("block_key")
        new_size = F.coalesce("block_size", F.lit(0)) + F.col("growth")
        joined = size_deltas.join(
            namespace.look_up(tables.BLOCK_SIZES, changed_keys), "block_key", "left"
        )
        updated_sizes = joined.select("block_key", new_size.alias("block_size")).filter(
            F.col("block_size") > 0
        )
        namespace.merge(
            tables.BLOCK_SIZES,
            changed_keys,
            with_block_status(updated_sizes, settings),
            {"counts": current_revision},
        )
    else:
        store_block_sizes(namespace.read(tables.RECORD_BLOCKS), namespace, settings)


@discarding_scratch()
def refresh_id_range(
    changes: DataFrame,
    namespace: Namespace,
    settings: ComparisonSettings,
    id_range: TextRange,
) -> UpsertReport:
    """Upsert the changes within an id range and update the stored block entries and block sizes.

    Changes outside the range are ignored, and those without an id are quarantined. Each table stays readable if the
    job is interrupted, and a rerun completes the refresh. The report counts only the changes made by the current run.
    """
    _ensure_layout(namespace, tables.RECORDS, "id")
    if not namespace.exists(tables.RECORD_BLOCKS):
        store_block_entries(
            namespace.read(tables.RECORDS), namespace, namespace.layout(tables.RECORDS)
        )
    # Apply any size deltas left by an interrupted run before the next rekey overwrites them.
    update_block_sizes(namespace, settings)
    report = upsert_records(changes, namespace, id_range)
    rekey_range(namespace.read_range(tables.RECORDS, id_range), namespace, id_range)
    update_block_sizes(namespace, settings)
    return report


def _ensure_layout(namespace: Namespace, table_name: str, partition_key: str) -> None:
    if namespace.layout(table_name) is None:
        df = namespace.read(table_name)
        namespace.replace(
            table_name,
            df,
            layout=Layout.of_ranges(df, partition_key),
            notes=namespace.notes(table_name),
        )
