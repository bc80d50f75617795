"""Named tables stored under a common root directory.

A *replaced* table is stored at ``<root>/<table>`` and holds only its current rows, so any tool can read it directly. It
is written with Spark's overwrite mode, in full or by partition, and is committed by writing its manifest last. A
directory that contains files not written by this library is never overwritten. An *appended* table has a numbered
subdirectory with a manifest for each batch; writing the same batch again adds no rows.
"""

import hashlib
import json
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import takewhile
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinweave.distributed.concurrency import run_concurrently
from kinweave.distributed.scratch import limit_listing_parallelism, materialize
from kinweave.distributed.skew import lookup_join
from kinweave.settings import TextRange
from kinweave.sources.csv_files import CSV_OPTIONS
from kinweave.sources.files import FileSystem, escape_glob
from kinweave.sources.layouts import PARTITION_COLUMN, Layout
from kinweave.sources.ownership import (
    LEDGERS_DIR,
    MANIFEST_FILE,
    PROGRESS_FILE,
    OwnedFolder,
)

STAGING_DIR = "_staging"
WRITE_OPTIONS = {"csv": CSV_OPTIONS}
# Spark reads a quoted empty string as null unless nullValue is set to something else.
READ_OPTIONS = {"csv": {**CSV_OPTIONS, "nullValue": "<no value>"}}

Manifest = dict[str, Any]
ManifestMetadata = Mapping[str, Any] | None

logger = logging.getLogger(__name__)


def fingerprint(*inputs: object) -> str:
    """Return a short hash of a run's inputs, used as the key for saving and resuming its progress."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return an observed DataFrame, to be written once, and a function that then gets its row count without a rescan."""
    observation = Observation()
    return (
        df.observe(observation, F.count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


class Namespace:
    """The tables of one dataset, stored under a directory accessible to the whole cluster.

    ``on_write`` is called with the table name just before the table's target directory is written. It can report
    progress, or abort the job by raising an exception.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_write: Callable[[str], object] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.on_write = on_write
        self._files = FileSystem(spark, root)

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        layout: Layout | None = None,
        notes: ManifestMetadata = None,
        staged: bool = True,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows. ``notes`` is saved as metadata in the manifest.

        An existing table is replaced through a staged copy, which readers use until the overwrite completes. The table
        therefore stays readable if the job fails, and ``df`` may be derived from the table itself. For reproducible
        results, ``staged=False`` skips the extra write. A ``layout`` lets ``merge`` and ``read_range`` prune partitions.
        """
        if layout:
            df = layout.arrange(df)
            partition_by = [PARTITION_COLUMN]
        self._store(
            name,
            df,
            _build_manifest(df, file_format, partition_by, layout, notes),
            staged,
        )
        return self.read(name)

    def rewrite(
        self, name: str, df: DataFrame, notes: ManifestMetadata = None
    ) -> DataFrame:
        """Overwrite an existing table, preserving its format and partitioning."""
        manifest = self._current_manifest(name)
        partition_by = [
            column for column in manifest["partition_by"] if column != PARTITION_COLUMN
        ]
        options = {
            "file_format": manifest["format"],
            "partition_by": partition_by,
            "layout": self.layout(name),
        }
        return self.replace(name, df, notes=notes, **options)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite independent tables concurrently, committing each separately, and return the stored DataFrames."""
        self.refuse_foreign_files(tables)
        return run_concurrently(
            self.spark,
            lambda name: self.replace(name, tables[name], staged=False),
            tables,
        )

    def merge(
        self,
        name: str,
        keys_df: DataFrame,
        updates_df: DataFrame,
        notes: ManifestMetadata = None,
    ) -> None:
        """Delete the rows matching the distinct keys in ``keys_df`` and insert ``updates_df``. Requires a layout.

        Only the affected partitions are read and written. They are staged first, so the change is atomic for readers
        and a rerun completes an interrupted merge. Every key in ``updates_df`` must appear in ``keys_df``.
        """
        key = self.layout(name).key

        def apply_updates(target_df: DataFrame) -> DataFrame:
            return (
                lookup_join(target_df, keys_df.select(key), [key], "left_anti")
                .select(*target_df.columns)
                .unionByName(updates_df)
            )

        self.revise(name, keys_df, apply_updates, notes)

    def revise(
        self,
        name: str,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        notes: ManifestMetadata = None,
    ) -> None:
        """Like ``merge``, but overwrite the partitions for ``keys_df`` with ``transform`` applied to all their rows.

        Every row returned by ``transform`` must belong to one of those partitions.
        """
        layout = self.layout(name)
        partitions = layout.partitions_of(keys_df)
        partitioned_df = layout.arrange(
            transform(self._read_partitions(name, partitions))
        )
        manifest = _build_manifest(
            partitioned_df, "parquet", [PARTITION_COLUMN], layout, notes
        )
        self._store(
            name, partitioned_df, manifest | {"replaces": partitions}, staged=True
        )

    def settle(self, name: str) -> None:
        """Complete an overwrite that was interrupted after staging. The data visible to readers does not change."""
        staging_dir = f"{self.root}/{STAGING_DIR}/{name}"
        if self._is_finished(staging_dir):
            self._store(
                name,
                self._load([staging_dir], self.manifest(staging_dir)),
                self.manifest(staging_dir),
                staged=True,
            )

    def discard(self, name: str) -> None:
        """Delete all of a table's rows from disk, including any left by an interrupted write.

        Afterwards ``exists`` returns False. The directory remains and reads as an empty table.
        """
        if self.copies(name) > bool(self.notes(name).get("discarded")):
            schema = (
                self.read(name).schema
                if self._replaced_folder(name)
                else "nothing string"
            )
            self.replace(
                name,
                self.spark.createDataFrame([], schema).limit(0),
                notes={"discarded": True},
                staged=False,
            )

    def copies(self, name: str) -> int:
        """Count a replaced table's copies on disk, complete or not. A second copy was staged by an interrupted run."""
        return sum(
            self._files.exists(f"{self.root}/{relative_path}")
            for relative_path in (name, f"{STAGING_DIR}/{name}")
        )

    def refuse_foreign_files(self, names: Iterable[str]) -> None:
        """Raise ``FileExistsError`` if overwriting any of these tables would delete a file this library did not write."""
        for name in names:
            for relative_path in (name, f"{STAGING_DIR}/{name}"):
                self._owned(relative_path).refuse_foreign_files()

    def progress(self, name: str) -> dict[str, Any]:
        """Return the last ``progress`` passed to ``add_part``, unless the table has been replaced since."""
        path = f"{self.root}/{name}/{PROGRESS_FILE}"
        try:
            return (
                json.loads(self._files.read_text(path))
                if self._files.exists(path)
                else {}
            )
        except json.JSONDecodeError:
            return {}

    def add_part(
        self, name: str, partition_id: int, df: DataFrame, progress: Mapping[str, Any]
    ) -> None:
        """Write one partition of a table that is built over several runs, overwriting any partial attempt.

        Partition 0 overwrites the entire existing table. Until ``finish_parts``, only ``read_parts`` sees the rows.
        """
        folder = f"{self.root}/{name}"
        partition_df = df.withColumn(PARTITION_COLUMN, F.lit(partition_id).cast("long"))
        manifest = _build_manifest(
            partition_df, "parquet", [PARTITION_COLUMN], None, None
        )
        if partition_id == 0 and self._files.exists(
            f"{self.root}/{STAGING_DIR}/{name}"
        ):
            self.discard(name)
        self._before_write(name)
        with self._owned(name).writing() as options:
            if partition_id == 0:
                _build_writer(partition_df, manifest, options).save(
                    folder, partitionOverwriteMode="static"
                )
            else:
                df.write.options(**options).parquet(
                    f"{folder}/{PARTITION_COLUMN}={partition_id}", mode="overwrite"
                )
            self._files.write_text(
                f"{folder}/{PROGRESS_FILE}",
                json.dumps({**progress, "manifest": manifest}),
            )

    def read_parts(self, name: str, num_partitions: int) -> DataFrame:
        """Read the first ``num_partitions`` partitions of a table that ``add_part`` is building."""
        return self._load_partitions(
            f"{self.root}/{name}",
            range(num_partitions),
            self.progress(name)["manifest"],
        )

    def finish_parts(self, name: str, notes: ManifestMetadata = None) -> DataFrame:
        """Commit the partitions written by ``add_part`` without rewriting them."""
        if not self.exists(name):
            with self._owned(name).writing():
                manifest = self.progress(name)["manifest"] | {"notes": notes}
                self._files.create_text(
                    f"{self.root}/{name}/{MANIFEST_FILE}", json.dumps(manifest)
                )
            self._after_write(name, manifest)
        return self.read(name)

    def append(
        self, name: str, batch_id: int, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Write ``df`` as a numbered batch of the table and return the stored rows."""
        folder = f"{self.root}/{name}/{batch_id:08d}-{uuid4().hex[:12]}"
        df, partition_by = (
            (layout.arrange(df), [PARTITION_COLUMN]) if layout else (df, [])
        )
        manifest = _build_manifest(df, "parquet", partition_by, layout, None)
        df.write.partitionBy(*partition_by).parquet(folder)
        self._files.create_text(f"{folder}/{MANIFEST_FILE}", json.dumps(manifest))
        logger.info("stored %s in %s", name, folder)
        return self._load([folder], manifest).drop(PARTITION_COLUMN)

    def read(self, name: str, batch_id: int | None = None) -> DataFrame:
        """Read a replaced table, or one batch of an appended table (the latest by default)."""
        folder = self.location(name, batch_id)
        manifest = self.manifest(folder)
        df = self._load([folder], manifest)
        if "replaces" in manifest:
            unchanged_df = self._load([f"{self.root}/{name}"], manifest).filter(
                ~F.col(PARTITION_COLUMN).isin(manifest["replaces"])
            )
            df = df.unionAll(unchanged_df)
        return df.drop(PARTITION_COLUMN)

    def read_range(self, name: str, key_range: TextRange) -> DataFrame:
        """Read the rows within ``key_range`` from a range-partitioned table, scanning only overlapping partitions."""
        layout = self.layout(name)
        return self._read_partitions(name, layout.partitions_within(key_range)).filter(
            key_range.contains(layout.key)
        )

    def look_up(
        self, name: str, keys_df: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Return the rows matching the distinct keys in ``keys_df``, pruning partitions if the table has a layout."""
        layout = self.layout(name, batch_id)
        df = (
            self._read_partitions(name, layout.partitions_of(keys_df), batch_id)
            if layout
            else self.read(name, batch_id)
        )
        return lookup_join(df, keys_df, keys_df.columns, "left_semi").select(
            *df.columns
        )

    def read_in_parts(self, name: str, max_parts: int) -> list[DataFrame]:
        """Split a table deterministically by file into between one and ``max_parts`` DataFrames."""
        df = self.read(name)
        files = sorted(df.inputFiles())
        if len(files) < 2 or "replaces" in self._current_manifest(name):
            return [df]
        paths = [escape_glob(self._files.path_of(uri)) for uri in files]
        return [
            self.spark.read.schema(df.schema).parquet(*paths[i::max_parts])
            for i in range(min(max_parts, len(paths)))
        ]

    def read_batches(
        self, name: str, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given committed batches of a table (all of them by default)."""
        manifest = self._current_manifest(name)
        batch_dirs = self.finished(name, since=min(batch_ids or [0]))
        return self._load(
            [
                batch_dirs[batch_id]
                for batch_id in (batch_dirs if batch_ids is None else batch_ids)
            ],
            manifest,
        )

    def exists(self, name: str) -> bool:
        """Return whether the table, or any batch of it, is committed and has not been discarded."""
        if self._replaced_folder(name):
            return not self.notes(name).get("discarded")
        return any(self._newest_first(name))

    def names(self) -> list[str]:
        """List every table that has ever been replaced in this namespace, committed or not."""
        ledger_paths = self._files.glob_descending(
            f"{escape_glob(self.root)}/{LEDGERS_DIR}/*.copy.json"
        )
        return sorted(
            path.rpartition("/")[2].removesuffix(".copy.json") for path in ledger_paths
        )

    def revision(self, name: str) -> str:
        """Return the revision ID of a replaced table, which changes on every overwrite."""
        return self._current_manifest(name)["revision"]

    def notes(self, name: str) -> dict[str, Any]:
        """Return the metadata saved when the table was last replaced, or an empty dict if the table is missing."""
        return (
            self._replaced_folder(name) and self._current_manifest(name)["notes"]
        ) or {}

    def layout(self, name: str, batch_id: int | None = None) -> Layout | None:
        """Return the partition layout of a table or batch, or None if it has no layout or the table is missing."""
        folder = (
            self._replaced_folder(name)
            if batch_id is None
            else self.location(name, batch_id)
        )
        layout_spec = folder and self.manifest(folder).get("layout")
        return (
            Layout(
                layout_spec["key"],
                layout_spec["bounds"] and tuple(layout_spec["bounds"]),
            )
            if layout_spec
            else None
        )

    def last_batch(self, name: str, at_most: int | None = None) -> int:
        """Return the ID of the latest committed batch, optionally limited to IDs up to ``at_most``."""
        return self._last(name, at_most)[0]

    def location(self, name: str, batch_id: int | None = None) -> str:
        """Return the directory of a replaced table, or of one batch of an appended table (the latest by default)."""
        if batch_id is None and (folder := self._replaced_folder(name)):
            return folder
        latest_batch_id, folder = self._last(name, batch_id)
        if batch_id not in (None, latest_batch_id):
            raise FileNotFoundError(f"batch {batch_id} of {name} is not in {self.root}")
        return folder

    def finished(self, name: str, since: int = 0) -> dict[int, str]:
        """Map the ID of each committed batch from ``since`` onward to its directory, in ascending order."""
        return dict(
            sorted(takewhile(lambda entry: entry[0] >= since, self._newest_first(name)))
        )

    def manifest(self, folder: str) -> Manifest:
        """Read the manifest of a committed directory."""
        return json.loads(self._files.read_text(f"{folder}/{MANIFEST_FILE}"))

    def _store(
        self, name: str, df: DataFrame, manifest: Manifest, staged: bool
    ) -> None:
        relative_path = f"{STAGING_DIR}/{name}"
        staging_dir = f"{self.root}/{relative_path}"
        if not self._files.exists(staging_dir) and not (
            staged and self._is_finished(f"{self.root}/{name}")
        ):
            self._put_in_place(name, df, manifest)
            return
        self.refuse_foreign_files([name])
        if self._is_finished(staging_dir):
            # The staged copy from an interrupted run holds the table's current data, and df may be derived from it.
            df = materialize(df)
            self._put_in_place(
                name,
                self._load([staging_dir], self.manifest(staging_dir)),
                self.manifest(staging_dir),
            )
        self._overwrite(relative_path, df, manifest)
        self._put_in_place(name, self._load([staging_dir], manifest), manifest)
        self._files.remove(f"{staging_dir}/{MANIFEST_FILE}")
        self._files.remove(staging_dir)

    def _put_in_place(self, name: str, df: DataFrame, manifest: Manifest) -> None:
        self._before_write(name)
        if "replaces" in manifest:
            self._overwrite_partitions(name, df, manifest)
        else:
            self._overwrite(name, df, manifest)
        self._after_write(name, manifest)

    def _overwrite(self, relative_path: str, df: DataFrame, manifest: Manifest) -> None:
        with self._owned(relative_path).writing() as options:
            _build_writer(df, manifest, options).save(
                f"{self.root}/{relative_path}", partitionOverwriteMode="static"
            )
            self._files.create_text(
                f"{self.root}/{relative_path}/{MANIFEST_FILE}", json.dumps(manifest)
            )

    def _overwrite_partitions(
        self, name: str, df: DataFrame, manifest: Manifest
    ) -> None:
        """Copy staged partitions into the table. Dynamic overwrite skips empty ones, so they are cleared individually."""
        folder = f"{self.root}/{name}"
        staging_dir = f"{self.root}/{STAGING_DIR}/{name}"
        partition_dirs = [
            f"{PARTITION_COLUMN}={partition_id}"
            for partition_id in manifest["replaces"]
        ]
        with self._owned(name).writing() as options:
            _build_writer(df, manifest, options).save(
                folder, partitionOverwriteMode="dynamic"
            )
            for partition_dir in partition_dirs:
                if self._files.exists(
                    f"{folder}/{partition_dir}"
                ) and not self._files.exists(f"{staging_dir}/{partition_dir}"):
                    df.drop(PARTITION_COLUMN).limit(0).write.options(**options).parquet(
                        f"{folder}/{partition_dir}", mode="overwrite"
                    )
            table_manifest = {
                key: value for key, value in manifest.items() if key != "replaces"
            }
            self._files.write_text(
                f"{folder}/{MANIFEST_FILE}", json.dumps(table_manifest)
            )

    def _before_write(self, name: str) -> None:
        if self.on_write:
            self.on_write(name)

    def _after_write(self, name: str, manifest: Manifest) -> None:
        logger.info("stored %s as %s in %s", name, manifest["format"], self.root)

    def _owned(self, relative_path: str) -> OwnedFolder:
        return OwnedFolder(
            self._files,
            f"{self.root}/{relative_path}",
            f"{self.root}/{LEDGERS_DIR}/{relative_path}",
        )

    def _current_manifest(self, name: str) -> Manifest:
        return self.manifest(self.location(name))

    def _is_finished(self, folder: str) -> bool:
        return self._files.exists(f"{folder}/{MANIFEST_FILE}")

    def _replaced_folder(self, name: str) -> str | None:
        return next(
            filter(
                self._is_finished,
                (f"{self.root}/{STAGING_DIR}/{name}", f"{self.root}/{name}"),
            ),
            None,
        )

    def _newest_first(self, name: str) -> Iterator[tuple[int, str]]:
        """Yield committed batches newest first, lazily, so a long-running stream's old batches are not checked."""
        for folder in self._files.glob_descending(
            f"{escape_glob(f'{self.root}/{name}')}/[0-9]*"
        ):
            if self._is_finished(folder):
                yield int(folder.rpartition("/")[2].partition("-")[0]), folder

    def _last(self, name: str, at_most: int | None) -> tuple[int, str]:
        for batch_id, folder in self._newest_first(name):
            if at_most is None or batch_id <= at_most:
                return batch_id, folder
        raise FileNotFoundError(f"{name} has not been stored in {self.root}")

    def _read_partitions(
        self, name: str, partitions: Sequence[int], batch_id: int | None = None
    ) -> DataFrame:
        folder = self.location(name, batch_id)
        manifest = self.manifest(folder)
        df = self._load_partitions(folder, partitions, manifest)
        if "replaces" in manifest:
            unchanged_partitions = sorted(set(partitions) - set(manifest["replaces"]))
            df = df.unionAll(
                self._load_partitions(
                    f"{self.root}/{name}", unchanged_partitions, manifest
                )
            )
        return df

    def _load_partitions(
        self, folder: str, partitions: Sequence[int], manifest: Manifest
    ) -> DataFrame:
        schema = StructType(
            [
                field
                for field in StructType.fromJson(manifest["schema"])
                if field.name != PARTITION_COLUMN
            ]
        )
        folders = filter(
            self._files.exists,
            (
                f"{folder}/{PARTITION_COLUMN}={partition_id}"
                for partition_id in partitions
            ),
        )
        return self._load(list(folders), manifest | {"schema": schema.jsonValue()})

    def _load(self, folders: Sequence[str], manifest: Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema.toNullable()).limit(0)
        reader = self.spark.read.format(manifest["format"]).options(
            **READ_OPTIONS.get(manifest["format"], {})
        )
        with limit_listing_parallelism(self.spark):
            return reader.schema(schema).load([escape_glob(path) for path in folders])


def _build_manifest(
    df: DataFrame,
    file_format: str,
    partition_by: Sequence[str],
    layout: Layout | None,
    notes: ManifestMetadata,
) -> Manifest:
    return {
        "format": file_format,
        "schema": df.schema.jsonValue(),
        "partition_by": list(partition_by),
        "layout": layout and {"key": layout.key, "bounds": layout.bounds},
        "notes": notes,
        "revision": uuid4().hex,
    }


def _build_writer(
    df: DataFrame, manifest: Manifest, options: Mapping[str, str]
) -> DataFrameWriter:
    writer = df.write.format(manifest["format"]).options(
        **WRITE_OPTIONS.get(manifest["format"], {}), **options
    )
    return writer.partitionBy(*manifest["partition_by"]).mode("overwrite")
