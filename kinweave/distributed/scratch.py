"""Intermediate tables in a scratch directory on shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kinweave.sources.files import FileSystem

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SMALL_ROW_GROUP_BYTES = 4 << 20
SPLITS_PER_CORE = 8

_temp_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "tables_to_discard"
)
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_conf_overrides_lock = Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory under ``spark.checkpoint.dir``.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not (
            sc.master == "local" or sc.master.startswith("local[")
        ):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="kinweave-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, registered for cleanup by the enclosing ``discarding_scratch`` block, if any."""
    path = new_scratch_path(spark, prefix)
    _temp_tables.get([]).append((spark, path))
    return path


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the DataFrame to a temporary Parquet table and read it back.

    Besides truncating the lineage, this lets later steps prune columns and plan joins using the actual table size. The
    upstream shuffle files are freed immediately, so a multi-step job only needs disk space for one step at a time.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "table")
    with enable_shuffle_cleanup(spark):
        rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config, restoring it when the last concurrent block that overrides it exits."""
    with _conf_overrides_lock:
        ref_count, original_value = _conf_overrides.get((spark, key)) or (
            0,
            spark.conf.get(key, None),
        )
        _conf_overrides[spark, key] = (ref_count + 1, original_value)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, original_value = _conf_overrides.pop((spark, key))
            if ref_count > 1:
                _conf_overrides[spark, key] = (ref_count - 1, original_value)
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup until the session's last concurrent writer finishes."""
    return _override_conf(spark, SHUFFLE_CLEANUP_CONF, "true")


def use_small_row_groups(spark: SparkSession) -> AbstractContextManager[None]:
    """Write small Parquet row groups for ``use_small_scan_splits``, since a task reads at least one whole row group."""
    return _override_conf(spark, "parquet.block.size", str(SMALL_ROW_GROUP_BYTES))


def use_small_scan_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Divide file scans within the block into several splits per core, without a shuffle.

    Spark sizes splits by bytes. A 128 MB split holds over ten million pairs, which take minutes to score, so most cores
    would sit idle waiting for stragglers.
    """
    num_splits = SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    return _override_conf(spark, "spark.sql.files.minPartitionNum", str(num_splits))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery within the block to a few tasks per core instead of one task per partition."""
    num_tasks = SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    return _override_conf(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(num_tasks),
    )


@contextmanager
def discarding_scratch(keep_last: bool = False) -> Iterator[None]:
    """Delete the tables that ``materialize`` created within a block or decorated job when it exits.

    Nothing used afterwards may depend on these tables. With ``keep_last``, the last table is retained and its ownership
    passes to the enclosing block. Tables created outside any block are never deleted, like checkpoints.
    """
    created_tables: list[tuple[SparkSession, str]] = []
    outer_tables = _temp_tables.get([])
    token = _temp_tables.set(created_tables)
    try:
        yield
        if keep_last and created_tables:
            outer_tables.append(created_tables.pop())
    finally:
        _temp_tables.reset(token)
        for spark, path in created_tables:
            FileSystem(spark, path).remove(path)
