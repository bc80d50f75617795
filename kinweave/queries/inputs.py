"""Input tables, settings and scratch storage shared by the queries."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinweave.distributed.scratch import materialize, new_scratch_path
from kinweave.operators.normalize import normalize, deduplicate_records
from kinweave.settings import ComparisonSettings
from kinweave.sources.csv_files import write_csv
from kinweave.sources.files import repartition_small_scan
from kinweave.sources.namespace import Namespace

# Compute ages as of a fixed date so that query results do not depend on the run date.
SETTINGS = ComparisonSettings(as_of=date(2024, 1, 1))
ALWAYS_BLOCKED_SETTINGS = replace(SETTINGS, size_threshold=0)
SIBLING = ("sibling",)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw person records, repartitioning if needed to normalize them in parallel."""
    return repartition_small_scan(read_table(spark, data_dir, "raw_records"))


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the person records in the registry."""
    return read_table(spark, data_dir, "registry")


def read_labelled_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the registry records and their relationship labels."""
    return read_registry(spark, data_dir), read_table(
        spark, data_dir, "registry_labels"
    )


def load_training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training records, normalized and deduplicated by id."""
    return materialize(
        deduplicate_records(normalize(read_table(spark, data_dir, "train_records")))
    )


def read_extract_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the tables of person extract files and their lines."""
    return read_table(spark, data_dir, "extract_files"), repartition_small_scan(
        read_table(spark, data_dir, "extract_lines")
    )


def export_csv(spark: SparkSession, data_dir: str, name: str) -> str:
    """Export a table unchanged to CSV, the input format of the jobs, and return the output path."""
    path = new_scratch_path(spark, name)
    write_csv(read_table(spark, data_dir, name), path)
    return path


def create_namespace(spark: SparkSession) -> Namespace:
    """Create an empty namespace in the shared scratch directory."""
    return Namespace(spark, new_scratch_path(spark, "namespace"))


@contextmanager
def stopped_before(namespace: Namespace, table: str) -> Iterator[None]:
    """Simulate a crash: abort the enclosed job just before it writes the table's directory, if it gets that far."""

    def interrupt_write(table_name: str) -> None:
        if table_name == table:
            raise InterruptedError(f"stopped before {table}")

    previous_hook, namespace.on_write = namespace.on_write, interrupt_write
    try:
        with suppress(InterruptedError):
            yield
    finally:
        namespace.on_write = previous_hook
