"""Queries that read, validate and normalize raw person data."""

from pyspark.sql import DataFrame, SparkSession

from kinweave.operators import quality
from kinweave.operators.extracts import parse_extracts
from kinweave.operators.normalize import normalize
from kinweave.plans import tables
from kinweave.plans.load import check_label_file, load_records
from kinweave.plans.normalize_files import normalize_files, validate_files
from kinweave.queries.inputs import (
    export_csv,
    load_training_records,
    create_namespace,
    read_extract_tables,
    read_raw_records,
    read_table,
)


def read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line of the input files into a raw person record."""
    return parse_extracts(*read_extract_tables(spark, data_dir))


def extract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input file's acceptance status and its counts of blank, malformed, short and full lines."""
    return validate_files(
        *read_extract_tables(spark, data_dir), create_namespace(spark)
    )


def normalize_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the input files to CSV and return the normalized records, keyed by source file and line."""
    output = create_namespace(spark)
    normalize_files(*read_extract_tables(spark, data_dir), output)
    return output.read(tables.NORMALIZED_RECORDS)


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw records and drop placeholder records."""
    return normalize(read_raw_records(spark, data_dir))


def load_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records from CSV and return the stored table, which has one row per ID."""
    namespace = create_namespace(spark)
    load_records(export_csv(spark, data_dir, "raw_records"), namespace)
    return namespace.read(tables.RECORDS)


def surname_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw spellings that normalize to each surname."""
    return quality.summarize_surname_variants(
        read_table(spark, data_dir, "raw_records")
    )


def placeholder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped for each placeholder surname."""
    return quality.count_placeholders(read_table(spark, data_dir, "raw_records"))


def record_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate and conflicting IDs in the normalized records."""
    return quality.find_id_issues(normalize_records(spark, data_dir))


def normalization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column, count the values missing from the input and those changed or lost during normalization."""
    return quality.audit_cleaning(read_raw_records(spark, data_dir))


def parse_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct birth date string using five common formats."""
    return quality.detect_birth_date_formats(read_table(spark, data_dir, "raw_records"))


def label_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels from CSV and return the validation status of each distinct label."""
    records_df = load_training_records(spark, data_dir)
    return check_label_file(
        export_csv(spark, data_dir, "train_labels"), records_df, create_namespace(spark)
    )
