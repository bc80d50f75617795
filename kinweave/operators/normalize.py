"""Clean raw person records and enforce a unique, non-null id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.distributed.skew import lookup_join
from kinweave.functions.cleaning import cleaned, is_placeholder
from kinweave.functions.dates import ISO_FORMAT
from kinweave.functions.reuse import with_pushdown_barrier
from kinweave.functions.text import null_if_token
from kinweave.schemas import PERSON_ATTRIBUTES, PERSON_COLUMNS


def rename_formatted_ssn(df: DataFrame) -> DataFrame:
    """Rename ``ssn_formatted`` to ``ssn`` unless an ``ssn`` column already exists."""
    return df if "ssn" in df.columns else df.withColumnRenamed("ssn_formatted", "ssn")


def replace_null_tokens(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null tokens with nulls in the given string columns, leaving other values unchanged."""
    return df.withColumns({name: null_if_token(F.col(name)) for name in columns})


def clean_columns(
    raw: DataFrame, dob_formats: Sequence[str] = (ISO_FORMAT,)
) -> DataFrame:
    """Clean the person columns that are present, keeping every row and every other column."""
    raw = rename_formatted_ssn(raw)
    records = raw.withColumns(
        {
            name: cleaned(name, tuple(dob_formats))
            for name in PERSON_COLUMNS
            if name in raw.columns
        }
    )
    return (
        records.withColumn("last_name", with_pushdown_barrier(F.col("last_name")))
        if "last_name" in raw.columns
        else records
    )


def drop_placeholders(records: DataFrame) -> DataFrame:
    """Drop cleaned records whose surname is a placeholder for an unnamed person."""
    return (
        records.filter(~is_placeholder(F.col("last_name")))
        if "last_name" in records.columns
        else records
    )


def normalize(raw: DataFrame, dob_formats: Sequence[str] = (ISO_FORMAT,)) -> DataFrame:
    """Clean raw records and drop placeholder records. Requires no shuffle and supports streaming DataFrames."""
    return drop_placeholders(clean_columns(raw, dob_formats))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return one row per non-null id, dropping ids whose rows have conflicting values.

    An id's rows are identical if their minimum equals their maximum. Both are partially aggregated before the
    shuffle, so an id with millions of duplicates does not cause skew.
    """
    attributes = F.struct(*PERSON_ATTRIBUTES)
    return (
        records.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(attributes).alias("lowest"), F.max(attributes).alias("highest"))
        .filter(F.col("lowest") == F.col("highest"))
        .select("id", "lowest.*")
    )


def find_rejected_records(records: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the distinct rows dropped by ``deduplicate_records``, with reason ``missing_id`` or ``conflicting_id``.

    Conflicting ids are computed from the id column alone to avoid shuffling the other columns of accepted rows.
    """
    records = records.select(*PERSON_COLUMNS)
    conflicting_ids = materialize(
        records.select("id")
        .dropna()
        .distinct()
        .join(accepted.select("id"), "id", "left_anti")
    )
    reason = F.when(F.col("id").isNull(), "missing_id").otherwise("conflicting_id")
    conflicting_records = lookup_join(
        records.distinct(), conflicting_ids, ["id"], "left_semi"
    )
    return conflicting_records.unionAll(
        records.filter(F.col("id").isNull()).distinct()
    ).withColumn("reason", reason)
