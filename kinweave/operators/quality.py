"""Data quality reports on raw person records and the effects of cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinweave.functions.cleaning import PLACEHOLDER_SURNAMES, clean_letters, cleaned
from kinweave.functions.dates import COMMON_FORMATS, parse_date
from kinweave.functions.literals import fill_missing_keys
from kinweave.functions.reuse import with_pushdown_barrier
from kinweave.functions.text import NULL_TOKENS
from kinweave.operators.normalize import drop_placeholders
from kinweave.schemas import PERSON_COLUMNS

CLEANING_OUTCOMES = ("null", "token", "lost", "changed", "unchanged")


def _count_surname_spellings(raw: DataFrame) -> DataFrame:
    """Return each raw surname ``spelling`` with its ``row_count`` and ``last_name``, cleaned after aggregation."""
    spellings = raw.groupBy("last_name").agg(F.count("*").alias("row_count"))
    return spellings.select("*", with_pushdown_barrier(cleaned("last_name"))).toDF(
        "spelling", "row_count", "last_name"
    )


def summarize_surname_variants(raw: DataFrame) -> DataFrame:
    """Return the row count, number of raw spellings and most frequent spelling for each cleaned surname."""
    return (
        drop_placeholders(_count_surname_spellings(raw))
        .filter(F.col("last_name").isNotNull())
        .groupBy("last_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("spellings"),
            F.min(F.struct(-F.col("row_count"), "spelling"))["spelling"].alias(
                "top_spelling"
            ),
            F.max("row_count").alias("top_rows"),
        )
    )


def count_placeholders(raw: DataFrame) -> DataFrame:
    """Count the rows dropped for each placeholder surname, and how many of them match only after affix removal."""
    placeholder_counts = (
        _count_surname_spellings(raw)
        .filter(F.col("last_name").isin(*PLACEHOLDER_SURNAMES))
        .withColumn("letters", clean_letters(F.col("spelling")))
        .groupBy(F.col("last_name").alias("placeholder"))
        .agg(
            F.sum("row_count").alias("removed_rows"),
            F.sum(
                F.when(F.col("letters") != F.col("last_name"), F.col("row_count"))
            ).alias("by_affix_rows"),
        )
    )
    return fill_missing_keys(
        placeholder_counts,
        "placeholder",
        PLACEHOLDER_SURNAMES,
        ["removed_rows", "by_affix_rows"],
    )


def find_id_issues(records: DataFrame) -> DataFrame:
    """Find ids in cleaned records that are ``missing``, ``repeated`` (exact duplicates) or ``conflicting``."""
    problem = (
        F.when(F.col("id").isNull(), "missing")
        .when(F.col("versions") == 1, "repeated")
        .otherwise("conflicting")
    )
    return (
        records.groupBy(*PERSON_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("id")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("versions"))
        .filter(F.col("id").isNull() | (F.col("row_count") > 1))
        .withColumn("problem", problem)
    )


def audit_cleaning(raw: DataFrame) -> DataFrame:
    """For each person column, count the values in each of ``CLEANING_OUTCOMES`` and the distinct cleaned values."""
    with_cleaned = raw.withColumns(
        {f"cleaned_{name}": cleaned(name) for name in PERSON_COLUMNS}
    )
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw"),
            F.col(f"cleaned_{name}").cast("string").alias("clean"),
        )
        for name in PERSON_COLUMNS
    ]
    outcome = (
        F.when(F.col("raw").isNull(), "null")
        .when(F.col("raw").isin(*NULL_TOKENS), "token")
        .when(F.col("clean").isNull(), "lost")
        .when(F.col("clean") != F.col("raw"), "changed")
        .otherwise("unchanged")
    )
    count_columns = [f"{name}_count" for name in CLEANING_OUTCOMES]
    audit = (
        with_cleaned.select(F.inline(F.array(*column_structs)))
        .withColumn("outcome", outcome)
        .groupBy("column_name", "clean")
        .agg(
            *[
                F.count_if(F.col("outcome") == name).alias(f"{name}_count")
                for name in CLEANING_OUTCOMES
            ]
        )
        .groupBy("column_name")
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            F.count("clean").alias("distinct_count"),
        )
    )
    return fill_missing_keys(
        audit, "column_name", PERSON_COLUMNS, [*count_columns, "distinct_count"]
    )


def detect_birth_date_formats(
    raw: DataFrame, formats: Sequence[str] = COMMON_FORMATS
) -> DataFrame:
    """Return each distinct ``dob`` string with its row count, first matching format (1-based) and parsed date."""
    parsed_dates = {
        f"reading_{index}": parse_date(F.col("dob_text"), date_format)
        for index, date_format in enumerate(formats, 1)
    }
    format_no = F.coalesce(
        *[
            F.when(F.col(name).isNotNull(), index)
            for index, name in enumerate(parsed_dates, 1)
        ]
    )
    return (
        raw.filter(F.col("dob").isNotNull())
        .groupBy(F.col("dob").alias("dob_text"))
        .agg(F.count("*").alias("row_count"))
        .withColumns(parsed_dates)
        .select(
            "dob_text",
            "row_count",
            format_no.alias("format_no"),
            F.coalesce(*parsed_dates).alias("dob"),
        )
    )
