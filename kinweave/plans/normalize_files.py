"""Validate and normalize input person files, and write the results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinweave.distributed.concurrency import run_concurrently
from kinweave.distributed.scratch import discarding_scratch, materialize
from kinweave.functions.dates import ISO_FORMAT
from kinweave.operators import extracts
from kinweave.operators.normalize import normalize, replace_null_tokens
from kinweave.plans import tables
from kinweave.schemas import PERSON_COLUMNS
from kinweave.sources.csv_files import read_csv
from kinweave.sources.namespace import Namespace, observe_row_count
from kinweave.sources.text_files import scan_delimited_files

ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class NormalizeReport:
    """CSV output location and row counts for a normalization run."""

    location: str
    rows_read: int
    placeholders_removed: int
    rows_written: int
    refused_files: int = 0
    malformed_lines: int = 0


@discarding_scratch()
def normalize_path(
    path: str,
    output: Namespace,
    columns: Sequence[str],
    delimiter: str = ",",
    dob_formats: Sequence[str] = (ISO_FORMAT,),
) -> NormalizeReport:
    """Normalize the requested columns of the delimited files under ``path``, assuming one record per line."""
    return normalize_files(
        *scan_delimited_files(output.spark, path, columns, delimiter),
        output,
        dob_formats,
    )


@discarding_scratch()
def normalize_multiline_csv(
    path: str,
    output: Namespace,
    columns: Sequence[str],
    delimiter: str = ",",
    dob_formats: Sequence[str] = (ISO_FORMAT,),
) -> NormalizeReport:
    """Normalize CSV files with multiline quoted values. Malformed quoting raises an error; no lines are quarantined."""
    raw_df, get_rows_read = observe_row_count(
        read_csv(output.spark, path, columns, delimiter)
    )
    extra_columns = [name for name in columns if name not in PERSON_COLUMNS]
    normalized_df, get_rows_written = observe_row_count(
        normalize(replace_null_tokens(raw_df, extra_columns), dob_formats)
    )
    output.replace(
        tables.NORMALIZED_CSV, normalized_df, file_format="csv", staged=False
    )
    rows_read = get_rows_read()
    rows_written = get_rows_written()
    return NormalizeReport(
        output.location(tables.NORMALIZED_CSV),
        rows_read,
        rows_read - rows_written,
        rows_written,
    )


@discarding_scratch()
def validate_files(files: DataFrame, lines: DataFrame, output: Namespace) -> DataFrame:
    """Write the rejected files, malformed lines and per-file line counts, and return the counts."""
    headers_df, classified_df = _validate_files(files, lines, output)
    return output.replace(
        tables.FILE_LINE_COUNTS, extracts.count_lines(headers_df, lines, classified_df)
    )


@discarding_scratch()
def normalize_files(
    files: DataFrame,
    lines: DataFrame,
    output: Namespace,
    dob_formats: Sequence[str] = (ISO_FORMAT,),
) -> NormalizeReport:
    """Normalize the valid lines of accepted files and write them as CSV, with one directory per column layout.

    Also writes the normalized records keyed by source file and line, and quarantines invalid files and lines.
    """
    _, classified_df = _validate_files(files, lines, output)
    values_df = extracts.requested_values(classified_df)
    normalized_df = normalize(extracts.with_person_columns(values_df), dob_formats)
    staged_df = materialize(normalized_df)
    persons_df = staged_df.select(*extracts.LINE_KEY, *PERSON_COLUMNS)
    records_df = output.replace(tables.NORMALIZED_RECORDS, persons_df, staged=False)
    location = _write_csv_by_layout(staged_df, output)
    rows_read, rows_written, rejected_count, malformed_count = run_concurrently(
        output.spark,
        lambda df: df.count(),
        [
            values_df,
            records_df,
            output.read(tables.REFUSED_FILES),
            output.read(tables.MALFORMED_LINES),
        ],
    )
    return NormalizeReport(
        location,
        rows_read,
        rows_read - rows_written,
        rows_written,
        rejected_count,
        malformed_count,
    )


def _validate_files(
    files: DataFrame, lines: DataFrame, output: Namespace
) -> tuple[DataFrame, DataFrame]:
    headers_df = materialize(extracts.inspect_headers(files))
    classified_df = materialize(extracts.classify_lines(headers_df, lines))
    rejected_df = headers_df.filter(~F.col("accepted")).select(
        "file_id", "file_name", "missing_columns"
    )
    malformed_df = classified_df.filter(F.col("status") == "malformed").select(
        *extracts.LINE_KEY, "line_text"
    )
    output.replace_all(
        {tables.REFUSED_FILES: rejected_df, tables.MALFORMED_LINES: malformed_df}
    )
    return headers_df, classified_df


def _write_csv_by_layout(staged_df: DataFrame, output: Namespace) -> str:
    """Write all column layouts in a single job, with one directory per layout and a header row in every file."""

    def format_csv_line(values: Column) -> Column:
        def escape_field(value: Column) -> Column:
            quoted = F.concat(
                F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
            )
            return F.when(value.rlike(r'[",\r\n]'), quoted).otherwise(
                F.coalesce(value, F.lit(""))
            )

        # Quote a record's only field when it is empty, so the record is not parsed as a blank line.
        return F.coalesce(
            F.nullif(F.array_join(F.transform(values, escape_field), ","), F.lit("")),
            F.lit('""'),
        )

    normalized_map = F.create_map(
        *[
            expr
            for name in PERSON_COLUMNS
            for expr in (F.lit(name), F.col(name).cast("string"))
        ]
    )
    values = F.zip_with(
        "requested",
        "line_values",
        lambda name, raw: F.when(
            name.isin(*PERSON_COLUMNS), normalized_map[name]
        ).otherwise(raw),
    )
    keyed_df = staged_df.withColumns(
        {
            "columns": F.md5(F.array_join("requested", ",")),
            "file": F.pmod(
                F.xxhash64(*extracts.LINE_KEY),
                F.lit(staged_df.count() // ROWS_PER_FILE + 1),
            ),
        }
    )
    partition_cols = ["columns", "file"]
    headers_df = (
        keyed_df.select(*partition_cols, "requested")
        .distinct()
        .select(*partition_cols, F.lit(0), format_csv_line(F.col("requested")))
    )
    lines_df = keyed_df.select(
        *partition_cols, F.lit(1).alias("order"), format_csv_line(values).alias("line")
    ).unionAll(headers_df)
    sorted_df = (
        lines_df.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "order")
        .drop("order")
    )
    output.replace(
        tables.NORMALIZED_CSV,
        sorted_df,
        file_format="text",
        partition_by=partition_cols,
        staged=False,
    )
    return output.location(tables.NORMALIZED_CSV)
