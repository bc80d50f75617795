"""Read and write CSV files of any size. Every field is read verbatim as a string.

A record ends at any LF, CRLF or CR outside double quotes; inside quotes these are part of the value. A field either
contains no double quotes or is fully quoted, with embedded quotes escaped by doubling. Spark's built-in reader assigns
a multiline file to a single task and silently loses records on malformed quoting. This reader divides each file into
byte-range splits and reads them twice. The first pass counts quotes and records, and a cumulative sum of those counts
locates the first record of each split. The second pass parses each split in place. Only the counts are shuffled, and
no text is persisted.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.operators.extracts import match_columns
from kinweave.operators.normalize import replace_null_tokens
from kinweave.schemas import LABEL_COLUMNS, PERSON_COLUMNS
from kinweave.sources.csv_splits import (
    BLOCK_BYTES,
    CODECS,
    read_headers,
    read_values,
    scan_splits,
)
from kinweave.sources.files import FileSystem, require_path

# Standard CSV: a header row, doubled quotes instead of backslash escapes, and no whitespace trimming.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Tasks open files directly for these URI schemes. For any other, Spark loads the whole file and passes its content.
SEEKABLE_SCHEMES = ("file", "hdfs", "viewfs", "s3", "s3a", "gs", "abfs", "abfss")
MIN_SPLIT_BYTES = 1 << 18
# A file is scanned once per requested delimiter.
SOURCE_KEY = ["uri", "delimiter"]
SOURCE_KEY_SCHEMA = "uri string, delimiter binary"
FILE_COLUMNS = ("file_name", "uri", "length", "field_delimiter", "source_columns")
BLOCK_TYPE = "offset long, quotes long, cases array<struct<records: long, first_start: long, fault: long>>"


class CsvFiles:
    """Reader for the CSV files at a file, directory or glob path. ``listing`` holds each ``file_name``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        require_path(spark, path)
        files = spark.read.format("binaryFile").load(path)
        uri = F.regexp_replace("_metadata.file_path", "^s3a:", "s3:").alias("uri")
        self.listing = files.select(F.col("path").alias("file_name"), uri, "length")
        is_seekable = (
            FileSystem(spark, path).qualified(path).partition(":")[0]
            in SEEKABLE_SCHEMES
        )
        self._contents = None if is_seekable else files.select(uri, "content")

        total_bytes = self.listing.agg(F.sum("length")).first()[0] or 0
        cores = spark.sparkContext.defaultParallelism
        max_split_bytes = spark._jconf.filesMaxPartitionBytes()
        self._split_bytes = min(
            max(math.ceil(total_bytes / cores), MIN_SPLIT_BYTES), max_split_bytes
        )
        self._tasks = max(
            min(
                math.ceil(total_bytes / self._split_bytes),
                max(cores, total_bytes // BLOCK_BYTES),
            ),
            1,
        )

    def parse(self, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Validate each file as a whole and parse the valid ones using their own headers.

        ``files`` has the columns of ``listing`` (null for a missing file), plus ``field_delimiter`` and
        comma-separated ``source_columns``. The first result adds ``missing_columns``, ``problem`` (``header``,
        ``quoting`` or null) and the ``record_no`` of the first error. The second has any extra columns of ``files``,
        ``requested``, ``record_no`` (1-based) and ``line_values``, in the order of the requested columns.
        Empty lines are skipped, short records are padded with nulls, and extra fields are ignored.
        """
        delimiter = F.col("field_delimiter")
        is_readable = (
            F.col("uri").isNotNull() & (F.length(delimiter) == 1) & (delimiter != '"')
        )
        readable = files.filter(is_readable).select(
            "uri", "length", delimiter.cast("binary").alias("delimiter")
        )
        splits = materialize(_locate_record_starts(self._scan(readable.distinct())))

        first_splits = splits.filter(
            (F.col("first_record") == 0) & ~F.col("fault").eqNullSafe(0)
        )
        header_schema = f"{SOURCE_KEY_SCHEMA}, fault long, header array<string>"
        headers = self._in_tasks(first_splits).mapInArrow(read_headers, header_schema)
        is_rejected = ~F.coalesce("accepted", F.lit(False))
        problem = F.when(is_rejected, "header").when(
            F.col("fault").isNotNull(), "quoting"
        )
        file_statuses = materialize(
            match_columns(
                files.withColumn("delimiter", delimiter.cast("binary")).join(
                    headers, SOURCE_KEY, "left"
                )
            )
            .withColumn("problem", problem)
            .withColumn("record_no", F.when(is_rejected, 0).otherwise(F.col("fault")))
        )

        extra_columns = [name for name in files.columns if name not in FILE_COLUMNS]
        valid_files = file_statuses.filter(F.col("problem").isNull()).select(
            *SOURCE_KEY, "positions", *extra_columns, "requested"
        )
        passthrough_schema = valid_files.select(*extra_columns, "requested").schema
        records = self._in_tasks(splits.join(valid_files, SOURCE_KEY)).mapInArrow(
            partial(
                read_values,
                labels=passthrough_schema.names,
                split_bytes=self._split_bytes,
            ),
            f"{passthrough_schema.toDDL()}, record_no long, line_values array<string>",
        )
        return (
            file_statuses.select(
                *files.columns, "missing_columns", "problem", "record_no"
            ),
            records,
        )

    def _scan(self, files: DataFrame) -> DataFrame:
        """Run the first pass, returning one row per block of each split."""
        is_compressed = F.substring_index("uri", ".", -1).isin(*CODECS)
        step = F.when(is_compressed, 1 << 62).otherwise(self._split_bytes).cast("long")
        starts = F.sequence(
            F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), step
        )
        splits = files.select(*SOURCE_KEY, F.explode(starts).alias("start")).withColumn(
            "end", F.col("start") + step
        )
        return self._in_tasks(splits).mapInArrow(
            scan_splits, f"{SOURCE_KEY_SCHEMA}, start long, {BLOCK_TYPE}"
        )

    def _in_tasks(self, splits: DataFrame) -> DataFrame:
        """Repartition splits evenly across tasks, or join them to the file contents if the files are not seekable."""
        if self._contents is None:
            return splits.repartition(self._tasks)
        return self._contents.join(splits, "uri")


def _locate_record_starts(blocks: DataFrame) -> DataFrame:
    """Find the byte offset and number of each split's first record, along with the file's first ``fault``.

    ``records`` counts the records that start in the split. Splits with none are dropped.
    """
    file_window = Window.partitionBy(*SOURCE_KEY)

    def sum_preceding(column: str) -> Column:
        return F.sum(column).over(file_window.orderBy("offset")) - F.col(column)

    parity_case = F.get("cases", (sum_preceding("quotes") % 2).cast("int")).alias(
        "case"
    )
    resolved = blocks.select(
        *SOURCE_KEY, "start", "offset", "quotes", parity_case
    ).select("*", "case.*")
    numbered = resolved.withColumn("first_record", sum_preceding("records"))
    unclosed_record_no = F.when(
        F.sum("quotes").over(file_window) % 2 == 1,
        F.sum("records").over(file_window) - 1,
    )
    first_error = F.least(
        F.min(F.col("first_record") + F.col("fault")).over(file_window),
        unclosed_record_no,
    )
    return (
        numbered.withColumn("fault", first_error)
        .groupBy(*SOURCE_KEY, "start", "fault")
        .agg(
            F.sum("records").alias("records"),
            *[F.min(name).alias(name) for name in ("first_start", "first_record")],
        )
        .filter(F.col("records") > 0)
    )


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], delimiter: str = ","
) -> DataFrame:
    """Read the given columns from a CSV file or directory. Empty fields become null. Each action rereads the files.

    Raises on a missing file or column, and on malformed quoting, which is reported with its file and record number.
    """
    columns, files = list(dict.fromkeys(columns)), CsvFiles(spark, path)
    parse_options = {
        "field_delimiter": F.lit(delimiter),
        "source_columns": F.lit(",".join(columns)),
    }
    file_statuses, records = files.parse(files.listing.withColumns(parse_options))
    status = file_statuses.orderBy(
        F.col("problem").asc_nulls_last(), "file_name"
    ).first()
    if status is None or status.problem == "header":
        file_name, missing = (
            (path, columns)
            if status is None
            else (status.file_name, status.missing_columns)
        )
        raise ValueError(f"{file_name} lacks the columns: {', '.join(sorted(missing))}")
    if status.problem:
        raise ValueError(
            f"record {status.record_no} of {status.file_name} has broken quoting"
        )
    fields = [
        F.nullif(F.get("line_values", index), F.lit(""))
        for index in range(len(columns))
    ]
    return records.select(*fields).toDF(*columns)


def read_persons(spark: SparkSession, path: str) -> DataFrame:
    """Read the eleven raw person columns from CSV, ignoring any other columns."""
    return read_csv(spark, path, PERSON_COLUMNS)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled pairs from CSV, replacing null tokens with nulls."""
    return replace_null_tokens(read_csv(spark, path, LABEL_COLUMNS), LABEL_COLUMNS)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files that round-trips through ``read_csv``."""
    df.write.options(**CSV_OPTIONS).csv(path)
