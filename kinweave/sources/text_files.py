"""Read text files of any size as numbered lines, splitting large files across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinweave.distributed.ordering import with_row_number
from kinweave.distributed.scratch import materialize
from kinweave.sources.files import require_path


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_id``, ``file_name``, ``line_no`` (1-based) and ``line_text`` for every line under ``path``.

    Large files are read in splits. A line's number is its position within its split plus the line count of the file's
    preceding splits.
    """
    require_path(spark, path)
    lines_df = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("last_position")
    split_offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select("file_name", "split", line_offset.alias("shift"))
        .join(
            with_row_number(
                lines_df.select("file_name").distinct(), ["file_name"], "file_id"
            ),
            "file_name",
        )
    )
    return lines_df.join(materialize(split_offsets_df), ["file_name", "split"]).select(
        "file_id",
        "file_name",
        (F.col("position") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def scan_delimited_files(
    spark: SparkSession, path: str, columns: Sequence[str], delimiter: str = ","
) -> tuple[DataFrame, DataFrame]:
    """Return per-file metadata (header, delimiter, requested columns) and the data lines of the files under ``path``."""
    lines_df = read_numbered_lines(spark, path)
    files_df = lines_df.filter(F.col("line_no") == 1).select(
        "file_id",
        "file_name",
        F.lit(delimiter).alias("field_delimiter"),
        F.col("line_text").alias("header_line"),
        F.lit(",".join(columns)).alias("source_columns"),
    )
    return materialize(files_df), lines_df.filter(F.col("line_no") > 1).drop(
        "file_name"
    )
