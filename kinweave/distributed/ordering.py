"""Row numbers and running sums over groups of any size.

A window function would sort an entire group in one task. Instead, the rows are range-partitioned by their sort order,
each partition is numbered or summed independently, and an offset for the preceding partitions is added. The partitions
are materialized first, because Spark resamples the range bounds every time a plan is executed.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize

MAX_STRETCHES = 1 << 14


def with_row_number(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a global row number starting at 1. The sort order must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per shuffle partition.
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.max("_position").alias("_last"))
        .select(
            "_range",
            (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_last")).alias(
                "_shift"
            ),
        )
    )
    row_number = F.col("_position") + F.col("_shift")
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, row_number.alias(name)
    )


def with_range_partitioned_row_number(
    df: DataFrame, order_by: Sequence[str], name: str, chunk_size: int
) -> DataFrame:
    """Add a row number starting at 1 to a materialized table, ordered by two string columns, in a single shuffle.

    The table is split into at most ``MAX_STRETCHES`` ranges aligned to ``chunk_size`` rows, so each chunk stays in one
    task. Value counts of the first column identify the values that contain a range boundary, and only their keys are
    ranked. Tied rows stay in the same range.
    """
    first_column, row_count = order_by[0], df.count()
    range_size = chunk_size * max(
        1, math.ceil(row_count / (chunk_size * MAX_STRETCHES))
    )

    def find_boundaries(
        counts_df: DataFrame, group_by: Sequence[str], sort_by: Sequence[str]
    ) -> DataFrame:
        """Return the values that contain the first row of a range, with their row offsets in ``_before``."""
        offset = F.col("_before") + F.col("running__rows") - F.col("_rows")
        sums_df = with_running_sums(
            materialize(counts_df), group_by, sort_by, ["_rows"]
        ).withColumn("_before", offset)
        return sums_df.filter(
            F.pmod(-F.col("_before"), F.lit(range_size)) < F.col("_rows")
        )

    count = F.count("*").alias("_rows")
    values_df = find_boundaries(
        df.groupBy(first_column).agg(count).withColumn("_before", F.lit(0)),
        [],
        [first_column],
    )
    lookup_df = F.broadcast(
        values_df.select(F.col(first_column).alias("_value"), "_before")
    )
    keys_df = (
        df.join(lookup_df, F.col(first_column).eqNullSafe(F.col("_value")))
        .groupBy("_before", *order_by)
        .agg(count)
    )
    boundary_keys_df = find_boundaries(
        keys_df.withColumn("_group", F.col("_before")), ["_group"], order_by[1:]
    )
    starts = sorted(boundary_keys_df.select("_before", *order_by).collect())

    def to_array_literal(items: list, element_type: str) -> Column:
        return F.from_json(F.lit(json.dumps(items)), f"array<{element_type}>")

    key = F.struct(
        *[F.col(column).alias(f"key_{i}") for i, column in enumerate(order_by)]
    )
    fields = [f"key_{i}" for i in range(len(order_by))]
    bounds = to_array_literal(
        [dict(zip(fields, start[1:], strict=True)) for start in starts],
        f"struct<{': string, '.join(fields)}: string>",
    )
    ranged_df = df.withColumn("_stretch", F.lit(0))
    for bit in reversed(range(len(starts).bit_length())):
        mid = F.col("_stretch") + (1 << bit)
        ranged_df = ranged_df.withColumn(
            "_stretch",
            F.when(F.get(bounds, mid) <= key, mid).otherwise(F.col("_stretch")),
        )
    offset = F.get(
        to_array_literal([start[0] for start in starts], "long"), F.col("_stretch")
    )
    row_number = offset + F.row_number().over(
        Window.partitionBy("_stretch").orderBy(*order_by)
    )
    return ranged_df.select(*df.columns, row_number.alias(name))


def with_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>`` (the cumulative sum, including the current row) and ``total_<column>`` per group.

    Group keys and summed columns must not be null, and the sort order must have no ties within a group.
    """
    ranged_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    local_keys = ["_range", *group_by]
    window = Window.partitionBy(*group_by)
    # Only groups that cross a range boundary need offsets: at most two per shuffle partition.
    offsets_df = (
        ranged_df.groupBy(*local_keys)
        .agg(*[F.sum(name).alias(name) for name in columns])
        .select(
            *local_keys,
            F.count("*").over(window).alias("_pieces"),
            *[
                (F.sum(name).over(window.orderBy("_range")) - F.col(name)).alias(
                    f"_before_{name}"
                )
                for name in columns
            ],
            *[
                (F.sum(name).over(window) - F.col(name)).alias(f"_outside_{name}")
                for name in columns
            ],
        )
        .filter(F.col("_pieces") > 1)
    )
    local_window = Window.partitionBy(*local_keys).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name in columns:
        sums[f"running_{name}"] = F.sum(name).over(running_window) + F.coalesce(
            f"_before_{name}", F.lit(0)
        )
        sums[f"total_{name}"] = F.sum(name).over(total_window) + F.coalesce(
            f"_outside_{name}", F.lit(0)
        )
    return (
        ranged_df.join(F.broadcast(offsets_df), local_keys, "left")
        .withColumns(sums)
        .select(*df.columns, *sums)
    )
