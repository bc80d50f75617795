"""Key-based partitioning schemes for stored tables, so that operations on a subset of keys touch only their files."""

import math
from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinweave.settings import TextRange

# The partition column is hidden when a table is read through a namespace.
PARTITION_COLUMN = "partition_no"
ROWS_PER_RANGE = 2_000_000
MIN_RANGES, MAX_RANGES = 16, 4096
SAMPLES_PER_RANGE = 50


@dataclass(frozen=True)
class Layout:
    """Range partitioning on the string column ``key``, or one partition per value if ``bounds`` is ``None``.

    Range n holds the keys from ``bounds[n - 1]`` (inclusive) to ``bounds[n]`` (exclusive), in code point order.
    """

    key: str
    bounds: tuple[str, ...] | None = None

    @classmethod
    def of_ranges(cls, df: DataFrame, key: str) -> "Layout":
        """Build a layout with about ``ROWS_PER_RANGE`` rows per range from a bounded-size sample of keys."""
        row_count = df.count()
        num_ranges = min(
            max(math.ceil(row_count / ROWS_PER_RANGE), MIN_RANGES), MAX_RANGES
        )
        is_sampled = (
            F.pmod(
                F.xxhash64(key),
                F.lit(max(row_count // (num_ranges * SAMPLES_PER_RANGE), 1)),
            )
            == 0
        )
        sample = sorted(
            row[0]
            for row in df.select(key).dropna().filter(is_sampled).distinct().collect()
        )
        step = len(sample) / num_ranges
        return cls(
            key,
            tuple(
                sorted(
                    {
                        sample[int(index * step)]
                        for index in range(1, num_ranges)
                        if sample
                    }
                )
            ),
        )

    def partition(self) -> Column:
        """Return an expression for each row's partition number. Null keys fall in the first range."""
        if self.bounds is None:
            return F.xxhash64(self.key).alias(PARTITION_COLUMN)
        bounds = F.lit(list(self.bounds)).cast("array<string>")
        steps = F.lit(
            [1 << power for power in range(len(self.bounds).bit_length(), -1, -1)]
        )

        def binary_search_step(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step - 1) <= F.col(self.key), index + step
            ).otherwise(index)

        return (
            F.aggregate(steps, F.lit(0), binary_search_step)
            .cast("long")
            .alias(PARTITION_COLUMN)
        )

    def partitions_within(self, key_range: TextRange) -> range:
        """Return the range partitions that overlap ``key_range``."""
        first = (
            0 if key_range.lower is None else bisect_right(self.bounds, key_range.lower)
        )
        last = (
            len(self.bounds)
            if key_range.upper is None
            else bisect_right(self.bounds, key_range.upper)
        )
        return range(first, last + 1)

    def partitions_of(self, keys_df: DataFrame) -> list[int]:
        """Return the partitions that the given keys map to, whether or not those keys are stored."""
        return sorted(
            row[0] for row in keys_df.select(self.partition()).distinct().collect()
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column, then rebalance and sort the rows for writing.

        Each partition is written as one file, or several if it is too large for a single task.
        """
        return (
            df.select("*", self.partition())
            .hint("rebalance", PARTITION_COLUMN)
            .sortWithinPartitions(PARTITION_COLUMN, self.key)
        )
