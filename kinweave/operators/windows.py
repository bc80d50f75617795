"""Generate pairs of records that share a sliding window within a block.

Window ``w`` of a block (0-based) covers ranks ``w * step + 1`` to ``w * step + window_size``. A pair is assigned to
the last window that starts at or before its lower rank, so overlapping windows produce no duplicates.

Two records can still share up to three blocks. Each record includes its position in all of its blocks, so a row-level
predicate can detect whether an earlier key type produces the same pair. This filter deduplicates the pairs, which far
outnumber the records, without shuffling them.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinweave.functions.reuse import built_once
from kinweave.operators.blocking import (
    KEY_TYPES,
    BLOCK_POSITION_COLUMNS,
    explode_ranked_blocks,
)
from kinweave.session import get_task_count
from kinweave.settings import ComparisonSettings

Direction = Literal["forward", "reverse", "either"]

WINDOWS_PER_SEGMENT = 16
# Sized so that each task can sort its windows in memory.
RECORDS_PER_TASK = 50_000


def pair_within_windows(
    ranked_entries: DataFrame,
    settings: ComparisonSettings,
    columns: Sequence[str],
    scope: Sequence[str] = (),
    record_count: int = 0,
) -> DataFrame:
    """Return one row per block and pair of entries that share a window, with the lower rank on the ``from`` side.

    ``rank`` and ``columns`` are returned for both sides. The unit of work is one window, which holds at most
    ``window_size`` entries regardless of block size. Each entry is shuffled once per segment of consecutive windows,
    and only then replicated to overlapping windows. The partition count scales with ``record_count``, if given.
    """
    step = settings.window_step
    num_partitions = max(
        get_task_count(ranked_entries.sparkSession), record_count // RECORDS_PER_TASK
    )
    first_window = F.floor(
        F.greatest(F.col("rank") - settings.overlap - 1, F.lit(0)) / step
    )
    last_window = F.floor((F.col("rank") - 1) / step)
    fields = ["rank", *columns]
    segment_keys = [*scope, "block_key", "stretch_no"]
    segment_start = F.col("stretch_no") * WINDOWS_PER_SEGMENT
    segments = F.sequence(
        F.floor(first_window / WINDOWS_PER_SEGMENT),
        F.floor(last_window / WINDOWS_PER_SEGMENT),
    )
    windows = F.sequence(
        F.greatest(first_window, segment_start),
        F.least(last_window, segment_start + WINDOWS_PER_SEGMENT - 1),
    )
    window_members = (
        ranked_entries.filter(first_window <= last_window)
        .select(*scope, "block_key", *fields, F.explode(segments).alias("stretch_no"))
        .repartition(num_partitions, *segment_keys)
        .select(
            *segment_keys,
            F.struct(*fields).alias("member"),
            F.explode(windows).alias("window_no"),
        )
        .groupBy(*segment_keys, "window_no")
        .agg(F.collect_list("member").alias("members"))
        .drop("stretch_no")
    )

    def explode_members(side: str) -> Column:
        return F.inline("members").alias(*[f"{side}_{name}" for name in fields])

    return (
        window_members.select("*", explode_members("from"))
        .filter(
            F.call_function("div", F.col("from_rank") - 1, F.lit(step))
            == F.col("window_no")
        )
        .select("*", explode_members("to"))
        .drop("window_no", "members")
        .filter(F.col("from_rank") < F.col("to_rank"))
    )


@built_once
def _window_match_condition(kind: str, direction: Direction) -> Column:
    left, right = ("to", "from") if direction == "reverse" else ("from", "to")
    left_rank = F.col(f"{left}_rank_{kind}")
    right_rank = F.col(f"{right}_rank_{kind}")
    rank_condition = (
        left_rank <= F.col(f"{right}_reach_{kind}")
        if direction == "either"
        else left_rank < right_rank
    )
    return (
        rank_condition
        & (right_rank <= F.col(f"{left}_reach_{kind}"))
        & (F.col(f"from_key_{kind}") == F.col(f"to_key_{kind}"))
    )


def shares_window(kind: str) -> Column:
    """Return whether two distinct records with block positions share a window for a key type. Treat null as false."""
    return _window_match_condition(kind, "either")


def first_shared_key_kind(direction: Direction) -> Column:
    """Return the first key type that pairs two records with block positions in the given direction, or null."""
    first_kind, *remaining_kinds = KEY_TYPES
    shared_kind = F.when(_window_match_condition(first_kind, direction), first_kind)
    for kind in remaining_kinds:
        shared_kind = shared_kind.when(_window_match_condition(kind, direction), kind)
    return shared_kind


def build_distinct_window_pairs(
    positioned_records: DataFrame,
    settings: ComparisonSettings,
    attributes: Sequence[str],
    scope: Sequence[str] = (),
    directed: bool = True,
    record_count: int = 0,
) -> DataFrame:
    """Return the record pairs that share a window: once per direction found if ``directed``, otherwise once."""
    columns = ["id", *attributes, *BLOCK_POSITION_COLUMNS]
    pairs = pair_within_windows(
        explode_ranked_blocks(positioned_records),
        settings,
        columns,
        scope,
        record_count,
    )
    return pairs.filter(
        F.col("block_key").startswith(
            first_shared_key_kind("forward" if directed else "either")
        )
    )


def starts_with_any(key: str, prefixes: Sequence[str]) -> Column:
    """Return whether the column ``key`` starts with any of the prefixes."""
    return reduce(
        or_, [F.col(key).startswith(prefix) for prefix in prefixes], F.lit(False)
    )


def build_prefix_window_pairs(
    positioned_records: DataFrame,
    settings: ComparisonSettings,
    attributes: Sequence[str],
    prefix: str,
    earlier_prefixes: Sequence[str],
) -> DataFrame:
    """Return the distinct pairs for a block key prefix, with ``is_new`` set if no earlier prefix produces the pair.

    The records must have block positions for ``prefix`` and all ``earlier_prefixes``.
    """

    def first_matching_kind(prefixes: Sequence[str]) -> Column:
        conditions = {
            kind: _window_match_condition(kind, "forward")
            & starts_with_any(f"from_key_{kind}", prefixes)
            for kind in KEY_TYPES
        }
        return F.coalesce(
            *[F.when(condition, kind) for kind, condition in conditions.items()]
        )

    ranked_entries = explode_ranked_blocks(positioned_records).filter(
        F.col("block_key").startswith(prefix)
    )
    pairs = pair_within_windows(
        ranked_entries, settings, ["id", *attributes, *BLOCK_POSITION_COLUMNS]
    )
    distinct_pairs = pairs.filter(
        F.col("block_key").startswith(first_matching_kind([prefix]))
    )
    return distinct_pairs.withColumn(
        "is_new", first_matching_kind(earlier_prefixes).isNull()
    )


def window_pair_count(
    block_size: Column, window_size: Column, overlap: Column
) -> Column:
    """Compute the number of pairs produced by a block of this size, without generating them.

    Sums the pairs in all full windows and the trailing partial window, minus those counted twice in the overlaps.
    """

    def count_pairs(size: Column) -> Column:
        size = F.greatest(size, F.lit(0)).cast("bigint")
        return F.shiftright(size * (size - 1), 1)

    step = window_size - overlap
    full_window_count = F.greatest(F.floor((block_size - overlap) / step), F.lit(0))
    partial_window_size = block_size - full_window_count * step
    return full_window_count * (
        count_pairs(window_size) - count_pairs(overlap)
    ) + count_pairs(partial_window_size)
