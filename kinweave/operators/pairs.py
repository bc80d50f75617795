"""Generate candidate pairs with similarity scores and features, using blocking or exhaustive comparison.

Records must have a unique, non-null ``id`` within their ``scope``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinweave.distributed.skew import tiled_cross_join, lookup_join, tiled_join
from kinweave.functions.comparison import (
    SCORED_ATTRIBUTES,
    get_missing_sentinels,
    pair_features,
    similarity_score,
)
from kinweave.operators.blocking import explode_block_entries, assign_block_positions
from kinweave.operators.windows import (
    Direction,
    build_distinct_window_pairs,
    first_shared_key_kind,
)
from kinweave.schemas import PAIR_KEY, PERSON_ATTRIBUTES
from kinweave.session import get_task_count
from kinweave.settings import BLOCKED, UNBOUNDED_RANGE, ComparisonSettings, TextRange

TILES_PER_TASK = 32

# Columns that are swapped when a pair is reversed.
MIRRORED_COLUMNS = (
    PAIR_KEY,
    ("record1_sex", "record2_sex"),
    ("record1_agecategory", "record2_agecategory"),
)


def prefix_record_columns(
    records: DataFrame, side: str, shared_columns: Sequence[str] = ()
) -> DataFrame:
    """Prefix all columns except ``shared_columns`` with the side of the pair, ``from`` or ``to``."""
    return records.toDF(
        *[
            name if name in shared_columns else f"{side}_{name}"
            for name in records.columns
        ]
    )


def join_pair_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Join both ids of each pair to their records, dropping pairs with an unknown id.

    Pairs with a hot key, such as a placeholder id for unknown persons, are spread across tasks to avoid skew.
    """
    with_from_records = lookup_join(
        pairs, prefix_record_columns(records, "from"), ["from_id"]
    )
    return lookup_join(
        with_from_records, prefix_record_columns(records, "to"), ["to_id"], origin=pairs
    )


def reverse_pairs(pairs: DataFrame, condition: Column | None = None) -> DataFrame:
    """Reverse the direction of pairs and their features, optionally only for rows matching ``condition``."""
    reversed_columns = {
        target: F.col(source)
        for column_pair in MIRRORED_COLUMNS
        for target, source in (column_pair, column_pair[::-1])
    }
    age_diff = F.col("age_diff")
    reversed_columns["age_diff"] = F.when(
        age_diff.isin(*get_missing_sentinels("age_diff")), age_diff
    ).otherwise(0.0 - age_diff)
    if condition is not None:
        reversed_columns = {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in reversed_columns.items()
        }
    return pairs.select(
        *[
            reversed_columns[name].alias(name) if name in reversed_columns else name
            for name in pairs.columns
        ]
    )


def is_similar(settings: ComparisonSettings) -> Column:
    """Return whether the score of two joined records meets the similarity threshold."""
    return similarity_score() >= settings.similarity_threshold


def is_candidate(
    settings: ComparisonSettings, direction: Direction = "forward"
) -> Column:
    """Return whether two records with block positions form a candidate pair in the given direction."""
    return first_shared_key_kind(direction).isNotNull() & is_similar(settings)


def filter_similar_pairs(joined: DataFrame, settings: ComparisonSettings) -> DataFrame:
    """Keep pairs that meet the similarity threshold, before the more expensive features are computed."""
    return joined.filter(is_similar(settings))


def compute_pair_features(
    joined: DataFrame, settings: ComparisonSettings, keys: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Select the ``keys``, the similarity score and the 14 features from joined records."""
    return joined.select(*keys, similarity_score(), *pair_features(settings.as_of))


def build_candidate_pairs(
    positioned_records: DataFrame,
    settings: ComparisonSettings,
    scope: Sequence[str] = (),
    record_count: int = 0,
) -> DataFrame:
    """Build blocked candidate pairs with scores and features. A large ``record_count`` increases parallelism."""
    joined = build_distinct_window_pairs(
        positioned_records,
        settings,
        PERSON_ATTRIBUTES,
        scope,
        record_count=record_count,
    )
    return compute_pair_features(
        filter_similar_pairs(joined, settings), settings, [*scope, *PAIR_KEY]
    )


def score_candidate_pairs(
    positioned_records: DataFrame, settings: ComparisonSettings, directed: bool = True
) -> DataFrame:
    """Build blocked candidate pairs with scores, shuffling only the attributes needed for scoring."""
    joined = build_distinct_window_pairs(
        positioned_records, settings, SCORED_ATTRIBUTES, directed=directed
    )
    return filter_similar_pairs(joined, settings).select(*PAIR_KEY, similarity_score())


def compare_blocked(
    records: DataFrame,
    settings: ComparisonSettings,
    scope: Sequence[str] = (),
    block_keys: TextRange = UNBOUNDED_RANGE,
) -> DataFrame:
    """Return similar pairs that share a window in an eligible block, optionally limited to a range of block keys.

    ``from_id`` is the record ranked first, so different blocks may produce the same pair in both directions.
    """
    entries = explode_block_entries(records, [*scope, "id"]).filter(
        block_keys.contains("block_key")
    )
    return build_candidate_pairs(
        assign_block_positions(records, settings, scope, entries),
        settings,
        scope,
        records.count(),
    )


def compare_canonical(records: DataFrame, settings: ComparisonSettings) -> DataFrame:
    """Return each blocked pair once, lower id first. ``directions`` counts the directions it was found in."""
    positioned_records = assign_block_positions(records, settings)
    joined = build_distinct_window_pairs(
        positioned_records,
        settings,
        PERSON_ATTRIBUTES,
        directed=False,
        record_count=records.count(),
    )
    direction_count = F.when(first_shared_key_kind("reverse").isNull(), 1).otherwise(2)
    similar_pairs = filter_similar_pairs(joined, settings).withColumn(
        "directions", direction_count
    )
    features = compute_pair_features(similar_pairs, settings, [*PAIR_KEY, "directions"])
    return reverse_pairs(features, F.col("from_id") > F.col("to_id"))


def join_all_pairs(
    records: DataFrame, scope: Sequence[str] = (), from_ids: TextRange = UNBOUNDED_RANGE
) -> DataFrame:
    """Self-join each dataset to produce all record pairs, lower id first.

    The output is quadratic in the dataset size, so callers must limit that size. The join is split into small tiles,
    so no task ever holds a whole dataset.
    """
    left = prefix_record_columns(records.filter(from_ids.contains("id")), "from", scope)
    right = prefix_record_columns(records, "to", scope)
    if scope:
        joined = tiled_join(left, right, scope)
    else:
        num_slices = math.isqrt(TILES_PER_TASK * get_task_count(records.sparkSession))
        joined = tiled_cross_join(left, right, num_slices, num_slices)
    return joined.filter(F.col("from_id") < F.col("to_id"))


def compare_exhaustive(
    records: DataFrame,
    settings: ComparisonSettings,
    scope: Sequence[str] = (),
    from_ids: TextRange = UNBOUNDED_RANGE,
) -> DataFrame:
    """Return all pairs of a small dataset regardless of score, optionally limited to a range of ``from_id``."""
    return compute_pair_features(
        join_all_pairs(records, scope, from_ids), settings, [*scope, *PAIR_KEY]
    )


def compare(records: DataFrame, settings: ComparisonSettings) -> DataFrame:
    """Return a dataset's candidate pairs, comparing exhaustively up to the size threshold and blocking above it."""
    strategy = settings.strategy(records.count())
    return (
        compare_blocked(records, settings)
        if strategy == BLOCKED
        else compare_exhaustive(records, settings)
    )
