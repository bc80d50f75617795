"""Reports on the cost and recall of blocking.

Pair-level metrics are derived from the block positions of each pair's two records, so these reports never join one
set of pairs to another.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.distributed.skew import with_group_aggregates
from kinweave.functions.comparison import MAX_SCORE, SCORED_ATTRIBUTES, similarity_score
from kinweave.functions.literals import fill_missing_keys
from kinweave.functions.phonetic import sound_code
from kinweave.operators.blocking import (
    KEY_TYPES,
    explode_block_entries,
    compute_block_sizes,
    is_eligible_block,
    explode_ranked_blocks,
    assign_block_positions,
    with_block_status,
)
from kinweave.operators.labels import filter_labels, to_undirected_pairs
from kinweave.operators.pairs import (
    prefix_record_columns,
    join_pair_records,
    is_similar,
    join_all_pairs,
    filter_similar_pairs,
)
from kinweave.operators.windows import (
    build_distinct_window_pairs,
    first_shared_key_kind,
    pair_within_windows,
    shares_window,
    window_pair_count,
)
from kinweave.schemas import RELATIONSHIPS
from kinweave.settings import ComparisonSettings


def count_surname_soundex_codes(records: DataFrame) -> DataFrame:
    """Return each distinct surname with its Soundex code and record count."""
    surnames = (
        records.dropna(subset="last_name")
        .groupBy("last_name")
        .agg(F.count("*").alias("record_count"))
    )
    return surnames.select(
        "last_name", sound_code(F.col("last_name")).alias("sound_code"), "record_count"
    )


def compute_block_stats(
    block_sizes: DataFrame, settings: ComparisonSettings
) -> DataFrame:
    """Count entries and blocks by status for each key type, plus an ``all`` total."""
    aggregates = {
        "entries": F.sum("block_size"),
        "blocks": F.count("*"),
        **{
            status: F.count_if(F.col("status") == status)
            for status in ("too_small", "eligible", "too_large")
        },
        "eligible_entries": F.sum(
            F.when(F.col("status") == "eligible", F.col("block_size")).otherwise(0)
        ),
        "largest_block": F.max("block_size"),
    }
    stats = (
        with_block_status(block_sizes, settings)
        .withColumn(
            "key_kind", F.explode(F.array(F.substring("block_key", 1, 1), F.lit("all")))
        )
        .groupBy("key_kind")
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
    return fill_missing_keys(stats, "key_kind", [*KEY_TYPES, "all"], list(aggregates))


def compute_pair_budget(
    block_sizes: DataFrame, configs: Sequence[ComparisonSettings]
) -> DataFrame:
    """Count the eligible blocks, entries and window pairs for each configuration, using only the block sizes."""
    parameters = ["min_block_size", "max_block_size", "window_size", "overlap"]
    structs = [
        F.struct(*[F.lit(getattr(config, name)).alias(name) for name in parameters])
        for config in configs
    ]
    # A zero-size placeholder row keeps every configuration in the output even when there are no blocks.
    histogram = (
        block_sizes.groupBy("block_size")
        .count()
        .unionAll(block_sizes.sparkSession.range(1).select("id", "id"))
    )
    is_eligible = F.col("block_size").between(
        F.col("min_block_size"), F.col("max_block_size")
    )
    block_count = F.when(is_eligible, F.col("count")).otherwise(0)
    pairs_per_block = window_pair_count(
        F.col("block_size"), F.col("window_size"), F.col("overlap")
    )
    return (
        histogram.select("*", F.inline(F.array_distinct(F.array(*structs))))
        .groupBy(*parameters)
        .agg(
            F.sum(block_count).alias("eligible_blocks"),
            F.sum(block_count * F.col("block_size")).alias("eligible_entries"),
            F.sum(block_count * pairs_per_block).alias("pair_count"),
        )
        .drop("min_block_size")
    )


def find_uncovered_records(
    records: DataFrame, settings: ComparisonSettings
) -> DataFrame:
    """Return the records that have no eligible block, with the sizes of their blocks."""
    sized_entries = with_group_aggregates(
        explode_block_entries(records).drop("sort_key"),
        ["block_key"],
        {"block_size": F.count("*")},
    )
    size_columns = [
        F.max(
            F.when(F.col("block_key").startswith(key_type), F.col("block_size"))
        ).alias(f"{name}_block_size")
        for key_type, name in (("N", "name"), ("A", "address"), ("D", "demographic"))
    ]
    is_covered = F.bool_or(is_eligible_block(settings)).alias("covered")
    return (
        sized_entries.groupBy("id")
        .agg(*size_columns, is_covered)
        .filter(~F.col("covered"))
        .drop("covered")
    )


def compute_block_yields(
    positioned_records: DataFrame, settings: ComparisonSettings
) -> DataFrame:
    """Return each compared block's size, pair count, similar pair count and the score sum of its similar pairs.

    ``positioned_records`` should be the materialized output of ``assign_block_positions``.
    """
    similar_pair_stats = (
        filter_similar_pairs(
            pair_within_windows(
                explode_ranked_blocks(positioned_records), settings, SCORED_ATTRIBUTES
            ),
            settings,
        )
        .groupBy("block_key")
        .agg(
            F.count("*").alias("kept_pairs"),
            F.sum(similarity_score().cast("bigint")).alias("score_sum"),
        )
    )
    pair_count = window_pair_count(
        F.col("block_size"), F.lit(settings.window_size), F.lit(settings.overlap)
    )
    block_sizes = compute_block_sizes(
        explode_ranked_blocks(positioned_records)
    ).withColumn("pair_count", pair_count)
    return block_sizes.join(similar_pair_stats, "block_key", "left").fillna(0)


def _matching_key_types() -> Column:
    return F.concat_ws(
        "", *[F.when(shares_window(key_type), key_type) for key_type in KEY_TYPES]
    ).alias("key_kinds")


def compute_key_type_overlap(
    records: DataFrame, labels: DataFrame, settings: ComparisonSettings
) -> DataFrame:
    """Count the total, similar and related pairs generated by each exact combination of key types."""
    positioned_records = materialize(assign_block_positions(records, settings))
    window_pairs = build_distinct_window_pairs(
        positioned_records, settings, SCORED_ATTRIBUTES, directed=False
    ).select(
        _matching_key_types(),
        F.lit(False).alias("is_label"),
        is_similar(settings).alias("kept"),
    )
    related_pairs = join_pair_records(
        to_undirected_pairs(filter_labels(labels)), positioned_records
    ).select(_matching_key_types(), F.lit(True), F.lit(False))
    return (
        window_pairs.unionAll(related_pairs.filter(F.col("key_kinds") != ""))
        .groupBy("key_kinds")
        .agg(
            F.count_if(~F.col("is_label")).alias("pair_count"),
            F.count_if("kept").alias("kept_pairs"),
            F.count_if("is_label").alias("related_pairs"),
        )
    )


def compute_blocking_recall(
    records: DataFrame, labels: DataFrame, settings: ComparisonSettings
) -> DataFrame:
    """Count the labelled pairs that pass each stage of candidate generation, by relationship."""
    in_window = first_shared_key_kind("either").isNotNull()
    same_key = {
        key_type: F.col(f"from_key_{key_type}") == F.col(f"to_key_{key_type}")
        for key_type in KEY_TYPES
    }
    stages = {
        "known_pairs": F.lit(True),
        "sharing_key": reduce(or_, same_key.values()),
        "sharing_eligible": reduce(
            or_,
            [
                same_key[key_type] & F.col(f"to_rank_{key_type}").isNotNull()
                for key_type in KEY_TYPES
            ],
        ),
        "sharing_window": in_window,
        "kept_pairs": in_window & is_similar(settings),
    }
    labelled_pairs = to_undirected_pairs(filter_labels(labels), "relationship")
    counts = (
        join_pair_records(
            labelled_pairs, materialize(assign_block_positions(records, settings))
        )
        .groupBy("relationship")
        .agg(*[F.count_if(condition).alias(name) for name, condition in stages.items()])
    )
    return fill_missing_keys(
        counts, "relationship", RELATIONSHIPS, list(stages)
    ).withColumn("pair_recall", F.try_divide("kept_pairs", "known_pairs"))


def evaluate_extra_blocking_keys(
    records: DataFrame,
    labels: DataFrame,
    settings: ComparisonSettings,
    columns: Sequence[str],
) -> DataFrame:
    """Measure the cost and recall gain of adding each text column as an exact-match blocking key.

    ``pair_count`` is the number of window pairs in the column's eligible blocks. ``shared_relatives`` counts the
    labelled pairs within those blocks, and ``new_relatives`` the subset that shares no window under the current keys.
    """
    entries = records.unpivot("id", list(columns), "column_name", "cell").filter(
        F.col("cell") != ""
    )
    sized_entries = with_group_aggregates(
        entries, ["column_name", "cell"], {"block_size": F.count("*")}
    )
    eligible_entries = materialize(sized_entries.filter(is_eligible_block(settings)))
    pair_count = window_pair_count(
        F.col("block_size"), F.lit(settings.window_size), F.lit(settings.overlap)
    )
    costs = (
        eligible_entries.drop("id")
        .distinct()
        .groupBy("column_name")
        .agg(
            F.count("*").alias("eligible_blocks"), F.sum(pair_count).alias("pair_count")
        )
    )
    related_pairs = join_pair_records(
        to_undirected_pairs(filter_labels(labels)),
        materialize(assign_block_positions(records, settings)),
    )
    gains = (
        related_pairs.withColumn("is_new", first_shared_key_kind("either").isNull())
        .join(prefix_record_columns(eligible_entries, "from"), "from_id")
        .join(prefix_record_columns(eligible_entries, "to"), "to_id")
        .filter(
            (F.col("from_column_name") == F.col("to_column_name"))
            & (F.col("from_cell") == F.col("to_cell"))
        )
        .groupBy(F.col("from_column_name").alias("column_name"))
        .agg(
            F.count("*").alias("shared_relatives"),
            F.count_if("is_new").alias("new_relatives"),
        )
    )
    report = costs.join(gains, "column_name", "left")
    return fill_missing_keys(report, "column_name", columns, report.columns[1:])


def compute_blocking_loss(
    records: DataFrame, settings: ComparisonSettings, scope: Sequence[str] = ()
) -> DataFrame:
    """Count all pairs by score and report the fraction that blocking would find. Intended for small datasets."""
    positioned_records = materialize(assign_block_positions(records, settings, scope))
    counts = (
        join_all_pairs(positioned_records, scope)
        .select(
            similarity_score().cast("int").alias("score"),
            first_shared_key_kind("either").alias("key_kind"),
        )
        .groupBy("score")
        .agg(
            F.count("*").alias("all_pairs"),
            F.count(
                F.when(
                    F.col("score") >= settings.similarity_threshold, F.col("key_kind")
                )
            ).alias("found_pairs"),
        )
    )
    return fill_missing_keys(
        counts, "score", range(MAX_SCORE + 1), ["all_pairs", "found_pairs"]
    ).withColumn("found_share", F.try_divide("found_pairs", "all_pairs"))
