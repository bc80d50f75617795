"""Baseline metrics for how well the similarity score and individual features identify relatives without a model.

The negatives for a relationship are the candidate pairs minus its positives. Candidates are therefore counted once for
all relationships, and each positive that is also a candidate decrements the negative count. No training set is built.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.functions.comparison import get_missing_sentinels
from kinweave.functions.literals import create_literal_df
from kinweave.operators.blocking import assign_block_positions
from kinweave.operators.labels import join_labels_to_records
from kinweave.operators.metrics import confusion_matrix, tally
from kinweave.operators.pairs import (
    build_candidate_pairs,
    score_candidate_pairs,
    compute_pair_features,
    is_candidate,
)
from kinweave.schemas import FEATURES, PAIR_KEY, RELATIONSHIPS
from kinweave.settings import ComparisonSettings

MEASURES = ("similarity_score", *FEATURES)


def compute_measure_counts(
    records: DataFrame,
    labels: DataFrame,
    settings: ComparisonSettings,
    relationships: Sequence[str] = RELATIONSHIPS,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Count positives and negatives by ``measure`` and score over the blocked training set of each ``relationship``."""
    ranked = materialize(assign_block_positions(records, settings))
    needs_features = any(measure in FEATURES for measure in measures)
    candidates = (
        build_candidate_pairs(ranked, settings)
        if needs_features
        else score_candidate_pairs(ranked, settings)
    )
    measure_scores = F.posexplode(
        F.array(*[F.col(name).cast("double") for name in measures])
    ).alias("number", "score")
    negatives = (
        candidates.select(measure_scores)
        .groupBy("number", "score")
        .agg(F.count("*").alias("negatives"))
        .withColumns(
            {
                "positives": F.lit(0),
                "relationship": F.explode(F.lit(list(relationships))),
            }
        )
    )
    labeled = join_labels_to_records(ranked, labels, relationships).withColumn(
        "is_candidate", is_candidate(settings)
    )
    positives = compute_pair_features(
        labeled, settings, ["relationship", "is_candidate"]
    ).select(
        measure_scores,
        F.when(F.col("is_candidate"), -1).otherwise(0),
        F.lit(1),
        "relationship",
    )
    counts = negatives.unionAll(positives).withColumn(
        "measure", F.get(F.lit(list(measures)), "number")
    )
    groups = create_literal_df(
        records.sparkSession,
        product(relationships, measures),
        ["relationship", "measure"],
    )
    return tally(counts, groups)


def compute_confusion_matrices(
    records: DataFrame,
    labels: DataFrame,
    settings: ComparisonSettings,
    thresholds: Sequence[int],
) -> DataFrame:
    """Compute the confusion matrix of the rule ``score >= threshold`` for each relationship and threshold."""
    counts = compute_measure_counts(
        records, labels, settings, measures=["similarity_score"]
    )
    counts_by_threshold = counts.withColumn(
        "threshold", F.explode(F.lit(list(thresholds)))
    )
    return confusion_matrix(
        counts_by_threshold,
        ["relationship", "threshold"],
        F.col("score") >= F.col("threshold"),
    )


def compute_class_balance(
    records: DataFrame, labels: DataFrame, settings: ComparisonSettings
) -> DataFrame:
    """Count each relationship's positives, negatives, candidate positives and negatives that are reversed positives."""
    ranked = materialize(assign_block_positions(records, settings))
    # A pair of people has at most two labels per relationship, one in each direction.
    num_directions = F.count("*").over(
        Window.partitionBy("relationship", F.least(*PAIR_KEY), F.greatest(*PAIR_KEY))
    )
    positives = (
        join_labels_to_records(ranked, labels)
        .withColumns(
            {
                "forward": is_candidate(settings).cast("long"),
                "backward": is_candidate(settings, "reverse"),
            }
        )
        .select(
            "relationship",
            F.lit(1).alias("positives"),
            (-F.col("forward")).alias("negatives"),
            F.col("forward").alias("candidate_positives"),
            (F.col("backward") & (num_directions == 1))
            .cast("long")
            .alias("reversed_negatives"),
        )
    )
    candidates = (
        score_candidate_pairs(ranked, settings)
        .agg(F.count("*").alias("pairs"))
        .select(
            F.explode(F.lit(list(RELATIONSHIPS))), F.lit(0), "pairs", F.lit(0), F.lit(0)
        )
    )
    totals = [F.sum(name).alias(name) for name in positives.columns[1:]]
    return positives.unionAll(candidates).groupBy("relationship").agg(*totals)


def profile_features(examples: DataFrame) -> DataFrame:
    """Compute the pair count, missing count, and min, max and mean of non-missing values per label and feature."""
    profiles = []
    for name in FEATURES:
        valid_value = F.when(
            ~F.col(name).isin(*get_missing_sentinels(name)), F.col(name).cast("double")
        )
        profiles.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.count("*").alias("pair_count"),
                F.count_if(valid_value.isNull()).alias("missing_count"),
                F.min(valid_value).alias("min_value"),
                F.max(valid_value).alias("max_value"),
                F.avg(valid_value).alias("mean_value"),
            )
        )
    return (
        examples.groupBy("label")
        .agg(F.array(*profiles).alias("profiles"))
        .select("label", F.inline("profiles"))
    )
