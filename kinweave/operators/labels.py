"""Compute features and scores for labelled pairs, and validate the labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.distributed.skew import lookup_join, with_group_aggregates
from kinweave.functions.comparison import pair_features, score_points, similarity_score
from kinweave.operators.pairs import join_pair_records
from kinweave.schemas import (
    LABEL_COLUMNS,
    PAIR_KEY,
    PARENT_RELATIONSHIPS,
    RELATIONSHIPS,
)
from kinweave.settings import ComparisonSettings


def filter_labels(
    labels: DataFrame, relationships: Sequence[str] = RELATIONSHIPS
) -> DataFrame:
    """Return the labels whose relationship exactly matches one of ``relationships``."""
    return labels.filter(F.col("relationship").isin(*relationships)).select(
        *LABEL_COLUMNS
    )


def to_undirected_pairs(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct pairs with the lower id first, dropping self-pairs and keeping ``extra_columns``."""
    return (
        pairs.filter(F.col("from_id") != F.col("to_id"))
        .select(
            F.least(*PAIR_KEY).alias("from_id"),
            F.greatest(*PAIR_KEY).alias("to_id"),
            *extra_columns,
        )
        .distinct()
    )


def join_labels_to_records(
    records: DataFrame, labels: DataFrame, relationships: Sequence[str] = RELATIONSHIPS
) -> DataFrame:
    """Join each distinct label of the given relationships to both of its records, dropping labels with unknown ids."""
    return join_pair_records(filter_labels(labels, relationships).distinct(), records)


def build_positive_pairs(
    records: DataFrame,
    labels: DataFrame,
    settings: ComparisonSettings,
    relationships: Sequence[str] = RELATIONSHIPS,
) -> DataFrame:
    """Compute the 14 features for each labelled pair of known records, preserving the label's direction."""
    joined = join_labels_to_records(records, labels, relationships)
    return joined.select("relationship", *PAIR_KEY, *pair_features(settings.as_of))


def compute_score_breakdown(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the similarity score and its five components for each distinct pair of known records."""
    components = [component.alias(name) for name, component in score_points().items()]
    return join_pair_records(pairs.select(*PAIR_KEY).distinct(), records).select(
        *PAIR_KEY, *components, similarity_score()
    )


def validate_labels(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each distinct label with its row count (``copies``) and ``verdict``: ``ok`` or the first failed check."""
    joined = distinct_labels = labels.groupBy(*LABEL_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    for id_column in PAIR_KEY:
        known_ids = records.select(
            F.col("id").alias(id_column), F.lit(True).alias(f"{id_column}_known")
        )
        joined = lookup_join(
            joined, known_ids, [id_column], "left", origin=distinct_labels
        )
    verdict = (
        F.when(
            F.col("from_id").isNull()
            | F.col("to_id").isNull()
            | F.col("relationship").isNull(),
            "missing_field",
        )
        .when(~F.col("relationship").isin(*RELATIONSHIPS), "unknown_relationship")
        .when(
            F.col("from_id_known").isNull() | F.col("to_id_known").isNull(),
            "unknown_person",
        )
        .when(F.col("from_id") == F.col("to_id"), "self_pair")
        .otherwise("ok")
    )
    return joined.select(*LABEL_COLUMNS, "copies", verdict.alias("verdict"))


def find_label_conflicts(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per label and ``problem``. Self-referencing labels are reported only as ``self_pair``."""
    joined = materialize(
        join_labels_to_records(records.select("id", "sex", "dob"), labels)
    )
    non_self_label_count = F.count_if(F.col("from_id") != F.col("to_id"))
    with_counts = with_group_aggregates(
        joined, ["to_id", "relationship"], {"labels_on_to_id": non_self_label_count}
    )
    # A pair has at most ten distinct labels, so the window partitions stay small.
    pair_window = Window.partitionBy(F.least(*PAIR_KEY), F.greatest(*PAIR_KEY))
    relationship = F.col("relationship")
    sex = F.col("from_sex")
    is_parent = relationship.isin(*PARENT_RELATIONSHIPS)
    pair_aggregates = {
        "parents_in_pair": F.collect_set(F.when(is_parent, F.col("from_id"))).over(
            pair_window
        ),
        "kinds_in_pair": F.collect_set(
            F.when(relationship == "twins", "sibling").otherwise(relationship)
        ).over(pair_window),
    }
    problem_conditions = {
        "parent_sex": (relationship == "father") & (sex == "F")
        | (relationship == "mother") & (sex == "M"),
        "parent_not_older": is_parent & (F.col("from_dob") >= F.col("to_dob")),
        "several_parents": is_parent & (F.col("labels_on_to_id") > 1),
        "mutual_parents": is_parent & (F.size("parents_in_pair") > 1),
        "twins_apart": (relationship == "twins")
        & (F.abs(F.datediff("from_dob", "to_dob")) > 1),
        "mixed_relationships": F.size("kinds_in_pair") > 1,
    }
    detected_problems = F.array(
        *[F.when(condition, name) for name, condition in problem_conditions.items()]
    )
    reported_problems = F.when(
        F.col("from_id") == F.col("to_id"), F.lit(["self_pair"])
    ).otherwise(detected_problems)
    return (
        with_counts.withColumns(pair_aggregates)
        .select(*LABEL_COLUMNS, F.explode(reported_problems).alias("problem"))
        .filter(F.col("problem").isNotNull())
    )
