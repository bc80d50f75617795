"""Query helpers that train random forests on the ``train_records`` and ``train_labels`` tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kinweave.distributed.concurrency import run_concurrently
from kinweave.distributed.scratch import materialize
from kinweave.operators.examples import build_training_examples
from kinweave.operators.forest import Forest
from kinweave.operators.labels import build_positive_pairs
from kinweave.operators.pairs import compare
from kinweave.plans.train import split_examples, train_on_subset
from kinweave.queries.inputs import (
    ALWAYS_BLOCKED_SETTINGS,
    load_training_records,
    create_namespace,
    read_table,
)
from kinweave.settings import FOREST_SETTINGS, ComparisonSettings
from kinweave.sources.models import save_forest
from kinweave.sources.namespace import Namespace


def build_labelled_examples(
    spark: SparkSession,
    data_dir: str,
    relationships: Sequence[str],
    settings: ComparisonSettings = ALWAYS_BLOCKED_SETTINGS,
) -> DataFrame:
    """Load and compare the training records, then build labelled examples for each relationship."""
    records = load_training_records(spark, data_dir)
    positives = build_positive_pairs(
        records, read_table(spark, data_dir, "train_labels"), settings, relationships
    )
    return build_training_examples(
        compare(records, settings), materialize(positives), relationships, stored=False
    )


def train_per_relationship(
    examples: DataFrame, relationships: Sequence[str]
) -> dict[str, Forest]:
    """Train one forest per relationship on its subset of the already split examples."""
    forests = run_concurrently(
        examples.sparkSession,
        lambda relationship: train_on_subset(
            examples, relationship, FOREST_SETTINGS[relationship]
        ),
        relationships,
    )
    return dict(zip(relationships, forests, strict=True))


def train_relationship_forests(
    spark: SparkSession,
    data_dir: str,
    relationships: Sequence[str],
    settings: ComparisonSettings = ALWAYS_BLOCKED_SETTINGS,
) -> dict[str, Forest]:
    """Train the same forests as the training job, skipping its table writes and evaluation."""
    return train_per_relationship(
        split_examples(
            build_labelled_examples(spark, data_dir, relationships, settings)
        ),
        relationships,
    )


def train_and_save_forests(
    spark: SparkSession,
    data_dir: str,
    relationships: Sequence[str],
    settings: ComparisonSettings = ALWAYS_BLOCKED_SETTINGS,
) -> Namespace:
    """Save the forests from ``train_relationship_forests`` to a new namespace and return that namespace."""
    namespace = create_namespace(spark)
    forests = train_relationship_forests(spark, data_dir, relationships, settings)
    run_concurrently(
        spark,
        lambda relationship: save_forest(
            namespace, relationship, forests[relationship]
        ),
        relationships,
    )
    return namespace
