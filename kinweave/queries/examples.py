"""Queries for the registry's training set and the baselines used to evaluate models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kinweave.distributed.scratch import materialize
from kinweave.operators import baselines, drift, examples, metrics
from kinweave.operators.kinship import assign_families, known_links
from kinweave.operators.labels import build_positive_pairs
from kinweave.operators.pairs import compare_blocked
from kinweave.plans import tables
from kinweave.queries.inputs import (
    SETTINGS,
    SIBLING,
    load_training_records,
    create_namespace,
    read_labelled_registry,
    read_registry,
)
from kinweave.schemas import FEATURES

SCORE_THRESHOLDS = (2, 3, 4, 5)
REPORTED_THRESHOLD = 3


def _build_candidates_and_positives(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    records, labels = read_labelled_registry(spark, data_dir)
    return compare_blocked(records, SETTINGS), build_positive_pairs(
        records, labels, SETTINGS, SIBLING
    )


def _build_sibling_examples(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FEATURES
) -> DataFrame:
    candidates, positives = _build_candidates_and_positives(spark, data_dir)
    return examples.build_training_examples(
        candidates, materialize(positives), SIBLING, columns, stored=False
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the candidate and positive pairs, then build the sibling training set from the stored tables."""
    candidates, positives = _build_candidates_and_positives(spark, data_dir)
    stored_tables = create_namespace(spark).replace_all(
        {tables.PAIRS: candidates, tables.POSITIVE_PAIRS: positives}
    )
    return examples.build_training_examples(*stored_tables, SIBLING).drop(
        "relationship"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sibling training set 70/30, stratified by label."""
    labelled_pairs = materialize(_build_sibling_examples(spark, data_dir, columns=()))
    return examples.stratified_split(labelled_pairs).drop("relationship")


def family_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sibling training set by family, so that no person in a test pair appears in training."""
    records, labels = read_labelled_registry(spark, data_dir)
    labelled_pairs = materialize(
        _build_sibling_examples(spark, data_dir, columns=()).select(
            "from_id", "to_id", "label"
        )
    )
    return examples.split_by_family(
        labelled_pairs, assign_families(records, known_links(records, labels))
    )


def dense_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the ids in the sibling training set to consecutive integers."""
    return examples.assign_dense_ids(
        _build_sibling_examples(spark, data_dir, columns=())
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature of the sibling training set by label, counting missing-value sentinels separately."""
    return baselines.profile_features(_build_sibling_examples(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from the training records' candidate pairs to the registry's."""
    training_records = load_training_records(spark, data_dir)
    registry = read_registry(spark, data_dir)
    return drift.compute_feature_drift(
        compare_blocked(training_records, SETTINGS), compare_blocked(registry, SETTINGS)
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of each relationship's training set."""
    return baselines.compute_class_balance(
        *read_labelled_registry(spark, data_dir), SETTINGS
    )


def rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and accuracy of the similarity score at each threshold."""
    return baselines.compute_confusion_matrices(
        *read_labelled_registry(spark, data_dir), SETTINGS, SCORE_THRESHOLDS
    )


def rule_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for the baseline rule ``similarity_score >= 3``."""
    confusion_matrix = baselines.compute_confusion_matrices(
        *read_labelled_registry(spark, data_dir), SETTINGS, [REPORTED_THRESHOLD]
    )
    return metrics.class_report_with_means(confusion_matrix, ["relationship"])


def feature_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of the similarity score and each feature over the sibling training set."""
    measure_counts = baselines.compute_measure_counts(
        *read_labelled_registry(spark, data_dir), SETTINGS, SIBLING
    )
    return metrics.roc_curve(measure_counts, ["measure"]).drop("area")


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the similarity score and each feature, per relationship."""
    group_columns = ["relationship", "measure"]
    measure_counts = baselines.compute_measure_counts(
        *read_labelled_registry(spark, data_dir), SETTINGS
    )
    return metrics.roc_auc(
        metrics.roc_curve(measure_counts, group_columns), group_columns
    )
