"""Train, evaluate and save random forests for one or more relationships from a single comparison run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinweave.distributed.concurrency import run_concurrently
from kinweave.distributed.scratch import discarding_scratch, materialize
from kinweave.functions.dates import ISO_FORMAT
from kinweave.functions.literals import create_literal_df
from kinweave.operators import metrics
from kinweave.operators.examples import (
    split_by_family,
    stratified_split,
    build_training_examples,
)
from kinweave.operators.forest import (
    DECISION_THRESHOLD,
    Forest,
    get_feature_importances,
    train_forest,
    with_probabilities,
)
from kinweave.operators.kinship import assign_families
from kinweave.operators.labels import filter_labels
from kinweave.plans import tables
from kinweave.plans.compare import CompareReport, compare_records, store_positive_pairs
from kinweave.plans.load import LoadReport, store_records
from kinweave.schemas import FEATURES, PAIR_KEY
from kinweave.settings import (
    FOREST_SETTINGS,
    ComparisonSettings,
    ForestSettings,
    validate_relationships,
)
from kinweave.sources.csv_files import read_labels, read_persons
from kinweave.sources.files import repartition_small_scan
from kinweave.sources.models import load_forest, model_name, save_forest
from kinweave.sources.namespace import Namespace, fingerprint

RELATIONSHIP_KEY = ("relationship",)


@dataclass(frozen=True)
class ModelReport:
    """Example counts and holdout metrics for one relationship's model."""

    relationship: str
    positives: int
    negatives: int
    train_rows: int
    test_rows: int
    accuracy: float | None
    auc: float | None


@dataclass(frozen=True)
class TrainReport:
    """Results of each stage of a training run."""

    load: LoadReport
    comparison: CompareReport
    models: list[ModelReport]


@discarding_scratch()
def train_from_csv(
    persons_path: str,
    labels_path: str,
    namespace: Namespace,
    models: Namespace,
    relationships: Sequence[str],
    settings: ComparisonSettings,
    **options: Any,
) -> TrainReport:
    """Run ``train`` on person and label CSVs, forwarding ``options``. Fails fast on an unknown relationship."""
    validate_relationships(relationships)
    read_tasks = [(read_labels, labels_path), (read_persons, persons_path)]
    labels, raw_records = run_concurrently(
        namespace.spark, lambda task: task[0](namespace.spark, task[1]), read_tasks
    )
    return train(
        raw_records, labels, namespace, models, relationships, settings, **options
    )


@discarding_scratch()
def train(
    raw_records: DataFrame,
    labels: DataFrame,
    namespace: Namespace,
    models: Namespace,
    relationships: Sequence[str],
    settings: ComparisonSettings,
    forests: Mapping[str, ForestSettings] = FOREST_SETTINGS,
    resume: bool = False,
    dob_formats: Sequence[str] = (ISO_FORMAT,),
    by_family: bool = False,
) -> TrainReport:
    """Load and compare raw records, then train, save and evaluate a forest for each relationship.

    With ``resume``, a saved forest is reused if it was trained on the same examples with the same settings; otherwise
    it is retrained. With ``by_family``, the train/test split is grouped by family instead of by individual pair, and
    the evaluation is weighted to match the class ratio of the full dataset.
    """
    validate_relationships(relationships)
    load_report = store_records(raw_records, namespace, dob_formats)
    labels = namespace.replace(tables.LABELS, filter_labels(labels, relationships))
    compare_report = compare_records(namespace, settings)
    positives_df = store_positive_pairs(
        namespace.read(tables.RECORDS), labels, namespace, settings
    )
    examples = build_training_examples(
        namespace.read(tables.PAIRS), positives_df, relationships
    )
    if by_family:
        families_df = assign_families(namespace.read(tables.RECORDS), positives_df)
        examples = materialize(split_by_family(materialize(examples), families_df))
    else:
        examples = split_examples(examples)
    fingerprints = compute_model_fingerprints(
        examples, {name: forests[name] for name in relationships}
    )

    def load_or_train_forest(relationship: str) -> Forest:
        if (
            resume
            and models.notes(model_name(relationship)).get("origin")
            == fingerprints[relationship]
        ):
            models.settle(model_name(relationship))
            return load_forest(models, relationship)
        forest = train_on_subset(examples, relationship, forests[relationship])
        save_forest(
            models, relationship, forest, {"origin": fingerprints[relationship]}
        )
        return forest

    trained_forests = dict(
        zip(
            relationships,
            run_concurrently(namespace.spark, load_or_train_forest, relationships),
            strict=True,
        )
    )
    scored_df = namespace.replace(
        tables.SCORED_EXAMPLES, score_examples(examples, trained_forests), staged=False
    )
    return TrainReport(
        load_report,
        compare_report,
        store_evaluation(scored_df, trained_forests, namespace),
    )


def compute_model_fingerprints(
    examples: DataFrame, forest_settings: Mapping[str, ForestSettings]
) -> dict[str, str]:
    """Fingerprint each relationship's split examples and settings, to detect whether a saved forest is up to date."""
    row_hash = F.xxhash64(*PAIR_KEY, "label", "subset", *FEATURES)
    checksum_rows = (
        examples.groupBy("relationship")
        .agg(F.bit_xor(row_hash), F.count("*"))
        .head(len(forest_settings))
    )
    checksums = {name: checksum for name, *checksum in checksum_rows}
    return {
        name: fingerprint(checksums.get(name), settings)
        for name, settings in forest_settings.items()
    }


def split_examples(examples: DataFrame) -> DataFrame:
    """Assign a stratified train/test ``subset`` and materialize the result, since later stages scan it repeatedly."""
    return materialize(stratified_split(materialize(examples)))


def train_on_subset(
    examples: DataFrame, relationship: str, settings: ForestSettings
) -> Forest:
    """Train a forest on only the relationship's ``train`` examples."""
    is_train = (F.col("relationship") == relationship) & (F.col("subset") == "train")
    return train_forest(examples.filter(is_train), settings)


def score_examples(examples: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Score each materialized example with its relationship's forest, adding the predicted class and probability."""
    scored_dfs = [
        with_probabilities(
            repartition_small_scan(examples).filter(F.col("relationship") == name),
            {"probability": forest},
        )
        for name, forest in forests.items()
    ]
    predicted = (
        (F.col("probability") > DECISION_THRESHOLD).cast("int").alias("predicted")
    )
    weight_cols = ["weight"] if "weight" in examples.columns else []
    return reduce(DataFrame.unionAll, scored_dfs).select(
        "relationship",
        *PAIR_KEY,
        "label",
        "subset",
        predicted,
        "probability",
        *weight_cols,
    )


def compute_holdout_counts(
    scored_df: DataFrame, relationships: Sequence[str]
) -> DataFrame:
    """Aggregate the scored ``test`` examples into prediction counts for each relationship."""
    groups_df = create_literal_df(
        scored_df.sparkSession, [(name,) for name in relationships], RELATIONSHIP_KEY
    )
    return metrics.tally_predictions(
        scored_df.filter(F.col("subset") == "test"), groups_df
    )


def store_evaluation(
    scored_df: DataFrame, forests: Mapping[str, Forest], namespace: Namespace
) -> list[ModelReport]:
    """Overwrite each forest's test metrics and feature importances, given materialized ``score_examples`` output."""
    counts_df = materialize(compute_holdout_counts(scored_df, list(forests)))
    confusion_df = materialize(
        metrics.confusion_matrix(
            counts_df, RELATIONSHIP_KEY, F.col("score") > DECISION_THRESHOLD
        )
    )
    roc_df = materialize(metrics.roc_curve(counts_df, RELATIONSHIP_KEY))
    example_counts_df = scored_df.groupBy("relationship").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.count_if(F.col("subset") == "train").alias("train_rows"),
        F.count_if(F.col("subset") == "test").alias("test_rows"),
    )
    summary_df = materialize(
        example_counts_df.join(
            confusion_df.select("relationship", "accuracy"), "relationship"
        ).join(metrics.roc_auc(roc_df, RELATIONSHIP_KEY), "relationship")
    )
    results = {
        "metrics": summary_df,
        "confusion_matrix": confusion_df,
        "class_report": metrics.class_report_with_means(confusion_df, RELATIONSHIP_KEY),
        "roc_curve": roc_df.drop("area"),
    }
    outputs = {}
    for relationship, forest in forests.items():
        model_results = {
            name: df.filter(F.col("relationship") == relationship)
            for name, df in results.items()
        }
        model_results["feature_importance"] = get_feature_importances(
            namespace.spark, forest
        )
        outputs |= {
            tables.relationship_table_name(name, relationship): df
            for name, df in model_results.items()
        }
    namespace.replace_all(outputs)
    return [
        ModelReport(**row.asDict()) for row in sorted(summary_df.head(len(forests)))
    ]
