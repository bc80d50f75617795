"""Retrain a relationship's random forest on new labelled records and replace the saved model."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinweave.distributed.scratch import discarding_scratch, materialize
from kinweave.operators import metrics
from kinweave.operators.examples import build_training_examples
from kinweave.operators.forest import DECISION_THRESHOLD, Forest
from kinweave.operators.labels import build_positive_pairs
from kinweave.operators.pairs import compare
from kinweave.plans import train
from kinweave.settings import (
    FOREST_SETTINGS,
    ComparisonSettings,
    ForestSettings,
    validate_relationships,
)
from kinweave.sources.models import load_forest, model_name, save_forest
from kinweave.sources.namespace import Namespace


@dataclass(frozen=True)
class HoldoutMetrics:
    """Model metrics on the new data's holdout set; ``None`` where a missing class leaves a metric undefined."""

    accuracy: float | None
    auc: float | None


@dataclass(frozen=True)
class RetrainReport:
    """Metrics for the previous model, if any, and the new model, both evaluated on the same holdout set."""

    old: HoldoutMetrics | None
    new: train.ModelReport


def split_labelled_pairs(
    records: DataFrame,
    labels: DataFrame,
    relationship: str,
    settings: ComparisonSettings,
) -> DataFrame:
    """Build one relationship's examples from normalized records and materialize them with a train/test ``subset``."""
    positives_df = materialize(
        build_positive_pairs(records, labels, settings, [relationship])
    )
    return train.split_examples(
        build_training_examples(
            compare(records, settings), positives_df, [relationship], stored=False
        )
    )


def evaluate_holdout(
    examples: DataFrame, relationship: str, forest: Forest
) -> HoldoutMetrics:
    """Compute a forest's accuracy and ROC AUC on the ``test`` examples."""
    scored_df = train.score_examples(
        examples.filter(F.col("subset") == "test"), {relationship: forest}
    )
    counts_df = materialize(
        train.compute_holdout_counts(materialize(scored_df), [relationship])
    )
    confusion_df = metrics.confusion_matrix(
        counts_df, train.RELATIONSHIP_KEY, F.col("score") > DECISION_THRESHOLD
    )
    auc_df = metrics.roc_auc(
        metrics.roc_curve(counts_df, train.RELATIONSHIP_KEY), train.RELATIONSHIP_KEY
    )
    return HoldoutMetrics(confusion_df.first().accuracy, auc_df.first().auc)


@discarding_scratch()
def retrain(
    records: DataFrame,
    labels: DataFrame,
    models: Namespace,
    relationship: str,
    settings: ComparisonSettings,
    forest_settings: ForestSettings | None = None,
) -> RetrainReport:
    """Compare normalized records, label the resulting pairs and pass them to ``replace_model``."""
    validate_relationships([relationship])
    return replace_model(
        split_labelled_pairs(records, labels, relationship, settings),
        models,
        relationship,
        forest_settings,
    )


@discarding_scratch()
def replace_model(
    examples: DataFrame,
    models: Namespace,
    relationship: str,
    settings: ForestSettings | None = None,
) -> RetrainReport:
    """Train on pre-split examples and replace the saved forest, using the relationship's settings by default.

    Also overwrites the test metrics and feature importances stored alongside the model. If the job fails at any point,
    either the old or the new model remains loadable. A rerun that finds the new model skips training and still reports
    the old model's metrics, which are saved in the new model's metadata.
    """
    name = model_name(relationship)
    settings = settings or FOREST_SETTINGS[relationship]
    models.refuse_foreign_files([name])
    model_fingerprint = train.compute_model_fingerprints(
        examples, {relationship: settings}
    )[relationship]
    if models.notes(name).get("origin") == model_fingerprint:
        models.settle(name)
    else:
        old_metrics = None
        if models.exists(name):
            old_metrics = evaluate_holdout(
                examples, relationship, load_forest(models, relationship)
            )
        forest = train.train_on_subset(examples, relationship, settings)
        save_forest(
            models,
            relationship,
            forest,
            {
                "origin": model_fingerprint,
                "replaced": old_metrics and asdict(old_metrics),
            },
        )
    forests = {relationship: load_forest(models, relationship)}
    holdout_df = materialize(
        train.score_examples(examples.filter(F.col("subset") == "test"), forests)
    )
    # Examples outside the holdout set only contribute to row counts, so they do not need scoring.
    non_holdout_df = examples.filter(
        ~F.col("subset").eqNullSafe("test") & (F.col("relationship") == relationship)
    )
    evaluation_df = holdout_df.unionByName(
        non_holdout_df.select("relationship", "label", "subset"),
        allowMissingColumns=True,
    )
    (new_report,) = train.store_evaluation(evaluation_df, forests, models)
    saved_old_metrics = models.notes(name).get("replaced")
    return RetrainReport(
        saved_old_metrics and HoldoutMetrics(**saved_old_metrics), new_report
    )
