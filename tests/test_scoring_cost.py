"""Tests that training and scoring use all cores and avoid recomputation."""

import pytest
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.operators import forest
from kinweave.plans import retrain
from kinweave.schemas import FEATURES
from kinweave.settings import ForestSettings

STUMP_FOREST_SETTINGS = ForestSettings(2, 4, 2, max_depth=1)


def generate_random_examples(spark, num_rows: int):
    base_exprs = [
        "'sibling' AS relationship",
        "string(id) AS from_id",
        "'x' AS to_id",
        "int(id % 2) AS label",
    ]
    df = spark.range(0, num_rows, 1, 1).selectExpr(
        *base_exprs, "if(id % 10 < 3, 'test', 'train') AS subset"
    )
    return df.withColumns({name: F.rand(seed) for seed, name in enumerate(FEATURES)})


@pytest.fixture(scope="module")
def stumps(spark):
    return forest.train_forest(
        materialize(generate_random_examples(spark, 100)), STUMP_FOREST_SETTINGS
    )


@pytest.fixture
def rows_walked(spark, monkeypatch):
    scored_row_count = spark.sparkContext.accumulator(0)
    original_walk_trees = forest.walk_trees
    monkeypatch.setattr(
        forest,
        "walk_trees",
        lambda features, trees: scored_row_count.add(len(features))
        or original_walk_trees(features, trees),
    )
    return scored_row_count


def test_retraining_scores_only_holdout_but_counts_all_examples(
    spark, namespace, rows_walked
):
    metrics = retrain.replace_model(
        materialize(generate_random_examples(spark, 100)),
        namespace,
        "sibling",
        STUMP_FOREST_SETTINGS,
    ).new
    assert (
        metrics.positives,
        metrics.negatives,
        metrics.train_rows,
        metrics.test_rows,
        rows_walked.value,
    ) == (50, 50, 70, 30, 30)
