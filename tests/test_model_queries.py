"""Tests that the random forest queries return exactly the expected pairs and generalize to unseen persons."""

from contextvars import Context
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from kinweave.plans import train
from kinweave.queries import (
    comparison_sql,
    examples,
    examples_sql,
    families_sql,
)
from kinweave.queries.inputs import load_training_records
from kinweave.queries.pair_rules_sql import KNOWN_LABELS
from tests.sql_checks import run_sql

PAIR_COLUMNS = ["from_id", "to_id"]


@pytest.fixture(scope="module", autouse=True)
def share_forests():
    """Cache trained forests by examples and settings, which is safe because training is deterministic."""
    train_on_subset = train.train_on_subset
    forest_cache = {}

    def cached_train(examples_df, relationship, settings):
        relationship_df = examples_df.where(f"relationship = '{relationship}'")
        cache_key = (
            settings,
            relationship_df.selectExpr("bit_xor(xxhash64(*))").first()[0],
        )
        if cache_key not in forest_cache:
            # Train in a separate context so that the forest's nodes outlive the calling job.
            forest_cache[cache_key] = Context().run(
                train_on_subset, examples_df, relationship, settings
            )
        return forest_cache[cache_key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(train, "train_on_subset", cached_train)
        patch.setattr("kinweave.queries.forests.train_on_subset", cached_train)
        yield


@pytest.fixture(scope="module")
def candidates(small_dir) -> pd.DataFrame:
    return run_sql(comparison_sql.BLOCKED_PAIRS, small_dir)


@pytest.fixture(scope="module")
def known(small_dir) -> pd.DataFrame:
    return run_sql(KNOWN_LABELS, small_dir)


def keys(df: pd.DataFrame, columns=PAIR_COLUMNS) -> list[tuple]:
    return list(df[columns].itertuples(index=False, name=None))


def to_unordered_pairs(df: pd.DataFrame, columns=PAIR_COLUMNS) -> set[tuple]:
    return {tuple(sorted(pair)) for pair in keys(df, columns)}


def rank_auc(is_positive, scores: pd.Series) -> float:
    num_positives = np.sum(is_positive)
    return (scores.rank()[is_positive].mean() - (num_positives + 1) / 2) / (
        len(scores) - num_positives
    )


def assert_predictions(
    predictions_df: pd.DataFrame,
    pairs_df: pd.DataFrame,
    relationship: str,
    key_columns=PAIR_COLUMNS,
) -> pd.Series:
    probability = predictions_df[f"predicted_probability_{relationship}"]
    assert sorted(keys(predictions_df, key_columns)) == sorted(
        keys(pairs_df, key_columns)
    )
    assert probability.between(0, 1).all()
    assert (predictions_df[f"relationship_{relationship}"] == (probability > 0.5)).all()
    return probability


def assert_finds_relatives(
    predictions_df: pd.DataFrame,
    pairs_df: pd.DataFrame,
    labels_df: pd.DataFrame,
    relationship: str,
) -> None:
    positive_pairs = set(keys(labels_df[labels_df.relationship == relationship]))
    assert (
        rank_auc(
            [pair in positive_pairs for pair in keys(predictions_df)],
            assert_predictions(predictions_df, pairs_df, relationship),
        )
        >= 0.82
    )


def assert_obvious_siblings_score_higher(
    predictions_df: pd.DataFrame, pairs_df: pd.DataFrame, key_columns: list[str]
) -> None:
    assert_predictions(predictions_df, pairs_df, "sibling", key_columns)
    joined_df = predictions_df.merge(pairs_df, on=key_columns)
    is_obvious_sibling = (
        (joined_df.edit_dist_ln == 0)
        & (joined_df.edit_dist_phone_num == 0)
        & joined_df.age_diff.abs().between(0.01, 0.1)
    )
    mean_probabilities = joined_df.predicted_probability_sibling.groupby(
        is_obvious_sibling
    ).mean()
    assert mean_probabilities[True] >= 3 * mean_probabilities[False]


def assert_stratified_split(df: pd.DataFrame) -> None:
    assert not df.duplicated(PAIR_COLUMNS).any()
    for _, stratum_df in df.groupby("label"):
        assert abs((stratum_df.subset == "test").sum() - 0.3 * len(stratum_df)) <= 1


def assert_holdout_auc(predictions_df: pd.DataFrame) -> None:
    holdout_df = predictions_df[predictions_df.subset == "test"]
    assert_stratified_split(predictions_df)
    assert (predictions_df.predicted == (predictions_df.probability > 0.5)).all()
    assert rank_auc(holdout_df.label == 1, holdout_df.probability) >= 0.9


def test_stratified_split(spark, small_dir):
    split_df = examples.stratified_split(spark, small_dir).toPandas()
    columns = [*PAIR_COLUMNS, "label"]
    assert_stratified_split(split_df)
    assert set(keys(split_df, columns)) == set(
        keys(run_sql(examples_sql.SIBLING_TRAINING_SET, small_dir), columns)
    )


def test_family_split(spark, small_dir):
    split_df = examples.family_split(spark, small_dir).toPandas()
    family_by_person = (
        run_sql(families_sql.FAMILIES, small_dir).set_index("id").family_id
    )
    families_by_subset = {
        subset: set(family_by_person[pairs_df[PAIR_COLUMNS].stack()])
        for subset, pairs_df in split_df.groupby("subset")
    }
    assert sorted(keys(split_df)) == sorted(
        keys(run_sql(examples_sql.SIBLING_TRAINING_SET, small_dir))
    )
    assert not families_by_subset["train"] & families_by_subset["test"]
    assert dict(
        split_df[split_df.label == 1].subset.value_counts(normalize=True)
    ) == pytest.approx({"train": 0.7, "test": 0.3}, abs=0.1)
    for subset_df in (
        split_df[split_df.subset == "train"],
        split_df[split_df.subset == "test"],
    ):
        assert (
            subset_df.label * subset_df.weight
        ).sum() / subset_df.weight.sum() == pytest.approx(split_df.label.mean())


def build_labelled_pairs(
    small_dir: str, records: list[dict], relationship: str, candidate_pairs: set[tuple]
) -> list[tuple]:
    """Return the union of the candidate pairs and the training records' known positive pairs, with binary labels."""
    ids = {record["id"] for record in records}
    labels_df = pd.read_parquet(f"{small_dir}/train_labels.parquet")
    positive_pairs = {
        pair
        for pair in keys(labels_df[labels_df.relationship == relationship])
        if ids.issuperset(pair)
    }
    return sorted(
        (*pair, int(pair in positive_pairs))
        for pair in positive_pairs | candidate_pairs
    )


@pytest.fixture(scope="module")
def training_records(spark, small_dir) -> list[dict]:
    return [row.asDict() for row in load_training_records(spark, small_dir).collect()]
