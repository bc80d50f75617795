"""Test that labelling and splitting candidate pairs shuffles only the few rows that need a join."""

from collections import Counter

import pytest

from kinweave.distributed import sieve, skew
from kinweave.distributed.scratch import materialize
from kinweave.operators.examples import split_by_family, build_training_examples
from kinweave.queries import examples as queries
from tests.builders import to_multiset, count_shuffled_rows


def test_unlabelled_candidates_are_not_shuffled(spark, no_broadcasts):
    candidates_df = materialize(
        spark.range(20_000).selectExpr(
            "string(id) AS from_id", "if(id = 0, NULL, 'x') AS to_id"
        )
    )
    positives_df = materialize(
        candidates_df.filter("from_id LIKE '%00'").selectExpr(
            "*", "'twins' AS relationship"
        )
    )
    actual = Counter()

    def collect_examples():
        actual.update(
            to_multiset(
                build_training_examples(
                    candidates_df, positives_df, ["twins", "mother"], []
                ).drop("to_id")
            )
        )

    assert count_shuffled_rows(spark, collect_examples) < 4000
    ids = list(map(str, range(20_000)))
    expected_twins = [
        ("twins", from_id, int(from_id.endswith("00"))) for from_id in ids
    ]
    assert actual == Counter(
        expected_twins + [("mother", from_id, 0) for from_id in ids]
    )


def test_split_by_family_does_not_shuffle_pairs(spark, no_broadcasts):
    pairs_df = spark.range(40_000).selectExpr(
        "string(id % 200) AS from_id", "string(id div 200) AS to_id", "0 AS label"
    )
    examples_df = materialize(pairs_df)
    families_df = spark.range(200).selectExpr(
        "string(id) AS id", "id div 4 AS family_id"
    )
    actual = Counter()
    assert (
        count_shuffled_rows(
            spark,
            lambda: actual.update(
                to_multiset(split_by_family(examples_df, families_df))
            ),
        )
        < 20_000
    )
    assert actual.total() == 40_000


@pytest.mark.parametrize("pages", [1, sieve.MAX_PAGES])
def test_split_by_family_is_exact_for_false_positive_unknown_and_duplicate_ids(
    spark, monkeypatch, pages
):
    id_exprs = ["string(nullif(id, 5)) AS from_id", "string(id * 7 % 2100) AS to_id"]
    examples_df = materialize(
        spark.range(2100).selectExpr(*id_exprs, "int(id % 2) AS label")
    )
    families_df = spark.range(2010).selectExpr(
        "string(id % 2000) AS id", "id div 3 AS family_id"
    )
    expected = to_multiset(split_by_family(examples_df, families_df))
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(sieve, "MAX_PAGES", pages)
    assert to_multiset(split_by_family(examples_df, families_df)) == expected


def test_candidates_are_not_recomputed_per_filter_branch_when_labels_exceed_broadcast_limit(
    spark, tiny_dir, monkeypatch
):
    expected = to_multiset(queries.feature_profile(spark, tiny_dir).drop("mean_value"))
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    profile_df = queries.feature_profile(spark, tiny_dir)
    assert (
        "collect_list"
        not in profile_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert to_multiset(profile_df.drop("mean_value")) == expected


@pytest.mark.parametrize("query", [queries.stratified_split, queries.dense_id_map])
def test_materializes_only_candidate_ids_when_no_features_are_returned(
    spark, tiny_dir, monkeypatch, query
):
    expected = to_multiset(query(spark, tiny_dir))
    materialized_columns = []
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(
        sieve,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    assert to_multiset(query(spark, tiny_dir)) == expected
    assert [columns for columns in materialized_columns if "from_id" in columns] == [
        ["from_id", "to_id"]
    ]
