"""Test spelling variant grouping against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.llm import spelling
from kinweave.llm.spelling import choose_pivots, group_variants, extract_words
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)


def is_within_one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y),
        min(len(a), len(b)),
    )
    return a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]


def brute_force_variants(
    counts: Counter, min_length: int = 5, min_count: int = 3
) -> set[tuple]:
    words = sorted(
        word
        for word, n in counts.items()
        if word and n >= min_count and len(word) >= min_length
    )
    neighbors = {
        word: [other for other in words if is_within_one_edit(word, other)]
        for word in words
    }
    top_neighbors = {
        word: max(others, key=counts.get)
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: other
        for word, other in top_neighbors.items()
        if counts[other] >= 2 * counts[word]
    }
    correction_counts = {
        word: counts[correction] for word, correction in corrections.items()
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return {
        (
            word,
            corrections.get(word),
            find_root(word),
            counts[word],
            len(neighbors[word]),
            correction_counts.get(word),
        )
        for word in words
    }


def make_occurrences_df(spark, counts: Counter):
    counts_df = spark.createDataFrame(
        list(counts.items()), "word string, n int"
    ).coalesce(3)
    return with_clashing_columns(
        counts_df.withColumn("n", F.explode(F.sequence(F.lit(1), "n")))
    )


def test_pivots_are_the_cheapest_disjoint_bigrams():
    rng = np.random.default_rng(0)
    positions = np.array([rng.permutation(6)[:3] for _ in range(200)])
    costs = rng.random(positions.shape)
    for row_positions, row_costs, pivots in zip(
        positions, costs, choose_pivots(positions, costs), strict=True
    ):
        cost_by_position = dict(zip(row_positions, row_costs, strict=True))
        disjoint_pairs = [
            pair
            for pair in itertools.combinations(sorted(row_positions), 2)
            if pair[1] >= pair[0] + 2
        ]
        assert tuple(pivots) == min(
            disjoint_pairs,
            key=lambda pair: cost_by_position[pair[0]] + cost_by_position[pair[1]],
        )


@pytest.mark.parametrize(("comparisons", "min_length"), [(24, 5), (1, 4)])
def test_variants_match_brute_force(spark, monkeypatch, comparisons, min_length):
    monkeypatch.setattr(spelling, "COMPARISONS_PER_ENTRY", comparisons)
    rng, counts = random.Random(min_length), Counter()
    for alphabet in ("ab", "aéc😀"):
        for _ in range(700):
            counts["".join(rng.choices(alphabet, k=rng.randint(3, 9)))] += rng.choice(
                [1, 3, 3, 6, 13, 40]
            )
    counts += {
        None: 5,
        "": 5,
        "x" * 3000: 3,
        "x" * 3001: 6,
        "x" * 1500 + "y" + "x" * 1499: 3,
    }
    # Add a transitive chain of corrections and two neighbors with tied counts.
    counts += {"q" * (5 + step): 3 << step for step in range(7)} | {
        "zzzzm": 3,
        "zzzzk": 9,
        "zzzzl": 9,
    }
    actual = group_variants(make_occurrences_df(spark, counts), min_length).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_variants(counts, min_length)
    )


def test_comparison_count_scales_subquadratically_with_vocabulary_size(spark):
    def count_comparisons_per_word(size: int) -> float:
        rng = random.Random(size)
        words = {"".join(rng.choices("abc", k=14)) for _ in range(size)}
        vocabulary_df = materialize(
            spark.createDataFrame([(word, 3) for word in words], "word string, n long")
        )
        buckets = spelling._split_oversized_buckets(
            spelling._build_index_entries(vocabulary_df)
        ).groupBy("bucket")
        comparisons_df = buckets.agg(
            (
                F.count_if("is_pivot")
                * F.count_if(F.col("length") == F.col("sought_length"))
            ).alias("n")
        )
        return comparisons_df.agg(F.sum("n")).first()[0] / size

    assert count_comparisons_per_word(40_000) < 2 * count_comparisons_per_word(5_000)


def test_extract_words_splits_on_non_letters(spark):
    actual = extract_words(
        make_documents_df(spark, [(1, "ÉTÉ d'Or-2x ×Ÿz"), (1, "x")])
    ).collect()
    assert Counter(row.word for row in actual) == Counter(
        ["ÉtÉ", "d", "or", "x", "×", "z", "x"]
    )


def test_handles_edge_case_and_empty_corpora(spark):
    words_df = extract_words(make_documents_df(spark, make_edge_case_rows()))
    counts = Counter(
        word
        for row in make_edge_case_rows()
        for word in (row[1] or "").split()
        if word.isalpha()
    )
    actual = group_variants(words_df, min_length=8, min_count=4).collect()
    assert actual and set(map(tuple, actual)) == brute_force_variants(counts, 8, 4)
    assert group_variants(extract_words(make_documents_df(spark, []))).isEmpty()
