"""Test external record linkage, registry search and fuzzy name matching."""

import random
from collections import Counter
from itertools import combinations

import pytest

from kinweave.distributed import skew
from kinweave.operators.search import search_registry
from kinweave.operators.similar_names import find_similar_names
from tests import brute_force
from tests.builders import (
    to_multiset,
    generate_records,
    make_df,
    person,
    make_records_df,
)

REGISTRY = generate_records(160)
EXTERNAL_RECORDS = [*generate_records(30, seed=2), person("bare")]


@pytest.mark.parametrize(
    ("size", "limit", "broadcast"),
    [(160, 3, 9999), (160, 10, 9999), (160, 10, 0), (4, 10, 9999)],
)
def test_search_matches_brute_force(spark, monkeypatch, size, limit, broadcast):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast)
    expected = []
    for query in EXTERNAL_RECORDS:
        matches = [
            (
                candidate["id"],
                brute_force.score(query, candidate),
                brute_force.normalized_edit_distance(
                    query["address"], candidate["address"]
                ),
            )
            for candidate in REGISTRY[:size]
        ]
        matches.sort(
            key=lambda match: (-match[1], 100 if match[2] == -1 else match[2], match[0])
        )
        expected += [
            (query["id"], rank, *match) for rank, match in enumerate(matches[:limit], 1)
        ]
    result_df = search_registry(
        make_records_df(spark, EXTERNAL_RECORDS),
        make_records_df(spark, REGISTRY[:size]),
        limit,
    )
    assert to_multiset(result_df) == Counter(expected)


def test_similar_names_match_brute_force_across_lengths(spark):
    # Generate synthetic names with random typos.
    rng = random.Random(5)
    names = set()
    for length in [*range(3, 27), 41, 60]:
        original = rng.choices("ABC é😀", k=length)
        names.add("".join(original))
        for _ in range(9):
            variant = list(original)
            for _ in range(rng.randint(1, length // 5 + 1)):
                position = rng.randrange(len(variant) + 1)
                variant[position : position + rng.randint(0, 1)] = rng.choices(
                    "ABX", k=rng.randint(0, 1)
                )
            names.add("".join(variant))
    expected = [
        (a, b, brute_force.normalized_edit_distance(a, b))
        for a, b in combinations(sorted(names), 2)
        if 5 * abs(len(a) - len(b)) <= max(len(a), len(b))
        and 5 * brute_force.levenshtein(a, b) <= max(len(a), len(b))
    ]
    assert len(expected) > 200
    assert to_multiset(
        find_similar_names(make_df(spark, [(name,) for name in names], "name string"))
    ) == Counter(expected)
