"""Tests for Soundex codes, features and candidate pairs against brute-force reference implementations."""

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from kinweave.distributed import skew
from kinweave.functions.comparison import age_difference, normalized_edit_distance
from kinweave.functions.phonetic import sound_code
from kinweave.operators import pairs
from kinweave.operators.blocking import explode_block_entries
from kinweave.operators.labels import compute_score_breakdown
from kinweave.operators.windows import window_pair_count
from kinweave.settings import ComparisonSettings, TextRange
from tests import brute_force
from tests.builders import (
    NARROW_WINDOW_SETTINGS,
    SETTINGS,
    to_multiset,
    generate_records,
    make_df,
    make_labels_df,
    person,
    make_records_df,
)

RECORDS = generate_records(160)


def test_soundex_codes(spark):
    expected = {
        "PFISTER": "P123",
        "ASHCRAFT": "A226",
        "TYMCZAK": "T522",
        "LLOYD": "L430",
        "SCHMIDT": "S253",
        "Smith": "S000",
        "A1B1B": "A110",
        "😀B😀B\nB": "😀111",
        "": None,
        None: None,
    }
    names_df = make_df(spark, [(name,) for name in expected], "name string")
    assert (
        dict(names_df.select("name", sound_code(F.col("name"))).collect()) == expected
    )


def test_edit_distances(spark):
    expected = [
        (None, None, -1.0),
        (None, "A", 100.0),
        ("", None, 100.0),
        ("", "", 1.0),
        ("", "AB", 1.0),
        ("AB", "AB", 0.0),
        ("KITTEN", "SITTING", 3 / 7),
        ("😀é", "😁é", 0.5),
        ("A" * 1400, "A" * 1399 + "B", 1 / 1400),
    ]
    strings_df = make_df(spark, [row[:2] for row in expected], "a string, b string")
    assert to_multiset(
        strings_df.select("*", normalized_edit_distance(F.col("a"), F.col("b")))
    ) == Counter(expected)


def test_age_differences(spark):
    expected = [
        (date(1980, 1, 1), date(1950, 1, 1), 10957 / 36525),
        (date(1950, 1, 1), date(1980, 1, 1), -10957 / 36525),
        (date(2050, 1, 1), date(1900, 1, 1), 1.0),
        (date(1900, 1, 1), date(2050, 1, 1), -1.0),
        (None, None, 10.0),
        (None, date(1950, 1, 1), 100.0),
    ]
    dates_df = make_df(spark, [row[:2] for row in expected], "a date, b date")
    assert to_multiset(
        dates_df.select("*", age_difference(F.col("a"), F.col("b")))
    ) == Counter(expected)


def test_score_breakdown_at_threshold_boundaries(spark):
    base_dob = date(1950, 1, 1)
    records = [
        person("a", last_name="ABCD", dob=base_dob),
        person("b", last_name="ABXY", dob=base_dob + timedelta(20_088)),
        person("c", last_name="AXYZ", dob=base_dob + timedelta(20_089)),
        person("d"),
    ]
    labels = [
        ("a", "b", None),
        ("a", "b", "other"),
        ("c", "a", "twins"),
        ("d", "d", "twins"),
        ("a", "absent", "twins"),
    ]
    assert to_multiset(
        compute_score_breakdown(
            make_records_df(spark, records), make_labels_df(spark, labels)
        )
    ) == Counter(
        [
            ("a", "b", 1, 1, 1, 0, 0, 3.0),
            ("c", "a", 0, 1, 0, 0, 0, 1.0),
            ("d", "d", 1, 1, 0, 0, 0, 2.0),
        ]
    )


def test_block_entries(spark):
    expected = [
        (record["id"], *entry)
        for record in RECORDS
        for entry in brute_force.get_block_entries(record)
    ]
    assert to_multiset(
        explode_block_entries(make_records_df(spark, RECORDS))
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("window_size", "overlap"), [(6, 3), (7, 5), (5, 0), (4, -2), (1, 0), (100, 50)]
)
def test_blocked_pairs(spark, window_size, overlap):
    settings = replace(NARROW_WINDOW_SETTINGS, window_size=window_size, overlap=overlap)
    pairs_df = pairs.compare_blocked(make_records_df(spark, RECORDS), settings)
    assert to_multiset(pairs_df) == Counter(
        brute_force.blocked_pairs(RECORDS, settings)
    )


def test_drops_oversized_blocks_beyond_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    settings = replace(NARROW_WINDOW_SETTINGS, max_block_size=12)
    assert sum(len(block) > 12 for block in brute_force.blocks(RECORDS).values()) > 1
    pairs_df = pairs.compare_blocked(make_records_df(spark, RECORDS), settings)
    assert to_multiset(pairs_df) == Counter(
        brute_force.blocked_pairs(RECORDS, settings)
    )


def test_blocked_pairs_filtered_by_block_key_range(spark):
    pairs_df = pairs.compare_blocked(
        make_records_df(spark, RECORDS),
        NARROW_WINDOW_SETTINGS,
        block_keys=TextRange("A_9", "N_P2"),
    )
    assert to_multiset(pairs_df) == Counter(
        brute_force.blocked_pairs(
            RECORDS, NARROW_WINDOW_SETTINGS, lambda key: "A_9" <= key <= "N_P2"
        )
    )


def test_canonical_pairs(spark):
    settings = replace(NARROW_WINDOW_SETTINGS, max_block_size=500, window_size=20)
    records_by_id = {record["id"]: record for record in RECORDS}
    direction_counts = Counter(
        tuple(sorted(row[:2])) for row in brute_force.blocked_pairs(RECORDS, settings)
    )
    assert set(direction_counts.values()) == {1, 2}
    expected = [
        (
            a,
            b,
            count,
            *brute_force.build_pair_row(records_by_id[a], records_by_id[b], settings)[
                2:
            ],
        )
        for (a, b), count in direction_counts.items()
    ]
    assert to_multiset(
        pairs.compare_canonical(make_records_df(spark, RECORDS), settings)
    ) == Counter(expected)


def test_exhaustive_pairs_filtered_by_id_range(spark):
    pairs_df = pairs.compare_exhaustive(
        make_records_df(spark, RECORDS), SETTINGS, from_ids=TextRange("2", "K-3")
    )
    assert to_multiset(pairs_df) == Counter(
        row
        for row in brute_force.all_pairs(RECORDS, SETTINGS)
        if "2" <= row[0] <= "K-3"
    )


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [(40, brute_force.all_pairs), (39, brute_force.blocked_pairs)],
)
def test_size_threshold_selects_comparison_strategy(spark, threshold, expected):
    settings = replace(SETTINGS, size_threshold=threshold)
    assert to_multiset(
        pairs.compare(make_records_df(spark, RECORDS[:40]), settings)
    ) == Counter(expected(RECORDS[:40], settings))


@pytest.mark.parametrize("count", [0, 3])
def test_returns_no_pairs_without_eligible_blocks(spark, count):
    assert (
        pairs.compare_blocked(make_records_df(spark, RECORDS[:count]), SETTINGS).count()
        == 0
    )


def test_window_pair_count_matches_brute_force(spark):
    def count_pairs_brute_force(block_size: int, window_size: int, overlap: int) -> int:
        starts = range(0, block_size, window_size - overlap)
        return len(
            {
                pair
                for start in starts
                for pair in combinations(
                    range(start, min(start + window_size, block_size)), 2
                )
            }
        )

    cases = [
        case
        for case in product(range(30), range(1, 10), range(-3, 9))
        if case[2] < case[1]
    ]
    counts_df = make_df(spark, cases, "size bigint, window int, overlap int").select(
        "*", window_pair_count(F.col("size"), F.col("window"), F.col("overlap"))
    )
    assert to_multiset(counts_df) == Counter(
        (*case, count_pairs_brute_force(*case)) for case in cases
    )


@pytest.mark.parametrize(
    "wrong",
    [{"overlap": 100}, {"window_size": 0, "overlap": -1}, {"size_threshold": -1}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        ComparisonSettings(**wrong)
