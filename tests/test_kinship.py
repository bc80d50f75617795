"""Test label validation, derived relationships, deduplication, households and family trees on small synthetic families."""

import random
from collections import Counter
from datetime import date

import pytest

from kinweave.operators import grouping
from kinweave.operators.labels import find_label_conflicts, validate_labels
from kinweave.schemas import LABEL_SCHEMA
from tests.builders import AS_OF, to_multiset, make_labels_df, person, make_records_df

DECISION_SCHEMA = (
    f"{LABEL_SCHEMA}, subject_id string, probability double, related boolean"
)
FAMILY_MEMBERS = [
    "gran",
    "mum",
    "aunt",
    "dad",
    "uncle",
    "kid",
    "sis",
    "cousin",
    "loner",
]
LABELS = [
    ("gran", "mum", "mother"),
    ("gran", "aunt", "mother"),
    ("mum", "kid", "mother"),
    ("mum", "kid", "mother"),
    ("mum", "sis", "mother"),
    ("dad", "kid", "father"),
    ("aunt", "cousin", "mother"),
    ("uncle", "dad", "twins"),
    ("sis", "kid", "sibling"),
    ("0", "kid", "father"),
    ("0", "loner", "father"),
    ("loner", "loner", "partner"),
    ("loner", "kid", "Sibling"),
    (None, "kid", "father"),
]


def make_family_dfs(spark):
    return make_records_df(spark, map(person, FAMILY_MEMBERS)), make_labels_df(
        spark, LABELS
    )


def test_validate_labels(spark):
    validated_df = validate_labels(*make_family_dfs(spark))
    assert to_multiset(validated_df.groupBy("verdict").sum("copies")) == Counter(
        [
            ("ok", 9),
            ("unknown_person", 2),
            ("self_pair", 1),
            ("unknown_relationship", 1),
            ("missing_field", 1),
        ]
    )


def test_find_label_conflicts(spark):
    persons = [
        person("a", sex="F", dob=date(1990, 1, 1)),
        person("b", sex="M", dob=date(1990, 1, 1)),
        person("c", dob=date(1990, 1, 3)),
        person("d", dob=date(1990, 1, 2)),
        person("e"),
    ]
    expected = {
        ("a", "b", "father"): [
            "parent_sex",
            "parent_not_older",
            "several_parents",
            "mutual_parents",
        ],
        ("b", "a", "father"): ["parent_not_older", "mutual_parents"],
        ("a", "a", "father"): ["self_pair"],
        ("e", "b", "father"): ["several_parents", "mixed_relationships"],
        ("b", "e", "partner"): ["mixed_relationships"],
        ("a", "c", "twins"): ["twins_apart"],
        ("c", "d", "twins"): [],
        ("d", "c", "sibling"): [],
    }
    conflicts_df = find_label_conflicts(
        make_records_df(spark, persons), make_labels_df(spark, [*expected, *expected])
    )
    assert to_multiset(conflicts_df) == Counter(
        (*label, conflict)
        for label, conflicts in expected.items()
        for conflict in conflicts
    )


def test_duplicate_detection_requires_valid_ssn(spark):
    # These SSNs are synthetic.
    ssn_by_id = {
        "10": "900000001",
        "9": "900000001",
        "3": "999999999",
        "4": "999999999",
        "5": "9001",
        "6": "9001",
    }
    persons = [
        person(person_id, ssn=ssn, sex="F", dob=date(1990, 1, 1))
        for person_id, ssn in ssn_by_id.items()
    ]
    persons.append(person("child", ssn="900000001", sex="F", dob=date(2015, 1, 1)))
    assert to_multiset(
        grouping.find_duplicate_persons(make_records_df(spark, persons))
    ) == Counter([("10", "10", 2, None), ("9", "10", 2, 3.0)])


def test_merges_duplicates_by_majority_vote(spark):
    shared_fields = {"ssn": "900000001", "sex": "F", "dob": date(1990, 1, 1)}
    persons = [
        person("3", last_name="PFELL", city="", zip="2", **shared_fields),
        person("2", last_name="PFELL", city="", zip="1", state="", **shared_fields),
        person("1", last_name="PFEL", city="VELM", **shared_fields),
        person("other", city=""),
    ]
    merged = (
        grouping.merge_duplicates(make_records_df(spark, persons))
        .orderBy("id")
        .collect()
    )
    assert [row.asDict() for row in merged] == [
        person(
            "1",
            last_name="PFELL",
            city="VELM",
            zip="1",
            record_count=3,
            **shared_fields,
        ),
        person("other", city="", record_count=1),
    ]


def test_profile_households(spark):
    shared_address = {"zip": "00417", "address": "1ELMROW"}
    persons = [
        person("a", last_name="PFELL", dob=date(2006, 1, 1), **shared_address),
        person("b", last_name="PFELL", dob=date(2006, 1, 2), **shared_address),
        person("c", last_name="", **shared_address),
        person("d", zip="00417", address=""),
        person("e", zip="00417", address=""),
    ]
    labels = [
        ("a", "b", "sibling"),
        ("b", "a", "twins"),
        ("c", "c", "partner"),
        ("c", "d", "partner"),
    ]
    profile_df = grouping.profile_households(
        make_records_df(spark, persons), make_labels_df(spark, labels), AS_OF
    )
    assert to_multiset(profile_df) == Counter([("00417", "1ELMROW", 3, 1, 1, 2)])
