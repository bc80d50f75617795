"""Tests for the streaming jobs with late and duplicate change events, restarts and mid-batch failures."""

from collections import Counter
from datetime import date

import pytest
from kinweave.streaming.live_table import LiveTable
from tests.builders import to_multiset, make_change, make_df, person

REGISTRY = [person(name, last_name="PFELL", state="QB") for name in "abcd"]
NAME_CHANGE = make_change(1, "a", hour=5, last_name="Quib")
MICRO_BATCHES = [
    [
        NAME_CHANGE,
        NAME_CHANGE,
        make_change(2, "b", hour=5, kind="delete"),
        make_change(3, None, last_name="Pfell"),
    ],
    [
        NAME_CHANGE,
        make_change(4, "a", hour=1, delay=700, last_name="Pfell"),
        make_change(5, "b", hour=1, delay=24, last_name="Pfell"),
        make_change(6, "e", hour=30, last_name="Quib", dob="1980-03-02"),
        make_change(7, "c", hour=30, last_name="Unknown"),
    ],
]


def test_live_table_reads_are_consistent_before_and_after_snapshot(spark, namespace):
    def make_versioned_df(*rows):
        return make_df(spark, rows, "key string, version int")

    table = LiveTable(namespace, "table", "key", ["version"], snapshot_every=2)
    table.initialize(make_versioned_df(("a", 0), ("b", 0)))
    table.merge(0, make_versioned_df(("a", 5)))
    table.merge(1, make_versioned_df(("a", 3), ("c", 1)))
    assert to_multiset(
        table.look_up(make_versioned_df(("a", 0), ("c", 0)), before=1)
    ) == Counter([("a", 5)])
    table.merge(1, make_versioned_df(("a", 3), ("c", 1)))
    assert to_multiset(table.read()) == Counter([("a", 5), ("b", 0), ("c", 1)])
    table.merge(2, make_versioned_df(("b", 2)))
    assert to_multiset(table.read()) == Counter([("a", 5), ("b", 2), ("c", 1)])
    assert all("/00000002-" in path for path in table.read().inputFiles())
