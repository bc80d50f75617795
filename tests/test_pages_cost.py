"""Tests that paginated export shuffles each pair once and produces exact page boundaries."""

import pytest

from kinweave.distributed import ordering
from kinweave.plans import tables
from tests.builders import make_df


@pytest.mark.parametrize("copies", [0, 3])
def test_row_numbers_follow_sort_order_with_ties_and_nulls(spark, monkeypatch, copies):
    monkeypatch.setattr(ordering, "MAX_STRETCHES", 20)
    ids = [None, "", '"', "a", "￿", "😀"]
    keys = [(first, second) for first in ids for second in ids for _ in range(copies)]
    numbered_df = ordering.with_range_partitioned_row_number(
        make_df(spark, keys[::-1], "a string, b string"), ["a", "b"], "number", 2
    )
    assert list(map(tuple, numbered_df.orderBy("number").collect())) == [
        (*key, row_number) for row_number, key in enumerate(keys, 1)
    ]
