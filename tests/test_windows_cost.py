"""Tests that pair generation and record linkage shuffle each block entry once."""

from collections import Counter
from dataclasses import replace

import pytest

from kinweave.distributed.scratch import materialize
from kinweave.operators import windows
from kinweave.operators.pairs import compare_blocked
from tests.builders import (
    NARROW_WINDOW_SETTINGS,
    to_multiset,
    generate_records,
    make_records_df,
    count_shuffled_rows,
)


@pytest.mark.parametrize("overlap", [-2, 0, 3, 5])
def test_overlapping_windows_shuffle_each_entry_once(spark, overlap):
    settings = replace(NARROW_WINDOW_SETTINGS, overlap=overlap)
    actual = Counter()
    ranked_df = materialize(
        spark.range(1, 301).selectExpr("'N_1' AS block_key", "id AS rank")
    )
    pairs_df = windows.pair_within_windows(ranked_df, settings, []).select(
        "from_rank", "to_rank"
    )
    assert (
        count_shuffled_rows(spark, lambda: actual.update(to_multiset(pairs_df))) < 400
    )
    window_ranges = [
        range(start, min(start + 6, 301))
        for start in range(1, 301, settings.window_step)
    ]
    assert actual == Counter(
        {(a, b) for ranks in window_ranges for a in ranks for b in ranks if a < b}
    )


def test_partition_count_scales_with_record_count(spark, monkeypatch):
    records_df = make_records_df(spark, generate_records(160))
    expected = to_multiset(compare_blocked(records_df, NARROW_WINDOW_SETTINGS))
    monkeypatch.setattr(windows, "RECORDS_PER_TASK", 2)
    pairs_df = compare_blocked(records_df, NARROW_WINDOW_SETTINGS)
    assert pairs_df.rdd.getNumPartitions() >= 80 and to_multiset(pairs_df) == expected
