"""Test that batched comparison merges pairs without shuffling them."""

from collections import Counter

from kinweave.plans import tables
from kinweave.plans.compare_batches import compare_in_batches
from kinweave.schemas import PAIR_COLUMNS
from tests import brute_force
from tests.builders import (
    SETTINGS,
    to_multiset,
    person,
    make_records_df,
    count_shuffled_rows,
)


def test_batches_with_overlapping_prefixes_do_not_shuffle_pairs(
    spark, namespace, no_broadcasts
):
    records = [
        person(str(i), last_name="QUIB", address="1ELMST", zip="12345")
        for i in range(100)
    ]
    namespace.replace(tables.RECORDS, make_records_df(spark, records))
    reports = []
    shuffled_row_count = count_shuffled_rows(
        spark,
        lambda: reports.extend(
            compare_in_batches(namespace, SETTINGS, ["A_1", "N", ""])
        ),
    )
    assert [(report.offered, report.inserted) for report in reports] == [
        (4950, 4950),
        (4950, 0),
        (4950, 0),
    ]
    stored_pairs_df = namespace.read(tables.PAIRS).select(*PAIR_COLUMNS)
    assert to_multiset(stored_pairs_df) == Counter(
        brute_force.blocked_pairs(records, SETTINGS)
    )
    assert shuffled_row_count < 4950
