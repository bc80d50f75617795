"""Tests that top-k candidate lists are truncated before the shuffle and still report the total candidate count."""

from collections import Counter
from itertools import combinations

from kinweave.distributed.scratch import materialize
from kinweave.operators.grouping import get_top_candidates
from tests.builders import to_multiset, make_df, count_shuffled_rows


def test_top_candidates_are_exact_across_batches_and_shuffle_few_rows(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2000"})
    ids = [*map(str, range(97)), "é", "\uffff", "😀"]
    rows = [
        (a, b, float(index % 4)) for index, (a, b) in enumerate(combinations(ids, 2))
    ]
    pairs_df = make_df(
        spark, rows, "from_id string, to_id string, similarity_score double"
    )
    actual = Counter()
    top_candidates_df = get_top_candidates(materialize(pairs_df.repartition(2)))
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: actual.update(to_multiset(top_candidates_df))
        )
        < len(rows)
    )
    expected = []
    for person_id in ids:
        top_candidates = sorted(
            (-score, b if a == person_id else a)
            for a, b, score in rows
            if person_id in (a, b)
        )[:5]
        expected += [
            (person_id, rank, candidate_id, -negated_score, 99)
            for rank, (negated_score, candidate_id) in enumerate(top_candidates, 1)
        ]
    assert actual == Counter(expected)
