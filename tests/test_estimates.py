"""Test that approximate queries stay within their documented error bounds."""

import numpy as np
import pytest

from kinweave.operators.estimates import estimate_score_distribution
from kinweave.queries import cleaning_sql, estimates, estimates_sql
from tests.builders import to_multiset, generate_records, make_records_df
from tests.sql_checks import run_sql


def test_approx_block_counts(spark, small_dir):
    exact = run_sql(estimates_sql.BLOCK_COUNTS, small_dir)
    merged = (
        estimates.approx_block_counts(spark, small_dir)
        .toPandas()
        .merge(exact, on=["key_kind", "entries"])
    )
    assert len(merged) == 3
    assert np.allclose(merged.block_estimate, merged.blocks, rtol=0.05)


def test_approx_frequent_values(spark, small_dir):
    total_rows = len(run_sql(cleaning_sql.NORMALIZED_RECORDS, small_dir))
    exact = (
        run_sql(estimates_sql.VALUE_COUNTS, small_dir)
        .set_index(["column_name", "cell"])
        .row_count
    )
    estimated = {
        row[:2]: row.row_estimate
        for row in estimates.approx_frequent_values(spark, small_dir).collect()
    }
    assert (
        set(exact[exact >= 0.005 * total_rows].index)
        <= estimated.keys()
        <= set(exact[exact >= 0.0025 * total_rows].index)
    )
    assert all(
        abs(estimate - exact[value]) <= 0.0025 * total_rows
        for value, estimate in estimated.items()
    )


def test_approx_feature_quantiles(spark, small_dir):
    exact = (
        run_sql(estimates_sql.NON_MISSING_FEATURE_VALUES, small_dir)
        .set_index("feature")
        .amounts
    )
    quantiles = estimates.approx_feature_quantiles(spark, small_dir).collect()
    assert len(quantiles) == 7 * 5
    for row in quantiles:
        values = exact[row.feature]
        assert row.value_count == len(values)
        assert row.estimate in values
        assert 100 * np.mean(values < row.estimate) <= row.percentile_no + 1
        assert 100 * np.mean(values <= row.estimate) >= row.percentile_no - 1


def test_approx_score_shares(spark, small_dir):
    exact = run_sql(estimates_sql.SCORE_COUNTS, small_dir).set_index("score").pairs
    shares = (
        estimates.approx_score_shares(spark, small_dir)
        .toPandas()
        .set_index("score")
        .sort_index()
    )
    assert set(shares.total_pairs) == {exact.sum()}
    assert shares.share_estimate.sum() == pytest.approx(1)
    exact_shares = exact.reindex(range(6), fill_value=0) / exact.sum()
    assert np.allclose(shares.share_estimate, exact_shares, rtol=0.02, atol=0.0005)


@pytest.mark.parametrize("count", [0, 1])
def test_score_distribution_is_zero_without_pairs(spark, count):
    assert set(
        to_multiset(
            estimate_score_distribution(make_records_df(spark, generate_records(count)))
        )
    ) == {(score, 0, 0) for score in range(6)}
