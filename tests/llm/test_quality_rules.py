"""Tests for quality rules: counts against pure Python, the risk bound against exact fractions, and its guarantee."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.llm import quality_rules, words
from kinweave.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    compute_text_stats,
    rate_upper_bound,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def compute_expected_counts(text: str | None) -> tuple:
    """Return the five basic counts and whether the text fails the fixed rules."""
    tokens = re.findall(words.WORD_PATTERN, text or "")
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [
        line for line in (text or "").split("\n") if re.search(words.WORD_PATTERN, line)
    ]
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def generate_junk_text(seed: int, lang: str) -> str:
    """Generate one of three kinds of low-quality text, all of which pass the fixed rules."""
    text = generate_text(seed, 80, lang)
    return [text.upper(), text.replace(" ", "$$$ "), text.replace(" ", " | ")][seed % 3]


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    parts = [
        "a",
        "A",
        "b",
        "é",
        "#",
        "<|>",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        "\xa0",
        "😀",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(150))))
        for doc_id in range(300)
    ]
    rows += [
        (400, "a a a a"),
        (401, "a b c"),
        (402, "a b c"),
        (403, "x y\nx y\n\n\nx y \n \n "),
        *make_edge_case_rows(),
    ]
    stats = compute_text_stats(make_documents_df(spark, rows), F.col("lang"))
    actual = stats.select(
        "doc_id", *quality_rules.COUNT_COLUMNS[:5], "base_failed"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (row[0], *compute_expected_counts(row[1])) for row in rows
    )


def test_additional_counts():
    counts = quality_rules._compute_block_counts(
        pa.array(["ÉTÉ I 12 | été été NO!\n\nx", "", "12"])
    )
    assert [column.tolist() for column in counts[5:]] == [
        [2, 0, 1],
        [2, 0, 0],
        [2, 0, 1],
        [2, 0, 1],
    ]


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 1), (0, 59), (3, 200), (99, 100), (400, 1500)]
)
def test_binomial_tail_at_upper_bound_equals_error_probability(failures, trials):
    rate = Fraction(rate_upper_bound(failures, trials, 0.01)).limit_denominator(10**13)
    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert float(tail) == pytest.approx(0.01, rel=1e-6)


def test_upper_bound_is_one_without_successes():
    assert rate_upper_bound(0, 0, 0.05) == rate_upper_bound(7, 7, 0.05) == 1


def test_false_certification_rate_is_within_error_probability():
    # Every tolerance step has bad texts, so the strictest certified step is always selected.
    num_steps = len(quality_rules.TOLERANCES)
    rng = np.random.default_rng(0)
    true_rates = np.linspace(0.004, 0.1, num_steps)
    too_strict = []
    for _ in range(200):
        good_counts = rng.multinomial(400, np.diff([0, *true_rates, 1]))
        step_counts = pa.table(
            {
                "key": [0] * (num_steps + 1),
                "passed": range(num_steps + 1),
                "good": good_counts,
                "bad": good_counts + 1,
            }
        )
        selected = quality_rules._select_tolerance_step(step_counts, 0.05, 0.1)[
            "tolerance"
        ].to_pylist()
        too_strict += [
            true_rates[quality_rules.TOLERANCES.index(tolerance)] > 0.05
            for tolerance in selected
        ]
    assert len(too_strict) > 190 and 0 < sum(too_strict) <= 20


def test_cutoffs_are_calibrated_per_stratum_with_enough_labels(spark):
    # Uppercase text is normal in the null stratum. Stratum "few" has too few labels because duplicates count only once.
    rows = [(n, generate_text(n, 80), "aa", "web") for n in range(200)]
    rows += [
        (200 + n, generate_text(n, 80, "bb").upper(), None, "web") for n in range(200)
    ]
    rows += [(400 + n, generate_text(n % 30, 80), "few", "web") for n in range(200)]
    rows += [
        (1000 + n, generate_junk_text(n, "aa"), "aa", "web") for n in range(30)
    ] + [(1100, generate_junk_text(1, "aa"), "few", "web")]
    labels = [(row[0], int(row[0] < 1000)) for row in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
        (77_777, 0),
    ]
    rows += [
        (2000 + n, generate_junk_text(100 + n, "aa"), "aa", "web") for n in range(9)
    ] + make_edge_case_rows()
    stats = materialize(
        compute_text_stats(make_documents_df(spark, rows), F.col("lang"))
    )
    cutoffs = calibrate_cutoffs(stats, spark.createDataFrame(labels, LABEL_SCHEMA))
    calibrations = {row.stratum: row for row in cutoffs.collect()}
    assert calibrations.keys() == {"aa", None}
    for row in calibrations.values():
        assert row.risk_bound == pytest.approx(
            rate_upper_bound(row.good_rejected, row.good_texts, 0.05 / 2)
        )
        assert row.risk_bound <= 0.05 and row.bad_rejected == row.bad_texts
    assert (
        calibrations["aa"].cutoffs.capital_words
        < 1
        < calibrations[None].cutoffs.capital_words
    )

    results = apply_cutoffs(stats, cutoffs).collect()
    assert len(results) == len(rows) and not any(
        row.kept and row.base_failed for row in results
    )
    kept_ids = {row.doc_id for row in results if row.kept}
    assert kept_ids - {9005} == {*range(600), 1100}
    assert {row.risk_bound for row in results if row.stratum == "few"} == {None}
    assert [row.failed_rules for row in results if row.doc_id == 1000] == [
        ["capital_words"]
    ]


def test_handles_empty_inputs(spark):
    stats = materialize(
        compute_text_stats(
            make_documents_df(spark, [(1, generate_text(1, 60))]), F.col("lang")
        )
    )
    cutoffs = calibrate_cutoffs(stats, spark.createDataFrame([], LABEL_SCHEMA))
    assert cutoffs.isEmpty() and apply_cutoffs(stats, cutoffs).first().kept
    empty_stats = compute_text_stats(make_documents_df(spark, []), F.col("lang"))
    assert apply_cutoffs(
        empty_stats,
        calibrate_cutoffs(empty_stats, spark.createDataFrame([(1, 1)], LABEL_SCHEMA)),
    ).isEmpty()


def test_rule_verdicts_match_reference_counts_and_labels(spark, small_dir):
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    quality = dict(
        spark.read.parquet(f"{small_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    results = quality_rules.rule_verdicts(spark, small_dir).collect()
    assert {row.doc_id: row[1:7] for row in results} == {
        doc_id: compute_expected_counts(text) for doc_id, text in texts.items()
    }
    calibrated_rows = [
        row for row in results if row.risk_bound is not None and not row.base_failed
    ]
    assert (
        np.mean([row.kept for row in calibrated_rows if quality.get(row.doc_id) == 1])
        >= 0.95
    )
    assert (
        np.mean([row.kept for row in calibrated_rows if quality.get(row.doc_id) == 0])
        <= 0.1
    )
