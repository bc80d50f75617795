"""Filter low-quality documents using rules with a bounded false rejection rate (Angelopoulos and others, 2021).

Each rule caps one text ratio, such as the fraction of symbols or duplicate lines. Within each stratum (e.g. a
language), the cutoff is the median plus a *tolerance* times the stratum's spread. Candidate tolerances are ordered from
lenient to strict, and labelled texts held out from the medians measure how many good texts each one rejects across all
rules. A tolerance is certified if the exact binomial upper bound on that rate is within the limit.

Two multiple-testing corrections keep the family-wise error rate below ``error_probability``. Within a stratum,
fixed-sequence testing stops at the first tolerance that fails. Across strata, the error probability is split equally
(Bonferroni), excluding strata that are too small ever to pass (Tarone).
"""

import math
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.distributed.skew import lookup_join
from kinweave.llm.words import WORD_PATTERN, iter_text_blocks, text_digest

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letterless_words",
    "n_top_word",
)
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Thresholds for the fixed rules, which apply regardless of calibration.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
# Minimum spread for each calibrated rule. This floor matters when most texts have a ratio of 0.
MIN_SPREADS = {
    "symbols": 0.01,
    "duplicate_lines": 0.08,
    "repeated_words": 0.06,
    "capital_words": 0.03,
    "letterless_words": 0.03,
    "top_word": 0.03,
    "short_words": 0.02,
    "long_words": 0.02,
}
TOLERANCES = tuple(2 ** (step / 4) for step in range(24, -1, -1))
HISTOGRAM_BINS = 1000
HOLDOUT_PERCENT = 80


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer ids in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _compute_block_counts(texts: pa.Array) -> list[np.ndarray]:
    """Compute ``COUNT_COLUMNS`` for a block of texts, comparing words, trigrams and lines exactly, not by hash."""

    def flatten_and_filter(
        lists: pa.Array, mask: pa.Array
    ) -> tuple[np.ndarray, pa.Array]:
        return pc.list_parent_indices(lists).filter(
            mask
        ).to_numpy(), lists.flatten().filter(mask)

    def count_per_text(
        text_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts)).astype(np.int64)

    tokens = pc.ascii_split_whitespace(texts)
    all_lines = pc.split_pattern(texts, "\n")
    word_text_idx, words = flatten_and_filter(
        tokens, pc.not_equal(tokens.flatten(), "")
    )
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab = encoded.dictionary

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return count_per_text(
            word_text_idx, vocab_values.cast(pa.int64()).to_numpy()[word_ids]
        )

    text_word_ids = _factorize(word_text_idx * len(vocab) + word_ids)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts, word_text_idx, np.bincount(text_word_ids)[text_word_ids]
    )

    trigram_starts = np.flatnonzero(word_text_idx[2:] == word_text_idx[:-2])
    ngram_ids = text_word_ids[trigram_starts]
    for offset in (1, 2):
        ngram_ids = _factorize(
            ngram_ids * len(vocab) + word_ids[trigram_starts + offset]
        )
    repeat_starts = trigram_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(word_ids), bool)
    for offset in range(3):
        is_repeated[repeat_starts + offset] = True

    line_text_idx, lines = flatten_and_filter(
        all_lines, pc.match_substring_regex(all_lines.flatten(), WORD_PATTERN)
    )
    unique_line_idx = np.unique(
        line_text_idx * len(lines) + _factorize(lines), return_index=True
    )[1]
    return [
        count_per_text(word_text_idx),
        sum_over_words(pc.utf8_length(vocab)),
        sum_over_words(pc.count_substring_regex(vocab, SYMBOL_PATTERN)),
        count_per_text(line_text_idx) - count_per_text(line_text_idx[unique_line_idx]),
        count_per_text(word_text_idx[is_repeated]),
        count_per_text(line_text_idx),
        sum_over_words(
            pc.and_(pc.utf8_is_upper(vocab), pc.greater(pc.utf8_length(vocab), 1))
        ),
        sum_over_words(pc.invert(pc.match_substring_regex(vocab, r"\pL"))),
        top_word_counts,
    ]


def compute_text_stats(docs: DataFrame, stratum: Column) -> DataFrame:
    """Return one row per document with ``doc_id``, ``stratum``, ``digest``, ``COUNT_COLUMNS`` and ``base_failed``.

    Words are split on ASCII whitespace and are case-sensitive. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words in any trigram that occurs more than once. ``base_failed``
    flags texts with fewer than 50 words or with more than half of their words in repeated trigrams.

    Null and empty texts have all-zero counts and fail, and texts are never truncated. Rows with null or duplicate ids
    are processed normally, other columns are ignored, and an empty input gives an empty result.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        blocks = [
            _compute_block_counts(block)
            for _, block in iter_text_blocks(texts.fill_null(""))
        ]
        return pa.StructArray.from_arrays(
            [np.concatenate(parts) for parts in zip(*blocks, strict=True)],
            COUNT_COLUMNS,
        )

    text_stats = docs.select(
        "doc_id",
        stratum.cast("string").alias("stratum"),
        text_digest(F.col("text")).alias("digest"),
        compute_counts(F.make_valid_utf8("text")).alias("counts"),
    )
    num_words = F.col("n_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )
    return text_stats.select("doc_id", "stratum", "digest", "counts.*").withColumn(
        "base_failed", base_failed
    )


def _rule_ratios() -> dict[str, Column]:
    """Return the ratio checked by each calibrated rule. Ratios are null for texts without words."""
    words_per_char = F.try_divide("n_words", "word_chars")
    return {
        "symbols": F.try_divide("n_symbols", "word_chars"),
        "duplicate_lines": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_words": F.try_divide("n_repeat_words", "n_words"),
        "capital_words": F.try_divide("n_capital_words", "n_words"),
        "letterless_words": F.try_divide("n_letterless_words", "n_words"),
        "top_word": F.try_divide("n_top_word", "n_words"),
        "short_words": words_per_char,
        "long_words": 1 - words_per_char,
    }


def _cutoff(rule: str, tolerance: Column) -> Column:
    return F.col(f"{rule}_median") + tolerance * F.col(f"{rule}_spread")


def _null_safe_stratum_key() -> Column:
    """Wrap ``stratum`` in a struct so that null strata match in joins."""
    return F.struct("stratum").alias("key")


def _binomial_cdf(failures: int, trials: int, rate: float) -> float:
    """Return P(X <= ``failures``) for X ~ Binomial(``trials``, ``rate``). Assumes ``rate >= failures / trials``."""
    log_binom_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(failures + 1)
        - math.lgamma(trials - failures + 1)
    )
    last_term = math.exp(
        log_binom_coeff
        + failures * math.log(rate)
        + (trials - failures) * math.log1p(-rate)
    )
    # Truncate the sum: the omitted terms are below 1e-21 of the last term and negligible at double precision.
    counts = np.arange(failures, max(failures - 10 * math.isqrt(failures) - 20, 0), -1)
    return last_term * (
        1 + np.cumprod(counts * (1 - rate) / ((trials - counts + 1) * rate)).sum()
    )


def rate_upper_bound(failures: int, trials: int, error_probability: float) -> float:
    """Return the exact (Clopper-Pearson) upper confidence bound on a rate. Assumes ``error_probability <= 0.5``."""
    low, high = failures / max(trials, 1), 1.0
    while failures < trials and high - low > 1e-13:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _binomial_cdf(failures, trials, middle) > error_probability
            else (low, middle)
        )
    return high


def _select_tolerance_step(
    label_counts: pa.Table, max_false_rejection: float, error_probability: float
) -> pa.Table:
    """Select a stratum's certified tolerance with the fewest misclassifications; ties go to the most lenient."""
    cumulative_good, cumulative_bad = (
        np.bincount(
            label_counts["passed"].to_numpy(),
            label_counts[name].to_numpy(),
            len(TOLERANCES) + 1,
        )
        .cumsum()
        .astype(int)
        for name in ("good", "bad")
    )
    bounds = []
    for false_rejections in cumulative_good[:-1].tolist():
        bound = rate_upper_bound(
            false_rejections, int(cumulative_good[-1]), error_probability
        )
        if bound > max_false_rejection:
            break
        bounds.append(bound)
    best_idx = np.argsort(
        (cumulative_good - cumulative_bad)[: len(bounds)], kind="stable"
    )[:1]
    return pa.table(
        {
            "key": label_counts["key"].slice(0, len(best_idx)),
            "tolerance": np.array(TOLERANCES)[best_idx],
            "risk_bound": np.array(bounds)[best_idx],
            "good_texts": cumulative_good[-1:][: len(best_idx)],
            "good_rejected": cumulative_good[best_idx],
            "bad_texts": cumulative_bad[-1:][: len(best_idx)],
            "bad_rejected": cumulative_bad[best_idx],
        }
    )


def _compute_robust_scales(texts: DataFrame) -> DataFrame:
    """Estimate the median and spread (upper quartile minus median) per stratum and rule from a histogram."""
    ratios = _rule_ratios()
    bins = F.map_from_arrays(
        F.lit(list(ratios)),
        F.array(*[F.ceil(ratio * HISTOGRAM_BINS) for ratio in ratios.values()]),
    )
    rule_window = Window.partitionBy("key", "rule")
    histogram = (
        texts.select("key", F.explode(bins).alias("rule", "bin"))
        .groupBy("key", "rule", "bin")
        .count()
    )
    cumulative_fraction = F.sum("count").over(rule_window.orderBy("bin")) / F.sum(
        "count"
    ).over(rule_window)

    def quantile(rule: str, q: float) -> Column:
        return (
            F.min(
                F.when((F.col("rule") == rule) & (F.col("reached") >= q), F.col("bin"))
            )
            / HISTOGRAM_BINS
        )

    agg_exprs = []
    for rule, min_spread in MIN_SPREADS.items():
        spread = F.greatest(
            quantile(rule, 0.75) - quantile(rule, 0.5), F.lit(min_spread)
        )
        agg_exprs += [
            quantile(rule, 0.5).alias(f"{rule}_median"),
            spread.alias(f"{rule}_spread"),
        ]
    return (
        histogram.withColumn("reached", cumulative_fraction)
        .groupBy("key")
        .agg(*agg_exprs)
    )


def calibrate_cutoffs(
    text_stats: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Return one row per certified stratum with its per-rule ``cutoffs`` and holdout metrics.

    ``text_stats`` is the materialized output of ``compute_text_stats``, and ``labels`` provides ``quality`` (0 or 1)
    for a subset of ``doc_id`` values. With probability at least ``1 - error_probability``, every stratum's cutoffs
    reject at most a ``risk_bound`` fraction of the good texts that pass the fixed rules, provided its labelled texts
    are a representative sample. No bound exceeds ``max_false_rejection``.

    Duplicate texts count as a single trial, which is good if any copy is labelled good. Null labels and labels for
    null or unknown ids are ignored. A null stratum forms its own group. The result is empty if there are no labels.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_probability <= 0.5):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and error_probability between 0 and 0.5"
        )
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    in_holdout_split = F.pmod(F.xxhash64("digest"), F.lit(100)) < HOLDOUT_PERCENT
    unique_texts = materialize(
        lookup_join(
            text_stats.filter(~F.col("base_failed")),
            materialize(doc_labels),
            ["doc_id"],
            "left",
        )
        .groupBy(_null_safe_stratum_key(), "digest", *COUNT_COLUMNS)
        .agg(F.max("quality").alias("quality"))
        .withColumn("held_out", F.col("quality").isNotNull() & in_holdout_split)
    )
    scales = materialize(
        _compute_robust_scales(unique_texts.filter(~F.col("held_out")))
    )

    def is_rejected(tolerance: Column) -> Column:
        return reduce(
            or_,
            [
                ratio > _cutoff(rule, tolerance)
                for rule, ratio in _rule_ratios().items()
            ],
        )

    num_passed = F.size(
        F.filter(F.lit(list(TOLERANCES)), lambda tolerance: ~is_rejected(tolerance))
    ).alias("passed")
    label_counts = materialize(
        lookup_join(unique_texts.filter(F.col("held_out")), scales, ["key"])
        .groupBy("key", num_passed)
        .agg(
            F.count_if(F.col("quality") == 1).alias("good"),
            F.count_if(F.col("quality") == 0).alias("bad"),
        )
    )
    min_good_texts = math.log(error_probability) / math.log1p(-max_false_rejection)
    num_tested_strata = (
        label_counts.groupBy("key")
        .agg(F.sum("good").alias("good"))
        .filter(F.col("good") >= min_good_texts)
        .count()
    )
    metrics_schema = (
        "good_texts long, good_rejected long, bad_texts long, bad_rejected long"
    )
    selected_tolerances = label_counts.groupBy("key").applyInArrow(
        lambda group: _select_tolerance_step(
            group, max_false_rejection, error_probability / max(num_tested_strata, 1)
        ),
        f"key struct<stratum: string>, tolerance double, risk_bound double, {metrics_schema}",
    )
    cutoffs = F.struct(
        *[_cutoff(rule, F.col("tolerance")).alias(rule) for rule in MIN_SPREADS]
    ).alias("cutoffs")
    return materialize(
        selected_tolerances.join(scales, "key").select(
            "key.stratum", cutoffs, *selected_tolerances.columns[1:]
        )
    )


def apply_cutoffs(text_stats: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``, ``failed_rules`` (calibrated rules only) and the stratum's ``risk_bound`` to ``text_stats``.

    A ratio equal to its cutoff passes. A stratum without cutoffs has a null bound and is checked against the fixed
    rules only, which preserves the guarantee. Duplicate rows get the same result.
    """
    keyed_cutoffs = cutoffs.select(_null_safe_stratum_key(), "cutoffs", "risk_bound")
    joined = lookup_join(
        text_stats.select("*", _null_safe_stratum_key()), keyed_cutoffs, ["key"], "left"
    )
    failures = [
        F.when(ratio > F.col("cutoffs")[rule], rule)
        for rule, ratio in _rule_ratios().items()
    ]
    failed_rules = F.array_compact(F.array(*failures))
    passes_rules = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    return joined.select(
        *text_stats.columns,
        passes_rules.alias("kept"),
        failed_rules.alias("failed_rules"),
        "risk_bound",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule results, calibrated to at most 5% false rejections per language."""
    text_stats = materialize(
        compute_text_stats(
            spark.read.parquet(f"{data_dir}/documents.parquet"), F.col("lang")
        )
    )
    results = apply_cutoffs(
        text_stats,
        calibrate_cutoffs(text_stats, spark.read.parquet(f"{data_dir}/labels.parquet")),
    )
    return results.select(
        "doc_id",
        *COUNT_COLUMNS[:5],
        "base_failed",
        "kept",
        "failed_rules",
        "risk_bound",
    )
