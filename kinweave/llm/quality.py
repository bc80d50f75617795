"""Estimate document quality from text features and the source site.

A logistic regression on text statistics and hashed unigrams and bigrams gives each document a likelihood ratio. This
updates a hierarchical prior: the rate of good documents under the same path, shrunk towards the host rate, which is in
turn shrunk towards the corpus rate. The shrinkage at each level is estimated from the between-group variance (empirical
Bayes), so a site with few documents stays close to its parent's rate while a large site is dominated by its own data.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.distributed.skew import lookup_join
from kinweave.llm.words import shingle_hashes, word_hashes

BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    b"|/\\<>[]{}=_",
    b"#$%&*+@^`~",
    bytes(range(128, 256)),
)
MIN_PRIOR_DOCS, MAX_PRIOR_DOCS = 1.0, 1e6
TRAINING_ROWS_PER_TASK = 25_000
NGRAM_HASH_BITS = 18
# Additive smoothing: pseudo-documents added to each n-gram's counts, split by the sample's overall class balance.
NGRAM_PRIOR_DOCS = 4


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host (without ``www.``) and first path directory; each is null if missing."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.nullif(
        F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), r"^/([^/]+)/", 1),
        F.lit(""),
    )


def _hash_ngrams(text: bytes) -> tuple[int, np.ndarray]:
    """Return the text's cross-fitting fold (0 or 1) and the distinct hash buckets of its unigrams and bigrams."""
    words = word_hashes(text)
    buckets = np.concatenate([words, shingle_hashes(words, 2)]) >> np.uint64(
        64 - NGRAM_HASH_BITS
    )
    return xxhash.xxh3_64_intdigest(text) & 1, np.unique(buckets.astype(np.int64))


def _fit_ngram_weights(
    docs: DataFrame, doc_labels: DataFrame, sample_rows: int
) -> np.ndarray:
    """Return out-of-fold n-gram weights: the increase in the log odds of a good label, by fold and hash bucket.

    Each fold's weights are fitted on the other fold. This prevents a text's own label from leaking into its features,
    so the regression learns how reliable the weights are.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2, 1 << NGRAM_HASH_BITS), np.int64)
        for batch in batches:
            for text, label in zip(
                batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True
            ):
                fold, buckets = _hash_ngrams(text or b"")
                counts[fold, int(label), buckets] += 1
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    sample = F.broadcast(doc_labels.orderBy(F.xxhash64("doc_id")).limit(sample_rows))
    labelled = docs.select("doc_id", F.col("text").cast("binary")).join(
        sample, "doc_id"
    )
    sparse_counts = (
        labelled.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.bincount(
        sparse_counts.column(0).to_numpy(),
        sparse_counts.column(1).to_numpy(),
        4 << NGRAM_HASH_BITS,
    ).reshape(2, 2, -1)
    totals = counts.sum(axis=2, keepdims=True) + 1
    log_lifts = np.log1p(
        counts / (NGRAM_PRIOR_DOCS * totals / totals.sum(axis=1, keepdims=True))
    )
    return (log_lifts[:, 1] - log_lifts[:, 0])[::-1].copy()


def _extract_text_features(text: Column, ngram_weights: Broadcast) -> Column:
    """Build a feature array of byte class ratios, repetition and length statistics, and the mean n-gram weight."""
    class_masks = np.array(
        [[byte in byte_class for byte in range(256)] for byte_class in BYTE_CLASSES],
        float,
    )

    def featurize(data: bytes) -> list[float]:
        class_ratios = (
            class_masks
            @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            / max(len(data), 1)
        )
        words = data.lower().split() or [b""]
        lines = [line for line in data.splitlines() if line] or [b""]
        word_counts = Counter(words)
        log_length = math.log(len(words))
        repetition = [
            1 - len(word_counts) / len(words),
            1 - len(set(zip(words, [*words[1:], None], strict=True))) / len(words),
            1 - len(set(lines)) / len(lines),
            (max(word_counts.values()) - 1) / len(words),
        ]
        lengths = [
            log_length,
            log_length**2,
            math.log1p(len(data) / len(words)),
            math.log(len(words) / len(lines)),
        ]
        fold, buckets = _hash_ngrams(data)
        mean_ngram_weight = ngram_weights.value[fold, buckets].sum() / max(
            len(buckets), 1
        )
        return [
            *class_ratios,
            *np.sqrt(class_ratios),
            *repetition,
            *np.square(repetition),
            *lengths,
            mean_ngram_weight,
        ]

    @F.arrow_udf("array<float>")
    def featurize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [featurize(text.as_py() or b"") for text in texts], pa.list_(pa.float32())
        )

    return featurize_batch(text.cast("binary"))


def _with_log_likelihood_ratio(
    docs: DataFrame, sample_rows: int
) -> tuple[DataFrame, float]:
    """Add the log likelihood ratio of ``features`` for a good ``label``; also return the sample's log odds."""
    docs = docs.withColumn("features", array_to_vector("features"))
    labelled = docs.filter(F.col("label").isNotNull())
    sample = materialize(
        labelled.orderBy(F.xxhash64("doc_id"), "label")
        .limit(sample_rows)
        .select("features", "label")
    )
    num_rows, num_good = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not 0 < num_good < num_rows:
        return docs.withColumn("evidence", F.lit(0.0)), math.log(
            (num_good + 1) / (num_rows - num_good + 1)
        )
    log_odds = math.log(num_good / (num_rows - num_good))
    model = LogisticRegression(regParam=0.001, maxIter=40).fit(
        sample.coalesce(-(-num_rows // TRAINING_ROWS_PER_TASK))
    )
    return (
        model.transform(docs).withColumn(
            "evidence", vector_to_array("rawPrediction")[1] - log_odds
        ),
        log_odds,
    )


def _estimate_prior_strength(groups: DataFrame, parent_rate: Column) -> float:
    """Estimate the weight of the parent rate in pseudo-documents, using the beta-binomial method of moments."""
    group_size = F.col("docs")
    variance = parent_rate * (1 - parent_rate)
    excess_variance = (
        group_size * (F.col("good") / group_size - parent_rate) ** 2 - variance
    )
    correlation = (
        groups.agg(
            F.try_divide(F.sum(excess_variance), F.sum((group_size - 1) * variance))
        ).first()[0]
        or 0.0
    )
    return max(MIN_PRIOR_DOCS, 1 / max(correlation, 1 / MAX_PRIOR_DOCS) - 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_score: float = 0.5,
    sample_rows: int = 50_000,
) -> DataFrame:
    """Return one row per document with ``score``, the probability that it is good, and a ``keep`` flag.

    ``labels`` provides ``quality`` (0 or 1) for a subset of ``doc_id`` values. ``host`` and ``path`` are expressions
    over ``docs``, such as those from ``extract_host_and_path``. The classifier is fitted on at most ``sample_rows``
    labelled rows. Site rates are computed over all rows, using the label if present and the classifier's
    ``text_score`` otherwise. ``host_rate`` and ``path_rate`` are leave-one-out posterior means.

    A null host or path forms its own group. Null and blank texts score 0. Null labels are ignored, and conflicting
    labels resolve to the lowest. If the labels contain fewer than two classes, text features do not affect the score.
    Duplicate rows are each counted and get the same score, other columns are ignored, and an empty input gives an
    empty result. Texts are never truncated, and the ``min_score`` threshold is inclusive.
    """
    label = F.min("quality").cast("double").alias("label")
    doc_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(label)
    ngram_weights = docs.sparkSession.sparkContext.broadcast(
        _fit_ngram_weights(docs, doc_labels, sample_rows)
    )
    # Wrap the join keys in structs to make them null-safe, so rows with a null host or path still match.
    features = docs.select(
        "doc_id",
        F.struct(host.alias("host")).alias("host_key"),
        F.struct(host.alias("host"), path.alias("path")).alias("path_key"),
        F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)).alias("has_text"),
        _extract_text_features(F.col("text"), ngram_weights).alias("features"),
    )
    scored, log_odds = _with_log_likelihood_ratio(
        materialize(features.join(doc_labels, "doc_id", "left")), sample_rows
    )

    def to_probability(logit: Column) -> Column:
        return F.when(F.col("has_text"), 1 / (1 + F.exp(-logit))).otherwise(0.0)

    scored = materialize(
        scored.withColumn("text_score", to_probability(F.col("evidence") + log_odds))
        .withColumn("own", F.coalesce("label", "text_score"))
        .select(
            "doc_id",
            "host_key",
            "path_key",
            "has_text",
            "evidence",
            "text_score",
            "own",
        )
    )
    path_stats = materialize(
        scored.groupBy("host_key", "path_key").agg(
            F.count("*").alias("docs"), F.sum("own").alias("good")
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host_key").agg(
            F.sum("docs").alias("docs"), F.sum("good").alias("good")
        )
    )
    corpus_rate = (
        host_stats.agg((F.sum("good") + 1) / (F.sum("docs") + 2)).first()[0] or 0.5
    )
    host_strength = _estimate_prior_strength(host_stats, F.lit(corpus_rate))
    site_stats = materialize(
        lookup_join(
            path_stats,
            host_stats.toDF("host_key", "host_docs", "host_good"),
            ["host_key"],
        )
    )
    host_mean = (F.col("host_good") + host_strength * corpus_rate) / (
        F.col("host_docs") + host_strength
    )
    path_strength = _estimate_prior_strength(site_stats, host_mean)

    def leave_one_out_rate(
        good_col: str, count_col: str, strength: float, prior: Column
    ) -> Column:
        other_docs = F.col(count_col) - 1
        other_good_docs = F.least(
            F.greatest(F.col(good_col) - F.col("own"), F.lit(0.0)), other_docs
        )
        return (other_good_docs + strength * prior) / (other_docs + strength)

    rate = F.col("path_rate")
    return (
        lookup_join(scored, site_stats.drop("host_key"), ["path_key"])
        .withColumn(
            "host_rate",
            leave_one_out_rate(
                "host_good", "host_docs", host_strength, F.lit(corpus_rate)
            ),
        )
        .withColumn(
            "path_rate",
            leave_one_out_rate("good", "docs", path_strength, F.col("host_rate")),
        )
        .withColumn(
            "score",
            to_probability(
                F.col("evidence")
                + F.log(rate)
                - F.log(F.greatest(1 - rate, F.lit(1e-15)))
            ),
        )
        .select(
            "doc_id",
            "score",
            (F.col("score") >= min_score).alias("keep"),
            "text_score",
            "host_rate",
            "path_rate",
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document. The dataset has no URLs, so ``source`` is used as the host and ``lang`` as the path."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))
