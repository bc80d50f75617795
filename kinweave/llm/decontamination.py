"""Find benchmark items in training documents with a BM25 index and block-max WAND (Ding and Suel, 2011).

Benchmark questions and answers are indexed separately by word trigram, and every passage of every document is run as a
query. The BM25 weights of an indexed text are normalised by its self-score, so one threshold works for both short and
long texts. All texts that reach the threshold are retrieved as candidates, and each item is then verified by the
fraction of its question and answer found in a single window of the document. Passage and window lengths depend only on
the item.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.distributed.skew import lookup_join, with_group_aggregates
from kinweave.llm.words import WORD_PATTERN, shingle_hashes, text_digest, word_hashes

WORDS_PER_TERM = 3
K1, B = 1.2, 0.75
BLOCK_POSTINGS = 32
# Minimum passage stride in words; longer texts round their length up to a power of two. Passages overlap by half.
MIN_STRIDE = 64
# Size of the verification window, as a multiple of the item's length.
WINDOW_FACTOR = 2
# With this many shared trigrams (a 13-word run), a question or an answer is sufficient evidence on its own.
CONCLUSIVE_TERMS = 11
LEAK_ARROW_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        *[
            (name, pa.float64())
            for name in ("score", "question_overlap", "answer_overlap")
        ],
    ]
)
LEAKS_SPARK_TYPE = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


class InvertedIndex(NamedTuple):
    """Postings sorted by term and item. ``block_max`` and ``block_last`` describe the block containing each posting."""

    terms: np.ndarray
    starts: np.ndarray
    term_max: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_max: np.ndarray
    block_last: np.ndarray


def split_completion_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a completion task: the first half as ``question``, the rest as ``answer``."""
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    midpoint = F.ceil(F.size(words) / 2).cast("int")
    return benchmark.select(
        "item_id",
        F.array_join(F.slice(words, 1, midpoint), " ").alias("question"),
        F.array_join(F.slice(words, midpoint + 1, midpoint), " ").alias("answer"),
    )


def _select_texts_to_index(items: DataFrame) -> DataFrame:
    """Return one row per question or answer that contains a trigram, or for the whole item if neither does."""

    def count_words(text: Column) -> Column:
        return F.regexp_count(text, F.lit(WORD_PATTERN))

    parts = F.filter(
        F.array("question", "answer"), lambda part: count_words(part) >= WORDS_PER_TERM
    )
    texts = F.when(F.size(parts) > 0, parts).otherwise(
        F.array(F.concat_ws(" ", "question", "answer"))
    )
    word_count = F.col("words")
    return (
        items.select("*", F.explode(texts).alias("text"))
        .withColumn("words", count_words(F.col("text")))
        .filter(word_count > 0)
        .withColumn("width", F.least(word_count, F.lit(WORDS_PER_TERM)))
        .withColumn(
            "stride",
            F.pow(2, F.ceil(F.log2(F.greatest(word_count, F.lit(MIN_STRIDE))))).cast(
                "long"
            ),
        )
    )


def _build_bm25_postings(
    entries: DataFrame, entry_count: int, mean_words: float
) -> DataFrame:
    """Return postings of ``term``, ``entry``, ``shard`` and a BM25 ``weight`` normalised by the entry's self-score."""

    @F.arrow_udf("array<long>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        tokenized = map(word_hashes, texts.to_pylist())
        terms = [
            shingle_hashes(words, min(len(words), WORDS_PER_TERM)).view(np.int64)
            for words in tokenized
        ]
        return pa.array(terms, pa.list_(pa.int64()))

    terms = entries.select(
        "entry",
        "shard",
        "words",
        F.explode(extract_terms(F.col("text").cast("binary"))).alias("term"),
    )
    term_counts = materialize(terms.groupBy("term", "entry", "shard", "words").count())
    term_freq = F.col("count")
    doc_freq = F.col("entries_with_term")
    idf = F.log1p((entry_count - doc_freq + 0.5) / (doc_freq + 0.5))
    weight = (
        idf
        * term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * F.col("words") / mean_words))
    )
    weighted = with_group_aggregates(
        term_counts, ["term"], {"entries_with_term": F.count("*")}
    ).withColumn("weight", weight)
    self_scores = weighted.groupBy("entry").agg(F.sum("weight").alias("own_score"))
    normalised_weight = (F.col("weight") / F.col("own_score")).alias("weight")
    return materialize(
        weighted.join(self_scores, "entry").select(
            "term", "entry", normalised_weight, "shard"
        )
    )


def _build_index(
    terms: np.ndarray, items: np.ndarray, weights: np.ndarray
) -> InvertedIndex:
    order = np.lexsort((items, terms))
    items, weights = items[order], weights[order]
    terms, starts, lengths = np.unique(
        terms[order], return_index=True, return_counts=True
    )
    is_block_start = (
        np.arange(len(items)) - np.repeat(starts, lengths)
    ) % BLOCK_POSTINGS == 0
    block_starts = np.flatnonzero(is_block_start)
    block_ids = is_block_start.cumsum() - 1
    block_max, block_last = (
        np.maximum.reduceat(values, block_starts)[block_ids]
        for values in (weights, items)
    )
    term_max = np.maximum.reduceat(weights, starts)
    return InvertedIndex(
        terms,
        np.append(starts, len(items)),
        term_max,
        items,
        weights,
        block_max,
        block_last,
    )


def _block_max_wand(
    index: InvertedIndex, query: np.ndarray, threshold: float
) -> Iterator[tuple[int, float]]:
    """Yield (item, score) for every item whose total weight over the query's distinct terms reaches the threshold."""
    items = index.items
    cursors = [
        [index.starts[term], index.starts[term + 1], index.term_max[term]]
        for term in query
    ]
    while cursors := sorted(
        (cursor for cursor in cursors if cursor[0] < cursor[1]),
        key=lambda c: items[c[0]],
    ):
        upper_bounds = np.cumsum([term_max for _, _, term_max in cursors])
        if upper_bounds[-1] < threshold:
            return
        pivot = items[cursors[int(np.searchsorted(upper_bounds, threshold))][0]]
        leading = [cursor for cursor in cursors if items[cursor[0]] <= pivot]
        for cursor in leading:
            cursor[0] = bisect_left(items, pivot, cursor[0], cursor[1])
        postings = [pos for pos, end, _ in leading if pos < end]
        if index.block_max[postings].sum() >= threshold:
            score = sum(index.weights[pos] for pos in postings if items[pos] == pivot)
            if score >= threshold:
                yield int(pivot), float(score)
            target = pivot + 1
        else:
            # No item can reach the threshold until one of these blocks ends or another posting list begins.
            next_items = [
                items[pos] for pos, _, _ in cursors[len(leading) : len(leading) + 1]
            ]
            target = min([*(index.block_last[postings] + 1), *next_items])
        for cursor in leading:
            cursor[0] = bisect_left(items, target, cursor[0], cursor[1])


def _retrieve_candidates(
    index: InvertedIndex, terms: np.ndarray, stride: int, min_score: float
) -> Iterator[tuple[int, int, float]]:
    """Yield (passage start, entry, score) for every passage and indexed text that score at least ``min_score``.

    Passages are two strides long and overlap by half, so any quotation of up to one stride fits entirely in one.
    """
    term_ids = np.searchsorted(index.terms[:-1], terms)
    positions = np.flatnonzero(index.terms[term_ids] == terms)
    hits = term_ids[positions]
    starts = np.arange(0, max(len(terms) - stride, 1), stride)
    hit_starts = positions.searchsorted(starts)
    hit_ends = positions.searchsorted(starts + 2 * stride)
    cumulative_bounds = np.append(0, index.term_max[hits].cumsum())
    for passage in np.flatnonzero(
        cumulative_bounds[hit_ends] - cumulative_bounds[hit_starts] >= min_score - 1e-9
    ).tolist():
        for entry, score in _block_max_wand(
            index, np.unique(hits[hit_starts[passage] : hit_ends[passage]]), min_score
        ):
            yield int(starts[passage]), entry, score


def _compute_window_overlaps(
    part: np.ndarray, words: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fraction and count of a question's or answer's trigrams found in the window starting at each word.

    A part shorter than three words counts as one trigram, and a missing part counts as fully present.
    """
    if not len(part):
        return np.ones(len(words)), np.zeros(len(words), int)
    width = min(WORDS_PER_TERM, len(part))
    part_terms = np.unique(shingle_hashes(part, width))
    terms = shingle_hashes(words, width)
    positions = np.flatnonzero(np.isin(terms, part_terms))
    positions = positions[np.argsort(terms[positions], kind="stable")]
    # Count a match only in windows that contain it but no earlier match of the same trigram.
    previous = np.where(
        np.diff(terms[positions], prepend=terms[positions[:1]] + 1) == 0,
        np.roll(positions, 1),
        -1,
    )
    starts = np.maximum(previous + 1, positions + width - window)
    deltas = np.bincount(starts, minlength=len(words) + 1) - np.bincount(
        positions + 1, minlength=len(words) + 1
    )
    match_counts = deltas.cumsum()[:-1]
    return match_counts / len(part_terms), match_counts


def _find_leaks_in_text(
    text: bytes | None, shard: tuple, min_score: float, min_overlap: float
) -> list[tuple]:
    indexes, entries = shard
    words, best_by_item = word_hashes(text), {}
    for (width, stride), index in indexes.items():
        terms = shingle_hashes(words, width).view(np.int64)
        for start, entry, score in _retrieve_candidates(
            InvertedIndex(*index), terms, stride, min_score
        ):
            parts = [word_hashes(part) for part in entries[entry][1:]]
            window = WINDOW_FACTOR * sum(map(len, parts))
            context = words[max(start - window, 0) : start + 2 * stride + window]
            overlaps, counts = np.stack(
                [_compute_window_overlaps(part, context, window) for part in parts],
                axis=1,
            )
            is_present = overlaps >= min_overlap
            leak_windows = np.flatnonzero(
                is_present.all(axis=0)
                | (is_present & (counts >= CONCLUSIVE_TERMS)).any(axis=0)
            )
            if len(leak_windows):
                metrics = (
                    score,
                    *overlaps[
                        :, leak_windows[overlaps[:, leak_windows].sum(axis=0).argmax()]
                    ].tolist(),
                )
                best_by_item[entries[entry]] = max(
                    best_by_item.get(entries[entry], ()), metrics
                )
    return [(item_id, *metrics) for (item_id, _, _), metrics in best_by_item.items()]


def _load_shard(entries: DataFrame, postings: DataFrame) -> tuple[dict, list]:
    """Collect a shard as one index per (term width, passage stride), plus each entry's item id, question and answer."""
    parts = [F.col(name).cast("binary") for name in ("question", "answer")]
    entry_table = (
        entries.select("entry", "width", "stride", "item_id", *parts)
        .toArrow()
        .sort_by("entry")
    )
    terms, entry_ids, weights = (
        column.to_numpy() for column in postings.drop("shard").toArrow().columns
    )
    entry_ids = np.searchsorted(entry_table["entry"].to_numpy(), entry_ids)
    index_keys = np.column_stack(
        [entry_table["width"].to_numpy(), entry_table["stride"].to_numpy()]
    )
    indexes = {}
    for key in np.unique(index_keys, axis=0).tolist():
        mask = (index_keys[entry_ids] == key).all(axis=1)
        indexes[tuple(key)] = tuple(
            _build_index(terms[mask], entry_ids[mask], weights[mask])
        )
    return indexes, list(
        zip(*(column.to_pylist() for column in entry_table.columns[3:]), strict=True)
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = 0.2,
    min_overlap: float = 0.6,
    shard_words: int = 500_000,
) -> DataFrame:
    """Add or replace a ``leaks`` column listing the benchmark items found in each document's ``text``.

    ``items`` has ``item_id``, ``question`` and ``answer``. A retrieved item is a leak if a window of twice its length
    contains ``min_overlap`` of the trigrams of both parts, or of one part that is long enough to be conclusive.
    Matching ignores case and whitespace. The index is broadcast in shards of about ``shard_words`` words, one per pass,
    so neither the driver nor a task holds more than one at a time. With a single shard the documents are not shuffled.

    Null or empty texts have no leaks, nor does any text if ``items`` is empty. Texts and items are never truncated. A
    missing question or answer counts as present, items without words never match, and duplicate items count once. The
    score and overlap thresholds are inclusive, and leaks are sorted by ``item_id``. Duplicate documents get identical
    results, and empty input produces empty output.
    """
    sc = docs.sparkSession.sparkContext
    text = F.col("text").cast("binary")
    entries = _select_texts_to_index(
        items.select(F.col("item_id").cast("long"), "question", "answer").distinct()
    )
    entries = materialize(entries.withColumn("entry", F.monotonically_increasing_id()))
    entry_count, total_words = entries.agg(F.count("*"), F.sum("words")).first()
    if not entry_count:
        return docs.withColumn("leaks", F.array().cast(LEAKS_SPARK_TYPE))
    shard_count = -(-total_words // shard_words)
    entries = entries.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(shard_count))
    )
    postings = _build_bm25_postings(entries, entry_count, total_words / entry_count)

    def search_shard(shard_id: int) -> tuple[Column, Broadcast]:
        shard_bc = sc.broadcast(
            _load_shard(
                *(df.filter(F.col("shard") == shard_id) for df in (entries, postings))
            )
        )

        @F.arrow_udf(LEAKS_SPARK_TYPE)
        def find_leaks_udf(texts: pa.Array) -> pa.Array:
            results = [
                _find_leaks_in_text(
                    text.as_py(), shard_bc.value, min_score, min_overlap
                )
                for text in texts
            ]
            return pa.array(results, pa.list_(LEAK_ARROW_TYPE))

        return find_leaks_udf.asNondeterministic()(text), shard_bc

    if shard_count == 1:
        return docs.withColumn("leaks", F.sort_array(search_shard(0)[0]))
    shard_dfs = []
    for shard_id in range(shard_count):
        leaks, shard_bc = search_shard(shard_id)
        shard_dfs.append(
            materialize(
                docs.select(
                    text_digest(text).alias("digest"), F.explode(leaks).alias("leak")
                )
            )
        )
        shard_bc.destroy()
    leaks_by_digest = (
        reduce(DataFrame.unionAll, shard_dfs)
        .groupBy("digest")
        .agg(F.collect_set("leak").alias("leaks"))
    )
    keyed_docs = docs.select(
        text_digest(text).alias("digest"), F.struct("*").alias("doc")
    )
    leaks = F.sort_array(F.coalesce("leaks", F.array().cast(LEAKS_SPARK_TYPE)))
    joined = lookup_join(keyed_docs, materialize(leaks_by_digest), ["digest"], "left")
    return joined.select(F.col("doc").withField("leaks", leaks).alias("doc")).select(
        "doc.*"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching benchmark items and highest score."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = split_completion_items(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return find_leaks(docs, items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.col("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.score"), F.lit(0.0)).alias("score"),
    )
