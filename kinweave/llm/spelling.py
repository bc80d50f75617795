"""Group the spelling variants in a vocabulary using a pivotal prefix join (Deng, Li and Feng, 2014).

Bigrams are ordered by ascending frequency, and a word's *prefix* is its first three bigrams in that order. Two
non-overlapping prefix bigrams are chosen as *pivots*, so a single edit cannot change both. If two words are at edit
distance 1, the one whose prefix ends first therefore has a pivot in the other's prefix. A position filter prunes
candidates further: a pivot before the edit keeps its offset from the start of the word, along with the preceding
characters, and a pivot after the edit keeps its offset from the end.

A small alphabet has few bigrams, so many words may share a pivot. These skewed buckets are split on the characters not
yet in the bucket key, of which either the first or the second half must be unchanged. This keeps buckets small without
losing any pairs.
"""

from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinweave.distributed.scratch import discarding_scratch, materialize
from kinweave.distributed.skew import lookup_join, with_group_aggregates

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
PIVOTS, PREFIX_GRAMS = 2, 3
# Bigrams are counted in a fixed-size hash table. Colliding bigrams share a rank, which does not lose any pairs.
BIGRAM_HASH_BITS = 18
POSITION_BITS = 32
# A bucket is split if its entry count or its comparisons per entry exceed these limits.
BUCKET_ENTRIES, COMPARISONS_PER_ENTRY = 2000, 24
ENTRY_COLUMNS = (
    "word",
    "n",
    "length",
    "prefix_end",
    "is_pivot",
    "sought_length",
    "head",
    "tail",
)


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern`` in the full ``text``, lowercasing only A to Z.

    Null or empty text produces no words, duplicate rows are each tokenized, and other columns are ignored.
    """
    token = F.col("run")
    is_ascii = F.octet_length(token) == F.length(token)
    word = F.when(is_ascii, F.lower(token)).otherwise(
        F.translate(token, ascii_uppercase, ascii_lowercase)
    )
    tokens = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("run"),
    )
    return tokens.select("doc_id", word.alias("word"))


def _extract_bigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, position within the word and hash slot of every bigram, in input order."""
    code_points = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy()
    word_ids = np.repeat(np.arange(len(words)), lengths)
    starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
    hashes = (
        code_points[starts] << np.uint64(21) | code_points[starts + 1]
    ) * np.uint64(0x9E3779B97F4A7C15)
    positions = starts - (lengths.cumsum() - lengths)[word_ids[starts]]
    return (
        word_ids[starts],
        positions,
        (hashes >> np.uint64(64 - BIGRAM_HASH_BITS)).astype(np.int64),
    )


def _count_bigrams(vocabulary: DataFrame) -> np.ndarray:
    """Count bigram occurrences per hash slot across the vocabulary."""

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(np.unique(_extract_bigrams(batch["word"])[2], return_counts=True)),
                ["slot", "n"],
            )

    totals = (
        vocabulary.select("word")
        .mapInArrow(count_slots, "slot long, n long")
        .groupBy("slot")
        .sum("n")
        .toArrow()
    )
    return np.bincount(
        totals.column(0).to_numpy(), totals.column(1).to_numpy(), 1 << BIGRAM_HASH_BITS
    )


def choose_pivots(positions: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the ascending positions of the ``PIVOTS`` non-overlapping bigrams with the lowest total cost in each row.

    Uses dynamic programming: the optimal selection ending at a bigram extends the optimal selection ending at least
    two characters earlier.
    """
    can_follow = positions[:, :, None] >= positions[:, None, :] + 2
    min_costs = costs
    predecessors = []
    rows = np.arange(len(positions))
    for _ in range(PIVOTS - 1):
        candidate_costs = np.where(can_follow, min_costs[:, None, :], np.inf)
        predecessors.append(candidate_costs.argmin(axis=2))
        min_costs = costs + candidate_costs.min(axis=2)
    selected = [min_costs.argmin(axis=1)]
    for predecessor in reversed(predecessors):
        selected.insert(0, predecessor[rows, selected[0]])
    return np.take_along_axis(positions, np.column_stack(selected), axis=1)


def _extract_prefix_bigrams(
    batch: pa.RecordBatch, counts: np.ndarray, ranks: np.ndarray
) -> pa.RecordBatch:
    """Return one row per prefix bigram of each word, with the prefix's last sort key and the word's two pivots."""
    word_ids, positions, slots = _extract_bigrams(batch["word"])
    sort_keys = ranks[slots] << POSITION_BITS | positions
    word_starts = np.searchsorted(word_ids, np.arange(len(batch)))
    prefix = np.lexsort((sort_keys, word_ids))[
        word_starts[:, None] + np.arange(PREFIX_GRAMS)
    ]
    prefix_end = sort_keys[prefix[:, -1]]
    pivots = choose_pivots(positions[prefix], counts[slots[prefix]])
    # Identical bigrams are ordered by position, so an insertion can shift one a single position past the prefix end.
    probe_idx = np.flatnonzero(sort_keys <= prefix_end[word_ids] + 1)
    word_idx = word_ids[probe_idx]
    return pa.record_batch(
        {
            "word": batch["word"].take(word_idx),
            "n": batch["n"].take(word_idx),
            "prefix_end": prefix_end[word_idx],
            "position": positions[probe_idx].astype(np.int32),
            "left_pivot": pivots[word_idx, 0].astype(np.int32),
            "right_pivot": pivots[word_idx, 1].astype(np.int32),
        }
    )


def _build_index_entries(vocabulary: DataFrame) -> DataFrame:
    """Index each prefix bigram relative to both ends of its word.

    ``head`` or ``tail`` is the number of characters from that end up to and including the bigram. Pivots are indexed
    once per ``sought_length`` that a word within one edit can have. Entries at the word's own length act as probes.
    """
    counts = _count_bigrams(vocabulary)
    broadcast_stats = vocabulary.sparkSession.sparkContext.broadcast(
        (counts, np.argsort(np.argsort(counts, kind="stable")))
    )
    bigrams = vocabulary.select("word", "n").mapInArrow(
        lambda batches: (
            _extract_prefix_bigrams(batch, *broadcast_stats.value) for batch in batches
        ),
        "word string, n long, prefix_end long, position int, left_pivot int, right_pivot int",
    )
    position = F.col("position")
    length = F.col("length")

    def build_entry(pivot_col: str, head: Column, tail: Column) -> Column:
        return F.struct(
            (position == F.col(pivot_col)).alias("is_pivot"),
            head.alias("head"),
            tail.alias("tail"),
        )

    entries = F.array(
        build_entry("left_pivot", position + 2, F.lit(0)),
        build_entry("right_pivot", F.lit(0), length - position),
    )
    target_lengths = F.when(
        F.col("is_pivot"), F.array(length - 1, length, length + 1)
    ).otherwise(F.array(length))
    return (
        bigrams.withColumn("length", F.length("word"))
        .select("*", F.inline(entries))
        .withColumn("sought_length", F.explode(target_lengths))
        .select(*ENTRY_COLUMNS)
    )


def _split_oversized_buckets(entries: DataFrame) -> DataFrame:
    """Assign each entry a ``bucket``, splitting oversized buckets until they are small or have one character left.

    Buckets in which no pivot can pair with a probe from another word are dropped.
    """
    head = F.col("head")
    tail = F.col("tail")
    is_probe = F.col("sought_length") == F.col("length")
    bucket_key = F.xxhash64(
        "sought_length", "head", F.left("word", head), F.right("word", tail)
    )
    aggregates = {
        "entries": F.count("*"),
        "pivots": F.count_if("is_pivot"),
        "probes": F.count_if(is_probe),
    }
    size = F.col("entries")
    comparisons = F.col("pivots").cast("double") * F.col("probes")
    remaining_chars = F.col("sought_length") - head - tail
    half = F.shiftright(remaining_chars, 1)
    sub_buckets = F.array(
        F.struct((head + half).alias("head"), tail.alias("tail")),
        F.struct(head.alias("head"), (tail + remaining_chars - half).alias("tail")),
    )
    needs_split = (
        (size > BUCKET_ENTRIES) | (comparisons > COMPARISONS_PER_ENTRY * size)
    ) & (remaining_chars > 1)
    levels = []
    while True:
        with_stats = with_group_aggregates(
            entries.withColumn("bucket", bucket_key), ["bucket"], aggregates
        )
        candidates = with_stats.filter((size > 1) & (comparisons > 0))
        level = materialize(
            candidates.select(*ENTRY_COLUMNS, "bucket", needs_split.alias("crowded"))
        )
        levels.append(level.filter(~F.col("crowded")))
        oversized = level.filter(F.col("crowded"))
        if oversized.isEmpty():
            return reduce(DataFrame.unionAll, levels)
        entries = oversized.select(*ENTRY_COLUMNS[:-2], F.inline(sub_buckets))


def find_single_edit_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return ``word``, ``n``, ``other`` and ``other_n`` for all word pairs at edit distance 1, in both directions.

    Distance is measured in code points. ``vocabulary`` must be a materialized table of distinct words of at least four
    code points, each with its count ``n``.
    """
    entries = _split_oversized_buckets(_build_index_entries(vocabulary))
    pivots = entries.filter(F.col("is_pivot")).select(
        "bucket", "word", "n", "prefix_end"
    )
    probes = entries.filter(F.col("sought_length") == F.col("length")).select(
        *pivots.columns
    )
    prefix_ends_first = (F.col("prefix_end") < F.col("other_end")) | (
        (F.col("prefix_end") == F.col("other_end")) & (F.col("word") < F.col("other"))
    )
    pairs = (
        pivots.join(
            probes.toDF("bucket", "other", "other_n", "other_end").hint("merge"),
            "bucket",
        )
        .filter(F.when(prefix_ends_first, F.levenshtein("word", "other", 1) == 1))
        .select("word", "n", "other", "other_n")
        .distinct()
    )
    swapped_cols = [
        F.col(name).alias(pairs.columns[i])
        for i, name in enumerate(("other", "other_n", "word", "n"))
    ]
    return pairs.select(
        F.inline(F.array(F.struct(*pairs.columns), F.struct(*swapped_cols)))
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return ``word`` and ``root`` for words that have a ``form``, using pointer jumping to double the hops each pass."""
    links = forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hops = materialize(
            lookup_join(links, links.toDF("root", "further"), ["root"], "left")
        )
        if next_hops.filter(F.col("further").isNotNull()).isEmpty():
            return links
        links = next_hops.select("word", F.coalesce("further", "root").alias("root"))


def group_variants(
    words: DataFrame, min_length: int = 5, min_count: int = 3, min_ratio: float = 2.0
) -> DataFrame:
    """Count each ``word`` and map it to the more frequent spelling that it is likely a variant of.

    Returns one row per word with at least ``min_length`` code points and ``min_count`` occurrences: ``word``,
    ``form``, ``root``, its count ``n``, ``n_near`` and ``form_n``. Two such words are neighbours if they differ by one
    inserted, deleted or substituted code point. ``form`` is the most frequent neighbour if it is at least ``min_ratio``
    times as frequent, and null otherwise. ``root`` is the end of the ``form`` chain, or the word itself if it has none.

    Ties between equally frequent neighbours go to the first in code point order. Null words are ignored, and words are
    compared in full regardless of length. Other columns are ignored, and empty input produces an empty result.
    """
    if min_length <= PREFIX_GRAMS or min_ratio <= 1:
        raise ValueError(
            f"min_length must exceed {PREFIX_GRAMS}, and min_ratio must exceed 1"
        )
    word_counts = words.select("word").groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(
        word_counts.filter((F.col("n") >= min_count) & (F.length("word") >= min_length))
    )
    candidate_form = F.when(
        F.col("other_n") >= min_ratio * F.col("n"),
        F.struct((-F.col("other_n")).alias("minus_n"), "other"),
    )
    with discarding_scratch(keep_last=True):
        forms = materialize(
            find_single_edit_pairs(vocabulary)
            .groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(candidate_form).alias("best"))
            .select(
                "word",
                "n_near",
                F.col("best.other").alias("form"),
                (-F.col("best.minus_n")).alias("form_n"),
            )
        )
    return (
        vocabulary.join(forms, "word", "left")
        .join(_resolve_roots(forms), "word", "left")
        .select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            "form_n",
        )
    )
