"""Bloom filter joins, which avoid shuffling most of a large table when only a small fraction of its rows match.

The join keys are stored in a broadcast Bloom filter of at most 32 MB. It has no false negatives, and the join itself
resolves the few false positives, so results are exact. Overfilling the filter only raises the false positive
rate.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinweave.distributed import skew
from kinweave.distributed.scratch import materialize

KEYS_PER_WORD, BITS_PER_KEY = 2, 5
PAGE_WORDS, MAX_PAGES = 16, 1 << 18


def _probe_bloom_filter(
    df: DataFrame, keys_df: DataFrame, probe_keys: Sequence[Sequence[str]]
) -> tuple[DataFrame, list[Column]]:
    """Return the rows joined to their Bloom filter pages, and a might-contain predicate for each probe key."""
    num_pages = min(keys_df.count() // (KEYS_PER_WORD * PAGE_WORDS) + 1, MAX_PAGES)

    def hash_key(columns: Sequence[str]) -> tuple[Column, Column, Column]:
        """Derive a key's page index, word index and bitmask from separate parts of its hash."""
        key_hash = F.xxhash64(*columns)
        one = F.lit(1).cast("long")
        shifts = [
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(BITS_PER_KEY)
        ]
        bitmask = reduce(
            Column.bitwiseOR,
            [F.call_function("shiftleft", one, shift) for shift in shifts],
        )
        word = F.shiftright(key_hash, 30).bitwiseAND(PAGE_WORDS - 1).cast("int")
        return F.shiftrightunsigned(key_hash, 34) % num_pages, word, bitmask

    words = [
        F.bit_or(F.when(F.col("word") == word, F.col("bits")).otherwise(0))
        for word in range(PAGE_WORDS)
    ]
    hashed_keys_df = keys_df.select(*hash_key(keys_df.columns)).toDF(
        "page", "word", "bits"
    )
    bloom_df = materialize(
        hashed_keys_df.groupBy("page").agg(F.array(*words).alias("words"))
    )
    probed_df, hits = df, []
    for i, probe_key in enumerate(probe_keys):
        page, word, bitmask = hash_key(probe_key)
        pages_df = F.broadcast(bloom_df.toDF(f"_page_{i}", f"_words_{i}"))
        probed_df = probed_df.join(pages_df, page == F.col(f"_page_{i}"), "left")
        hits.append(F.get(f"_words_{i}", word).bitwiseAND(bitmask).eqNullSafe(bitmask))
    return probed_df, hits


def with_bloom_filter_flags(
    df: DataFrame, keys_df: DataFrame, probe_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a flag for each named probe key, true if it might be in ``keys_df``. Equal values get the same flag."""
    probed_df, hits = _probe_bloom_filter(df, keys_df, list(probe_keys.values()))
    return probed_df.select(
        *df.columns,
        *[hit.alias(name) for name, hit in zip(probe_keys, hits, strict=True)],
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, probe_keys: Sequence[Sequence[str]]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into definite non-matches and candidates that might match ``keys_df`` on any of ``probe_keys``.

    Each probe key lists columns with the same types as those of ``keys_df``. Each of the two results rescans ``df``.
    """
    probed_df, hits = _probe_bloom_filter(df, keys_df, probe_keys)
    is_candidate = reduce(or_, hits)
    return probed_df.filter(~is_candidate).select(*df.columns), probed_df.filter(
        is_candidate
    ).select(*df.columns)


def bloom_filter_join(
    df: DataFrame, right: DataFrame, keys: Sequence[str], how: str, stored: bool = True
) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join that shuffles only candidate matches, or broadcasts ``right`` if small.

    Both sides are read more than once, so they should be materialized or cheap to recompute. If ``stored`` is false,
    ``df`` is materialized here, except in the broadcast case, where it is read only once.
    """
    if right.count() <= skew.MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(right), list(keys), how)
    unmatched_df, candidates_df = split_by_bloom_filter(
        df if stored else materialize(df), right.select(*keys), [keys]
    )
    return candidates_df.join(right, list(keys), how).unionByName(
        unmatched_df, allowMissingColumns=True
    )
