"""Remove exact and near-duplicate lines from a corpus by edit distance, using only DataFrame functions.

This is a partition-based edit similarity join (Li, Deng, Wang and Feng, 2011). A line that allows k edits is indexed by
k + 1 segments, so any near duplicate contains one of them unchanged at nearly the same offset. Each line probes those
offsets for every candidate length, and candidate pairs are verified with a banded bit-parallel edit distance (Hyyrö,
2003).

Lines generated from one template share a segment without being near duplicates, which creates hot keys. Lines with a
hot key are split again into many short segments and indexed by their rarest ones, which cover the variable parts of
the template. Any choice of k + 1 segments leaves one unchanged, so no matching pair is missed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.distributed.skew import lookup_join, tiled_join
from kinweave.llm.words import text_digest

# One edit is allowed per LENGTH_STEP characters. Lengths are also bucketed by this step, so that lines of similar
# length are segmented at the same offsets.
LENGTH_STEP = 16
TILE_LINES, CROWDED_LINES = 512, 512
# Base widths of short segments. Each grows by its base width per WIDENING_STEP characters to bound the segment count.
SHORT_WIDTHS, WIDENING_STEP = (4, 8), 128
LINE_COLUMNS = ("place", "line", "length", "parity")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _segment_keys(
    line: Column, length: Column, length_bucket: Column, max_edits: int, is_probe: bool
) -> Column:
    """Return a line's index keys or, if ``is_probe``, every key under which a near duplicate could be indexed.

    At least one unchanged segment has no more edits than segments on either side of it. Segments are positioned from
    the nearer end of the line, so the n-th segment from that end shifts by at most n characters. A line that allows no
    edits is a single segment.
    """

    def build_keys(edits: int) -> Column:
        width = (
            F.floor(length_bucket * LENGTH_STEP / (edits + 1)).cast("int")
            if edits
            else length
        )
        keys = []
        for segment in range(edits + 1):
            from_end = min(segment, edits - segment)
            start = (
                from_end * width
                if segment == from_end
                else length - (from_end + 1) * width
            )
            for shift in range(-from_end, from_end + 1) if is_probe else [0]:
                keys.append(
                    F.xxhash64(
                        length_bucket,
                        F.lit(segment),
                        F.substring(line, start + shift + 1, width),
                    )
                )
        return F.array(*keys)

    short_line_keys = [
        F.when(length_bucket == edits, build_keys(edits)) for edits in range(max_edits)
    ]
    return F.coalesce(*short_line_keys, build_keys(max_edits))


def _candidate_length_buckets(length: Column, step: int, max_edits: int) -> Column:
    """Return the length buckets of width ``step`` that a near-duplicate line can fall into."""
    return F.sequence(
        *[
            F.floor(F.greatest(length + delta, F.lit(0)) / step)
            for delta in (-max_edits, max_edits)
        ]
    )


def _char_parity_mask(line: Column) -> Column:
    """Return a bitmask of the count parity of 64 character classes. A single edit flips at most two bits."""
    return F.aggregate(
        F.split(line, ""),
        F.lit(0).cast("long"),
        lambda mask, char: mask.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(char))
        ),
    )


def _common_affix_length(
    a: Column, b: Column, limit: Column, affix_fn: Callable[[Column, Column], Column]
) -> Column:
    """Binary search for the common prefix (``F.left``) or suffix (``F.right``) length, capped at ``limit``."""

    def extend(matched: Column, step: Column) -> Column:
        can_extend = (step <= limit - matched) & (
            affix_fn(a, matched + step) == affix_fn(b, matched + step)
        )
        return F.when(can_extend, matched + step).otherwise(matched)

    return F.aggregate(
        F.lit([1 << power for power in range(30, -1, -1)]), F.lit(0), extend
    )


def _banded_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return the edit distance of two character arrays, or some value above ``max_edits`` if it exceeds that limit.

    The array sizes must differ by at most ``max_edits``. The state encodes one column of the distance matrix as bit
    vectors of positive (``vp``) and negative (``vn``) vertical deltas, for the rows within ``max_edits`` of the
    diagonal. The band moves down one row per character of ``b``. The cost is tracked along the diagonal that ends in
    the last cell, where it never decreases, so the remaining updates are skipped once it exceeds the limit.
    """
    band_mask = (1 << (2 * max_edits + 1)) - 1
    upper_band_mask = (1 << max_edits) - 1
    length_diff = F.size(a) - F.size(b)

    def make_state(vp: Column, vn: Column, cost: Column, column: Column) -> Column:
        return F.struct(
            vp.alias("rises"),
            vn.alias("falls"),
            cost.alias("cost"),
            column.alias("column"),
        )

    def advance(state: Column, char: Column) -> Column:
        vp, vn = state["rises"], state["falls"]
        match_mask = sum(
            F.when(
                F.get(a, state["column"] + bit - max_edits) == char, 1 << bit
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        )

        def diagonal_zero_mask(eq: Column) -> Column:
            carry = (eq.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carry.bitwiseOR(eq).bitwiseOR(vn).bitwiseAND(band_mask)

        def next_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(F.bitwise_not(d0.bitwiseOR(vp)))
            d0_shifted = F.shiftright(d0, 1)
            return make_state(
                d0.bitwiseAND(vp)
                .bitwiseOR(F.bitwise_not(d0_shifted.bitwiseOR(hp)))
                .bitwiseAND(band_mask),
                d0_shifted.bitwiseAND(hp),
                state["cost"] + 1 - F.getbit(d0, length_diff + max_edits),
                state["column"] + 1,
            )

        return F.when(state["cost"] > max_edits, state).otherwise(
            _let(_let(match_mask, diagonal_zero_mask), next_state)
        )

    initial_state = make_state(
        F.lit(band_mask - upper_band_mask),
        F.lit(upper_band_mask),
        F.abs(length_diff),
        F.lit(0),
    )
    return F.aggregate(
        b, initial_state, advance, lambda final_state: final_state["cost"]
    )


def is_within_edit_distance(
    a: Column, b: Column, max_edits: int, row_max_edits: Column | None = None
) -> Column:
    """Check whether the Levenshtein distance between two strings is at most ``max_edits``.

    ``row_max_edits`` optionally lowers that limit per row.
    """
    min_length = F.least(F.length(a), F.length(b))
    threshold = (
        F.lit(max_edits)
        if row_max_edits is None
        else F.least(row_max_edits, F.lit(max_edits))
    )

    def compare_trimmed(prefix_len: Column, suffix_len: Column) -> Column:
        trimmed = [
            F.substring(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
            for text in (a, b)
        ]
        char_arrays = F.array(
            *[F.array_remove(F.split(substring, ""), "") for substring in trimmed]
        )
        return _let(
            char_arrays,
            lambda pair: _banded_edit_distance(pair[0], pair[1], max_edits)
            <= threshold,
        )

    def compare_after_prefix(prefix_len: Column) -> Column:
        suffix_len_expr = _let(
            min_length - prefix_len,
            lambda limit: _common_affix_length(a, b, limit, F.right),
        )
        return _let(
            suffix_len_expr, lambda suffix_len: compare_trimmed(prefix_len, suffix_len)
        )

    is_match = _let(
        _let(min_length, lambda limit: _common_affix_length(a, b, limit, F.left)),
        compare_after_prefix,
    )
    return F.when(F.abs(F.length(a) - F.length(b)) <= max_edits, is_match).otherwise(
        False
    )


def _doc_key() -> Column:
    """Return a key that sorts by id and distinguishes documents even when ids are duplicated or null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_key")


def _build_short_segment_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``key`` of each short segment a near duplicate could have. ``own`` flags an indexed line's own keys."""
    length = F.col("length")
    width = F.col("width")
    scale = F.col("scale")
    start = (F.col("segment") * width + F.col("shift")).cast("int")
    is_index_key = (
        F.col("indexed")
        & (F.col("shift") == 0)
        & (scale == F.floor(length / WIDENING_STEP))
    )
    return (
        lines.withColumn(
            "scale",
            F.explode(_candidate_length_buckets(length, WIDENING_STEP, max_edits)),
        )
        .withColumn(
            "width",
            F.explode(
                F.array(*[((scale + 1) * base).cast("int") for base in SHORT_WIDTHS])
            ),
        )
        .withColumn(
            "segment",
            F.explode(F.sequence(F.lit(0), F.floor((length + max_edits) / width))),
        )
        .withColumn("shift", F.explode(F.lit(list(range(-max_edits, max_edits + 1)))))
        .filter(start.between(0, length - width))
        .select(
            "place",
            "width",
            (F.least(F.floor(length / LENGTH_STEP), F.lit(max_edits)) + 1)
            .cast("int")
            .alias("needed"),
            F.xxhash64("width", "segment", F.substring("line", start + 1, width)).alias(
                "key"
            ),
            is_index_key.alias("own"),
        )
    )


def _index_by_rarest_segments(lines: DataFrame, max_edits: int) -> DataFrame:
    """Re-index lines with hot keys by their rarest short segments, at the width that matches the fewest probes."""
    probes = _build_short_segment_keys(lines, max_edits)
    key_counts = materialize(probes.groupBy("key").count().filter(F.col("count") > 1))
    keys_by_frequency = F.array_sort(
        F.collect_set(F.struct(F.coalesce("count", F.lit(1)).alias("count"), "key"))
    )
    cost = F.aggregate(
        "rarest.count", F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    index_entries = materialize(
        lookup_join(probes.filter(F.col("own")), key_counts, ["key"], "left")
        .groupBy("place", "width", "needed")
        .agg(F.slice(keys_by_frequency, 1, F.col("needed")).alias("rarest"))
        .filter(F.size("rarest") == F.col("needed"))
        .groupBy("place")
        .agg(F.min(F.struct(cost.alias("cost"), "rarest")).alias("best"))
        .select("place", F.inline("best.rarest"))
        .filter(F.col("count") > 1)
        .select("place", "key")
    )
    index_keys = materialize(index_entries.select("key").distinct())
    matched_probes = lookup_join(
        probes.select("key", "place"), index_keys, ["key"], "left_semi"
    )
    line_keys = (
        matched_probes.withColumn("indexed", F.lit(False))
        .unionByName(index_entries.withColumn("indexed", F.lit(True)))
        .groupBy("place", "key")
        .agg(F.bool_or("indexed").alias("indexed"))
    )
    return materialize(line_keys.join(lines.select(*LINE_COLUMNS), "place"))


def _find_near_duplicate_lines(
    docs: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return the position (``place``) of each first occurrence that is within ``max_edits`` of an earlier one."""
    probes = first_occurrences.select(
        "place", "index_keys", F.explode("probe_keys").alias("key")
    ).select(
        "place", "key", F.array_contains("index_keys", F.col("key")).alias("indexed")
    )
    # Most segments occur in a single line, so only fetch the text of lines that share a key.
    shared_keys = materialize(
        probes.groupBy("key")
        .agg(F.count("*").alias("lines"), F.bool_or("indexed").alias("indexed"))
        .filter((F.col("lines") > 1) & F.col("indexed"))
        .select("key", (F.col("lines") > CROWDED_LINES).alias("crowded"))
    )
    candidates_by_doc = materialize(
        lookup_join(probes, shared_keys, ["key"])
        .groupBy("place")
        .agg(F.collect_list(F.struct("key", "indexed", "crowded")).alias("keys"))
        .groupBy("place.doc_key")
        .agg(F.collect_list(F.struct("place", "keys")).alias("wanted"))
    )
    texts = docs.select(_doc_key(), "text").join(
        candidates_by_doc.hint("shuffle_hash"), "doc_key"
    )
    with_text = F.transform(
        "wanted",
        lambda entry: entry.withField(
            "line", F.get("lines", entry["place"]["line_no"])
        ),
    )
    candidates = materialize(
        texts.select(F.split("text", "\n").alias("lines"), "wanted")
        .select(F.inline(with_text))
        .withColumns(
            {"length": F.length("line"), "parity": _char_parity_mask(F.col("line"))}
        )
    )

    entries = (
        candidates.select(*LINE_COLUMNS, F.inline("keys"))
        .filter(~F.col("crowded"))
        .drop("crowded")
    )
    if not shared_keys.filter(F.col("crowded")).isEmpty():
        is_indexed = F.exists(
            "keys", lambda entry: entry["crowded"] & entry["indexed"]
        ).alias("indexed")
        hot_key_lines = candidates.filter(
            F.array_contains("keys.crowded", True)
        ).select(*LINE_COLUMNS, is_indexed)
        entries = entries.unionByName(
            _index_by_rarest_segments(materialize(hot_key_lines), max_edits)
        )
    index_entries = entries.filter(F.col("indexed")).select(
        "key", *[F.col(name).alias(f"other_{name}") for name in LINE_COLUMNS]
    )
    prefilter = (
        (F.abs(F.col("length") - F.col("other_length")) <= max_edits)
        & (
            F.bit_count(F.col("parity").bitwiseXOR(F.col("other_parity")))
            <= 2 * max_edits
        )
        & (F.col("other_place") < F.col("place"))
    )
    row_max_edits = F.floor(F.least("length", "other_length") / LENGTH_STEP)
    is_match = F.when(
        prefilter,
        is_within_edit_distance(
            F.col("line"), F.col("other_line"), max_edits, row_max_edits
        ),
    )
    return tiled_join(
        entries, index_entries, ["key"], TILE_LINES, exists=is_match
    ).select("place")


def dedup_lines(docs: DataFrame, max_edits: int = 2) -> DataFrame:
    """Remove from ``text`` every line that is an exact or near duplicate of an earlier line in the input.

    Lines are split on line feeds and ordered by ``doc_id`` and position. Two lines are near duplicates if they differ
    by at most one edit per 16 characters of the shorter line, and at most ``max_edits`` in total. The limit scales with
    length because a few edits change the meaning of a short line. Blank lines are always kept, and texts and lines are
    never truncated. The result has all input columns plus ``removed_lines``, which overwrites any column of that name.

    Null and empty texts are unchanged, and a text with every line removed becomes empty. Null ids sort first, and rows
    that share an id are ordered by a hash of their text. Rows with the same id and text are treated as one document
    and get the same result. Empty input produces empty output.
    """
    if not 0 <= max_edits <= 14:
        raise ValueError("max_edits must lie between 0 and 14")
    line, length = F.col("line"), F.col("length")
    # Every segment key uses the line length. Emitting it from a generator stops Spark from recomputing it per key.
    exploded_lines = (
        docs.select(_doc_key(), "text")
        .select("doc_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .filter(F.trim(line, F.lit(" \t\r\x0b\x0c")) != "")
        .select("*", F.explode(F.array(F.length(line))).alias("length"))
    )
    index_bucket = F.floor(length / LENGTH_STEP)
    probe_buckets = _candidate_length_buckets(length, LENGTH_STEP, max_edits)
    probe_keys = F.transform(
        probe_buckets,
        lambda bucket: _segment_keys(line, length, bucket, max_edits, True),
    )
    lines = materialize(
        exploded_lines.select(
            text_digest(line).alias("line_hash"),
            F.struct("doc_key", "line_no").alias("place"),
            _segment_keys(line, length, index_bucket, max_edits, False).alias(
                "index_keys"
            ),
            F.array_distinct(F.flatten(probe_keys)).alias("probe_keys"),
        )
    )
    first_occurrences = materialize(
        lines.groupBy("line_hash")
        .agg(
            F.min(F.struct("place", "index_keys", "probe_keys")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("line_hash", "first.*", "copies")
    )
    duplicated = materialize(
        first_occurrences.filter(F.col("copies") > 1).select(
            "line_hash", F.col("place").alias("first_place")
        )
    )
    exact_duplicates = lookup_join(
        lines.select("line_hash", "place"), duplicated, ["line_hash"]
    ).filter(F.col("place") != F.col("first_place"))
    removals = materialize(
        exact_duplicates.select("place")
        .unionAll(_find_near_duplicate_lines(docs, first_occurrences, max_edits))
        .groupBy("place.doc_key")
        .agg(F.collect_set("place.line_no").alias("removed"))
    )

    joined = (
        docs.select(_doc_key(), F.struct("*").alias("doc"))
        .join(removals.hint("shuffle_hash"), "doc_key", "left")
        .withColumn(
            "lines", F.when(F.col("removed").isNotNull(), F.split("doc.text", "\n"))
        )
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    updated_doc = (
        F.col("doc")
        .withField("text", F.coalesce(deduped_text, "doc.text"))
        .withField("removed_lines", F.coalesce(F.array_size("removed"), F.lit(0)))
    )
    return joined.select(updated_doc.alias("doc")).select("doc.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, allowing up to two edits."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return dedup_lines(docs.select("doc_id", "text"))
