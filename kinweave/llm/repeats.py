"""Remove substrings that duplicate a long substring of an earlier document, using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so the corpus is partitioned into small groups of passages such
that identical windows (substrings of the minimum match length) always land in the same group:

1. Each window has an *anchor* (minimizer): the minimum fingerprint among its substrings of about half its length.
   Identical windows have the same anchor, and adjacent windows usually share one, so few anchors need to be shuffled.
2. Windows whose anchor occurs in multiple documents are extracted as passages. Their group key, ``home``, is the first
   document with that anchor, which keeps a long duplicate contiguous. Frequent anchors are their own group key.
3. Identical passages are deduplicated. Each group gets a suffix array, in which identical windows are adjacent and are
   compared byte by byte. Oversized groups are repartitioned by longer anchors, and finally by whole windows.

Fingerprints only determine which windows are sorted together, so hash collisions affect run time but never the result.
The suffix array is built with the linear-time grouping algorithm of Baier (2016).
"""

import gc
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinweave.distributed.scratch import discarding_scratch, materialize
from kinweave.distributed.sieve import split_by_bloom_filter
from kinweave.distributed.skew import lookup_join
from kinweave.llm.words import text_digest
from kinweave.session import get_task_count

POSITION_BITS = 16
BLOCK_BYTES = 8 << 20
BUCKET_TEXT_BYTES = 8 << 20
SUFFIX_ARRAY_BYTES = 1 << 14
# An anchor with at least this many runs in one text block is frequent; its runs are spread over buckets to avoid skew.
FREQUENT_ANCHOR_RUNS = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RUN_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("frequent", "?"),
    ]
)


def build_suffix_array(text: bytes) -> list[int]:
    """Return the start offsets of all suffixes, in lexicographic order of the suffixes.

    Suffixes are first grouped by their longest Lyndon prefix. Groups are initialized by first byte and processed in
    descending order. A member's previous smaller suffix is its nearest unprocessed neighbour on the left. That suffix's
    prefix is extended by the member's, so it moves to a new group directly above its old one. A single ascending scan
    then orders each group, since a member's rank follows from that of the suffix after its Lyndon prefix.
    """
    # Positions are 1-based. Position 0 and the trailing empty suffix are in sentinel group 256, which is never processed.
    end = len(text) + 1
    group_ids = [256, *text, 256]
    members: list[list[int]] = [[] for _ in range(257)]
    for position, byte in enumerate(text, 1):
        members[byte].append(position)
    # Linked list of the groups split off above each group, in descending order.
    first_split = [0] * 257
    last_split = [0] * 257
    next_split = [0] * 257
    prev_position = list(range(-1, end))
    next_position = list(range(1, end + 2))
    first_slot: dict[int, int] = {}
    num_remaining = end

    stack = list(range(256))
    while stack:
        group = stack[-1]
        if split := first_split[group]:
            first_split[group] = next_split[split]
            stack.append(split)
            continue
        stack.pop()
        new_groups: dict[int, int] = {}
        for position in members[group]:
            if group_ids[position] == group:
                num_remaining -= 1
                prev_smaller = prev_position[position]
                successor = next_position[position]
                next_position[prev_smaller], prev_position[successor] = (
                    successor,
                    prev_smaller,
                )
                old_group = group_ids[prev_smaller]
                if old_group in new_groups:
                    group_ids[prev_smaller] = new_group = new_groups[old_group]
                    members[new_group].append(prev_smaller)
                elif prev_smaller:
                    group_ids[prev_smaller] = new_groups[old_group] = new_group = len(
                        members
                    )
                    members.append([prev_smaller])
                    first_split.append(0)
                    last_split.append(0)
                    next_split.append(0)
                    if first_split[old_group]:
                        next_split[last_split[old_group]] = new_group
                    else:
                        first_split[old_group] = new_group
                    last_split[old_group] = new_group
        first_slot[group] = num_remaining

    suffix_array = [end] * end
    group_ids[0] = -1
    for position in suffix_array:
        position -= 1
        while (group := group_ids[position]) >= 0:
            suffix_array[first_slot[group]] = position
            first_slot[group] += 1
            group_ids[position] = -1
            position = prev_position[position]
    return [position - 1 for position in suffix_array[1:]]


def _flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array that contains no nulls."""
    _, offsets, data = pa.concat_arrays([texts.cast(pa.large_binary())]).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view that reads the eight bytes at each position as a uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _compute_fingerprints(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit fingerprint of the ``length`` bytes starting at each position."""
    words = _sliding_uint64_view(data) * _HASH_MULTIPLIER
    words ^= words >> np.uint64(32)
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _find_anchor_runs(
    texts: pa.Array, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, end and anchor of each run of consecutive windows that share an anchor.

    Each window belongs to exactly one run.
    """
    data, offsets = _flatten(texts)
    num_candidates = window - anchor_bytes + 1
    step = (1 << POSITION_BITS) - window
    positions = np.arange(1 << POSITION_BITS, dtype=np.uint64)
    starts = []
    anchors = []
    for chunk_start in range(0, len(data) - window + 1, step):
        hashes = _compute_fingerprints(
            data[chunk_start : chunk_start + step + window - 1], anchor_bytes
        )
        covered = 1
        minima = (
            hashes >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)
            | positions[: len(hashes)]
        )
        while covered < num_candidates:
            shift = min(covered, num_candidates - covered)
            minima = np.minimum(minima[:-shift], minima[shift:])
            covered = covered + shift
        is_run_start = np.append(True, minima[1:] != minima[:-1])
        is_run_start[
            offsets[
                slice(*offsets.searchsorted((chunk_start, chunk_start + len(minima))))
            ]
            - chunk_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        starts.append(chunk_start + run_starts)
        anchors.append(hashes[minima[run_starts].astype(np.uint16)])
    start = np.concatenate([np.zeros(0, np.int64), *starts])
    anchor = np.concatenate([positions[:0], *anchors])
    text_idx = offsets.searchsorted(start, side="right") - 1
    end = np.minimum(
        np.append(start[1:] + window - 1, len(data))[: len(start)],
        offsets[text_idx + 1],
    )
    valid = end - start >= window
    text_idx = text_idx[valid]
    return (
        text_idx,
        start[valid] - offsets[text_idx],
        end[valid] - offsets[text_idx],
        anchor[valid].view(np.int64),
    )


def _pack_runs(runs: np.ndarray) -> bytes:
    """Transpose runs into byte planes and compress them, which leaves little more than the size of their anchors."""
    return pa.compress(
        runs.view(np.uint8).reshape(len(runs), -1).T.tobytes(), "zstd", asbytes=True
    )


def _unpack_runs(packed: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, count * _RUN_DTYPE.itemsize, "zstd"), np.uint8
    )
    return byte_planes.reshape(-1, count).T.ravel().view(_RUN_DTYPE)


def _bucket_runs_by_anchor(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row of packed runs per text block and anchor bucket."""
    for batch in batches:
        block_ids = (
            pc.binary_length(batch["bytes"]).to_numpy().cumsum(dtype=np.int64)
            // BLOCK_BYTES
        )
        for first_row, num_rows in zip(
            *np.unique(block_ids, return_index=True, return_counts=True)[1:],
            strict=True,
        ):
            block = batch.slice(first_row, num_rows)
            text_idx, start, end, anchor = _find_anchor_runs(
                block["bytes"], window, window // 2
            )
            _, first_idx, inverse, run_counts = np.unique(
                anchor, return_index=True, return_inverse=True, return_counts=True
            )
            is_frequent = run_counts[inverse] >= FREQUENT_ANCHOR_RUNS
            # One run marks the anchor as frequent in its hash bucket. The rest need no lookup and are spread round-robin.
            is_round_robin = is_frequent.copy()
            is_round_robin[first_idx] = False
            bucket = (
                np.where(is_round_robin, np.arange(len(anchor)), anchor >> 8) % buckets
            )
            order = np.argsort(
                bucket.astype(np.min_scalar_type(buckets)), kind="stable"
            )
            bucket_ids, offsets, counts = np.unique(
                bucket[order], return_index=True, return_counts=True
            )
            columns = [
                anchor,
                block["doc_id"].to_numpy()[text_idx],
                start,
                end - start,
                is_frequent,
            ]
            sorted_runs = np.rec.fromarrays(
                [column[order] for column in columns], dtype=_RUN_DTYPE
            ).view(np.ndarray)
            packed = [
                _pack_runs(sorted_runs[offset : offset + size])
                for offset, size in zip(offsets, counts, strict=True)
            ]
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "count": counts,
                    "runs": pa.array(packed, pa.binary()),
                }
            )


def _find_shared_runs(bucket: pa.Table) -> pa.Table:
    """Return a bucket's runs whose anchor is frequent or occurs in multiple documents, with their ``home`` group key."""
    runs = np.concatenate(
        list(map(_unpack_runs, bucket["runs"].to_pylist(), bucket["count"].to_pylist()))
    )
    anchor, doc_id, start, length, frequent = (
        runs[name].copy() for name in _RUN_DTYPE.names
    )
    order = np.argsort(anchor)
    is_new_anchor = np.append(True, np.diff(anchor[order]) != 0)
    anchor_starts = np.flatnonzero(is_new_anchor)
    anchor_idx = is_new_anchor.cumsum() - 1
    first_doc, last_doc = (
        ufunc.reduceat(doc_id[order], anchor_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    is_frequent = np.logical_or.reduceat(frequent[order], anchor_starts)
    group_key = np.empty_like(anchor)
    group_key[order] = np.where(is_frequent, anchor[order[anchor_starts]], first_doc)[
        anchor_idx
    ]
    shared = np.sort(order[(is_frequent | (first_doc < last_doc))[anchor_idx]])
    return pa.table(
        {
            "doc_id": doc_id[shared],
            "start": start[shared],
            "length": length[shared],
            "home": group_key[shared],
        }
    )


def _merge_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge contiguous runs with the same group key. The input must be sorted by document and start offset."""
    for batch in batches:
        doc_id, start, length, group_key = (
            column.to_numpy() for column in batch.columns
        )
        end = start + length
        contiguous = (
            (doc_id[1:] == doc_id[:-1])
            & (group_key[1:] == group_key[:-1])
            & (start[1:] == end[:-1] - window + 1)
        )
        first = np.append(True, ~contiguous)
        last = np.append(~contiguous, True)
        yield pa.record_batch(
            [doc_id[first], start[first], end[last] - start[first], group_key[first]],
            batch.schema.names,
        )


def _split_passages_by_anchor(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split passages into anchor runs, using each run's anchor as its new group key."""
    for batch in batches:
        for first_row in range(0, len(batch), 256):
            block = batch.slice(first_row, 256)
            text_idx, start, end, anchor = _find_anchor_runs(
                block["passage"], window, anchor_bytes
            )
            passages = block["passage"].to_pylist()
            segments = [
                passages[row][a:b]
                for row, a, b in zip(
                    text_idx.tolist(), start.tolist(), end.tolist(), strict=True
                )
            ]
            yield pa.record_batch(
                {
                    "owner": block["variant"].take(text_idx),
                    "doc_id": block["doc_id"].take(text_idx),
                    "start": start.astype(np.int32),
                    "home": anchor,
                    "passage": pa.array(segments, pa.binary()),
                }
            )


def _search_passages(passages: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans of each passage covered by windows that also occur in a passage of an earlier document."""
    data, offsets = _flatten(passages["passage"])
    passage_ids = np.repeat(np.arange(len(passages)), np.diff(offsets))
    # Most windows around a shared anchor are unique. Bytes covered only by unique windows need not be sorted.
    hashes = _compute_fingerprints(data, window)
    starts = np.flatnonzero(
        np.arange(len(hashes)) + window <= offsets[passage_ids[: len(hashes)] + 1]
    )
    _, inverse, counts = np.unique(
        hashes[starts], return_inverse=True, return_counts=True
    )
    is_candidate = np.zeros(len(data), bool)
    is_candidate[starts[counts[inverse] > 1]] = True
    candidate_cumsum = is_candidate.cumsum()
    covered = np.flatnonzero(
        candidate_cumsum > np.append(np.zeros(window, int), candidate_cumsum[:-window])
    )

    # Construction allocates many small lists but no reference cycles, so garbage collection would only add overhead.
    gc.disable()
    try:
        suffixes = covered[build_suffix_array(data[covered].tobytes())]
    finally:
        gc.enable()
    suffixes = suffixes[is_candidate[suffixes]]
    is_new_window = np.arange(len(suffixes)) == 0
    words = _sliding_uint64_view(data)
    for offset in (*range(0, window - 8, 8), window - 8):
        is_new_window[1:] |= np.diff(words[suffixes + offset]) != 0
    doc_id = passages["doc_id"].to_numpy()[passage_ids[suffixes]]
    first_doc = np.minimum.reduceat(doc_id, np.flatnonzero(is_new_window))[
        is_new_window.cumsum() - 1
    ]
    repeat_starts = np.sort(suffixes[first_doc < doc_id])
    first_window = repeat_starts[np.diff(repeat_starts, prepend=-2) > 1]
    last_window = repeat_starts[np.diff(repeat_starts, append=len(data) + 1) > 1]
    passage_idx = passage_ids[first_window]
    bounds = [
        (position - offsets[passage_idx]).astype(np.int32)
        for position in (first_window, last_window + window)
    ]
    return pa.record_batch(
        [passages["variant"].take(passage_idx), *bounds], ["owner", "start", "end"]
    )


def _search_passage_groups(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find repeats in a partition sorted by ``home``. Small groups share a suffix array, and no group is split."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        end_offsets = pc.binary_length(pending["passage"]).to_numpy().cumsum()
        processed_rows = 0
        processed_bytes = 0
        results = []
        for last_row in np.flatnonzero(np.diff(pending["home"].to_numpy())).tolist():
            if end_offsets[last_row] - processed_bytes >= SUFFIX_ARRAY_BYTES:
                results.append(
                    _search_passages(
                        pending.slice(processed_rows, last_row + 1 - processed_rows),
                        window,
                    )
                )
                processed_rows = last_row + 1
                processed_bytes = end_offsets[last_row]
        pending = pending.slice(processed_rows)
        if results:
            yield pa.concat_batches(results)
    if pending is not None:
        yield _search_passages(pending, window)


def _variant_key() -> Column:
    return F.struct("home", text_digest(F.col("passage")).alias("digest")).alias(
        "variant"
    )


@discarding_scratch(keep_last=True)
def _find_variant_repeats(
    passages: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    max_group_bytes: int,
) -> DataFrame:
    """Return one row per distinct passage (``variant``) that has repeats.

    ``first_doc`` is set if the passage occurs in multiple documents. ``spans`` holds the repeated spans in its
    earliest document.
    """
    variants = materialize(
        passages.groupBy("home", "passage").agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_doc")
        )
    )
    is_oversized = (F.col("size") > max_group_bytes) & F.lit(bool(anchor_lengths))
    oversized_groups = materialize(
        variants.groupBy("home")
        .agg(F.count("*").alias("variants"), F.sum(F.length("passage")).alias("size"))
        .filter(is_oversized)
    )
    candidates = variants.drop("last_doc")
    owner_field = "owner struct<home: long, digest: binary>"
    repeats = (
        lookup_join(candidates, oversized_groups, ["home"], "left_anti")
        .repartition(get_task_count(passages.sparkSession), "home")
        .withColumn("variants", F.count("*").over(Window.partitionBy("home")))
        .filter(F.col("variants") > 1)
        .sortWithinPartitions("home")
        .select(_variant_key(), "doc_id", "home", "passage")
        .mapInArrow(
            partial(_search_passage_groups, window=window),
            f"{owner_field}, start int, end int",
        )
    )
    groups_to_split = oversized_groups.filter(F.col("variants") > 1)
    if not groups_to_split.isEmpty():
        split_passages = partial(
            _split_passages_by_anchor, window=window, anchor_bytes=anchor_lengths[0]
        )
        segment_schema = (
            f"{owner_field}, doc_id long, start int, home long, passage binary"
        )
        to_split = lookup_join(
            candidates, groups_to_split, ["home"], "left_semi"
        ).select(_variant_key(), "doc_id", "passage")
        segments = materialize(to_split.mapInArrow(split_passages, segment_schema))
        repeats = repeats.unionAll(
            _find_repeated_spans(segments, window, anchor_lengths[1:], max_group_bytes)
        )

    duplicates = variants.filter(F.col("doc_id") < F.col("last_doc")).select(
        _variant_key(), F.col("doc_id").alias("first_doc")
    )
    spans = repeats.groupBy(F.col("owner").alias("variant")).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return materialize(duplicates.join(spans, "variant", "full"))


@discarding_scratch(keep_last=True)
def _find_repeated_spans(
    passages: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    max_group_bytes: int,
) -> DataFrame:
    """Return ``owner``, ``start`` and ``end`` for every repeated span.

    In both the input passages and the result, offsets are relative to the parent text identified by ``owner``.
    """
    variant_repeats = _find_variant_repeats(
        passages, window, anchor_lengths, max_group_bytes
    )
    occurrences = passages.select(
        "owner",
        "doc_id",
        F.col("start").alias("offset"),
        _variant_key(),
        F.length("passage").alias("size"),
    )
    # As the corpus grows, more passages share an anchor but no window. They have no match, so drop them before the join.
    candidates = materialize(
        split_by_bloom_filter(
            occurrences, variant_repeats.select("variant"), [["variant"]]
        )[1]
    )
    full_span = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("end")))
    repeated_spans = F.when(F.col("first_doc") < F.col("doc_id"), full_span).otherwise(
        F.col("spans")
    )
    return materialize(
        lookup_join(candidates, variant_repeats, ["variant"])
        .select("owner", "offset", F.inline(repeated_spans))
        .select(
            "owner",
            *[
                (F.col("offset") + F.col(bound)).alias(bound)
                for bound in ("start", "end")
            ],
        )
    )


@discarding_scratch(keep_last=True)
def _find_shared_passages(docs: DataFrame, owner_key: Column, window: int) -> DataFrame:
    """Extract passages whose anchors are frequent or occur in multiple documents, with their ``home`` group key."""
    num_tasks = get_task_count(docs.sparkSession)
    num_buckets = max(
        num_tasks,
        (docs.agg(F.sum(F.length("bytes"))).first()[0] or 0) // BUCKET_TEXT_BYTES,
    )
    run_schema = "doc_id long, start int, length int, home long"
    shared_runs = materialize(
        docs.mapInArrow(
            partial(_bucket_runs_by_anchor, window=window, buckets=num_buckets),
            "bucket long, count long, runs binary",
        )
        .groupBy("bucket")
        .applyInArrow(_find_shared_runs, run_schema)
        .repartition(num_tasks, "doc_id")
        .sortWithinPartitions("doc_id", "start")
        .mapInArrow(partial(_merge_runs, window=window), run_schema)
    )
    runs_by_doc = shared_runs.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length", "home")).alias("runs")
    )
    runs_with_passage = F.transform(
        "runs",
        lambda run: run.withField(
            "passage", F.substring("bytes", run["start"] + 1, run["length"])
        ),
    )
    # Rows with the same id also get each other's runs. This is safe: the extra passages come from the row's own text.
    return materialize(
        docs.join(runs_by_doc.hint("shuffle_hash"), "doc_id")
        .select(owner_key, "doc_id", "bytes", "runs")
        .select("owner", "doc_id", F.inline(runs_with_passage))
        .filter(F.length("passage") >= window)
        .drop("length")
    )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 50, max_group_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes against the original input, including overlapping matches. Returns ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` (0-based ``start``, exclusive ``end``) and the ``kept`` bytes, which may
    begin or end mid-character. ``max_group_bytes`` is an approximate upper bound on the length of each suffix array.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, so duplicate rows get
    the same result. Rows with a null id are excluded from matching and keep their full text. Other columns are ignored,
    and empty input produces an empty result.
    """
    if not 16 <= min_bytes <= 1 << (POSITION_BITS - 1):
        raise ValueError(
            f"min_bytes must lie between 16 and {1 << (POSITION_BITS - 1)}"
        )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
    )
    owner_key = F.struct("doc_id", F.xxhash64("bytes").alias("text_hash")).alias(
        "owner"
    )
    eligible_docs = texts.filter(
        F.col("doc_id").isNotNull() & (F.length("bytes") >= min_bytes)
    )
    with discarding_scratch(keep_last=True):
        passages = _find_shared_passages(eligible_docs, owner_key, min_bytes)
        repeats = _find_repeated_spans(
            passages, min_bytes, (3 * min_bytes // 4, min_bytes), max_group_bytes
        )
    spans = repeats.groupBy("owner").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )

    @F.arrow_udf("spans array<struct<start: int, end: int>>, kept binary")
    def remove_spans(contents: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        results = []
        for content, start, end in zip(contents.to_pylist(), starts, ends, strict=True):
            if not start.is_valid:
                results.append(([], content))
                continue
            start, end = start.values.to_numpy(), np.maximum.accumulate(
                end.values.to_numpy()
            )
            has_gap = start[1:] > end[:-1]
            start, end = (
                start[np.append(True, has_gap)].tolist(),
                end[np.append(has_gap, True)].tolist(),
            )
            remaining_bytes = b"".join(
                content[a:b] for a, b in zip([0, *end], [*start, None], strict=True)
            )
            results.append((list(zip(start, end, strict=True)), remaining_bytes))
        span_type = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(
            results, pa.struct([("spans", pa.list_(span_type)), ("kept", pa.binary())])
        )

    joined = texts.select(owner_key, "doc_id", "bytes").join(
        spans.hint("shuffle_hash"), "owner", "left"
    )
    result = remove_spans("bytes", "spans.start", "spans.end")
    return joined.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        result["spans"].alias("spans"),
        result["kept"].alias("kept"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with earlier ones (matches of 50+ bytes) and a digest of the remaining bytes."""
    return remove_repeated_substrings(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
