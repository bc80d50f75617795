"""Cluster near-duplicate documents using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Standard banding needs independent minhashes for every hash table. Here each document has two small sets of half keys,
and every pair of one half key from each set forms a table key, so 2m half keys yield m * m tables. Documents that share
a table key are candidates, and a candidate pair is linked only if its exact Jaccard similarity meets the threshold.

Candidate pairs are never materialized. All members of a bucket are assigned to one candidate group, which is verified
in tiles of bounded size, and each tile returns a spanning forest of its edges. Pages generated from one template are
candidates without being near duplicates, so a large, poorly connected group is regrouped by rare shingles (prefix
filtering), which loses no edges.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinweave.distributed.graphs import connected_components
from kinweave.distributed.scratch import materialize
from kinweave.distributed.skew import lookup_join, with_group_aggregates
from kinweave.llm.words import shingle_hashes, text_digest, word_hashes
from kinweave.session import get_task_count

HALF_KEY_HASHES = 3
SHINGLES_PER_STEP = 4096
# Added to each document's shingle count when sizing blocks, to bound the number of short documents in a tile.
PER_DOCUMENT_OVERHEAD = 100


def required_half_key_count(min_percent: int, miss_rate: float) -> int:
    """Return the half keys needed per set to keep the false negative rate at the threshold within ``miss_rate``."""
    collision_prob = (min_percent / 100) ** HALF_KEY_HASHES
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate / 2) / math.log(1 - collision_prob))
    )


def _minhash_signatures(
    text: Column, shingle_words: int, half_key_count: int, seed: int
) -> Column:
    """Return a struct of the text's distinct shingle count (``n_shingles``) and MinHash ``half_keys``."""
    rng = np.random.default_rng(seed)
    multipliers = rng.integers(
        1 << 32, size=(half_key_count * HALF_KEY_HASHES, 1), dtype=np.uint32
    ) | np.uint32(1)
    key_coeffs = rng.integers(
        1 << 64, size=(half_key_count, HALF_KEY_HASHES), dtype=np.uint64
    ) | np.uint64(1)

    @F.arrow_udf("n_shingles long, half_keys array<long>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        sizes = np.zeros(len(texts), np.int64)
        minhashes = np.full(
            (len(texts), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, text in enumerate(texts):
            words = word_hashes(text.as_py())
            if len(words):
                shingles = np.sort(
                    shingle_hashes(words, min(shingle_words, len(words)))
                )
                sizes[row] = 1 + np.count_nonzero(np.diff(shingles))
                for start in range(0, len(shingles), SHINGLES_PER_STEP):
                    permuted = multipliers * shingles[
                        start : start + SHINGLES_PER_STEP
                    ].astype(np.uint32)
                    np.minimum(minhashes[row], permuted.min(axis=1), out=minhashes[row])
        keys = (
            (minhashes.reshape(-1, *key_coeffs.shape) * key_coeffs)
            .sum(axis=2)
            .view(np.int64)
        )
        half_keys = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * half_key_count, keys.ravel()
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes), half_keys], ["n_shingles", "half_keys"]
        )

    return compute_signatures(text.cast("binary"))


def _assign_candidate_groups(
    distinct_docs: DataFrame, half_keys_per_set: int
) -> DataFrame:
    """Assign each ``node`` to candidate groups (``home``) so that documents sharing a table key share a group."""
    half_keys = distinct_docs.select(
        "node", F.posexplode("half_keys").alias("slot", "half_key")
    )
    shared_half_keys = materialize(
        half_keys.groupBy("half_key")
        .count()
        .filter(F.col("count") > 1)
        .select("half_key")
    )
    # A half key unique to one document cannot be part of a shared table key, so this prunes most documents.
    in_first_set = F.col("slot") < half_keys_per_set
    half_key_sets = (
        lookup_join(half_keys, shared_half_keys, ["half_key"], "left_semi")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(in_first_set, F.col("half_key"))).alias("a"),
            F.collect_list(F.when(~in_first_set, F.col("half_key"))).alias("b"),
        )
    )
    return _group_by_shared_bucket(
        half_key_sets.select("node", "b", F.explode("a").alias("a"))
        .select("node", "a", F.explode("b").alias("b"))
        .select("node", F.xxhash64("a", "b").alias("bucket"))
    )


def _group_by_shared_bucket(entries: DataFrame) -> DataFrame:
    """Assign each ``node`` to candidate groups (``home``) so that nodes sharing a ``bucket`` share a group."""
    entries = materialize(entries)
    buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.min("node").alias("first"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = materialize(lookup_join(entries, buckets.drop("size"), ["bucket"]))
    # Any one group per bucket would be correct. Using the minimum node within two hops merges a cluster's buckets.
    min_neighbors = members.groupBy("node").agg(F.min("first").alias("nearest"))
    groups = materialize(
        members.join(min_neighbors, "node")
        .groupBy("bucket")
        .agg(F.min("nearest").alias("home"))
    )
    return lookup_join(members, groups, ["bucket"]).select("node", "home").distinct()


def _regroup_by_prefix_filter(
    members: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Reassign documents to candidate groups by prefix filtering, so that every similar pair shares a group.

    With shingles ordered by ascending document frequency, two similar documents must share a shingle in their
    prefixes, because each prefix is longer than the number of shingles the other document can lack. Template shingles
    are frequent and therefore sort last.
    """

    @F.arrow_udf("array<long>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        tokenized = map(word_hashes, texts.to_pylist())
        sets = [
            np.unique(shingle_hashes(words, min(shingle_words, len(words)))).view(
                np.int64
            )
            for words in tokenized
        ]
        return pa.array(sets, pa.list_(pa.int64()))

    docs = materialize(
        members.select("node", "n_shingles", "half_keys", "text").dropDuplicates(
            ["node"]
        )
    )
    shingles = materialize(
        docs.select(
            "node", "n_shingles", F.explode(extract_shingles("text")).alias("bucket")
        )
    )
    doc_freqs = with_group_aggregates(shingles, ["bucket"], {"holders": F.count("*")})
    rank = F.row_number().over(Window.partitionBy("node").orderBy("holders", "bucket"))
    max_missing = F.floor(F.col("n_shingles") * (100 - min_percent) / 100)
    prefixes = doc_freqs.withColumn("rank", rank).filter(
        (F.col("rank") <= max_missing + 1) & (F.col("holders") > 1)
    )
    return materialize(
        _group_by_shared_bucket(prefixes.select("node", "bucket")).join(docs, "node")
    )


def _link_tile(tile: pa.Table, shingle_words: int, min_percent: int) -> pa.RecordBatch:
    """Compare each probe document with all others in the tile, skipping pairs that are already connected.

    Returns each ``node`` with the ``root`` of its component, and an ``in_core`` flag that marks the component that was
    largest among the probe documents alone.
    """
    tile = tile.sort_by([("probes", "descending"), ("node", "ascending")])
    shingle_ids: dict[tuple, int] = {}
    shingle_sets = []
    for text in tile["text"]:
        words = text.as_py().lower().split()
        shingles = zip(
            *[words[offset:] for offset in range(min(shingle_words, len(words)))],
            strict=False,
        )
        shingle_sets.append(
            np.array(
                list(
                    {
                        shingle_ids.setdefault(shingle, len(shingle_ids))
                        for shingle in shingles
                    }
                )
            )
        )
    sizes = np.array([len(ids) for ids in shingle_sets])
    num_probes = int(tile["probes"].to_numpy().sum())
    half_keys = (
        tile["half_keys"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(shingle_sets), 2, -1)
    )
    root = np.arange(len(shingle_sets))
    probe_mask = np.zeros(len(shingle_ids), np.int8)

    def union_similar(probe: int, others: np.ndarray) -> None:
        others = others[root[others] != root[probe]]
        others = others[(half_keys[others] == half_keys[probe]).any(axis=2).all(axis=1)]
        if len(others):
            probe_mask[shingle_sets[probe]] = 1
            hits = probe_mask.take(
                np.concatenate([shingle_sets[other] for other in others.tolist()])
            )
            overlap = np.add.reduceat(
                hits, sizes[others].cumsum() - sizes[others], dtype=np.int64
            )
            probe_mask[shingle_sets[probe]] = 0
            similar = others[
                100 * overlap >= min_percent * (sizes[others] + sizes[probe] - overlap)
            ]
            if len(similar):
                root[np.isin(root, root[similar])] = root[probe]

    for probe in range(num_probes):
        union_similar(probe, np.arange(probe + 1, num_probes))
    core_root = np.bincount(root[:num_probes], minlength=1).argmax()
    for probe in range(num_probes if num_probes < len(shingle_sets) else 0):
        union_similar(probe, np.arange(num_probes, len(shingle_sets)))
    nodes = tile["node"].to_numpy()
    return pa.record_batch(
        {
            "home": tile["home"].to_numpy(),
            "node": nodes,
            "root": nodes[root],
            "in_core": root == root[core_root],
        }
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], shingle_words: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Run ``_link_tile`` on each tile of a partition sorted by ``tile``, buffering one tile at a time."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        tile_ids, starts, counts = np.unique(
            batch["tile"].to_numpy(), return_index=True, return_counts=True
        )
        forests = []
        for tile_id, start, count in zip(
            tile_ids.tolist(), starts, counts, strict=True
        ):
            if buffer and buffer[0]["tile"][0].as_py() != tile_id:
                forests.append(
                    _link_tile(
                        pa.Table.from_batches(buffer), shingle_words, min_percent
                    )
                )
                buffer = []
            buffer.append(batch.slice(start, count))
        if forests:
            yield pa.concat_batches(forests)
    if buffer:
        yield _link_tile(pa.Table.from_batches(buffer), shingle_words, min_percent)


def _build_verified_edges(
    members: DataFrame,
    shingle_words: int,
    min_percent: int,
    block_shingles: int,
    allow_regroup: bool = True,
) -> DataFrame:
    """Return edges with the same connected components as the verified pairs within the candidate groups.

    Each group is split into blocks, and block 0 is compared with every block. Documents that join its largest
    component (the core) are already connected and need not be compared with each other. Only documents outside the
    core are then compared with the remaining blocks, so a very large cluster of near duplicates takes linear work. If
    the non-core documents exceed one block, the remaining blocks are first regrouped by prefix filtering.
    """
    doc_cost = F.col("n_shingles") + PER_DOCUMENT_OVERHEAD

    def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("home").agg(
            F.ceil(F.sum(doc_cost) / block_shingles).alias(count_col)
        )

    def block_id(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(count_col)), F.col(count_col))

    def verify_tiles(df: DataFrame) -> DataFrame:
        tile_id = F.xxhash64("home", "row", "column").alias("tile")
        tiles = df.select(tile_id, "home", "node", "probes", "half_keys", "text")
        return materialize(
            tiles.repartition(get_task_count(members.sparkSession), "tile")
            .sortWithinPartitions("tile")
            .mapInArrow(
                partial(
                    _link_tiles, shingle_words=shingle_words, min_percent=min_percent
                ),
                "home long, node long, root long, in_core boolean",
            )
        )

    blocked = lookup_join(
        members, count_blocks(members, "blocks"), ["home"]
    ).withColumn("probes", block_id("blocks") == 0)
    other_blocks = F.sequence(F.lit(1), F.greatest(F.col("blocks") - 1, F.lit(1)))
    tile_columns = F.when(F.col("probes"), other_blocks).otherwise(
        F.array(block_id("blocks"))
    )
    forests = verify_tiles(
        blocked.withColumns({"row": F.lit(0), "column": F.explode(tile_columns)})
    )

    remaining = blocked.filter(~F.col("probes"))
    core_nodes = forests.filter(
        F.col("in_core") & (F.col("node") != F.col("root"))
    ).select("home", "node")
    non_core = materialize(remaining.join(core_nodes, ["home", "node"], "left_anti"))
    oversized_groups = (
        count_blocks(non_core, "rows").filter(F.col("rows") > 1).select("home")
    )
    regrouped_edges = []
    if allow_regroup and not oversized_groups.isEmpty():
        regrouped = _regroup_by_prefix_filter(
            lookup_join(remaining, oversized_groups, ["home"], "left_semi"),
            shingle_words,
            min_percent,
        )
        regrouped_edges.append(
            _build_verified_edges(
                regrouped, shingle_words, min_percent, block_shingles, False
            )
        )
        non_core = lookup_join(non_core, oversized_groups, ["home"], "left_anti")
    if not non_core.isEmpty():
        tile_row_counts = count_blocks(non_core, "rows")
        probe_side = lookup_join(non_core, tile_row_counts, ["home"]).withColumns(
            {
                "probes": F.lit(True),
                "row": block_id("rows"),
                "column": F.explode(other_blocks),
            }
        )
        target_side = lookup_join(remaining, tile_row_counts, ["home"]).withColumns(
            {
                "row": F.explode(F.sequence(F.lit(0), F.col("rows") - 1)),
                "column": block_id("blocks"),
            }
        )
        forests = forests.unionByName(verify_tiles(probe_side.unionByName(target_side)))
    return reduce(
        DataFrame.unionAll,
        regrouped_edges,
        forests.select("node", "root").toDF("from_id", "to_id"),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    miss_rate: float = 1e-5,
    seed: int = 0,
    block_shingles: int = 150_000,
) -> DataFrame:
    """Return ``doc_id``, the text's ``digest``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    A document is represented by its set of distinct shingles, or by its full word sequence if it is shorter than one
    shingle. Two documents are linked if their Jaccard similarity is at least ``min_percent`` percent. A pair exactly at
    the threshold is missed with probability ``miss_rate``, and more similar pairs far less often. ``component_id`` is
    the minimum id in the connected component, and that document is flagged as ``kept``.

    Null, empty and blank texts have no shingles, match nothing and are kept. Rows that share an id are each evaluated
    on their own text. Null ids sort last, so they are kept only when all ids in the component are null. Other columns
    are ignored, texts are never truncated, and empty input produces empty output.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    half_keys_per_set = required_half_key_count(min_percent, miss_rate)
    digest = text_digest(F.col("text")).alias("digest")
    signature = _minhash_signatures(
        F.col("text"), shingle_words, 2 * half_keys_per_set, seed
    ).alias("signature")
    signatures = materialize(
        docs.select("doc_id", digest, signature).select(
            "doc_id", "digest", "signature.*"
        )
    )

    # Collapse exact duplicates into one node so that the similarity search processes each text once.
    distinct_docs = materialize(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "half_keys")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    node_groups = (
        _assign_candidate_groups(distinct_docs, half_keys_per_set)
        .groupBy("node")
        .agg(F.collect_list("home").alias("homes"))
    )
    text_key = F.struct("doc_id", "digest").alias("text_key")
    candidates = distinct_docs.join(node_groups, "node").select(
        text_key, "node", "homes", "n_shingles", "half_keys"
    )
    texts = docs.select("doc_id", digest, "text").select(
        text_key, F.col("text").cast("binary")
    )
    members = materialize(
        texts.join(candidates.hint("shuffle_hash"), "text_key")
        .dropDuplicates(["text_key"])
        .select(
            F.explode("homes").alias("home"), "node", "n_shingles", "half_keys", "text"
        )
    )

    node_components = connected_components(
        _build_verified_edges(members, shingle_words, min_percent, block_shingles)
    )
    labelled = materialize(
        distinct_docs.join(
            node_components.select(F.col("id").alias("node"), "component_id"),
            "node",
            "left",
        ).select("digest", "doc_id", F.coalesce("component_id", "node").alias("tree"))
    )
    min_doc_ids = materialize(
        labelled.groupBy("tree").agg(F.min("doc_id").alias("least_id"))
    )
    components = materialize(
        lookup_join(labelled, min_doc_ids, ["tree"]).select("digest", "least_id")
    )
    component_id = F.coalesce("least_id", "doc_id")
    return lookup_join(
        signatures.drop("half_keys"), components, ["digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        "digest",
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the documents flagged as ``kept`` in ``groups``, with all their columns, deduplicated by id and text."""
    kept_keys = (
        groups.filter(F.col("kept"))
        .groupBy(F.struct("doc_id", "digest").alias("text_key"))
        .count()
    )
    text_key = F.struct("doc_id", text_digest(F.col("text")).alias("digest")).alias(
        "text_key"
    )
    keyed = docs.select(text_key, F.struct("*").alias("doc")).join(
        kept_keys.hint("shuffle_hash"), "text_key"
    )
    deduplicated = keyed.filter(F.col("count") > 1).dropDuplicates(["text_key"])
    return keyed.filter(F.col("count") == 1).unionByName(deduplicated).select("doc.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and an 85% Jaccard threshold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_near_duplicate_groups(docs, shingle_words=3, min_percent=85).drop(
        "digest"
    )
