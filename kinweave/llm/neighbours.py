"""Approximate maximum inner product search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are encoded as binary codes using rotations learned by iterative quantisation (Gong and Lazebnik, 2011). Each
code is split into m substrings, each with its own hash table. Two codes within Hamming distance r differ by at most
r / m bits in at least one substring, so probing the tables finds every code within the radius. These candidates are
then reranked by exact inner product.

Rows are partitioned into bands of similar norm, where the smallest angle implies the largest inner product, and each
band is partitioned into cells by code prefix. A global index gives each query a search radius and the cells containing
a code within that radius. The query vector is shuffled only to those cells, where candidates are retrieved and ranked.
On unclustered data the radius covers nearly every cell, so the query skips the cell lookup and searches all of them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.distributed.skew import lookup_join
from kinweave.llm.code_index import CODE_BITS, WORDS, CodeIndex
from kinweave.session import get_task_count

SUBSTRING_BITS = 12
NUM_SUBSTRINGS = CODE_BITS // SUBSTRING_BITS
ROTATION_ITERATIONS = 20
NORM_BAND_RATIO = 1.25
QUERIES_PER_BATCH = 128
UNSEEN = 255
_SUBSTRING_BIT_OFFSETS = SUBSTRING_BITS * np.arange(NUM_SUBSTRINGS // len(WORDS))

# The mean of the normalised vectors, and the projection matrix with one column per code bit.
Encoder = tuple[np.ndarray, np.ndarray]


def _to_padded_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix with one zero-padded row per vector."""
    vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_encoder(sample: np.ndarray, seed: int) -> Encoder:
    """Fit an encoder with PCA and iterative quantisation, stacking rotations until there are ``CODE_BITS`` bits."""
    rng = np.random.default_rng(seed)
    unit_vectors = _l2_normalize(sample)
    mean = unit_vectors.mean(axis=0)
    centred = unit_vectors - mean
    components = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :CODE_BITS]
    projected = centred @ components
    projection_blocks = []
    for _ in range(0, CODE_BITS, components.shape[1]):
        rotation = np.linalg.qr(
            rng.normal(size=(components.shape[1], components.shape[1]))
        )[0]
        for _ in range(ROTATION_ITERATIONS):
            u, _, vt = np.linalg.svd(
                projected.T @ np.sign(projected @ rotation) + 1e-9 * rotation
            )
            rotation = u @ vt
        projection_blocks.append(components @ rotation)
    return mean, np.hstack(projection_blocks)[:, :CODE_BITS]


def encode(vectors: np.ndarray, encoder: Encoder) -> np.ndarray:
    """Encode each vector as a binary code, returned as one row of substrings per vector."""
    mean, projection = encoder
    bits = ((_l2_normalize(vectors) - mean) @ projection > 0).reshape(
        len(vectors), NUM_SUBSTRINGS, SUBSTRING_BITS
    )
    return (bits @ (1 << np.arange(SUBSTRING_BITS))).astype(np.uint16)


def _with_binary_codes(rows: DataFrame, encoder: Encoder) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = encode(
                _to_padded_matrix(pa.chunked_array([batch["vector"]]), len(encoder[0])),
                encoder,
            )
            words = (
                codes.reshape(len(codes), len(WORDS), -1).astype(np.int64)
                << _SUBSTRING_BIT_OFFSETS
            ).sum(axis=2)
            yield pa.record_batch(
                [*batch.columns, *words.T.copy()], [*batch.schema.names, *WORDS]
            )

    return rows.mapInArrow(
        encode_batches,
        rows.withColumns(dict.fromkeys(WORDS, F.lit(0).cast("long"))).schema,
    )


def _extract_code_substrings(rows: pa.Table) -> np.ndarray:
    words = np.column_stack([rows[name].to_numpy() for name in WORDS])
    return (
        ((words[:, :, None] >> _SUBSTRING_BIT_OFFSETS) % (1 << SUBSTRING_BITS))
        .reshape(len(words), -1)
        .astype(np.uint16)
    )


class MultiIndex:
    """In-memory index of one shard's codes, storing the sort order and bucket sizes for each substring."""

    def __init__(self, codes: np.ndarray) -> None:
        values = np.arange(1 << SUBSTRING_BITS)
        self.words = codes.view(np.uint64).T.copy()
        self.orders = [np.argsort(substring, kind="stable") for substring in codes.T]
        self.counts = [
            np.bincount(substring, minlength=len(values)) for substring in codes.T
        ]
        self.flips = [
            values[np.bitwise_count(values) == distance]
            for distance in range(SUBSTRING_BITS + 1)
        ]

    def search(
        self,
        queries: np.ndarray,
        k: int,
        margin: int,
        radii: np.ndarray | int = CODE_BITS,
    ) -> np.ndarray:
        """Return a boolean candidate mask with one row per query and one column per code.

        A candidate is within the query's radius and at most ``margin`` bits further than its k-th nearest code.

        Each table probe extends the radius by one bit: after step ``radius``, any unseen code exceeds the probed
        distance in every substring, so its total Hamming distance exceeds ``radius``.
        """
        num_codes = self.words.shape[1]
        query_words = queries.view(np.uint64).T
        distances = np.full(len(queries) * num_codes, UNSEEN, np.uint8)
        histogram = np.zeros((len(queries), CODE_BITS + 1), np.int64)
        max_radii = np.full(len(queries), radii)
        for radius in range(CODE_BITS + 1):
            active = np.flatnonzero(max_radii >= radius)
            if not len(active):
                break
            num_flips, table_idx = divmod(radius, NUM_SUBSTRINGS)
            probe_keys = queries[active, table_idx, None] ^ self.flips[num_flips]
            bucket_sizes = self.counts[table_idx][probe_keys]
            bucket_ends = self.counts[table_idx].cumsum()[probe_keys].ravel()
            positions = np.repeat(
                bucket_ends - bucket_sizes.cumsum(), bucket_sizes.ravel()
            ) + np.arange(bucket_sizes.sum())
            query_idx, code_idx = (
                np.repeat(active, bucket_sizes.sum(axis=1)),
                self.orders[table_idx][positions],
            )
            unseen = np.flatnonzero(
                distances[query_idx * num_codes + code_idx] == UNSEEN
            )
            query_idx, code_idx = query_idx[unseen], code_idx[unseen]
            distance = sum(
                np.bitwise_count(a[query_idx] ^ b[code_idx])
                for a, b in zip(query_words, self.words, strict=True)
            )
            distances[query_idx * num_codes + code_idx] = distance
            bin_counts = np.bincount(
                query_idx * (CODE_BITS + 1) + distance, minlength=histogram.size
            )
            histogram += bin_counts.reshape(histogram.shape)
            max_radii[
                (histogram[:, : radius + 1].sum(axis=1) >= k)
                & (max_radii > radius + margin)
            ] = (radius + margin)
        return distances.reshape(len(queries), num_codes) <= max_radii[:, None]


def _search_shard(
    rows: pa.Table, queries: pa.Table, dimensions: int, k: int, margin: int
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if rows.num_rows and queries.num_rows:
        ids = rows["vec_id"].to_numpy()
        query_ids = queries["vec_id"].to_numpy()
        vectors, query_vectors = (
            _to_padded_matrix(table["vector"], dimensions) for table in (rows, queries)
        )
        index = MultiIndex(_extract_code_substrings(rows))
        codes = _extract_code_substrings(queries)
        radii = queries["radius"].to_numpy()
        for start in range(0, len(codes), QUERIES_PER_BATCH):
            batch = slice(start, start + QUERIES_PER_BATCH)
            for query_idx, is_candidate in enumerate(
                index.search(codes[batch], k + 1, margin, radii[batch]), start
            ):
                candidates = np.flatnonzero(
                    is_candidate & (ids != query_ids[query_idx])
                )
                scores = (vectors[candidates] * query_vectors[query_idx]).sum(axis=1)
                top_k = np.lexsort((ids[candidates], -scores))[:k]
                results.append(
                    (
                        np.full(len(top_k), query_ids[query_idx]),
                        ids[candidates[top_k]],
                        scores[top_k],
                    )
                )
    return pa.table(
        [np.concatenate(parts) for parts in zip(*results, strict=True)],
        ["query_id", "vec_id", "score"],
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    ).select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _route_queries(
    queries: DataFrame,
    index: CodeIndex,
    cell_counts: list[tuple[int, int]],
    k: int,
    margin: int,
) -> DataFrame:
    """Return one row per query and (``band``, ``cell``) to search, including the search ``radius``."""
    bands = F.array(
        *[
            F.struct(F.lit(band).alias("band"), F.lit(n).alias("cell_count"))
            for band, n in cell_counts
        ]
    )
    query_bands = queries.select(
        F.col("vec_id").alias("query_id"), *WORDS, F.inline(bands)
    )
    query_bands = materialize(index.with_radius(query_bands, k, margin))
    can_prune = (F.col("radius") <= index.reach) & (F.col("cell_count") > 1)
    all_cells = F.when(
        ~can_prune,
        F.sequence(F.lit(0).cast("long"), F.col("cell_count").cast("long") - 1),
    )
    routes = query_bands.join(
        index.cells_within(query_bands.filter(can_prune)), ["query_id", "band"], "left"
    ).select(
        F.col("query_id").alias("vec_id"),
        "band",
        "radius",
        F.coalesce("cells", all_cells).alias("cells"),
    )
    return (
        materialize(routes.join(queries, "vec_id"))
        .withColumn("cell", F.explode("cells"))
        .drop("cells")
    )


def _tiles(
    rows: DataFrame, routed_queries: DataFrame, shard_rows: int, block_queries: int
) -> list[GroupedData]:
    """Partition and group rows and queries by the same keys so that they can be cogrouped.

    To limit skew, each cell's rows are salted into shards and its queries into blocks. Cells without queries are
    dropped before the repartition.
    """
    cell_keys = ["band", "cell"]
    num_partitions = get_task_count(rows.sparkSession)
    shard_counts = rows.groupBy(*cell_keys).agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    block_counts = routed_queries.groupBy(*cell_keys).agg(
        F.ceil(F.count("*") / block_queries).alias("blocks")
    )
    salt_counts = materialize(shard_counts.join(block_counts, cell_keys))
    grouped_sides = []
    for df, salt_col, replica_col in (
        (rows, "shard", "block"),
        (routed_queries, "block", "shard"),
    ):
        salted = lookup_join(df, salt_counts, cell_keys).select(
            *df.columns,
            F.pmod(F.xxhash64("vec_id"), f"{salt_col}s").alias(salt_col),
            F.explode(
                F.sequence(F.lit(0).cast("long"), F.col(f"{replica_col}s") - 1)
            ).alias(replica_col),
        )
        grouped_sides.append(
            salted.repartition(num_partitions, *cell_keys, "shard", "block").groupBy(
                *cell_keys, "shard", "block"
            )
        )
    return grouped_sides


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    margin: int = 12,
    sample_rows: int = 5000,
    shard_rows: int = 16_384,
    block_queries: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The encoder is fitted on ``sample_rows`` vectors, and all
    vectors are indexed. A larger ``margin`` improves recall, and a margin of ``CODE_BITS`` makes the search exact.

    Rows with the query's own id are excluded, and ties are broken by the smaller id. Rows are dropped if their id is
    null or their vector is null, all zeros, or contains a null or non-finite value. Shorter vectors are zero-padded.
    Duplicate candidates are returned separately; queries are deduplicated by id, keeping the lexicographically
    smallest vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    max_abs = F.array_max(F.transform("vector", lambda value: F.abs(value)))
    scaled_squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + (x / F.col("largest")) ** 2
    )
    band = F.round(
        F.log(NORM_BAND_RATIO, "largest")
        + F.log(NORM_BAND_RATIO, scaled_squared_norm) / 2
    ).cast("int")
    # Among identical vectors, only the smallest ids can win a tie. Spark also applies this limit before the shuffle.
    duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = (
        _filter_valid_vectors(vectors)
        .withColumn("turn", duplicate_rank)
        .filter(F.col("turn") <= k + 1)
    )
    rows = materialize(
        candidates.withColumn("largest", max_abs).select(
            "vec_id", "vector", band.alias("band")
        )
    )
    unique_queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    query_count, query_dimensions = unique_queries.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    # Safe to collect: the full range of a double spans only a few thousand bands.
    band_stats = (
        rows.groupBy("band")
        .agg(F.count("*").alias("size"), F.max(F.size("vector")).alias("dimensions"))
        .collect()
    )
    if not band_stats or not query_count:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )

    sample = (
        rows.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vector")
        .limit(sample_rows)
        .toArrow()["vector"]
    )
    encoder = fit_encoder(
        _to_padded_matrix(
            sample, max(query_dimensions, *(row.dimensions for row in band_stats))
        ),
        seed,
    )

    cell_counts = [
        (row.band, 1 << ((row.size - 1) // shard_rows).bit_length())
        for row in band_stats
    ]
    cell_counts_df = F.broadcast(
        spark.createDataFrame(cell_counts, "band int, cell_count long")
    )
    cell = F.pmod(WORDS[0], "cell_count").alias("cell")
    rows = materialize(
        _with_binary_codes(rows, encoder)
        .join(cell_counts_df, "band")
        .select("vec_id", "vector", *WORDS, "band", cell)
    )
    unique_queries = materialize(_with_binary_codes(unique_queries, encoder))
    # Search for k + 1 neighbours because the nearest may be the query's own row.
    routed_queries = _route_queries(
        unique_queries, CodeIndex.build(rows), cell_counts, k + 1, margin
    )
    tiles = _tiles(rows, routed_queries, shard_rows, block_queries)
    matches = (
        tiles[0]
        .cogroup(tiles[1])
        .applyInArrow(
            lambda shard, block: _search_shard(
                shard, block, len(encoder[0]), k, margin
            ),
            "query_id long, vec_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
