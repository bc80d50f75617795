"""Build labelled training examples, split them for evaluation and assign dense ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinweave.distributed import skew
from kinweave.distributed.ordering import with_row_number
from kinweave.distributed.scratch import materialize
from kinweave.distributed.sieve import (
    split_by_bloom_filter,
    bloom_filter_join,
    with_bloom_filter_flags,
)
from kinweave.operators.pairs import join_pair_records
from kinweave.schemas import FEATURES, PAIR_KEY

TEST_FRACTION = 0.3
SPLIT_SEED = 42
HASH_BUCKET_BITS = 16
FAMILY_HASH_BUCKETS = 1_000_000


def build_training_examples(
    candidates: DataFrame,
    positives: DataFrame,
    relationships: Sequence[str],
    columns: Sequence[str] = FEATURES,
    stored: bool = True,
) -> DataFrame:
    """For each relationship, return its positive pairs with ``label`` 1 and all other candidates with ``label`` 0.

    Pairs are directed: the reverse of a positive is a negative unless it is also labelled. The candidates are joined
    once regardless of the number of relationships, and only those that may have a label are shuffled. If ``stored`` is
    false, the candidates are evaluated only once.
    """
    relationship_array = F.lit(list(relationships))
    positives = positives.filter(F.col("relationship").isin(*relationships))
    labels_by_pair = positives.groupBy(*PAIR_KEY).agg(
        F.collect_set("relationship").alias("labelled_as")
    )
    negatives = bloom_filter_join(
        candidates.select(*PAIR_KEY, *columns), labels_by_pair, PAIR_KEY, "left", stored
    ).select(
        F.explode(
            F.coalesce(
                F.array_except(relationship_array, "labelled_as"), relationship_array
            )
        ).alias("relationship"),
        *PAIR_KEY,
        F.lit(0).alias("label"),
        *columns,
    )
    return negatives.unionAll(
        positives.select("relationship", *PAIR_KEY, F.lit(1), *columns)
    )


def assign_stratified_splits(
    examples: DataFrame, split_points: Sequence[float], seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a zero-based ``part`` by randomly splitting each (relationship, label) stratum at the cumulative fractions.

    Pairs are ordered by a hash of their ids, so the splits do not depend on the input order or partitioning. Split
    sizes are exact without a full sort or shuffle: a histogram of the hashes locates the bucket containing each split
    point, and only that bucket, 1/65,536 of a stratum, is ranked. The examples are scanned three times and should be
    materialized.
    """
    strata = ["relationship", "label"]
    stratum_window = Window.partitionBy(*strata)
    hashed = examples.withColumn(
        "lot", F.struct(F.xxhash64(F.lit(seed), *PAIR_KEY).alias("draw"), *PAIR_KEY)
    )
    bucketed = hashed.select(
        *strata, "lot", F.shiftright("lot.draw", 64 - HASH_BUCKET_BITS).alias("bucket")
    )
    # This and the boundaries below are small enough to broadcast: one entry per relationship, label and split point.
    boundary_buckets = (
        bucketed.groupBy(*strata, "bucket")
        .agg(F.count("*").alias("lots"))
        .withColumn(
            "before",
            F.sum("lots").over(stratum_window.orderBy("bucket")) - F.col("lots"),
        )
        .withColumn("total", F.sum("lots").over(stratum_window))
        .withColumn("share", F.explode(F.lit(list(split_points))))
        .withColumn(
            "wanted", F.floor(F.col("total") * F.col("share") + 0.5) - F.col("before")
        )
        .filter(F.col("wanted").between(1, F.col("lots")))
    )
    boundaries = (
        bucketed.join(F.broadcast(boundary_buckets), [*strata, "bucket"])
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*strata, "share").orderBy("lot")),
        )
        .filter(F.col("place") == F.col("wanted"))
        .groupBy(*strata)
        .agg(F.collect_list("lot").alias("last_lots"))
    )
    remaining_boundaries = sum(
        F.when(F.col("lot") <= F.get("last_lots", i), 1).otherwise(0)
        for i in range(len(split_points))
    )
    return hashed.join(F.broadcast(boundaries), strata, "left").select(
        *examples.columns, (len(split_points) - remaining_boundaries).alias("part")
    )


def stratified_split(
    examples: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``subset``: ``test`` for an exact, pseudo-randomly chosen fraction of each class, ``train`` for the rest."""
    splits = assign_stratified_splits(examples, [test_fraction], seed)
    return splits.withColumn(
        "subset", F.when(F.col("part") == 0, "test").otherwise("train")
    ).drop("part")


def assign_stratified_folds(
    examples: DataFrame, fold_count: int, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a one-based ``fold`` such that fold sizes within each class differ by at most one."""
    splits = assign_stratified_splits(
        examples, [fold / fold_count for fold in range(1, fold_count)], seed
    )
    return splits.withColumn("fold", F.col("part") + 1).drop("part")


def _assign_pair_subsets(examples: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``subset``: the ``side`` shared by both ids, or ``between`` if they differ. Drop pairs with an unknown id.

    A Bloom filter of the test ids predicts each id's side, and the prediction is verified once per person. Only pairs
    with a misclassified, unknown or duplicate id are joined, so the result is exact and the rest avoid a shuffle.
    """
    subset = (
        F.when(F.col("from_side") == F.col("to_side"), F.col("from_side"))
        .otherwise("between")
        .alias("subset")
    )

    def assign_with_join(pairs: DataFrame) -> DataFrame:
        return join_pair_records(pairs, assignments).select(*examples.columns, subset)

    # Equal ids of different types hash differently, so the Bloom filter requires a single id type.
    id_types = {
        assignments.schema["id"].dataType,
        *[examples.schema[id_column].dataType for id_column in PAIR_KEY],
    }
    if len(id_types) > 1 or assignments.count() <= skew.MAX_BROADCAST_ROWS:
        return materialize(assign_with_join(examples))

    is_test = F.col("side") == "test"
    test_ids = assignments.filter(is_test).select("id")
    example_ids = examples.select(F.explode(F.array(*PAIR_KEY)).alias("id"))
    persons = (
        assignments.unionByName(example_ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.count("side").alias("copies"), F.bool_or(is_test).alias("is_test"))
    )
    flagged_persons = with_bloom_filter_flags(persons, test_ids, {"guess": ["id"]})
    fallback_ids = flagged_persons.filter(
        (F.col("copies") != 1) | (F.col("guess") != F.col("is_test"))
    ).select("id")
    verified_pairs, fallback_pairs = split_by_bloom_filter(
        examples, materialize(fallback_ids), [[id_column] for id_column in PAIR_KEY]
    )
    probe_keys = {"from_side": ["from_id"], "to_side": ["to_id"]}
    assigned_pairs = with_bloom_filter_flags(
        verified_pairs, test_ids, probe_keys
    ).withColumns(
        {name: F.when(F.col(name), "test").otherwise("train") for name in probe_keys}
    )
    return assigned_pairs.select(*examples.columns, subset).unionAll(
        materialize(assign_with_join(materialize(fallback_pairs)))
    )


def split_by_family(
    examples: DataFrame,
    families: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add a ``subset`` that keeps each person and family out of either train or test, and an evaluation ``weight``.

    A pair-level split can put (a, b) in one subset and (b, a) or (a, c) in the other, and this leakage inflates model
    metrics. Here each ``family_id`` is assigned entirely to ``test`` or ``train``; pairs that span both are marked
    ``between`` and get zero weight. Those are nearly all negatives, so the weights restore the overall class ratio
    within each subset. The examples are scanned several times and should be materialized.
    """
    hash_fraction = (
        F.pmod(F.xxhash64(F.lit(seed), "family_id"), F.lit(FAMILY_HASH_BUCKETS))
        / FAMILY_HASH_BUCKETS
    )
    assignments = materialize(
        families.select(
            "id",
            F.when(hash_fraction < test_fraction, "test")
            .otherwise("train")
            .alias("side"),
        )
    )
    split_examples = _assign_pair_subsets(examples, assignments)

    # The weights table has at most six rows per relationship.
    weight_keys = [
        name
        for name in ("relationship", "label", "subset")
        if name in split_examples.columns
    ]
    partition_keys = weight_keys[:-2]

    def total_by(*columns: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*partition_keys, *columns))

    expected_count = total_by("label") / total_by() * total_by("subset")
    weight = F.when(F.col("subset") == "between", 0.0).otherwise(
        expected_count / F.col("count")
    )
    weights = (
        split_examples.groupBy(*weight_keys)
        .count()
        .select(*weight_keys, weight.alias("weight"))
    )
    return split_examples.join(F.broadcast(weights), weight_keys).select(
        *split_examples.columns, "weight"
    )


def assign_dense_ids(pairs: DataFrame) -> DataFrame:
    """Map each distinct id in the pairs to a consecutive ``dense_id``, starting at 1 and ordered by id."""
    ids = pairs.select(F.explode(F.array(*PAIR_KEY)).alias("id")).distinct()
    return with_row_number(ids, ["id"], "dense_id")
