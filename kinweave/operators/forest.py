"""Train Spark ML random forests on the 14 pair features and use them to score pairs.

The trees of a forest are independent, so they are trained as concurrent Spark jobs in *subforests* of a few dozen. One
subforest's overhead between tree levels then overlaps with work on the others. The result is a plain table of tree
nodes. Its size depends on the settings rather than the data, so it is broadcast, and any number of forests can score
the pairs in one pass without a shuffle.
"""

import hashlib
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from threading import BoundedSemaphore

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinweave.distributed.concurrency import MAX_CONCURRENT_JOBS, run_concurrently
from kinweave.distributed.scratch import new_temp_path
from kinweave.functions.literals import create_literal_df
from kinweave.functions.trees import to_feature_matrix, pack_trees, walk_trees
from kinweave.schemas import FEATURES, PAIR_KEY, require_columns
from kinweave.settings import ForestSettings
from kinweave.sources.files import escape_glob

DECISION_THRESHOLD = 0.5
MAX_SUBFOREST_TREES = 64
# Each task emits a histogram per active node, so tasks should be large enough to amortize that cost, up to a cap.
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 500_000
# Spark seeds each partition with the model seed plus the partition index, so subforest seeds must be far apart.
SUBFOREST_SEED_STRIDE = 1_000_003
# Rows sorted in this order follow similar paths through a tree, which improves CPU cache locality.
PATH_FEATURE_ORDER = (*[name for name in FEATURES if name != "age_diff"], "age_diff")
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Training a subforest caches its bootstrap samples on the executors and holds its trees on the driver, so all forests
# share one concurrency limit.
_subforest_semaphore = BoundedSemaphore(MAX_CONCURRENT_JOBS)


class SubforestModel(RandomForestClassificationModel):
    """A Spark ML forest that creates the Python wrappers for its trees lazily.

    PySpark 4.1 wraps every tree whenever it lists a model's parameters, which takes longer than training a small tree.
    It skips plain properties, so overriding ``trees`` avoids that cost.
    """

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        """The trees in this subforest."""
        return super().trees


class _SubforestClassifier(RandomForestClassifier):
    def _create_model(self, java_model: object) -> SubforestModel:
        return SubforestModel(java_model)


@dataclass(frozen=True)
class Forest:
    """A random forest, represented by a materialized ``nodes`` table and its impurity-based feature importances.

    Trees are numbered from 1 and each root is node 0. An internal node routes a pair to ``left_node`` if its
    ``feature`` is at most ``threshold``. ``row_count`` is the weighted number of sampled rows that reached a node, and
    ``probability`` is the fraction of them with label 1. The forest predicts the mean over the leaves a pair reaches.
    """

    nodes: DataFrame
    tree_count: int
    importances: tuple[float, ...]

    def share(self) -> Broadcast:
        """Return the packed trees as a broadcast. After the first call, scoring no longer needs the nodes table."""
        return self._shared[0]

    def digest(self) -> str:
        """Return a content hash that is equal for forests with the same splits and probabilities."""
        return self._shared[1]

    @cached_property
    def _shared(self) -> tuple[Broadcast, str]:
        thresholds, nodes, probabilities, roots, *_ = trees = pack_trees(
            self.nodes.toArrow(), FEATURES
        )
        array_hashes = b"".join(
            hashlib.sha256(array).digest()
            for array in (*thresholds, nodes, probabilities, roots)
        )
        return (
            self.nodes.sparkSession.sparkContext.broadcast(trees),
            hashlib.sha256(array_hashes).hexdigest(),
        )


def _extract_tree_nodes(
    subforest: SubforestModel, spark: SparkSession, first_tree_no: int
) -> DataFrame:
    """Save the model and read back its tree nodes, which Spark ML exposes only in the saved format."""
    path = new_temp_path(spark, "grove")
    subforest.save(path)
    nodes = spark.read.parquet(f"{escape_glob(path)}/data").select(
        "treeID", "nodeData.*"
    )
    is_internal = F.col("leftChild") >= 0
    weighted_count = F.col("impurityStats")[0] + F.col("impurityStats")[1]
    return nodes.select(
        (F.col("treeID") + first_tree_no).alias("tree_no"),
        F.col("id").cast("long").alias("node_no"),
        F.when(is_internal, F.get(F.lit(list(FEATURES)), "split.featureIndex")).alias(
            "feature"
        ),
        F.when(is_internal, F.get("split.leftCategoriesOrThreshold", 0)).alias(
            "threshold"
        ),
        F.when(is_internal, F.col("leftChild").cast("long")).alias("left_node"),
        F.when(is_internal, F.col("rightChild").cast("long")).alias("right_node"),
        weighted_count.cast("long").alias("row_count"),
        F.coalesce(
            F.try_divide(F.col("impurityStats")[1], weighted_count), F.lit(0.0)
        ).alias("probability"),
    )


def train_forest(examples: DataFrame, settings: ForestSettings) -> Forest:
    """Train a forest to predict ``label`` from the 14 features. Each tree uses its own bootstrap sample.

    A class larger than ``settings.max_class_rows`` is downsampled to one row in n with weight n, which preserves the
    class priors. The examples are scanned twice and should be materialized. They are partitioned and sorted by value,
    so training is reproducible on the same cluster. The nodes remain in temporary storage until the forest is saved.
    """
    spark = examples.sparkSession
    label = F.col("label")
    class_sizes = examples.agg(F.count_if(label == 0), F.count_if(label == 1)).first()
    if not any(class_sizes):
        raise ValueError("there are no examples to learn from")
    downsample_factors = [
        max(1, math.ceil(size / settings.max_class_rows)) for size in class_sizes
    ]
    example_count = sum(
        math.ceil(size / n)
        for size, n in zip(class_sizes, downsample_factors, strict=True)
    )
    sample = examples.withColumn(
        "weight", F.get(F.lit(downsample_factors), label)
    ).filter(
        F.pmod(
            F.xxhash64(F.lit("fit"), F.lit(settings.seed), *PAIR_KEY), F.col("weight")
        )
        == 0
    )
    subforest_count = math.ceil(settings.trees / MAX_SUBFOREST_TREES)
    cores_per_subforest = math.ceil(
        spark.sparkContext.defaultParallelism
        / min(subforest_count, MAX_CONCURRENT_JOBS)
    )
    partition_count = max(
        math.ceil(example_count / MAX_TASK_ROWS),
        min(cores_per_subforest, example_count // MIN_TASK_ROWS),
    )
    sorted_sample = sample.repartition(partition_count, *PAIR_KEY).sortWithinPartitions(
        *PATH_FEATURE_ORDER, *PAIR_KEY, "label"
    )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        sorted_sample
    )
    vectors = (
        vectors.select("features", "label", "weight")
        .withMetadata("label", BINARY_LABEL_METADATA)
        .persist()
    )
    tree_counts = [
        len(range(index, settings.trees, subforest_count))
        for index in range(subforest_count)
    ]

    def train_subforest(index: int) -> tuple[DataFrame, np.ndarray]:
        classifier = _SubforestClassifier(
            numTrees=tree_counts[index],
            featureSubsetStrategy=str(settings.max_features),
            minInstancesPerNode=settings.min_leaf_rows,
            weightCol="weight",
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            seed=settings.seed + index * SUBFOREST_SEED_STRIDE,
            cacheNodeIds=True,
            checkpointInterval=-1,
        )
        with _subforest_semaphore:
            subforest = classifier.fit(vectors)
            nodes = _extract_tree_nodes(subforest, spark, 1 + sum(tree_counts[:index]))
            return nodes, subforest.featureImportances.toArray() * tree_counts[index]

    try:
        node_tables, importances = zip(
            *run_concurrently(spark, train_subforest, range(subforest_count)),
            strict=True,
        )
    finally:
        vectors.unpersist()
    totals = sum(importances)
    return Forest(
        reduce(DataFrame.unionAll, node_tables),
        settings.trees,
        tuple((totals / (totals.sum() or 1)).tolist()),
    )


def _with_struct_fields(
    pairs: DataFrame, struct_column: Column, field_names: list[str]
) -> DataFrame:
    """Expand a Python UDF's struct result into columns, evaluating it once however often the fields are used."""
    with_struct = pairs.withColumn("_results", struct_column)
    return with_struct.withColumns(
        {name: F.col("_results")[name] for name in field_names}
    ).drop("_results")


def with_probabilities(pairs: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Add each forest's predicted probability of label 1, in a column named after its key in ``forests``.

    All forests run in a single pass, and only the features are sent to Python. Nothing is shuffled or persisted, so
    each use of the result rescores the pairs. Identical forests are evaluated only once.
    """
    require_columns(pairs.columns, FEATURES, "the pair table")
    output_columns = list(forests)
    digests = run_concurrently(pairs.sparkSession, Forest.digest, forests.values())
    broadcasts = {forest.digest(): forest.share() for forest in forests.values()}

    @F.arrow_udf(", ".join(f"`{name}` double" for name in output_columns))
    def predict(*features: pa.Array) -> pa.Array:
        feature_matrix = to_feature_matrix(features)
        probabilities = {
            digest: walk_trees(feature_matrix, trees.value)[0]
            for digest, trees in broadcasts.items()
        }
        return pa.StructArray.from_arrays(
            [probabilities[digest] for digest in digests], output_columns
        )

    return _with_struct_fields(
        pairs, predict.asNondeterministic()(*FEATURES), output_columns
    )


def with_explanations(pairs: DataFrame, forest: Forest) -> DataFrame:
    """Add ``probability`` and its additive decomposition into ``base_value`` and ``effect_<feature>`` columns.

    The base value is the mean probability of the root nodes. Each split on a decision path attributes the change in
    probability to the split feature, and a feature's effect is its mean contribution across the trees.
    """
    require_columns(pairs.columns, FEATURES, "the pair table")
    output_columns = [
        "probability",
        "base_value",
        *[f"effect_{name}" for name in FEATURES],
    ]
    broadcast_trees = forest.share()

    @F.arrow_udf(", ".join(f"{name} double" for name in output_columns))
    def explain(*features: pa.Array) -> pa.Array:
        _, _, node_probabilities, roots, *_ = broadcast_trees.value
        probabilities, effects = walk_trees(
            to_feature_matrix(features), broadcast_trees.value, with_effects=True
        )
        base_values = np.full(len(probabilities), node_probabilities[roots].mean())
        return pa.StructArray.from_arrays(
            [probabilities, base_values, *effects.T.copy()], output_columns
        )

    return _with_struct_fields(
        pairs, explain.asNondeterministic()(*FEATURES), output_columns
    )


def get_feature_importances(spark: SparkSession, forest: Forest) -> DataFrame:
    """Return each feature's importance (normalized mean decrease in impurity) and rank."""
    ranked = sorted(
        zip(FEATURES, forest.importances, strict=True),
        key=lambda entry: (-entry[1], entry[0]),
    )
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, 1)
    ]
    return create_literal_df(spark, rows, ["feature", "importance", "importance_rank"])
