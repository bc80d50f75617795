"""Resample the sources of a corpus to target weights using pivotal sampling (Deville and Tillé, 1998).

With a sampling rate of 1.4, every document of a source is included once and has a 0.4 probability of a second copy.
Independent Bernoulli sampling would miss the target by an error that grows with the corpus. Pivotal sampling instead
pairs two undecided documents and randomly transfers expected word count between them until one is fully included or
excluded. This preserves the total word count and each document's inclusion probability, so a source misses its target
by at most half a document.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinweave.distributed.ordering import with_row_number
from kinweave.distributed.scratch import materialize
from kinweave.distributed.skew import lookup_join
from kinweave.llm.words import WORD_PATTERN

# Fixed-point scale for expected word counts (``stake``), so that checks for full inclusion or exclusion are exact.
PARTS_PER_WORD = 1 << 20

Weights = Mapping[str | None, float] | Sequence[float]


def compute_source_targets(
    sizes: DataFrame, weights: Weights, max_copies: int, budget: float
) -> DataFrame:
    """Add each source's ``target`` word count to a DataFrame of ``source`` and ``source_size``.

    ``budget`` times the total word count is allocated across sources by weight. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed among the remaining sources.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        sources = materialize(
            sizes.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
        )
    else:
        ranked = with_row_number(
            sizes.withColumn("unnamed", F.col("source").isNull()),
            ["unnamed", "source"],
            "rank",
        )
        index = ((F.col("rank") - 1) % len(weights)).cast("int")
        sources = materialize(
            ranked.withColumn(
                "weight", F.get(F.lit([float(weight) for weight in weights]), index)
            )
        )

    max_words = F.col("source_size") * max_copies
    words_per_weight, num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > max_words
        totals = sources.agg(
            F.count_if(is_capped).alias("full_sources"),
            (
                F.sum("source_size") * budget
                - F.sum(F.when(is_capped, max_words).otherwise(0))
            ).alias("open_words"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if totals.full_sources <= num_capped or not totals.open_weight:
            break
        words_per_weight = totals.open_words / totals.open_weight
        num_capped = totals.full_sources
    return sources.select(
        *sizes.columns,
        F.least(F.col("weight") * words_per_weight, max_words).alias("target"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights = (1, 2, 3),
    max_copies: int = 3,
    budget: float = 1.0,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``weights`` is either a mapping from source name to weight, where unlisted sources get zero, or a list assigned
    round-robin to the sources in code point order. Sampling runs as a tree reduction: each node processes about
    ``fan_in`` documents of one source and passes the remaining undecided one to its parent, so no task has to hold an
    entire source.

    Returns ``doc_id``, ``source``, ``text_hash``, ``size`` (in words), ``source_size``, ``target``, ``copies`` and the
    number of input ``rows`` with that id, source and text; such rows are sampled as one unit. A null source is treated
    as a separate source and sorts last. Null and empty texts have size 0 and get the floor of their source's sampling
    rate as their copy count. Null ids are treated like any other id, other columns are ignored, and empty input
    produces an empty plan. Texts are never truncated. Documents of equal size have equal inclusion probabilities. The
    plan depends on the seed but not on partitioning.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"), size.alias("size")
    )
    # Wrap the join key in a struct to make it null-safe, so that the null source also matches.
    units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns)
        .agg(F.count("*").alias("rows"))
        .withColumn("source_key", F.struct("source"))
    )
    word_count = F.col("size") * F.col("rows")
    source_sizes = units.groupBy("source").agg(
        F.sum(word_count).alias("source_size"), F.count("*").alias("source_docs")
    )
    targets = compute_source_targets(source_sizes, weights, max_copies, budget)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    pending = lookup_join(
        units,
        targets.withColumn("source_key", F.struct("source")).drop("source"),
        ["source_key"],
    ).select(
        *doc_sizes.columns,
        "rows",
        "source_size",
        "target",
        F.floor(rate).alias("sure_copies"),
        (word_count * PARTS_PER_WORD).alias("full_stake"),
        F.floor((rate - F.floor(rate)) * word_count * PARTS_PER_WORD).alias("stake"),
        F.col("source_docs").alias("nodes"),
    )

    is_undecided = (F.col("stake") > 0) & (F.col("stake") < F.col("full_stake"))
    decided_by_level: list[DataFrame] = []
    while not decided_by_level or not pending.isEmpty():
        hash_inputs = [F.lit(seed), F.lit(len(decided_by_level)), "doc_id", "text_hash"]
        assigned = pending.withColumn(
            "nodes", F.ceil(F.col("nodes") / fan_in)
        ).withColumns(
            {
                "node": F.pmod(F.xxhash64(*hash_inputs), F.col("nodes")),
                "draw": F.pmod(F.xxhash64(F.lit("draw"), *hash_inputs), F.lit(1 << 53))
                / (1 << 53),
            }
        )
        sampled = materialize(
            assigned.groupBy("source", "node").applyInArrow(
                _pivotal_sample, assigned.schema
            )
        )
        decided_by_level.append(sampled.filter(~is_undecided))
        pending = sampled.filter(is_undecided)
    copies = F.col("sure_copies") + (F.col("stake") > 0).cast("long")
    return reduce(DataFrame.unionByName, decided_by_level).select(
        *doc_sizes.columns, "source_size", "target", copies.alias("copies"), "rows"
    )


def _pivotal_sample(node: pa.Table) -> pa.Table:
    """Run pivotal sampling on one tree node, leaving at most one document undecided (none at the root).

    Long documents are processed first, so that short ones absorb the remaining rounding error.
    """
    node = node.sort_by([("full_stake", "descending"), ("draw", "ascending")])
    capacity, mass, draws = (
        node[name].to_numpy().tolist() for name in ("full_stake", "stake", "draw")
    )
    pivot = 0
    for i in range(1, len(mass)):
        pair_mass = mass[pivot] + mass[i]
        lower = max(0, pair_mass - capacity[i])
        upper = min(capacity[pivot], pair_mass)
        mass[pivot] = (
            upper if draws[i] * (upper - lower) < mass[pivot] - lower else lower
        )
        mass[i] = pair_mass - mass[pivot]
        if mass[pivot] in (0, capacity[pivot]):
            pivot = i
    if node["nodes"][0].as_py() == 1:
        mass[pivot] = capacity[pivot] if 2 * mass[pivot] >= capacity[pivot] else 0
    return node.set_column(
        node.schema.get_field_index("stake"), "stake", pa.array(mass, pa.int64())
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per planned copy, adding a 1-based ``copy`` column that overwrites any column of that name."""

    def join_key(text_hash: Column) -> Column:
        return F.struct("doc_id", "source", text_hash.alias("text_hash"))

    selected = plan.filter(F.col("copies") > 0).select(
        join_key(F.col("text_hash")).alias("unit"), "copies"
    )
    keyed = docs.select(
        join_key(F.xxhash64("text")).alias("unit"),
        F.struct(docs.drop("copy")["*"]).alias("doc"),
    )
    return keyed.join(selected.hint("shuffle_hash"), "unit").select(
        "doc.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (``taken``), with source weights 1, 2 and 3 assigned round-robin."""
    plan = plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return plan.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )
