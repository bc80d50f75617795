"""Low-cost estimates for planning a run, based on fixed-size sketches and sampled pairs."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinweave.functions.comparison import (
    CONTINUOUS_FEATURES,
    MAX_SCORE,
    SCORED_ATTRIBUTES,
    get_missing_sentinels,
    similarity_score,
)
from kinweave.functions.literals import fill_missing_keys
from kinweave.operators.blocking import explode_block_entries
from kinweave.operators.pairs import join_all_pairs

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The count error is at most 3.5 / 8192 of the rows, about 0.04%.
FREQUENT_SKETCH_ITEMS = 4_096
# The rank error is at most 1 / 1000 of the values.
QUANTILE_ACCURACY = 1_000
SAMPLED_PAIRS = 1_000_000


def estimate_block_counts(records: DataFrame) -> DataFrame:
    """Return the exact entry count and approximate block count for each key type, without shuffling the keys."""
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg("block_key", DISTINCT_SKETCH_BITS)
    )
    by_key_type = explode_block_entries(records, ()).groupBy(
        F.substring("block_key", 1, 1).alias("key_kind")
    )
    return by_key_type.agg(
        F.count("*").alias("entries"), estimate.alias("block_estimate")
    )


def find_frequent_values(
    records: DataFrame, columns: Sequence[str], min_frequency: float = 0.005
) -> DataFrame:
    """Find the frequent values of text columns with an approximate top-k sketch.

    Includes every value whose relative frequency is at least ``min_frequency``, and none below half of that.
    """
    cutoff = 0.75 * min_frequency
    # Null may occupy one of the top-k slots.
    top_k = math.ceil(1 / cutoff) + 1
    sketch = F.call_function(
        "approx_top_k",
        "cell",
        F.lit(top_k),
        F.lit(max(FREQUENT_SKETCH_ITEMS, 15 * top_k)),
    )
    return (
        records.unpivot([], list(columns), "column_name", "cell")
        .groupBy("column_name")
        .agg(sketch.alias("commonest"), F.count("*").alias("row_count"))
        .select(
            "column_name",
            "row_count",
            F.inline("commonest").alias("frequent_value", "row_estimate"),
        )
        .filter(
            F.col("frequent_value").isNotNull()
            & (F.col("row_estimate") >= cutoff * F.col("row_count"))
        )
        .drop("row_count")
    )


def estimate_feature_quantiles(
    pairs: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Return approximate percentiles of each continuous feature, ignoring missing-value sentinels."""
    sketches = []
    for name in CONTINUOUS_FEATURES:
        valid_value = F.when(
            ~F.col(name).isin(*get_missing_sentinels(name)), F.col(name)
        )
        estimates = F.percentile_approx(
            valid_value,
            [percentile / 100 for percentile in percentiles],
            QUANTILE_ACCURACY,
        )
        sketches.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.count(valid_value).alias("count"),
                estimates.alias("values"),
            )
        )
    percentile_no = F.get(F.lit(list(percentiles)), "position").alias("percentile_no")
    return (
        pairs.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select(
            "feature", "count", F.posexplode("values").alias("position", "estimate")
        )
        .select(
            "feature", percentile_no, F.col("count").alias("value_count"), "estimate"
        )
    )


def estimate_score_distribution(
    records: DataFrame, sample_size: int = SAMPLED_PAIRS, seed: int = 42
) -> DataFrame:
    """Estimate the distribution of similarity scores over all possible pairs from a uniform sample.

    Records are hashed into random groups and paired within each group, so every pair is equally likely to be sampled.
    Groups are sized to yield about ``sample_size`` pairs, but average at least one record; for larger tables, only the
    required number of groups is kept before the join. A table with fewer than ``sample_size`` pairs is compared in full.
    """
    record_count = records.count()
    total_pairs = math.comb(record_count, 2)
    group_count = max(1, min(total_pairs // sample_size, record_count))
    sample_group = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(group_count)).alias(
        "sample_group"
    )
    # Groups that average one record yield 0.5 pairs each in expectation.
    sampled_records = records.select("id", *SCORED_ATTRIBUTES, sample_group).filter(
        F.col("sample_group") < 2 * sample_size
    )
    score_counts = (
        join_all_pairs(sampled_records, ["sample_group"])
        .groupBy(similarity_score().cast("int").alias("score"))
        .agg(F.count("*").alias("pairs"))
    )
    fraction = F.try_divide("pairs", F.sum("pairs").over(Window.partitionBy()))
    return fill_missing_keys(
        score_counts, "score", range(MAX_SCORE + 1), ["pairs"]
    ).select(
        "score",
        F.lit(str(total_pairs)).try_cast("long").alias("total_pairs"),
        F.coalesce(fraction, F.lit(0.0)).alias("share_estimate"),
    )
