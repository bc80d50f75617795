"""Detect feature drift between a forest's training pairs and new candidate pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinweave.functions.patterns import encode_comparison_pattern, decode_pattern_levels
from kinweave.schemas import FEATURES

# Conventional population stability index (PSI) threshold above which a distribution is considered to have drifted.
DRIFT_THRESHOLD = 0.2
# Additive smoothing for every count, which keeps the PSI finite when a level appears in only one dataset.
SMOOTHING = 0.5


def compute_feature_drift(training_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Compute each feature's population stability index between the two pair tables, binned by its fixed levels."""
    patterns = training_pairs.select(
        encode_comparison_pattern(), F.lit(False).alias("is_new")
    ).unionAll(new_pairs.select(encode_comparison_pattern(), F.lit(True)))
    level_counts = (
        patterns.groupBy("pattern")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
        .select(
            "old",
            "new",
            F.posexplode(decode_pattern_levels()).alias("position", "level"),
        )
        .groupBy(F.get(F.lit(list(FEATURES)), "position").alias("feature"), "level")
        .agg(
            (F.sum("old") + SMOOTHING).alias("old"),
            (F.sum("new") + SMOOTHING).alias("new"),
        )
    )
    proportions = {
        name: F.col(name) / F.sum(name).over(Window.partitionBy("feature"))
        for name in ("old", "new")
    }
    return (
        level_counts.withColumns(proportions)
        .groupBy("feature")
        .agg(
            F.sum(
                (F.col("new") - F.col("old")) * F.ln(F.col("new") / F.col("old"))
            ).alias("stability_index")
        )
        .withColumn("drifted", F.col("stability_index") > DRIFT_THRESHOLD)
    )
