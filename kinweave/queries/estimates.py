"""Low-cost approximate queries that profile a dataset before comparison."""

from pyspark.sql import DataFrame, SparkSession

from kinweave.operators import estimates
from kinweave.operators.similar_names import find_cross_block_similar_surnames
from kinweave.queries.cleaning import normalize_records
from kinweave.queries.comparison import compare_blocked
from kinweave.queries.inputs import read_registry

SKEW_PRONE_COLUMNS = ("last_name", "ssn", "phone", "zip", "address")


def approx_block_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of blocks for each block key type."""
    return estimates.estimate_block_counts(read_registry(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in the normalized records: placeholder numbers, default addresses and common surnames."""
    return estimates.find_frequent_values(
        normalize_records(spark, data_dir), SKEW_PRONE_COLUMNS
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the continuous features over the registry's candidate pairs."""
    return estimates.estimate_feature_quantiles(compare_blocked(spark, data_dir))


def approx_similar_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate surnames that the name block key assigns to different blocks."""
    return find_cross_block_similar_surnames(read_registry(spark, data_dir))


def approx_score_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of similarity scores over all possible pairs in the registry."""
    return estimates.estimate_score_distribution(read_registry(spark, data_dir))
