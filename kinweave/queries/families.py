"""Queries for families, households and duplicates in the registry."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kinweave.operators import grouping, kinship, labels
from kinweave.operators.blocking import assign_block_positions
from kinweave.operators.pairs import score_candidate_pairs
from kinweave.queries.inputs import SETTINGS, read_labelled_registry, read_registry

HIGH_SIMILARITY_SETTINGS = replace(SETTINGS, similarity_threshold=4.0)


def family_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to an extended family: its connected component over all known relationships."""
    records, registry_labels = read_labelled_registry(spark, data_dir)
    return kinship.assign_families(
        records, kinship.known_links(records, registry_labels)
    )


def candidate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records that are transitively connected by candidate pairs scoring at least 4."""
    block_positions = assign_block_positions(
        read_registry(spark, data_dir), HIGH_SIMILARITY_SETTINGS
    )
    return grouping.cluster_pairs(
        score_candidate_pairs(block_positions, HIGH_SIMILARITY_SETTINGS, directed=False)
    )


def duplicate_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons registered under multiple ids."""
    return grouping.find_duplicate_persons(read_registry(spark, data_dir))


def merged_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry by merging each person's duplicate records into one."""
    return grouping.merge_duplicates(read_registry(spark, data_dir))


def ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's known ancestors and their distance in generations."""
    return kinship.ancestors(*read_labelled_registry(spark, data_dir))


def kinship_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kinship coefficient of every pair of blood relatives from the father and mother labels."""
    registry = spark.read.parquet(f"{data_dir}/registry.parquet")
    return kinship.kinship_coefficients(
        registry, spark.read.parquet(f"{data_dir}/registry_labels.parquet")
    )


def inferred_siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer sibling pairs from shared parents and flag those that are already labelled."""
    return kinship.inferred_siblings(*read_labelled_registry(spark, data_dir))


def extended_kin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's grandparents, aunts, uncles and cousins."""
    return kinship.extended_kin(*read_labelled_registry(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that contradict the records or each other."""
    return labels.find_label_conflicts(*read_labelled_registry(spark, data_dir))


def household_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each shared address to distinguish households from institutions and default addresses."""
    return grouping.profile_households(
        *read_labelled_registry(spark, data_dir), SETTINGS.as_of
    )
