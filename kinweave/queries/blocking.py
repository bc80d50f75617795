"""Queries for blocking keys, sliding windows and blocking coverage."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kinweave.operators import coverage
from kinweave.operators.blocking import (
    explode_block_entries,
    compute_block_sizes,
    rank_eligible_entries,
)
from kinweave.operators.tenants import TENANT_SCOPE, split_by_strategy
from kinweave.operators.windows import pair_within_windows
from kinweave.plans.compare import (
    compare_without_block_limit,
    store_block_entries,
    store_block_sizes,
)
from kinweave.plans.id_ranges import rekey_range
from kinweave.queries.inputs import (
    SETTINGS,
    create_namespace,
    read_labelled_registry,
    read_registry,
    read_table,
)
from kinweave.settings import TextRange

SWEEP_MAX_BLOCK_SIZES = (100, 500, 2_000, 10_000)
SWEEP_WINDOW_CONFIGS = ((20, 10), (100, 50), (200, 50))
EXTRA_KEY_COLUMNS = ("phone", "ssn", "zip")


def surname_sound_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each surname in the registry with its Soundex code and record count."""
    return coverage.count_surname_soundex_codes(read_registry(spark, data_dir))


def blocking_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each record's blocking keys and sort keys."""
    return store_block_entries(read_registry(spark, data_dir), create_namespace(spark))


def rekey_id_range(
    spark: SparkSession, data_dir: str, lower: str | None = "2", upper: str | None = "5"
) -> DataFrame:
    """Rebuild, write and return the blocking keys for an inclusive ID range, as in a partial rerun."""
    return rekey_range(
        read_registry(spark, data_dir), create_namespace(spark), TextRange(lower, upper)
    )


def block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each block's size and eligibility for comparison."""
    return store_block_sizes(
        explode_block_entries(read_registry(spark, data_dir)),
        create_namespace(spark),
        SETTINGS,
    )


def block_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and blocks by status for each blocking key type."""
    return coverage.compute_block_stats(
        compute_block_sizes(explode_block_entries(read_registry(spark, data_dir))),
        SETTINGS,
    )


def window_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record pairs that share a window, with their ranks, once per eligible block."""
    ranked_df = rank_eligible_entries(
        explode_block_entries(read_registry(spark, data_dir)), SETTINGS
    )
    return pair_within_windows(ranked_df, SETTINGS, ["id"]).select(
        "block_key", "from_id", "to_id", "from_rank", "to_rank"
    )


def pair_budget_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comparisons required by twelve combinations of maximum block size, window size and overlap."""
    settings_grid = [
        replace(
            SETTINGS,
            max_block_size=max_block_size,
            window_size=window_size,
            overlap=overlap,
        )
        for max_block_size in SWEEP_MAX_BLOCK_SIZES
        for window_size, overlap in SWEEP_WINDOW_CONFIGS
    ]
    return coverage.compute_pair_budget(
        compute_block_sizes(explode_block_entries(read_registry(spark, data_dir))),
        settings_grid,
    )


def uncovered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that do not appear in any candidate pair."""
    return coverage.find_uncovered_records(read_registry(spark, data_dir), SETTINGS)


def key_kind_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs generated by each combination of address, demographic and name keys."""
    return coverage.compute_key_type_overlap(
        *read_labelled_registry(spark, data_dir), SETTINGS
    )


def compare_uncapped_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare records with no block size limit, write the similar pairs and return each block's yield."""
    return compare_without_block_limit(
        read_registry(spark, data_dir), create_namespace(spark), SETTINGS
    )


def blocking_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the known related pairs retained at each stage of candidate generation."""
    return coverage.compute_blocking_recall(
        *read_labelled_registry(spark, data_dir), SETTINGS
    )


def extra_key_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comparisons and known related pairs that blocking on phone, SSN or full ZIP code would add."""
    return coverage.evaluate_extra_blocking_keys(
        *read_labelled_registry(spark, data_dir), SETTINGS, EXTRA_KEY_COLUMNS
    )


def blocking_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairs blocking would miss, by similarity score, in tenants small enough to compare exhaustively."""
    small_tenants_df, _ = split_by_strategy(
        read_table(spark, data_dir, "tenant_records"), SETTINGS
    )
    return coverage.compute_blocking_loss(small_tenants_df, SETTINGS, TENANT_SCOPE)
