"""Compare records for multiple tenants in one query plan, choosing each tenant's strategy by record count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.distributed.skew import lookup_join
from kinweave.operators.pairs import compare_blocked, compare_exhaustive
from kinweave.settings import BLOCKED, EXHAUSTIVE, ComparisonSettings

TENANT_SCOPE = ("tenant",)


def select_tenant_strategies(
    records: DataFrame, settings: ComparisonSettings
) -> DataFrame:
    """Return each tenant's ``record_count`` and comparison ``strategy``."""
    strategy = F.when(
        F.col("record_count") > settings.size_threshold, BLOCKED
    ).otherwise(EXHAUSTIVE)
    return (
        records.groupBy("tenant")
        .agg(F.count("*").alias("record_count"))
        .withColumn("strategy", strategy)
    )


def split_by_strategy(
    records: DataFrame, settings: ComparisonSettings
) -> tuple[DataFrame, DataFrame]:
    """Split records by tenant strategy, returning ``(exhaustive_records, blocked_records)``.

    The list of large tenants is broadcast if it is small enough; otherwise the records of hot tenants are salted.
    """
    large_tenants = materialize(
        select_tenant_strategies(records, settings)
        .filter(F.col("strategy") == BLOCKED)
        .select("tenant")
    )
    exhaustive_records, blocked_records = (
        lookup_join(records, large_tenants, TENANT_SCOPE, how)
        for how in ("left_anti", "left_semi")
    )
    return exhaustive_records, blocked_records


def compare_tenants(records: DataFrame, settings: ComparisonSettings) -> DataFrame:
    """Return the candidate pairs for every tenant. Records are never compared across tenants."""
    exhaustive_records, blocked_records = split_by_strategy(records, settings)
    return compare_exhaustive(exhaustive_records, settings, TENANT_SCOPE).unionAll(
        compare_blocked(blocked_records, settings, TENANT_SCOPE)
    )


def summarize_tenants(
    records: DataFrame, pairs: DataFrame, settings: ComparisonSettings
) -> DataFrame:
    """Return each tenant's record count, strategy, pair count and sum of similarity scores."""
    totals = pairs.groupBy("tenant").agg(
        F.count("*").alias("pair_count"),
        F.sum(F.col("similarity_score").cast("long")).alias("score_sum"),
    )
    return (
        select_tenant_strategies(records, settings)
        .join(totals, "tenant", "left")
        .fillna(0)
    )
