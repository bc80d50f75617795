"""Incrementally diff the candidate pairs of two versions of a records table, recomputing as few pairs as possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.distributed.sieve import split_by_bloom_filter, bloom_filter_join
from kinweave.distributed.skew import lookup_join
from kinweave.operators.blocking import (
    explode_block_entries,
    compute_block_sizes,
    is_eligible_block,
    assign_block_positions,
)
from kinweave.operators.pairs import build_candidate_pairs, compare
from kinweave.schemas import FEATURES, PAIR_COLUMNS, PAIR_KEY, PERSON_COLUMNS
from kinweave.settings import EXHAUSTIVE, ComparisonSettings


def diff_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the records found only in ``before`` with ``sign`` -1, and those only in ``after`` with ``sign`` 1."""
    signed = before.select(*PERSON_COLUMNS, F.lit(-1).alias("sign")).unionAll(
        after.select(*PERSON_COLUMNS, F.lit(1))
    )
    return (
        signed.groupBy(*PERSON_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter(F.col("sign") != 0)
    )


def compute_block_size_deltas(record_diff: DataFrame) -> DataFrame:
    """Return the net size change (``growth``) of each block that a changed record enters or leaves; it may be zero."""
    return (
        explode_block_entries(record_diff, ["sign"])
        .groupBy("block_key")
        .agg(F.sum("sign").alias("growth"))
    )


def compute_incremental_pair_diff(
    record_diff: DataFrame,
    records: DataFrame,
    pairs: DataFrame,
    settings: ComparisonSettings,
) -> DataFrame:
    """Diff the previous ``pairs`` against those of the materialized ``records``, which already include ``record_diff``.

    A blocked pair can change only if both its records are in a block that a changed record enters or leaves and that
    is eligible before or after the change. Pairs are regenerated only for those records. If either version of the
    dataset uses exhaustive comparison, all pairs are recomputed. See ``diff_pairs`` for the output format.
    """
    record_count = records.count()
    count_delta = record_diff.agg(F.sum("sign")).first()[0] or 0
    if settings.strategy(min(record_count, record_count - count_delta)) == EXHAUSTIVE:
        return diff_pairs(pairs, compare(records, settings))

    entries = materialize(explode_block_entries(records))
    new_size = F.coalesce("block_size", F.lit(0))
    affected_blocks = materialize(
        compute_block_size_deltas(record_diff)
        .join(compute_block_sizes(entries), "block_key", "left")
        .select(
            "block_key",
            new_size.alias("new_size"),
            (new_size - F.col("growth")).alias("old_size"),
        )
        .filter(
            is_eligible_block(settings, "old_size")
            | is_eligible_block(settings, "new_size")
        )
        .select("block_key")
    )
    affected_entries = lookup_join(entries, affected_blocks, ["block_key"], "left_semi")
    affected_ids = materialize(
        affected_entries.select("id").unionAll(record_diff.select("id")).distinct()
    )
    for id_column in PAIR_KEY:
        _, pairs = split_by_bloom_filter(pairs, affected_ids, [[id_column]])
    positioned_records = materialize(
        assign_block_positions(
            records.join(affected_ids, "id", "left_semi"), settings, entries=entries
        )
    )
    pair_diff = materialize(
        diff_pairs(pairs, build_candidate_pairs(positioned_records, settings))
    )
    # Bloom filter false positives let through existing pairs with an unaffected id, which then wrongly appear removed.
    is_removed = F.col("difference") == "removed"
    removed_pairs = pair_diff.filter(is_removed)
    for id_column in PAIR_KEY:
        removed_pairs = removed_pairs.join(
            affected_ids.toDF(id_column), id_column, "left_semi"
        )
    return pair_diff.filter(~is_removed).unionByName(removed_pairs)


def diff_pairs(old_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` pairs, with their ``old_score`` and new values, if any."""
    values = F.struct("similarity_score", *FEATURES)
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old_pairs.select(*PAIR_KEY, values.alias("old"))
        .join(new_pairs.select(*PAIR_KEY, values.alias("new")), list(PAIR_KEY), "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *PAIR_KEY,
            change_type.alias("difference"),
            F.col("old.similarity_score").alias("old_score"),
            "new.*"
        )
    )


def apply_pair_diff(pairs: DataFrame, pair_diff: DataFrame) -> DataFrame:
    """Upsert the added and changed pairs and delete the removed ones. This operation is idempotent."""
    unchanged_pairs = bloom_filter_join(
        pairs, pair_diff.select(*PAIR_KEY), PAIR_KEY, "left_anti"
    )
    upserts = pair_diff.filter(F.col("difference") != "removed")
    return unchanged_pairs.select(*PAIR_COLUMNS).unionAll(upserts.select(*PAIR_COLUMNS))
