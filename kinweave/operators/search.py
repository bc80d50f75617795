"""Search a full registry, without blocking, for the top matches of a small set of query records.

The result equals that of an exhaustive comparison, but most comparisons are pruned. A record from a different state
and city scores at most 3, so joins on state and on city resolve every query whose top matches all score higher. The
remaining queries are compared with the non-local records that could still rank: those with a compatible surname
length or, if the query has too few high-scoring matches, all of them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.distributed.skew import broadcast_or_tiled_join
from kinweave.functions.comparison import (
    BOTH_TEXTS_MISSING,
    ONE_MISSING,
    normalized_edit_distance,
    ends,
    similarity_score,
)
from kinweave.operators.pairs import prefix_record_columns

MAX_NONLOCAL_SCORE = 3
LONG_SURNAME_LENGTH = 32


def search_registry(
    query_records: DataFrame, registry: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` matches for each query record, ranked by score, then address distance, then id."""
    queries = prefix_record_columns(query_records, "from")
    records = prefix_record_columns(registry, "to")
    local_matches = materialize(
        _get_top_matches(_find_local_matches(queries, records), limit)
    )
    cutoff_scores = local_matches.filter(F.col("match_rank") == limit).select(
        "from_id", F.col("similarity_score").alias("score_to_reach")
    )
    unresolved_queries = (
        queries.join(cutoff_scores, "from_id", "left")
        .fillna({"score_to_reach": 0.0})
        .filter(F.col("score_to_reach") <= MAX_NONLOCAL_SCORE)
    )
    matches = local_matches.drop("match_rank").unionAll(
        _find_nonlocal_matches(unresolved_queries, records)
    )
    return (
        _get_top_matches(matches, limit)
        .withColumnsRenamed({"from_id": "search_id", "to_id": "registry_id"})
        .select(
            "search_id",
            "match_rank",
            "registry_id",
            "similarity_score",
            "edit_dist_mail_address",
        )
    )


def _fields_match(name: str) -> Column:
    """Return whether the field is equal on both sides of a pair; false if either side is null."""
    left, right = ends(name)
    return (left == right).eqNullSafe(True)


def _find_local_matches(queries: DataFrame, records: DataFrame) -> DataFrame:
    def explode_location_keys(df: DataFrame, side: str) -> DataFrame:
        location_keys = F.array(
            *[
                F.concat(F.lit(f"{name}:"), f"{side}_{name}")
                for name in ("state", "city")
            ]
        )
        return df.withColumn("place", F.explode(location_keys)).filter(
            F.col("place").isNotNull()
        )

    joined = broadcast_or_tiled_join(
        explode_location_keys(records, "to"),
        explode_location_keys(queries, "from"),
        ["place"],
    )
    return _score_matches(
        joined.filter(F.col("place").startswith("state:") | ~_fields_match("state"))
    )


def _find_nonlocal_matches(queries: DataFrame, records: DataFrame) -> DataFrame:
    def length_bucket(length: Column) -> Column:
        return F.least(F.coalesce(length, F.lit(-1)), F.lit(LONG_SURNAME_LENGTH)).cast(
            "int"
        )

    # Surnames can add to the score only if both are null or neither is more than twice as long as the other.
    query_length = F.length("from_last_name")
    compatible_buckets = F.sequence(
        length_bucket(F.floor(query_length / 2)), length_bucket(query_length * 2)
    )
    all_buckets = F.sequence(F.lit(-1), F.lit(LONG_SURNAME_LENGTH))
    buckets = F.when(
        F.col("score_to_reach") == MAX_NONLOCAL_SCORE, compatible_buckets
    ).otherwise(all_buckets)
    joined = broadcast_or_tiled_join(
        records.withColumn("surname_length", length_bucket(F.length("to_last_name"))),
        queries.withColumn("surname_length", F.explode(buckets)),
        ["surname_length"],
    )
    nonlocal_pairs = joined.filter(~_fields_match("state") & ~_fields_match("city"))
    return _score_matches(
        nonlocal_pairs.filter(similarity_score() >= F.col("score_to_reach"))
    )


def _score_matches(joined: DataFrame) -> DataFrame:
    address_distance = normalized_edit_distance(*ends("address")).alias(
        "edit_dist_mail_address"
    )
    return joined.select("from_id", "to_id", similarity_score(), address_distance)


def _get_top_matches(matches: DataFrame, limit: int) -> DataFrame:
    """Keep the top ``limit`` matches per query. Spark also applies the limit per task, keeping the shuffle small."""
    distance = F.coalesce(
        F.nullif("edit_dist_mail_address", F.lit(BOTH_TEXTS_MISSING)),
        F.lit(ONE_MISSING),
    )
    rank_window = Window.partitionBy("from_id").orderBy(
        F.desc("similarity_score"), distance, "to_id"
    )
    return matches.withColumn("match_rank", F.row_number().over(rank_window)).filter(
        F.col("match_rank") <= limit
    )
