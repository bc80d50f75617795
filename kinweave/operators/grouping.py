"""Group records without a model: top candidates, clusters, duplicates and households."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinweave.distributed.graphs import symmetrize_edges, connected_components
from kinweave.distributed.scratch import materialize
from kinweave.distributed.skew import with_group_aggregates
from kinweave.functions.comparison import ADULT_AGE, similarity_score
from kinweave.functions.dates import has_reached_age
from kinweave.operators.labels import filter_labels, to_undirected_pairs
from kinweave.operators.pairs import join_pair_records
from kinweave.schemas import PERSON_ATTRIBUTES, PERSON_COLUMNS

IDENTITY_COLUMNS = ("ssn", "dob", "sex")
# Nine ASCII digits that are not all the same.
VALID_SSN_PATTERN = r"\A(?!([0-9])\1{8})[0-9]{9}\z"


def get_top_candidates(pairs: DataFrame, limit: int = 5) -> DataFrame:
    """Return each record's highest-scoring candidates, given blocked pairs with one row per undirected pair.

    The window size bounds the number of candidates per record, so no group is large. Pairs from the same window are
    adjacent, so taking the top candidates within each batch first leaves few rows to shuffle.
    """

    def select_top_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = pa.concat_arrays([batch["from_id"], batch["to_id"]])
            encoded_ids = ids.dictionary_encode(null_encoding="encode")
            id_ranks = pc.rank(
                encoded_ids.dictionary, null_placement="at_start"
            ).to_numpy()[encoded_ids.indices.to_numpy()]
            scores = pa.concat_arrays([batch["similarity_score"]] * 2)
            order = np.lexsort(
                (
                    np.roll(id_ranks, len(batch)),
                    -scores.to_numpy(zero_copy_only=False),
                    id_ranks,
                )
            )
            _, group_starts, counts = np.unique(
                id_ranks[order], return_index=True, return_counts=True
            )
            rank = np.arange(len(order)) - group_starts.repeat(counts)
            top_indices = order[rank < limit]
            candidate_counts = np.where(rank == 0, counts.repeat(counts), 0)[
                rank < limit
            ]
            columns = [
                ids.take(top_indices),
                ids.take((top_indices + len(batch)) % len(ids)),
                scores.take(top_indices),
                candidate_counts,
            ]
            yield pa.record_batch(
                columns, ["id", "other_id", "similarity_score", "partners"]
            )

    schema_template = symmetrize_edges(pairs, "similarity_score").withColumn(
        "partners", F.lit(1).cast("long")
    )
    rank_window = Window.partitionBy("id").orderBy(
        F.desc("similarity_score"), "other_id"
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        pairs.select("from_id", "to_id", "similarity_score")
        .mapInArrow(select_top_per_batch, schema_template.schema.toNullable())
        .select(
            "id",
            F.row_number().over(rank_window).alias("candidate_rank"),
            F.col("other_id").alias("candidate_id"),
            "similarity_score",
            F.sum("partners").over(unbounded_window).alias("candidate_count"),
        )
        .filter(F.col("candidate_rank") <= limit)
    )


def cluster_pairs(pairs: DataFrame) -> DataFrame:
    """Return each record's connected component and degree, given one row per undirected pair."""
    edges = materialize(pairs.select("from_id", "to_id"))
    degrees = (
        symmetrize_edges(edges).groupBy("id").agg(F.count("*").alias("link_count"))
    )
    return (
        connected_components(edges)
        .toDF("id", "cluster_id", "cluster_size")
        .join(degrees, "id")
    )


def _find_duplicate_ids(records: DataFrame) -> DataFrame:
    valid_records = records.filter(F.col("ssn").rlike(VALID_SSN_PATTERN)).dropna(
        subset=["dob", "sex"]
    )
    aggregates = {"person_id": F.min("id"), "record_count": F.count("*")}
    grouped = with_group_aggregates(
        valid_records.select("id", *IDENTITY_COLUMNS), IDENTITY_COLUMNS, aggregates
    )
    return grouped.filter(F.col("record_count") > 1).select("id", *aggregates)


def find_duplicate_persons(records: DataFrame) -> DataFrame:
    """Find records that share a valid SSN, birth date and sex, and score each against the one with the lowest id."""
    score = F.when(F.col("from_id") != F.col("to_id"), similarity_score())
    return (
        join_pair_records(
            _find_duplicate_ids(records).toDF("from_id", "to_id", "record_count"),
            records,
        )
        .select("from_id", "to_id", "record_count", score)
        .toDF("id", "person_id", "record_count", "similarity_score")
    )


def merge_duplicates(records: DataFrame) -> DataFrame:
    """Deduplicate to one record per person, keeping their lowest id and adding the source ``record_count``.

    Each column takes the most frequent non-empty value among the person's records. Ties go to the smallest value.
    """
    duplicates = materialize(_find_duplicate_ids(records))
    merge_columns = [name for name in PERSON_ATTRIBUTES if name not in IDENTITY_COLUMNS]
    group_keys = ["person_id", "record_count", *IDENTITY_COLUMNS]
    sort_key = F.struct(-F.col("votes"), "cell")
    most_frequent_values = [
        F.min(
            F.when((F.col("position") == position) & (F.col("cell") != ""), sort_key)
        )["cell"].alias(name)
        for position, name in enumerate(merge_columns)
    ]
    merged_records = (
        records.join(duplicates, "id")
        .select(
            *group_keys, F.posexplode(F.array(*merge_columns)).alias("position", "cell")
        )
        .groupBy(*group_keys, "position", "cell")
        .agg(F.count("*").alias("votes"))
        .groupBy(*group_keys)
        .agg(*most_frequent_values)
        .withColumnRenamed("person_id", "id")
    )
    unique_records = records.join(duplicates, "id", "left_anti").select(
        *PERSON_COLUMNS, F.lit(1).alias("record_count")
    )
    return unique_records.unionByName(merged_records)


def profile_households(records: DataFrame, labels: DataFrame, as_of: date) -> DataFrame:
    """Count the residents, surnames, minors and residents living with a relative at each shared zip and address."""
    residents = records.filter((F.col("zip") != "") & (F.col("address") != ""))
    related_residents = (
        join_pair_records(to_undirected_pairs(filter_labels(labels)), residents)
        .filter(
            (F.col("from_zip") == F.col("to_zip"))
            & (F.col("from_address") == F.col("to_address"))
        )
        .select(
            F.explode(F.array("from_id", "to_id")).alias("id"),
            F.lit(True).alias("has_relative"),
        )
        .distinct()
    )
    return (
        residents.join(related_residents, "id", "left")
        .groupBy("zip", "address")
        .agg(
            F.count("*").alias("residents"),
            F.count_distinct(F.nullif("last_name", F.lit(""))).alias("surnames"),
            F.count_if(~has_reached_age(F.col("dob"), ADULT_AGE, as_of)).alias(
                "minors"
            ),
            F.count("has_relative").alias("related_residents"),
        )
        .filter(F.col("residents") > 1)
    )
