"""Find names within a small edit distance of each other without an all-pairs comparison.

Two names are *similar* if their Levenshtein distance is at most a fifth of the longer length. Similar names always
share a signature, so an equi-join generates candidates with no false negatives:

* If the longer name allows up to two edits, the signatures are the variants obtained by deleting up to that many
  characters. Few names share a signature, regardless of vocabulary size.
* Longer names are split into more chunks than the number of allowed edits. At least one chunk must then occur
  unchanged in the other name, at nearly the same position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.distributed.skew import tiled_join
from kinweave.functions.phonetic import sound_code
from kinweave.session import get_task_count

CHARACTERS_PER_EDIT = 5
MAX_DELETIONS = 2
MIN_CHUNKED_LENGTH = (MAX_DELETIONS + 1) * CHARACTERS_PER_EDIT
CHUNK_LENGTH = 4


def find_similar_names(names: DataFrame) -> DataFrame:
    """Return similar pairs as ``name_a``, ``name_b`` and ``edit_dist``. Input ``name`` values must be distinct."""
    hashed_names = materialize(
        names.repartition(get_task_count(names.sparkSession), "name").select(
            "name", F.xxhash64("name").alias("key"), F.length("name").alias("size")
        )
    )
    candidates = (
        _match_by_deletion(hashed_names)
        .unionAll(_match_by_chunk(hashed_names))
        .select(
            F.least("key", "other_key").alias("key"),
            F.greatest("key", "other_key").alias("other_key"),
        )
        .distinct()
    )
    max_length = F.greatest("size", "other_size")
    edit_distance = F.call_function(
        "levenshtein",
        "name",
        "other_name",
        F.floor(max_length / CHARACTERS_PER_EDIT).cast("int"),
    )
    return (
        candidates.join(hashed_names, "key")
        .join(hashed_names.toDF("other_name", "other_key", "other_size"), "other_key")
        .filter(
            (F.col("key") != F.col("other_key")) | (F.col("name") < F.col("other_name"))
        )
        .select(
            F.least("name", "other_name").alias("name_a"),
            F.greatest("name", "other_name").alias("name_b"),
            (edit_distance / max_length).alias("edit_dist"),
        )
        .filter(F.col("edit_dist") > 0)
    )


def _match_by_deletion(hashed_names: DataFrame) -> DataFrame:
    # Position 0 means no deletion. Positions decrease with each deletion, so each combination is generated once.
    size, position = F.col("size"), F.col("position")
    variants = hashed_names.filter(size < MIN_CHUNKED_LENGTH).withColumn(
        "position", size + 1
    )
    for deletion_count in range(1, MAX_DELETIONS + 1):
        max_position = F.when(
            size >= deletion_count * CHARACTERS_PER_EDIT,
            F.greatest(position - 1, F.lit(0)),
        ).otherwise(0)
        variants = variants.withColumn(
            "position", F.explode(F.sequence(F.lit(0), max_position))
        ).withColumn(
            "name",
            F.concat(F.left("name", position - 1), F.substr("name", position + 1)),
        )
    signatures = variants.select(F.xxhash64("name").alias("signature"), "key")
    matches = tiled_join(
        signatures, signatures.toDF("signature", "other_key"), ["signature"]
    )
    return matches.filter(F.col("key") <= F.col("other_key")).select("key", "other_key")


def _match_by_chunk(hashed_names: DataFrame) -> DataFrame:
    size = F.col("size")
    other_size = F.col("other_size")

    # Both names get the same padding, so their edit distance is unchanged.
    def explode_substrings(min_size: int, positions: Column) -> DataFrame:
        signature = F.rpad(
            F.substring("name", F.col("position"), CHUNK_LENGTH), CHUNK_LENGTH, " "
        )
        exploded = hashed_names.filter(size >= min_size).withColumn(
            "position", F.explode(positions)
        )
        return exploded.select(signature.alias("signature"), "key", "size", "position")

    max_edits = F.floor(size / CHARACTERS_PER_EDIT).cast("int")
    chunks = explode_substrings(
        MIN_CHUNKED_LENGTH,
        F.sequence(F.lit(1), max_edits * CHUNK_LENGTH + 1, F.lit(CHUNK_LENGTH)),
    )
    min_match_length = MIN_CHUNKED_LENGTH - MIN_CHUNKED_LENGTH // CHARACTERS_PER_EDIT
    substrings = explode_substrings(min_match_length, F.sequence(F.lit(1), size + 1))
    offset = F.col("position") - F.col("other_position")
    return (
        tiled_join(
            chunks,
            substrings.toDF("signature", "other_key", "other_size", "other_position"),
            ["signature"],
        )
        .filter(
            (other_size <= size)
            & (F.abs(offset) + F.abs(size - other_size - offset) <= max_edits)
        )
        .select("key", "other_key")
    )


def find_cross_block_similar_surnames(records: DataFrame) -> DataFrame:
    """Find similar surnames in different name blocks because their first six characters or Soundex codes differ."""
    surnames = (
        records.filter(F.col("last_name") != "")
        .select(F.col("last_name").alias("name"))
        .distinct()
    )
    prefix_differs = F.substring("name_a", 1, 6) != F.substring("name_b", 1, 6)
    return find_similar_names(surnames).filter(
        prefix_differs | (sound_code(F.col("name_a")) != sound_code(F.col("name_b")))
    )
