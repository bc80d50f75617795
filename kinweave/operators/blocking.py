"""Assign records to blocks and rank them within each block.

Every record belongs to an address block (A) and a name block (N). Records with a birth date also belong to a
demographic block (D). ``scope`` lists columns, such as a tenant, that partition the input into independent datasets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinweave.distributed.ordering import with_running_sums
from kinweave.distributed.skew import get_top_hot_keys
from kinweave.functions.phonetic import sound_code
from kinweave.functions.reuse import built_once
from kinweave.settings import ComparisonSettings

KEY_TYPES = ("A", "D", "N")
KEY_COLUMNS = tuple(f"key_{kind}" for kind in KEY_TYPES)
BLOCK_POSITION_COLUMNS = tuple(
    f"{prefix}_{kind}" for kind in KEY_TYPES for prefix in ("key", "rank", "reach")
)


@built_once
def _surname_soundex() -> Column:
    return F.coalesce(sound_code(F.col("last_name")), F.lit("NULL"))


@built_once
def _block_keys() -> dict[str, Column]:
    """Build the block key for each key type. Expects the surname's Soundex code in the ``sound`` column."""

    def prefix(column: str, length: int, default: str) -> Column:
        return F.coalesce(F.substring(column, 1, length), F.lit(default))

    demographic = F.concat_ws(
        "_",
        F.lit("D"),
        F.year("dob").cast("string"),
        F.coalesce("sex", F.lit("NA")),
        "sound",
    )
    return {
        "key_A": F.concat_ws(
            "_", F.lit("A"), prefix("zip", 3, "NA"), prefix("address", 6, "NA")
        ),
        "key_D": F.when(F.col("dob").isNotNull(), demographic),
        "key_N": F.concat_ws("_", F.lit("N"), "sound", prefix("last_name", 6, "NULL")),
    }


@built_once
def _keys_with_sort_keys() -> Column:
    """Build an array that pairs each of a record's block keys with its sort key within that block."""
    address, surname, sex = (
        F.coalesce(name, F.lit("")) for name in ("address", "last_name", "sex")
    )
    sort_cols = {
        "A": (address, surname),
        "D": (F.year("dob").cast("string"), sex, surname),
        "N": (surname, address),
    }
    return F.array(
        *[
            F.struct(
                F.col(f"key_{kind}").alias("block_key"),
                F.concat_ws("|", *cols).alias("sort_key"),
            )
            for kind, cols in sort_cols.items()
        ]
    )


def is_eligible_block(
    settings: ComparisonSettings, size_col: str = "block_size"
) -> Column:
    """Return whether the block size is within the configured limits for comparison."""
    return F.col(size_col).between(settings.min_block_size, settings.max_block_size)


def with_block_keys(records: DataFrame) -> DataFrame:
    """Add each record's block keys as ``key_A``, ``key_D`` and ``key_N``."""
    return (
        records.withColumn("sound", _surname_soundex())
        .withColumns(_block_keys())
        .drop("sound")
    )


def explode_block_entries(
    records: DataFrame, keep_cols: Sequence[str] = ("id",)
) -> DataFrame:
    """Return one row per record and block with ``keep_cols``, ``block_key`` and ``sort_key``, using a single scan."""
    entries = with_block_keys(records).select(
        *keep_cols, F.inline(_keys_with_sort_keys())
    )
    return entries.filter(F.col("block_key").isNotNull())


def compute_block_sizes(entries: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count the records in each block."""
    return entries.groupBy(*scope, "block_key").agg(F.count("*").alias("block_size"))


def with_block_status(sizes: DataFrame, settings: ComparisonSettings) -> DataFrame:
    """Mark each block as ``too_small``, ``eligible`` or ``too_large``."""
    status = F.when(is_eligible_block(settings), "eligible").when(
        F.col("block_size") < settings.min_block_size, "too_small"
    )
    return sizes.withColumn("status", status.otherwise("too_large"))


def rank_eligible_entries(
    entries: DataFrame,
    settings: ComparisonSettings,
    scope: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the entries of eligible blocks with their ``rank`` (by sort key and id) and ``block_size``.

    The largest oversized blocks are dropped before the shuffle, so a hot key such as a default address cannot skew one
    task. The rest are dropped after it, where the ranking window provides the size at no extra cost. Pass precomputed
    ``sizes`` to avoid recounting.
    """
    keys = [*scope, "block_key"]
    sizes = compute_block_sizes(entries, scope) if sizes is None else sizes
    oversized = get_top_hot_keys(
        sizes.filter(F.col("block_size") > settings.max_block_size),
        keys,
        F.col("block_size"),
    )
    rank_window = Window.partitionBy(*keys).orderBy("sort_key", "id")
    block_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = entries.join(F.broadcast(oversized), keys, "left_anti").withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "block_size": F.count("*").over(block_window),
        }
    )
    return ranked.drop("sort_key").filter(is_eligible_block(settings))


def rank_all_entries(entries: DataFrame, settings: ComparisonSettings) -> DataFrame:
    """Rank entries like ``rank_eligible_entries``, but with no upper size limit. Large blocks span multiple tasks."""
    ranked = with_running_sums(
        entries.withColumn("entry", F.lit(1)),
        ["block_key"],
        ["sort_key", "id"],
        ["entry"],
    )
    return ranked.filter(F.col("total_entry") >= settings.min_block_size).select(
        "id",
        "block_key",
        F.col("running_entry").alias("rank"),
        F.col("total_entry").alias("block_size"),
    )


def with_block_positions(
    records: DataFrame,
    ranked_entries: DataFrame,
    settings: ComparisonSettings,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add ``BLOCK_POSITION_COLUMNS``: the key, rank and reach (last rank in the comparison window) per key type.

    Rank and reach are null for blocks that are not compared. These columns alone determine in which blocks and
    directions two records are compared.
    """
    join_keys = [*scope, "id"]
    step = settings.window_step
    ranks = ranked_entries.groupBy(*join_keys).agg(
        *[
            F.max(F.when(F.col("block_key").startswith(kind), F.col("rank"))).alias(
                f"rank_{kind}"
            )
            for kind in KEY_TYPES
        ]
    )
    window_ends = {
        f"reach_{kind}": F.floor((F.col(f"rank_{kind}") - 1) / step) * step
        + settings.window_size
        for kind in KEY_TYPES
    }
    return with_block_keys(
        records.join(ranks.withColumns(window_ends), join_keys, "left")
    )


def assign_block_positions(
    records: DataFrame,
    settings: ComparisonSettings,
    scope: Sequence[str] = (),
    entries: DataFrame | None = None,
) -> DataFrame:
    """Add each record's positions in eligible blocks, optionally limited to ``entries``, which must be whole blocks."""
    entries = (
        explode_block_entries(records, [*scope, "id"]) if entries is None else entries
    )
    return with_block_positions(
        records, rank_eligible_entries(entries, settings, scope), settings, scope
    )


def explode_ranked_blocks(records: DataFrame) -> DataFrame:
    """Explode records with block positions into one row per ranked block, adding ``block_key`` and ``rank``."""
    positions = [
        F.struct(
            F.col(f"key_{kind}").alias("block_key"), F.col(f"rank_{kind}").alias("rank")
        )
        for kind in KEY_TYPES
    ]
    has_any_rank = F.coalesce(*[f"rank_{kind}" for kind in KEY_TYPES]).isNotNull()
    return (
        records.filter(has_any_rank)
        .select("*", F.inline(F.array(*positions)))
        .filter(F.col("rank").isNotNull())
    )
