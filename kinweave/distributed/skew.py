"""Aggregations and joins on skewed keys.

Keys are counted first, which benefits from map-side aggregation, and the hottest ones are handled separately. At most
``MAX_HOT_KEYS`` are broadcast. The remaining keys take the regular path with the same result, and none of them can
account for more than 1 / ``MAX_HOT_KEYS`` of the work. Rows are salted with a hash of their values, so a retried task
sends each row to the same partition; rows should therefore be distinct.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinweave.session import get_task_count

MAX_HOT_KEYS = 20_000
MAX_RANKING_TASKS = 64
MAX_BROADCAST_ROWS = 100_000
HOT_KEY_MIN_ROWS = 2_000
TILE_ROWS = 128
SLICES_PER_TASK = 4


def get_top_hot_keys(
    groups_df: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Return the top ``MAX_HOT_KEYS`` rows by ``weight``, a result small enough to broadcast."""
    # Every task emits its own top-k list, so reduce the number of partitions first on a large cluster.
    if get_task_count(groups_df.sparkSession) > MAX_RANKING_TASKS:
        groups_df = groups_df.repartition(MAX_RANKING_TASKS, *keys)
    return groups_df.orderBy(weight.desc(), *keys).limit(MAX_HOT_KEYS)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    hot_threshold: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Add group aggregates to every row, like a window function, without shuffling a hot key into a single task.

    The keys must not be null.
    """
    hot_aggs = [agg.alias(f"_hot_{name}") for name, agg in aggs.items()]
    skewed_df = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"), *hot_aggs)
        .filter(F.col("_rows") > hot_threshold)
    )
    is_hot = F.col("_rows").isNotNull()
    salted_df = df.join(
        F.broadcast(get_top_hot_keys(skewed_df, keys, F.col("_rows"))),
        list(keys),
        "left",
    ).withColumn("_salt", F.when(is_hot, F.xxhash64(*df.columns)).otherwise(0))
    window = Window.partitionBy(*keys, "_salt")
    return salted_df.select(
        *df.columns,
        *[
            F.when(is_hot, F.col(f"_hot_{name}"))
            .otherwise(agg.over(window))
            .alias(name)
            for name, agg in aggs.items()
        ],
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a narrow lookup table that has one row per key.

    A small lookup table is broadcast. Otherwise hot keys are salted and their lookup rows are replicated for every
    salt, which does not rely on adaptive query execution. Both sides are read more than once, so they should be
    materialized tables or cheap views of them; if ``df`` is the output of another join, pass its materialized source as
    ``origin`` to count the keys there. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    source_df = df if origin is None else origin
    skewed_df = (
        source_df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > HOT_KEY_MIN_ROWS)
    )
    hot_salts = F.least(
        F.ceil(F.col("_rows") / TILE_ROWS),
        F.lit(SLICES_PER_TASK * get_task_count(df.sparkSession)),
    )
    hot_df = F.broadcast(
        get_top_hot_keys(skewed_df, keys, F.col("_rows")).select(
            *keys, hot_salts.alias("_salts")
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_df, list(keys), "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), num_salts)
    )
    replicated_df = lookup_df.join(hot_df, list(keys), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int = TILE_ROWS,
    exists: Column | None = None,
) -> DataFrame:
    """Run an inner equi-join that distributes the matches of a hot key across many tasks.

    Each side of a hot key is split into slices of about ``tile_rows`` rows, and each combination of a left and a right
    slice is joined as a separate tile. Adaptive query execution cannot do this for a join whose output, rather than its
    input, is large.

    With ``exists``, each tile is semi-joined: a left row is returned once per tile in which a match meets the condition.
    """
    grids_df = _compute_tile_grids(
        left,
        right,
        keys,
        tile_rows,
        SLICES_PER_TASK * get_task_count(left.sparkSession),
    )
    return _join_tiles(
        left.join(grids_df, list(keys), "left"),
        right.join(grids_df, list(keys), "left"),
        keys,
        exists,
    )


def broadcast_or_tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner equi-join that broadcasts ``right`` if it is small enough and uses a tiled join otherwise."""
    if right.count() <= MAX_BROADCAST_ROWS:
        return left.join(F.broadcast(right), list(keys))
    return tiled_join(left, right, keys)


def tiled_cross_join(
    left: DataFrame, right: DataFrame, left_slices: int, right_slices: int
) -> DataFrame:
    """Cross join two DataFrames as ``left_slices`` times ``right_slices`` evenly sized tiles."""
    grid = {"_left_slices": F.lit(left_slices), "_right_slices": F.lit(right_slices)}
    return _join_tiles(left.withColumns(grid), right.withColumns(grid), ())


def _join_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], exists: Column | None = None
) -> DataFrame:
    join_keys = [*keys, "_tile"]

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        columns = [
            name for name in df.columns if name not in ("_left_slices", "_right_slices")
        ]
        num_slices, num_other_slices = (
            F.coalesce(f"_{side}_slices", F.lit(1)) for side in (this_side, other_side)
        )
        sliced_df = df.select(
            "*",
            F.pmod(F.xxhash64(*columns), num_slices).alias(f"_{this_side}_slice"),
            F.explode(F.sequence(F.lit(0), num_other_slices - 1)).alias(
                f"_{other_side}_slice"
            ),
        )
        tile_id = F.coalesce(
            F.col("_left_slice") * F.col("_right_slices") + F.col("_right_slice"),
            F.lit(0),
        )
        return sliced_df.select(*columns, tile_id.alias("_tile")).repartition(
            get_task_count(df.sparkSession), *join_keys
        )

    left_tiles = assign_tiles(left, "left", "right")
    right_tiles = assign_tiles(right, "right", "left").hint("merge")
    if exists is None:
        return left_tiles.join(right_tiles, join_keys).drop("_tile")
    same_tile = [F.col(f"left.{name}") == F.col(f"right.{name}") for name in join_keys]
    return (
        left_tiles.alias("left")
        .join(right_tiles.alias("right"), [*same_tile, exists], "left_semi")
        .drop("_tile")
    )


def _compute_tile_grids(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int,
    max_slices: int,
) -> DataFrame:
    union_df = left.select(*keys, F.lit(True).alias("_is_left")).unionAll(
        right.select(*keys, F.lit(False))
    )
    is_left = F.col("_is_left")
    counts_df = union_df.groupBy(*keys).agg(
        F.count_if(is_left).alias("_left"), F.count_if(~is_left).alias("_right")
    )
    skewed_df = counts_df.filter(F.greatest("_left", "_right") > tile_rows)
    hot_df = get_top_hot_keys(
        skewed_df, keys, (F.col("_left") + 1.0) * (F.col("_right") + 1.0)
    )
    slice_counts = [
        F.least(F.floor(F.col(f"_{side}") / tile_rows) + 1, F.lit(max_slices)).alias(
            f"_{side}_slices"
        )
        for side in ("left", "right")
    ]
    return F.broadcast(hot_df.select(*keys, *slice_counts))
