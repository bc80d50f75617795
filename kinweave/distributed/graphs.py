"""Connected components and shortest paths, in a number of iterations logarithmic in the size of the graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.distributed.skew import lookup_join, tiled_join

MAX_LEADER_HOPS = 3


def symmetrize_edges(edges_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each edge (``from_id``, ``to_id``) in both directions as (``id``, ``other_id``), using a single scan."""
    directions = [
        F.struct(F.col(src).alias("id"), F.col(dst).alias("other_id"))
        for src, dst in (("from_id", "to_id"), ("to_id", "from_id"))
    ]
    return edges_df.select(F.inline(F.array(*directions)), *extra_columns)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``id``, ``component_id`` (the component's minimum id) and ``component_size`` for each non-isolated vertex.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration every vertex follows its
    neighbours to a leader, and vertices with the same leader are merged. A new random order in each iteration removes a
    constant fraction of the vertices regardless of graph topology. Adjacency and member lists are never collected, and
    the edges of high-degree vertices and the members of large groups are distributed across many tasks.
    """
    edges_df = materialize(
        edges_df.filter(F.col("from_id") != F.col("to_id")).select("from_id", "to_id")
    )
    leader_mappings = []
    while not leader_mappings or not edges_df.isEmpty():
        leaders_df = _choose_leaders(edges_df, seed=len(leader_mappings))
        leader_mappings.append(leaders_df)
        with_src_leader_df = lookup_join(
            edges_df, leaders_df.toDF("from_id", "a"), ["from_id"]
        )
        edges_df = materialize(
            lookup_join(
                with_src_leader_df,
                leaders_df.toDF("to_id", "b"),
                ["to_id"],
                origin=edges_df,
            )
            .filter(F.col("a") != F.col("b"))
            .select(
                F.least("a", "b").alias("from_id"), F.greatest("a", "b").alias("to_id")
            )
            .distinct()
        )
    members_df = leader_mappings.pop()
    for mapping_df in reversed(leader_mappings):
        resolved_df = lookup_join(
            mapping_df, members_df.toDF("leader", "final"), ["leader"], "left"
        )
        members_df = materialize(
            resolved_df.select("id", F.coalesce("final", "leader").alias("leader"))
        )
    stats_df = members_df.groupBy("leader").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(members_df, stats_df, ["leader"]).drop("leader")


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    vertex_rank = F.xxhash64(F.lit(seed), "id")
    neighbour_rank = F.xxhash64(F.lit(seed), "neighbour")
    parents_df = materialize(
        symmetrize_edges(edges_df)
        .groupBy("id")
        .agg(
            F.min_by("other_id", F.xxhash64(F.lit(seed), "other_id")).alias("neighbour")
        )
        .select(
            "id",
            F.when(vertex_rank < neighbour_rank, F.col("id"))
            .otherwise(F.col("neighbour"))
            .alias("leader"),
        )
    )
    leaders_df = parents_df
    for _ in range(MAX_LEADER_HOPS - 1):
        next_hop_df = lookup_join(
            leaders_df, parents_df.toDF("leader", "next"), ["leader"]
        )
        leaders_df = next_hop_df.select("id", F.col("next").alias("leader"))
    return materialize(leaders_df)


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return ``from_id``, ``to_id`` and the minimum ``steps`` for all distinct vertices connected by a directed path.

    Each iteration doubles the maximum path length: a shortest path of more than ``max_steps`` steps is one of exactly
    ``max_steps`` steps followed by another shortest path.
    """
    is_self_loop = F.col("from_id") == F.col("to_id")
    paths_df = materialize(
        edges_df.filter(~is_self_loop)
        .select("from_id", "to_id", F.lit(1).alias("steps"))
        .distinct()
    )
    max_steps = 1
    while not (frontier_df := paths_df.filter(F.col("steps") == max_steps)).isEmpty():
        prefixes_df = frontier_df.select("from_id", F.col("to_id").alias("via"))
        joined_df = tiled_join(
            prefixes_df, paths_df.toDF("via", "to_id", "steps"), ["via"]
        )
        new_df = joined_df.filter(~is_self_loop).select(
            "from_id", "to_id", F.col("steps") + max_steps
        )
        paths_df = materialize(
            paths_df.unionAll(new_df)
            .groupBy("from_id", "to_id")
            .agg(F.min("steps").alias("steps"))
        )
        max_steps *= 2
    return paths_df
