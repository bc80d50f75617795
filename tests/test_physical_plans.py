"""Tests for physical plan properties that affect cluster performance but are not visible in query results."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinweave.distributed import skew
from kinweave.distributed.scratch import materialize
from kinweave.operators.blocking import explode_block_entries
from kinweave.operators.pairs import join_pair_records, compare_exhaustive
from kinweave.queries import cleaning, comparison
from kinweave.queries.inputs import SETTINGS, read_registry
from kinweave.settings import TextRange

# The JVM does not JIT-compile methods above this size, which makes a loop over pairs several times slower.
JIT_LIMIT_BYTES = 8000


def get_executed_plan(df: DataFrame) -> str:
    query_execution = df._jdf.queryExecution()
    query_execution.toRdd().count()
    return query_execution.executedPlan().toString().split("== Initial Plan ==")[0]


def get_max_codegen_method_size(df: DataFrame) -> int:
    debug = df.sparkSession._jvm.org.apache.spark.sql.execution.debug.package
    generated_code = debug.codegenString(df._jdf.queryExecution().executedPlan())
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))


def compare_whole_registry(spark, data_dir) -> DataFrame:
    return compare_exhaustive(read_registry(spark, data_dir), SETTINGS)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.normalize_records,
        comparison.compare_blocked,
        comparison.canonical_pairs,
        comparison.compare_exhaustive,
        comparison.link_to_registry,
        comparison.relative_search,
        compare_whole_registry,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_uses_only_equi_joins_and_jit_compilable_code(spark, tiny_dir, query):
    df = query(spark, tiny_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", get_executed_plan(df)
    )
    assert get_max_codegen_method_size(df) < JIT_LIMIT_BYTES


@pytest.mark.parametrize(
    "query", [comparison.compare_blocked, comparison.canonical_pairs]
)
def test_blocked_pairs_are_never_shuffled(spark, tiny_dir, query):
    plan_after_pairing, _ = get_executed_plan(query(spark, tiny_dir)).split(
        "collect_list", 1
    )
    assert "Exchange" not in plan_after_pairing


def test_scan_pushes_down_id_range_and_prunes_columns(spark, tiny_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        explode_block_entries(
            read_registry(spark, tiny_dir).filter(TextRange("2", "5").contains("id"))
        )
    )
    assert plan.count("FileScan") == 1
    assert "GreaterThanOrEqual(id,2), LessThanOrEqual(id,5)" in plan
    assert "phone" not in plan


def test_relative_search_applies_top_k_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(comparison.relative_search(spark, tiny_dir)),
    )


def test_skewed_join_key_is_salted_across_partitions(spark, configure, monkeypatch):
    records_df = materialize(spark.range(30_000).selectExpr("string(id) AS id"))
    skewed_id_columns = [
        F.when(F.col("id").cast("int") % 3 == remainder, "0").otherwise(F.col("id"))
        for remainder in (0, 1)
    ]
    labels_df = materialize(
        records_df.select(*skewed_id_columns).toDF("from_id", "to_id")
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_df = join_pair_records(labels_df, records_df)
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert (
        sum(count for _, count in partition_sizes) == 30_000
        and max(count for _, count in partition_sizes) < 30_000 / 4
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((?:from|to)_id#\d+, _salt",
                get_executed_plan(joined_df),
            )
        )
        == 4
    )
