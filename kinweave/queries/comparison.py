"""Queries that compare person records."""

from dataclasses import replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinweave.distributed.concurrency import run_concurrently
from kinweave.distributed.scratch import materialize, new_scratch_path
from kinweave.functions.comparison import similarity_score
from kinweave.operators import grouping, pairs
from kinweave.operators.blocking import assign_block_positions
from kinweave.operators.extracts import LINE_KEY, parse_extracts
from kinweave.operators.labels import compute_score_breakdown
from kinweave.operators.linking import build_block_index, link_records
from kinweave.operators.normalize import normalize, deduplicate_records
from kinweave.operators.search import search_registry
from kinweave.operators.tenants import TENANT_SCOPE, split_by_strategy
from kinweave.plans import tables
from kinweave.plans.compare import compare_records, export_pages, store_positive_pairs
from kinweave.plans.compare_batches import compare_in_batches
from kinweave.plans.load import store_records
from kinweave.plans.tenants import compare_tenant_records
from kinweave.queries.inputs import (
    SETTINGS,
    create_namespace,
    read_extract_tables,
    read_labelled_registry,
    read_raw_records,
    read_registry,
    read_table,
    stopped_before,
)
from kinweave.schemas import PAIR_KEY
from kinweave.settings import UNBOUNDED_RANGE, TextRange
from kinweave.sources.catalog import CatalogNamespace
from kinweave.sources.files import repartition_small_scan


def positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the 14 features of every labelled pair of known records."""
    return store_positive_pairs(
        *read_labelled_registry(spark, data_dir), create_namespace(spark), SETTINGS
    )


def similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similarity score and its five components for every labelled pair."""
    return compute_score_breakdown(*read_labelled_registry(spark, data_dir))


def compare_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the registry's candidate pairs using blocking and sliding windows, with scores and features."""
    return pairs.compare_blocked(read_registry(spark, data_dir), SETTINGS)


def compare_block_range(
    spark: SparkSession,
    data_dir: str,
    lower_bound: str | None = "A_5",
    upper_bound: str | None = "N_H",
) -> DataFrame:
    """Generate the candidate pairs for an inclusive range of block keys, as in a partial rerun."""
    return pairs.compare_blocked(
        read_registry(spark, data_dir),
        SETTINGS,
        block_keys=TextRange(lower_bound, upper_bound),
    )


def compare_exhaustive(
    spark: SparkSession,
    data_dir: str,
    size_threshold: int = SETTINGS.size_threshold,
    from_ids: TextRange = UNBOUNDED_RANGE,
) -> DataFrame:
    """Return all pairs within each tenant of at most ``size_threshold`` records, with scores and features.

    ``from_ids`` restricts the id range for partial reruns.
    """
    settings = replace(SETTINGS, size_threshold=size_threshold)
    small_tenant_records, _ = split_by_strategy(
        read_table(spark, data_dir, "tenant_records"), settings
    )
    return pairs.compare_exhaustive(
        small_tenant_records, settings, TENANT_SCOPE, from_ids
    )


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry's candidate pairs, deduplicated to one row per unordered pair."""
    return pairs.compare_canonical(read_registry(spark, data_dir), SETTINGS)


def compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records, compare them using a strategy chosen by record count, and return the stored pairs."""
    namespace = create_namespace(spark)
    store_records(read_raw_records(spark, data_dir), namespace)
    compare_records(namespace, SETTINGS)
    return namespace.read(tables.PAIRS)


def tenant_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tenant's records, store the pairs, and return one summary row per tenant."""
    return compare_tenant_records(
        read_table(spark, data_dir, "tenant_records"), create_namespace(spark), SETTINGS
    )


def _count_catalog_table_rows(
    run_no: int, schemas: dict[str, CatalogNamespace]
) -> DataFrame:
    """Count the rows of every catalog table in ``schemas``, read by qualified name, and materialize the result."""
    table_stats = []
    for role, schema in schemas.items():
        for table_name in schema.table_names():
            table_df = schema.spark.table(schema.qualified_name(table_name))
            score_sum = (
                F.coalesce(F.sum("similarity_score"), F.lit(0))
                if table_name == tables.PAIRS
                else F.lit(None)
            )
            metadata = {"run_no": run_no, "schema_role": role, "table_name": table_name}
            aggregates = [
                F.count("*").alias("row_count"),
                score_sum.cast("long").alias("score_sum"),
            ]
            table_stats.append(
                table_df.select(
                    *[F.lit(value).alias(column) for column, value in metadata.items()],
                    *aggregates,
                )
            )
    return materialize(reduce(DataFrame.unionAll, table_stats))


def catalog_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comparison on two datasets in separate catalog schemas, then rerun one with different records.

    The rerun is interrupted before it writes its pairs and is then restarted. Returns the row counts of all
    tables after each run.
    """
    training_schema, scoring_schema = (
        CatalogNamespace(spark, f"{role}_{uuid4().hex}", new_scratch_path(spark, role))
        for role in ("training", "scoring")
    )
    training_schema.replace(tables.LABELS, read_table(spark, data_dir, "train_labels"))
    raw_by_schema = {
        training_schema: read_table(spark, data_dir, "train_records"),
        scoring_schema: read_table(spark, data_dir, "raw_records"),
    }

    def load_and_compare(schema: CatalogNamespace) -> None:
        schema.replace(
            tables.RECORDS,
            deduplicate_records(
                normalize(repartition_small_scan(raw_by_schema[schema]))
            ),
        )
        compare_records(schema, SETTINGS)

    run_concurrently(spark, load_and_compare, raw_by_schema)
    first_run_counts = _count_catalog_table_rows(
        1, {"training": training_schema, "scoring": scoring_schema}
    )
    training_schema.replace(
        tables.RECORDS, read_table(spark, data_dir, "search_records")
    )
    with stopped_before(training_schema, tables.PAIRS):
        compare_records(training_schema, SETTINGS)
    compare_records(training_schema, SETTINGS)
    return first_run_counts.unionAll(
        _count_catalog_table_rows(
            2, {"training": training_schema, "scoring": scoring_schema}
        )
    )


def compare_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the registry in batches, stopping after one and resuming; return each pair with its first batch."""
    namespace = create_namespace(spark)
    namespace.replace(tables.RECORDS, read_registry(spark, data_dir))
    compare_in_batches(namespace, SETTINGS, max_batches=1)
    compare_in_batches(namespace, SETTINGS)
    return namespace.read(tables.PAIRS).select(
        *PAIR_KEY, "similarity_score", "first_batch"
    )


def pair_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registry's candidate pairs in pages and return each pair's page and row number."""
    namespace = create_namespace(spark)
    namespace.replace(tables.PAIRS, compare_blocked(spark, data_dir))
    return export_pages(namespace).select(
        *PAIR_KEY, "page_no", "row_no", "similarity_score"
    )


def link_to_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each person in the extract files to their candidate relatives in the registry."""
    extract_records = normalize(parse_extracts(*read_extract_tables(spark, data_dir)))
    incoming_records, block_index = run_concurrently(
        spark,
        materialize,
        [extract_records, build_block_index(read_registry(spark, data_dir), SETTINGS)],
    )
    linked_pairs = link_records(incoming_records, block_index, SETTINGS, LINE_KEY)
    return linked_pairs.select(
        *LINE_KEY,
        F.col("to_id").alias("registry_id"),
        "shared_blocks",
        similarity_score(),
    )


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar candidates for each person."""
    block_positions = assign_block_positions(read_registry(spark, data_dir), SETTINGS)
    return grouping.get_top_candidates(
        pairs.score_candidate_pairs(block_positions, SETTINGS, directed=False)
    )


def relative_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar records in the full registry for each search record."""
    return search_registry(
        read_table(spark, data_dir, "search_records"),
        repartition_small_scan(read_registry(spark, data_dir)),
    )
