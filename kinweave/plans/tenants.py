"""Run record comparison for multiple tenants, isolating each tenant's pairs.

The ``tenant_pairs`` table has one partition per tenant, named by a hash so that any string is a valid tenant ID. Reads
scan only that tenant's partition, and a rerun overwrites it atomically without modifying other tenants' files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinweave.distributed.scratch import discarding_scratch
from kinweave.functions.literals import create_literal_df
from kinweave.operators.tenants import TENANT_SCOPE, compare_tenants, summarize_tenants
from kinweave.plans import tables
from kinweave.schemas import PAIR_COLUMNS
from kinweave.settings import ComparisonSettings
from kinweave.sources.layouts import Layout
from kinweave.sources.namespace import Namespace

TENANT_LAYOUT = Layout("tenant")


def _build_tenant_keys(namespace: Namespace, tenants: Sequence[str]) -> DataFrame:
    return create_literal_df(
        namespace.spark, [(tenant,) for tenant in dict.fromkeys(tenants)], TENANT_SCOPE
    )


@discarding_scratch()
def compare_tenant_records(
    records: DataFrame,
    namespace: Namespace,
    settings: ComparisonSettings,
    tenants: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite the stored pairs for ``tenants`` (all by default) and return the summary for all tenants.

    If a specified tenant has no records, its pairs and summary row are deleted.
    """
    if tenants is not None:
        records = records.filter(F.col("tenant").isin(*tenants))
    pairs_df = compare_tenants(records, settings)
    if tenants is None or not namespace.exists(tables.TENANT_SUMMARY):
        stored_pairs_df = namespace.replace(
            tables.TENANT_PAIRS, pairs_df, layout=TENANT_LAYOUT
        )
        return namespace.replace(
            tables.TENANT_SUMMARY, summarize_tenants(records, stored_pairs_df, settings)
        )
    keys_df = _build_tenant_keys(namespace, tenants)
    namespace.merge(tables.TENANT_PAIRS, keys_df, pairs_df)
    unchanged_summary_df = namespace.read(tables.TENANT_SUMMARY).filter(
        ~F.col("tenant").isin(*tenants)
    )
    updated_summary_df = summarize_tenants(
        records, namespace.look_up(tables.TENANT_PAIRS, keys_df), settings
    )
    return namespace.replace(
        tables.TENANT_SUMMARY, updated_summary_df.unionAll(unchanged_summary_df)
    )


def read_tenant_pairs(namespace: Namespace, tenant: str) -> DataFrame:
    """Read a tenant's current pairs, scanning only its partition."""
    if (
        namespace.read(tables.TENANT_SUMMARY)
        .filter(F.col("tenant") == tenant)
        .isEmpty()
    ):
        raise LookupError(f"tenant {tenant!r} has not been compared")
    return namespace.look_up(
        tables.TENANT_PAIRS, _build_tenant_keys(namespace, [tenant])
    ).select(*PAIR_COLUMNS)
