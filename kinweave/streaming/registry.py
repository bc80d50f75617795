"""Maintain a records table and its block sizes from the change feed, handling late and duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinweave.distributed.scratch import materialize
from kinweave.operators.blocking import (
    explode_block_entries,
    compute_block_sizes,
    is_eligible_block,
)
from kinweave.operators.incremental import compute_block_size_deltas, diff_records
from kinweave.schemas import PERSON_COLUMNS
from kinweave.settings import ComparisonSettings
from kinweave.sources.namespace import Namespace
from kinweave.streaming.live_table import LiveTable

LIVE_RECORDS_TABLE = "live_records"
LIVE_BLOCK_SIZES_TABLE = "live_block_sizes"


def _get_block_sizes_table(namespace: Namespace) -> LiveTable:
    return LiveTable(namespace, LIVE_BLOCK_SIZES_TABLE, "block_key", ["batch"])


def get_resized_blocks(namespace: Namespace, settings: ComparisonSettings) -> DataFrame:
    """Return the blocks whose size differs from the initial registry, with eligibility flags for both sizes."""
    eligibility_flags = {
        "was_eligible": is_eligible_block(settings, "old_size"),
        "is_eligible": is_eligible_block(settings, "new_size"),
    }
    return (
        _get_block_sizes_table(namespace)
        .read()
        .filter(F.col("old_size") != F.col("new_size"))
        .drop("batch")
        .withColumns(eligibility_flags)
    )
