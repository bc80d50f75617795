"""Run a long blocked comparison in batches of block keys, so that an interrupted run can resume.

Each batch is written once, directly as a partition of the pair table. The table is committed after the last batch.
Record ranks determine whether an earlier batch already wrote a pair, so pairs are deduplicated without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Observation
from pyspark.sql import functions as F

from kinweave.operators.blocking import (
    KEY_TYPES,
    explode_block_entries,
    assign_block_positions,
)
from kinweave.operators.pairs import compute_pair_features, filter_similar_pairs
from kinweave.operators.windows import build_prefix_window_pairs, starts_with_any
from kinweave.plans import tables
from kinweave.plans.compare import comparison_notes
from kinweave.schemas import PAIR_KEY, PERSON_ATTRIBUTES
from kinweave.settings import ComparisonSettings
from kinweave.sources.namespace import Namespace, fingerprint


@dataclass(frozen=True)
class BatchReport:
    """Pair counts for one batch: all pairs found (``offered``) and those not in an earlier batch (``inserted``)."""

    batch: str
    offered: int
    inserted: int


def compare_in_batches(
    namespace: Namespace,
    settings: ComparisonSettings,
    key_prefixes: Sequence[str] = KEY_TYPES,
    max_batches: int | None = None,
    keep_first_date: bool = False,
) -> list[BatchReport]:
    """Compare blocks one key prefix at a time and merge the pairs, keeping the first occurrence of each.

    Each call processes at most ``max_batches`` pending batches. The first batch replaces any existing pair table,
    and ``first_batch`` records which batch produced each pair. Progress is tied to the records revision and settings,
    so a run with different inputs starts over. With ``keep_first_date``, a resumed run computes ages as of the date
    used by the unfinished run, ignoring ``settings.as_of``.
    """
    if not key_prefixes:
        raise ValueError("there must be at least one key prefix")
    records = namespace.read(tables.RECORDS)
    progress = namespace.progress(tables.PAIRS)
    run_fingerprint = fingerprint(
        namespace.revision(tables.RECORDS),
        replace(settings, as_of=date.min),
        tuple(key_prefixes),
    )
    if (
        keep_first_date
        and progress.get("run") == run_fingerprint
        and not namespace.exists(tables.PAIRS)
    ):
        settings = replace(settings, as_of=date.fromisoformat(progress["as_of"]))
    run_metadata = {"run": run_fingerprint, "as_of": settings.as_of.isoformat()}
    completed_batches = (
        progress["batches"] if run_metadata.items() <= progress.items() else 0
    )

    reports = []
    for batch_index, prefix in list(enumerate(key_prefixes))[completed_batches:][
        :max_batches
    ]:
        earlier_prefixes = key_prefixes[:batch_index]
        entries = explode_block_entries(records).filter(
            starts_with_any("block_key", [*earlier_prefixes, prefix])
        )
        positioned_records = assign_block_positions(records, settings, entries=entries)
        joined = build_prefix_window_pairs(
            positioned_records, settings, PERSON_ATTRIBUTES, prefix, earlier_prefixes
        )
        candidates = compute_pair_features(
            filter_similar_pairs(joined, settings), settings, [*PAIR_KEY, "is_new"]
        )
        observation = Observation()
        is_new = F.col("is_new")
        new_pairs = candidates.observe(
            observation,
            F.count("*").alias("offered"),
            F.count_if(is_new).alias("inserted"),
        ).filter(is_new)
        batch_pairs = new_pairs.drop("is_new").withColumn("first_batch", F.lit(prefix))
        completed_batches = batch_index + 1
        namespace.add_part(
            tables.PAIRS,
            batch_index,
            batch_pairs,
            run_metadata | {"batches": completed_batches},
        )
        reports.append(BatchReport(prefix, **observation.get))

    if completed_batches == len(key_prefixes):
        namespace.finish_parts(tables.PAIRS, comparison_notes(namespace, settings))
    return reports
