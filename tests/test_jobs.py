"""Test the batch jobs: output tables, reports, and behaviour when interrupted or rerun."""

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from kinweave.operators.normalize import normalize
from kinweave.plans import tables, train
from kinweave.plans.compare_batches import compare_in_batches
from kinweave.plans.tenants import compare_tenant_records, read_tenant_pairs
from kinweave.schemas import PAIR_COLUMNS, RAW_RECORD_SCHEMA, RECORD_SCHEMA
from kinweave.settings import ForestSettings
from kinweave.sources.files import FileSystem
from kinweave.sources.namespace import Namespace
from kinweave.sources.ownership import PROGRESS_FILE
from tests import brute_force
from tests.builders import (
    NARROW_WINDOW_SETTINGS,
    SETTINGS,
    to_multiset,
    make_change,
    generate_records,
    snapshot_parquet_files,
    make_df,
    generate_households,
    make_labels_df,
    make_records_df,
)

RECORDS = generate_records(120)
IDS = [record["id"] for record in RECORDS]
BLOCKED_PAIRS = Counter(brute_force.blocked_pairs(RECORDS, NARROW_WINDOW_SETTINGS))
SMALL_FOREST_SETTINGS = dict.fromkeys(
    ["mother", "sibling"], ForestSettings(trees=12, max_features=6, min_leaf_rows=2)
)
CHANGES = [
    make_change(1, IDS[0], hour=1, last_name="Older"),
    make_change(3, IDS[0], hour=2, last_name="Quib", dob="1973-01-01", state="qb"),
    make_change(2, IDS[0], hour=2, last_name="Loses the tie"),
    make_change(4, IDS[1], kind="delete"),
    make_change(5, IDS[2], last_name="Baby"),
    make_change(6, "new", last_name="Pfell", address="7 Fen Way", zip="00417"),
    make_change(6, "new", last_name="Pfell", address="7 Fen Way", zip="00417"),
    make_change(7, "never stored", kind="delete"),
    make_change(8, "NA", last_name="Pfell"),
    make_change(9, IDS[3], kind="Delete"),
]


@pytest.fixture
def loaded(spark, namespace):
    namespace.replace(tables.RECORDS, make_records_df(spark, RECORDS))
    return namespace


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Train a sibling model and return the namespace holding its tables and model, plus the training report."""
    namespace = Namespace(spark, str(tmp_path_factory.mktemp("trained")))
    return namespace, train_on_households(spark, namespace, ["sibling"])


def read_stored_records(namespace) -> list[dict]:
    return [row.asDict() for row in namespace.read(tables.RECORDS).collect()]


def read_rows_on_disk(namespace, table: str):
    """Read every Parquet file of a table, including stale ones."""
    return namespace.spark.read.parquet(
        *map(str, Path(namespace.root).rglob(f"{table}/**/*.parquet"))
    )


def train_on_households(
    spark,
    namespace,
    relationships,
    forest_settings=SMALL_FOREST_SETTINGS,
    num_households=40,
    **options,
):
    persons, labels = generate_households(num_households)
    input_dfs = make_df(spark, persons, RAW_RECORD_SCHEMA), make_labels_df(
        spark, labels
    )
    return train.train(
        *input_dfs,
        namespace,
        namespace,
        relationships,
        SETTINGS,
        forest_settings,
        **options,
    )


def test_restart_on_later_date_skips_completed_batches(loaded):
    compare_in_batches(
        loaded, NARROW_WINDOW_SETTINGS, max_batches=2, keep_first_date=True
    )
    later_settings = replace(NARROW_WINDOW_SETTINGS, as_of=date(2060, 1, 1))
    assert [
        report.batch
        for report in compare_in_batches(loaded, later_settings, keep_first_date=True)
    ] == ["N"]
    assert to_multiset(loaded.read(tables.PAIRS).select(*PAIR_COLUMNS)) == BLOCKED_PAIRS


def test_partially_written_batch_is_rewritten_on_restart(loaded, monkeypatch):
    def fail_on_progress_write(self, path, text):
        if path.endswith(PROGRESS_FILE):
            raise InterruptedError
        original_write_text(self, path, text)

    original_write_text = FileSystem.write_text
    compare_in_batches(
        loaded, NARROW_WINDOW_SETTINGS, ["A", "no such key", "D", "N"], max_batches=2
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "write_text", fail_on_progress_write)
        compare_in_batches(
            loaded, NARROW_WINDOW_SETTINGS, ["A", "no such key", "D", "N"]
        )
    reports = compare_in_batches(
        loaded, NARROW_WINDOW_SETTINGS, ["A", "no such key", "D", "N"]
    )
    assert [report.batch for report in reports] == ["D", "N"]
    assert (
        to_multiset(read_rows_on_disk(loaded, tables.PAIRS).select(*PAIR_COLUMNS))
        == BLOCKED_PAIRS
    )


def test_tenants_are_compared_and_rerun_independently(spark, namespace):
    def run_comparison(records_by_tenant, tenants=None):
        rows = [
            {"tenant": tenant, **record}
            for tenant, records in records_by_tenant.items()
            for record in records
        ]
        records_df = make_df(spark, rows, f"tenant string, {RECORD_SCHEMA}")
        return {
            row.tenant: row
            for row in compare_tenant_records(
                records_df, namespace, settings, tenants
            ).collect()
        }

    settings = replace(NARROW_WINDOW_SETTINGS, size_threshold=20)
    summary = run_comparison(
        {"big": RECORDS, "Big": RECORDS[:60], "a/é": RECORDS[:20], "": RECORDS[:1]}
    )
    assert {tenant: row.strategy for tenant, row in summary.items()} == {
        "big": "blocked",
        "Big": "blocked",
        "a/é": "exhaustive",
        "": "exhaustive",
    }
    assert (summary[""].pair_count, summary["a/é"].pair_count) == (0, 190)

    files_before = snapshot_parquet_files(f"{namespace.root}/{tables.TENANT_PAIRS}")
    rerun_summary = run_comparison(
        {"Big": RECORDS[:1], "big": RECORDS[:2]}, tenants=["Big"]
    )
    assert (
        len(files_before),
        len(files_before.items() & snapshot_parquet_files(namespace.root).items()),
    ) == (3, 2)
    assert {
        row.tenant
        for row in read_rows_on_disk(namespace, tables.TENANT_PAIRS).collect()
    } == {"big", "a/é"}
    assert rerun_summary["big"] == summary["big"]
    assert read_tenant_pairs(namespace, "Big").count() == 0
    assert to_multiset(read_tenant_pairs(namespace, "big")) == BLOCKED_PAIRS
    assert to_multiset(read_tenant_pairs(namespace, "a/é")) == Counter(
        brute_force.all_pairs(RECORDS[:20], settings)
    )


def test_training_examples_match_labels_and_support_family_holdout(spark, namespace):
    train_on_households(spark, namespace, ["sibling"], by_family=True)
    persons, labels = generate_households(40)
    siblings = {(a, b) for a, b, relationship in labels if relationship == "sibling"}
    pairs = {
        (a["id"], b["id"]) for a in persons for b in persons if a["id"] < b["id"]
    } | siblings
    examples = namespace.read(tables.SCORED_EXAMPLES).collect()
    assert Counter((row.from_id, row.to_id, row.label) for row in examples) == Counter(
        (*pair, int(pair in siblings)) for pair in pairs
    )
    splits = {
        subset: [row for row in examples if row.subset == subset]
        for subset in ("train", "test")
    }
    assert not {row.from_id for row in splits["train"]} & {
        row.from_id for row in splits["test"]
    }
    for rows in splits.values():
        positive_rate = sum(row.weight * row.label for row in rows) / sum(
            row.weight for row in rows
        )
        assert positive_rate == pytest.approx(len(siblings) / len(pairs))
