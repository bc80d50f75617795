"""Test that ID range operations match a full rebuild, resume after interruption and touch no files outside the range."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from kinweave.plans import tables
from kinweave.plans.id_ranges import refresh_id_range, store_by_id_range
from kinweave.queries.inputs import stopped_before
from kinweave.settings import TextRange
from kinweave.sources.layouts import PARTITION_COLUMN, Layout
from kinweave.streaming.live_table import LiveTable
from tests import brute_force
from tests.builders import (
    SETTINGS,
    to_multiset,
    make_change,
    make_changes_df,
    generate_records,
    snapshot_parquet_files,
    make_df,
    person,
    make_records_df,
)

RECORDS = [{**record, "id": str(i)} for i, record in enumerate(generate_records(160))]
RECORDS[21] = person("21", last_name="ONLYONE")
ID_RANGE = TextRange("2", "25")
CHANGES = [
    make_change(1, "2", last_name="Tarnow", dob="1973-01-01"),
    make_change(2, "21", kind="delete"),
    make_change(3, "249", last_name="Quib"),
    make_change(4, "25", kind="delete"),
    make_change(5, "250", last_name="Outside"),
    make_change(6, "19", kind="delete"),
    make_change(7, "NA", last_name="Quib"),
]
REFRESHED_RECORDS = [
    record for record in RECORDS if record["id"] not in ("2", "21", "25")
]
REFRESHED_RECORDS += [
    person("2", last_name="TARNOW", dob=date(1973, 1, 1)),
    person("249", last_name="QUIB"),
]


def assert_stored_records_equal(namespace, records: list[dict]) -> None:
    """Check the tables through both the namespace and the raw Parquet files to verify that no stale rows remain."""
    block_entries = Counter(
        (record["id"], *entry)
        for record in records
        for entry in brute_force.get_block_entries(record)
    )
    expected = {
        tables.RECORDS: Counter(tuple(record.values()) for record in records),
        tables.RECORD_BLOCKS: block_entries,
        tables.BLOCK_SIZES: Counter(
            Counter(key for _, key, _ in block_entries).items()
        ),
    }
    for table_name, expected_rows in expected.items():
        paths = snapshot_parquet_files(f"{namespace.root}/{table_name}")
        rows_on_disk = [
            row for path in paths for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert (
            Counter(
                tuple(value for column, value in row.items() if column != "status")
                for row in rows_on_disk
            )
            == expected_rows
        )
        assert (
            to_multiset(namespace.read(table_name).drop("status")) == expected_rows
            and namespace.copies(table_name) == 1
        )


def test_refresh_resumes_after_interruption_at_each_table(spark, namespace):
    store_by_id_range(make_records_df(spark, RECORDS), namespace, SETTINGS)
    for table_name in (
        tables.RECORDS,
        tables.BLOCK_SIZE_CHANGES,
        tables.RECORD_BLOCKS,
        tables.BLOCK_SIZES,
    ):
        with stopped_before(namespace, table_name):
            refresh_id_range(
                make_changes_df(spark, CHANGES), namespace, SETTINGS, ID_RANGE
            )
        assert to_multiset(namespace.read(tables.RECORDS)) == Counter(
            tuple(record.values()) for record in REFRESHED_RECORDS
        )
    assert namespace.copies(tables.BLOCK_SIZES) == 2
    refresh_id_range(make_changes_df(spark, CHANGES), namespace, SETTINGS, ID_RANGE)
    assert_stored_records_equal(namespace, REFRESHED_RECORDS)


def test_live_table_lookup_prunes_partitions_by_key(spark, namespace):
    table = LiveTable(namespace, "versions", "id", ["version"])
    table.initialize(
        make_df(
            spark, [(record["id"], 0) for record in RECORDS], "id string, version int"
        )
    )
    result_df = table.look_up(make_df(spark, [("21",)], "id string"), before=0)
    assert (
        to_multiset(result_df) == Counter([("21", 0)])
        and len(result_df.inputFiles()) == 1
    )


def test_refresh_partitions_unpartitioned_tables_and_handles_emptied_partitions(
    spark, namespace
):
    namespace.replace(tables.RECORDS, make_records_df(spark, RECORDS))
    namespace.replace(tables.RECORD_BLOCKS, spark.range(3))
    namespace.discard(tables.RECORD_BLOCKS)
    deletes = [
        make_change(change_id, record["id"], kind="delete")
        for change_id, record in enumerate(RECORDS)
    ]
    refresh_id_range(
        make_changes_df(spark, deletes), namespace, SETTINGS, TextRange(upper="5")
    )
    assert_stored_records_equal(
        namespace, [record for record in RECORDS if record["id"] > "5"]
    )


@pytest.mark.parametrize("bounds", [(), ("b",), ("", "a", "b", "\uffff", "😀")])
def test_partition_assignment_matches_range_pruning(spark, bounds):
    layout = Layout("id", bounds)
    keys = ["", "a", "aa", "b", "é", "\uffff", "😀", "😀😀"]
    rows = (
        make_df(spark, [(key,) for key in keys], "id string")
        .select("id", layout.partition())
        .collect()
    )
    assert all(
        [row[PARTITION_COLUMN]]
        == list(layout.partitions_within(TextRange(row.id, row.id)))
        for row in rows
    )
