"""Tests that jobs never delete or overwrite files or catalog tables they did not create. The foreign files are synthetic."""

import shutil
from pathlib import Path

import pytest

from kinweave.plans import tables
from kinweave.sources.files import FileSystem
from kinweave.sources.layouts import Layout
from tests.builders import generate_records, make_df

FOREIGN_FILES = (
    "year=2020/theirs.parquet",
    ".git/HEAD",
    "part-list.txt",
    ".notes.crc",
    "_temporary/0/x",
    "_SUCCESS",
)
RECORDS = generate_records(60)


@pytest.fixture
def numbers(spark, namespace):
    namespace.replace_all({"numbers": spark.range(3), "others": spark.range(5)})
    return namespace


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_truncated_ledger_falls_back_to_backup(spark, numbers):
    Path(numbers.root, "_ledgers", "numbers.json").write_text('{"files": {"par')
    assert numbers.replace("numbers", spark.range(1)).count() == 1


def test_merge_preserves_foreign_files(spark, namespace):
    df = make_df(spark, [("a",), ("b",)], "id string")
    namespace.replace("keys", df, layout=Layout("id", ("b",)))
    foreign_file = next(Path(namespace.root, "keys").glob("*=0")) / "note.txt"
    foreign_file.write_text("keep")
    with pytest.raises(FileExistsError, match="note.txt"):
        namespace.merge("keys", df, df.limit(0))
    assert foreign_file.read_text() == "keep"
