"""Tests for stored tables, CSV files and delimited extracts. The malformed lines and edge-case values are synthetic."""

import csv
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from kinweave.plans import tables
from kinweave.plans.normalize_files import normalize_multiline_csv, normalize_path
from kinweave.sources.csv_files import read_csv, read_labels, read_persons, write_csv
from kinweave.sources.namespace import Namespace
from kinweave.sources.text_files import scan_delimited_files
from tests.builders import to_multiset, make_df

FILE_SCHEMA = "file_id bigint, file_name string, field_delimiter string, header_line string, source_columns string"
LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"


def read_csv_rows(location: str) -> list[dict]:
    paths = sorted(Path(location.removeprefix("file:")).rglob("part-*"))
    return [
        row
        for path in paths
        for row in csv.DictReader(path.read_text().splitlines(keepends=True))
    ]


def test_replacing_table_from_itself_leaves_no_stale_rows(spark, namespace):
    namespace.replace("numbers", spark.range(3))
    namespace.replace("numbers", namespace.read("numbers").filter("id > 0"))
    assert to_multiset(namespace.read("numbers")) == Counter([(1,), (2,)])
    assert to_multiset(
        spark.read.parquet(*map(str, Path(namespace.root).rglob("*.parquet")))
    ) == Counter([(1,), (2,)])


def test_failed_write_is_not_visible_to_readers(spark, namespace):
    namespace.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="is not true"):
        namespace.replace(
            "numbers", spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
        )
    assert namespace.read("numbers").count() == 2
    namespace.replace("numbers", spark.range(4), staged=False)
    assert (
        spark.read.parquet(*map(str, Path(namespace.root).rglob("*.parquet"))).count()
        == 4
    )


def test_table_stays_readable_after_interrupted_overwrite(
    spark, namespace, monkeypatch
):
    original_overwrite = Namespace._overwrite

    def fail_on_target_table(self, destination, df, manifest):
        if destination == "numbers":
            df = df.filter(F.assert_true(F.col("id") < 0).isNull())
        original_overwrite(self, destination, df, manifest)

    namespace.replace("numbers", spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="is not true"):
        patch.setattr(Namespace, "_overwrite", fail_on_target_table)
        namespace.replace("numbers", spark.range(5))
    namespace.replace("numbers", namespace.read("numbers").filter("id > 1"))
    assert to_multiset(
        spark.read.parquet(*map(str, Path(namespace.root).rglob("*.parquet")))
    ) == Counter([(2,), (3,), (4,)])


def test_replace_preserves_foreign_files(spark, namespace):
    root_file = Path(namespace.root, "readme.txt")
    table_dir_file = Path(namespace.root, "other", "readme.txt")
    table_dir_file.parent.mkdir(parents=True)
    for path in (root_file, table_dir_file):
        path.write_text("keep")
    for num_rows in (1, 2):
        namespace.replace("numbers", spark.range(num_rows))
    with pytest.raises(FileExistsError, match="readme.txt"):
        namespace.replace("other", spark.range(1))
    assert root_file.read_text() == table_dir_file.read_text() == "keep"


def test_append_is_idempotent_per_batch_id(spark, namespace):
    for batch_id in (0, 1, 1):
        namespace.append("log", batch_id, spark.range(batch_id, batch_id + 1))
    assert to_multiset(namespace.read_batches("log")) == Counter([(0,), (1,)])


def test_csv_table_distinguishes_empty_string_from_null(spark, namespace):
    df = make_df(
        spark,
        [("", None, 0.1 + 0.2), (None, " a\n", None)],
        "a string, b string, chance double",
    )
    assert to_multiset(
        namespace.replace("texts", df, file_format="csv")
    ) == to_multiset(df)


def test_reading_missing_table_raises(namespace):
    with pytest.raises(FileNotFoundError, match="absent"):
        namespace.read("absent")


def test_empty_partitioned_table_with_glob_characters_in_path(spark, tmp_path):
    namespace = Namespace(spark, str(tmp_path / "a [b] {c}*"))
    namespace.replace(
        "parts", spark.range(0).selectExpr("id", "id AS part"), partition_by=["part"]
    )
    assert namespace.read("parts").columns == ["id", "part"]
    assert namespace.read("parts").count() == 0


def test_csv_round_trip_preserves_special_characters(spark, tmp_path, configure):
    values = [
        " padded ",
        'say "hi"',
        '"',
        "a,b",
        'a\n\n"\nb',
        "a\r\nb",
        "a\rb",
        "\\",
        'x\\"',
    ]
    values += ["#note", "\t", "😀", "\0", None]
    df = make_df(spark, [(a, b) for a in values for b in values], "a string, b string")
    path = str(tmp_path / "out")
    write_csv(df.coalesce(2), path)
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    assert to_multiset(read_csv(spark, path, ["a", "b"])) == to_multiset(df)


LINE_END_CASES = {
    "id,a\r1,x\r2,y\r": [("1", "x"), ("2", "y")],
    "id,a\r\n1,x\n2,y\r\n3,z\n": [("1", "x"), ("2", "y"), ("3", "z")],
    "id,a\n1,x\r\n2,y\r\n": [("1", "x"), ("2", "y")],
    '\r\nid,a\r\n1,"x\r\ny"\r\n\r\n2,z\r3': [("1", "x\r\ny"), ("2", "z"), ("3", None)],
    'a,id\r"\r\r""",1\r"",2,beyond the header': [("1", '\r\r"'), ("2", None)],
}


def test_line_endings_terminate_records_unless_quoted(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "8",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for index, content in enumerate(LINE_END_CASES):
        (tmp_path / f"in +{index}.csv").write_bytes(content.encode())
    expected = list(LINE_END_CASES.values())
    assert to_multiset(read_csv(spark, str(tmp_path), ["id", "a"])) == Counter(
        row for rows in expected for row in rows
    )
    for index in (1, 4):
        assert to_multiset(
            read_csv(spark, str(tmp_path / f"in +{index}.csv"), ["id", "a"])
        ) == Counter(expected[index])


@pytest.mark.parametrize("broken", ['3,"never closed', '3,5" tall\n3,6" tall'])
def test_malformed_quoting_raises_with_record_number(spark, tmp_path, broken):
    lines = [
        "id,a",
        "1,x",
        '2,"y\nz"',
        broken,
        *(f"{record_id},x" for record_id in range(4, 100)),
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    with pytest.raises(ValueError, match="record 3 of .*in.csv has broken quoting"):
        read_csv(spark, str(tmp_path), ["id", "a"])


def test_multiline_value_can_span_input_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    (tmp_path / "in.csv").write_text('id,a\n1,"' + "line\n" * 3000 + '"\n2,x\n')
    assert to_multiset(read_csv(spark, str(tmp_path), ["id", "a"])) == Counter(
        [("1", "line\n" * 3000), ("2", "x")]
    )


def test_label_columns_are_read_by_name_as_strings(spark, tmp_path):
    path = tmp_path / "labels.csv"
    path.write_text("\ufeffrelationship,note,to_id,from_id\nsibling,x,007,NA\n")
    assert to_multiset(read_labels(spark, str(path))) == Counter(
        [(None, "007", "sibling")]
    )


def test_missing_file_or_columns_raise(spark, tmp_path):
    path = tmp_path / "persons.csv"
    with pytest.raises(FileNotFoundError):
        read_persons(spark, str(path))
    path.write_text(
        "id,last_name,middle_name,ssn_formatted,sex,DOB,phone,zip,city,state\n"
    )
    with pytest.raises(ValueError, match="lacks the columns: address, dob$"):
        read_persons(spark, str(path))


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "long.csv").write_text(
        "id\n" + "".join(f"{line_no}\n" for line_no in range(2, 900))
    )
    files_df, lines_df = scan_delimited_files(spark, str(tmp_path / "long.csv"), ["id"])
    assert [row.header_line for row in files_df.collect()] == ["id"]
    assert to_multiset(lines_df.select("line_no", "line_text")) == Counter(
        (line_no, str(line_no)) for line_no in range(2, 900)
    )


def test_normalizes_delimited_files_to_csv(spark, tmp_path, namespace):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text(
        'note;dob;last_name;city\n"x, y";1980-03-02;McQuib;Velm\n;;Baby;\n"cut\n\n'
    )
    (input_dir / "b.txt").write_text("dob;city\n1980-03-02;Velm\n")
    for _ in range(2):
        report = normalize_path(
            str(input_dir), namespace, ["last_name", "dob", "note"], ";"
        )
    assert (report.rows_read, report.placeholders_removed, report.rows_written) == (
        2,
        1,
        1,
    )
    assert (report.refused_files, report.malformed_lines) == (1, 1)
    assert read_csv_rows(report.location) == [
        {"last_name": "QUIB", "dob": "1980-03-02", "note": "x, y"}
    ]
    assert to_multiset(
        namespace.read(tables.NORMALIZED_RECORDS).select("line_no", "dob", "city")
    ) == Counter([(2, date(1980, 3, 2), None)])


def test_normalizes_multiline_values(tmp_path, namespace):
    path = tmp_path / "in.csv"
    path.write_text('address|last_name|note\n"1 Elm\nRow"|Pfell|NA\n|Void|\n')
    report = normalize_multiline_csv(
        str(path), namespace, ["last_name", "address", "note"], "|"
    )
    assert (report.rows_read, report.rows_written) == (2, 1)
    assert read_csv_rows(report.location) == [
        {"last_name": "PFELL", "address": "1ELMROW", "note": ""}
    ]
