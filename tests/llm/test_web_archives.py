"""Test lossless WACZ round trips and compatibility with archives written by other tools."""

import base64
import gzip
import hashlib
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from kinweave.llm import web_archives
from kinweave.llm.web_archives import (
    list_archives,
    read_index,
    read_records,
    write_archives,
    read_zip_members,
)
from tests.llm.corpora import generate_text, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
PAGES = [
    (1, "https://a.example/x", "<p>é\r\n\r\nWARC/1.1</p>"),
    (5, "https://a.example/y z\r\nWARC-Type: forged", "<p>é\r\n\r\nWARC/1.1</p>"),
    (None, "https://a.example/ü", "<p>é\r\n\r\nWARC/1.1</p>"),
    (2, None, None),
    (3, "http://[broken", ""),
    (4, "https://b.example/", generate_text(1, 600_000)),
    (6, "https://c.example/", "twice"),
    (6, "https://c.example/", "twice"),
]


def test_pages_round_trip_with_digests_and_revisit_records(spark, tmp_path):
    with_clashing_columns(spark.createDataFrame(PAGES, PAGE_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = max(
            other[0] or 0 for other in PAGES if (other[2] or "") == (html or "")
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    assert (
        Counter(map(tuple, web_archives.archived_pages(spark, str(tmp_path)).collect()))
        == expected
    )


def test_archives_are_valid_zip_files_and_support_random_access(spark, tmp_path):
    output_dir = tmp_path / "with space"
    write_archives(
        spark.createDataFrame(PAGES, PAGE_SCHEMA),
        str(output_dir),
        min_revisit_bytes=1000,
    )
    for path in output_dir.iterdir():
        with zipfile.ZipFile(path) as archive:
            assert archive.testzip() is None
            assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
    index_df = read_index(list_archives(spark, str(output_dir)))
    records = read_records(index_df).collect()
    assert Counter(bytes(row.payload).decode() for row in records) == Counter(
        html or "" for *_, html in PAGES
    )
    assert {row.record_type for row in records} == {"response"}
    assert [
        row.page_id
        for row in read_records(
            index_df.filter(F.col("url") == "about:blank")
        ).collect()
    ] == ["2"]
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame(PAGES, PAGE_SCHEMA), str(output_dir))


def test_reads_zip64_archive_with_comment_and_gzipped_index(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    index_entry = json.dumps(
        {
            "url": "a",
            "offset": str(len(record)),
            "length": str(len(record)),
            "filename": "plain.warc",
        }
    )
    members = {
        "pages/pages.jsonl": b"{}" * 20,
        "archive/plain.warc": record * 2,
        "indexes/index.cdx.gz": gzip.compress(b"!meta 0 {}\n")
        + gzip.compress(f"a)/ 2024 {index_entry}".encode()),
    }
    path = tmp_path / "other.wacz"
    with zipfile.ZipFile(path, "w") as archive:
        archive.comment = b"PK\x05\x06 in a comment is not the end of the directory"
        for name, content in members.items():
            archive.writestr(name, content)
    assert b"PK\x06\x06" in path.read_bytes()
    with pa.OSFile(str(path)) as file:
        assert {
            name: file.read_at(member.size, member.offset)
            for name, member in read_zip_members(file).items()
        } == members
    (actual,) = read_records(
        read_index(spark.createDataFrame([(str(path),), (None,)], "path string"))
    ).collect()
    assert (actual.record_type, bytes(actual.payload), actual.url) == (
        "resource",
        b"hello",
        None,
    )


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # Synthetic bytes with a ZIP signature but no valid content.
    (tmp_path / "cut.wacz").write_bytes(b"PK\x03\x04 and nothing more")
    with pytest.raises(PythonException, match="cut.wacz: no central directory"):
        read_index(list_archives(spark, str(tmp_path))).count()


def test_empty_input_returns_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert web_archives.archived_pages(spark, str(tmp_path)).count() == 0
