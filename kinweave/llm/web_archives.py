"""Read and write web archives in the ZIP-based WACZ format.

A package contains WARC files, stored without ZIP compression and with each record gzipped individually, and CDXJ
indexes with the offset and length of every record. Packages are read without extraction: members are located through
the ZIP central directory, the index is loaded as a filterable DataFrame, and tasks fetch only the selected byte ranges.
Tasks open files through ``pyarrow.fs``, so paths may be local or on HDFS, S3 or GCS.
"""

import hashlib
import json
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from struct import calcsize, unpack_from
from typing import NamedTuple
from urllib.parse import quote, urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize, new_scratch_path
from kinweave.distributed.skew import lookup_join
from kinweave.session import get_task_count
from kinweave.sources.files import FileSystem

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
RECORD_OVERHEAD_BYTES = 4096
SPLIT_BYTES = 64 << 20
RANGE_BYTES = 2 << 20
GAP_BYTES = 64 << 10
GZIP_WBITS = 16 + zlib.MAX_WBITS

# ZIP record signatures and the struct formats of their fixed-size fields.
END_OF_DIRECTORY = b"PK\x05\x06"
END_LAYOUT = "<4s4H2LH"
ZIP64_LOCATOR = b"PK\x06\x07"
LOCATOR_LAYOUT = "<4sLQL"
ZIP64_END = b"PK\x06\x06"
ZIP64_END_LAYOUT = "<4sQ2H2L4Q"
DIRECTORY_ENTRY = b"PK\x01\x02"
ENTRY_LAYOUT = "<4s6H3L5H2L"
LOCAL_HEADER = b"PK\x03\x04"
LOCAL_LAYOUT = "<4s5H3L2H"
ZIP64_FIELD, IN_ZIP64_FIELD = 1, 0xFFFFFFFF

INDEX_SCHEMA = (
    "path string, offset long, length long, url string, timestamp string, mime string"
)
# Maps each output column to its source WARC header.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "page_id": "warc-page-id",
}


class ZipMember(NamedTuple):
    """Data offset, stored size and compression method of a ZIP member."""

    offset: int
    size: int
    method: int


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and a path within it."""
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), path.removeprefix("file:").replace(
            "///", "/", 1
        )
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )


def base32_sha1(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest used in WARC headers. Every 10 hex digits map to 8 Base32 digits."""
    groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _build_warc_record(page: dict, date: str) -> tuple[str, bytes]:
    """Return the target URI and gzipped WARC record for a page."""
    url = quote(page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
    payload = page["payload"]
    original_id = page["original"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if original_id else payload)
    headers = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Profile": original_id and REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return url, zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block), 3, GZIP_WBITS
    )


def _to_surt_key(url: str) -> str:
    """Convert a URL to the SURT form (reversed host) used as the index sort key."""
    host, _, path = url.lower().partition("://")[2].partition("#")[0].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


def _write_package(
    batches: Iterator[pa.RecordBatch], folder: str, captured: datetime
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file and rename it, so a retried task overwrites its own package."""
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 256)
        for page in batch.slice(i, 256).to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    path = f"{folder}/part-{TaskContext.get().partitionId():06d}.wacz"
    fs, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/.{uuid4().hex}"
    fs.create_dir(fs_path.rpartition("/")[0])
    date = f"{captured:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured:%Y%m%d%H%M%S}"
    index_lines = []
    warc_size = 0
    checksum = hashlib.sha256()
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as output:
        with zipfile.ZipFile(output, "w") as package:
            with package.open(WARC_MEMBER, "w", force_zip64=True) as warc:
                for page in chain([first_page], pages):
                    url, record = _build_warc_record(page, date)
                    entry = {
                        "url": url,
                        "mime": "warc/revisit" if page["original"] else "text/html",
                        "digest": f"sha1:{page['digest']}",
                        "offset": warc_size,
                        "length": len(record),
                        "filename": WARC_MEMBER.rpartition("/")[2],
                    }
                    index_lines.append(
                        f"{_to_surt_key(url)} {timestamp} {json.dumps(entry)}\n"
                    )
                    warc_size += warc.write(record)
                    checksum.update(record)
            index = "".join(sorted(index_lines)).encode()
            package.writestr(INDEX_MEMBER, index, zipfile.ZIP_DEFLATED, 1)
            members = (
                (WARC_MEMBER, checksum, warc_size),
                (INDEX_MEMBER, hashlib.sha256(index), len(index)),
            )
            resources = [
                {
                    "name": name.rpartition("/")[2],
                    "path": name,
                    "hash": f"sha256:{digest.hexdigest()}",
                    "bytes": length,
                }
                for name, digest, length in members
            ]
            manifest = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            package.writestr("datapackage.json", json.dumps(manifest))
    fs.move(temp_path, fs_path)
    yield pa.record_batch({"path": [path], "records": [len(index_lines)]})


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    package_bytes: int = 1 << 30,
    captured: datetime | None = None,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder; return ``path`` and ``records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the rest as revisit records. Each package holds up to roughly ``package_bytes`` of uncompressed pages.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and invalid URI characters are
    percent-encoded. Null ids sort lowest. Rows tied for the largest id are all written as responses, and duplicate rows
    produce duplicate records. Other columns are ignored, and nothing is written for empty input.
    """
    spark = pages.sparkSession
    if FileSystem(spark, folder).exists(folder):
        raise FileExistsError(f"{folder} exists already")
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    uuid = F.regexp_replace(
        record_hash, "^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-"
    )
    records = (
        pages.select(
            "page_id",
            "url",
            F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        )
        .withColumn("digest", base32_sha1(F.col("payload")))
        .withColumn("record_id", F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")))
    )
    metadata = materialize(
        records.select(
            "page_id", "record_id", "digest", F.length("payload").alias("size")
        )
    )
    originals = materialize(
        metadata.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    revisits = materialize(
        lookup_join(metadata, originals, ["digest"])
        .filter(~F.col("page_id").eqNullSafe(F.col("original.page_id")))
        .select("record_id", F.col("original.record_id").alias("original"))
        .distinct()
    )
    total_bytes = (
        metadata.agg(F.sum(F.col("size").cast("long") + RECORD_OVERHEAD_BYTES)).first()[
            0
        ]
        or 0
    )
    num_packages = max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // package_bytes)
    )
    # The join preserves this partitioning, so pages are shuffled once and a retried task receives the same pages.
    # Skip the join explicitly if there are no revisits: letting AQE eliminate it would shuffle the pages a second time.
    output = records.repartition(num_packages, "record_id")
    if revisits.isEmpty():
        output = output.withColumn("original", F.lit(None).cast("string"))
    else:
        output = output.join(
            revisits.repartition(num_packages, "record_id").hint("shuffle_hash"),
            "record_id",
            "left",
        )
    write = partial(
        _write_package,
        folder=folder.rstrip("/"),
        captured=(captured or datetime.now(UTC)).astimezone(UTC),
    )
    return materialize(output.mapInArrow(write, "path string, records long"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every package under a folder without reading file contents."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def _read_struct(
    file: pa.NativeFile, offset: int, signature: bytes, layout: str
) -> tuple:
    data = file.read_at(calcsize(layout), offset)
    if len(data) < calcsize(layout) or not data.startswith(signature):
        raise ValueError(f"no ZIP record {signature!r} at byte {offset}")
    return unpack_from(layout, data)


def read_zip_members(file: pa.NativeFile) -> dict[str, ZipMember]:
    """Return the members of a ZIP file by name, parsed from its central directory and any ZIP64 records."""
    tail_start = max(0, file.size() - calcsize(END_LAYOUT) - 0xFFFF)
    tail = file.read_at(file.size() - tail_start, tail_start)
    # A trailing comment may mimic the end-of-central-directory record; the real record's comment ends exactly at EOF.
    eocd_pos = len(tail) - calcsize(END_LAYOUT) + len(END_OF_DIRECTORY)
    while (eocd_pos := tail.rfind(END_OF_DIRECTORY, 0, max(eocd_pos, 0))) >= 0:
        *_, dir_size, dir_offset, comment_len = unpack_from(END_LAYOUT, tail, eocd_pos)
        if eocd_pos + calcsize(END_LAYOUT) + comment_len == len(tail):
            break
    else:
        raise ValueError("no central directory; the file is cut off or is no ZIP file")
    locator_offset = tail_start + eocd_pos - calcsize(LOCATOR_LAYOUT)
    if locator_offset >= 0 and file.read_at(4, locator_offset) == ZIP64_LOCATOR:
        zip64_eocd_offset = _read_struct(
            file, locator_offset, ZIP64_LOCATOR, LOCATOR_LAYOUT
        )[2]
        *_, dir_size, dir_offset = _read_struct(
            file, zip64_eocd_offset, ZIP64_END, ZIP64_END_LAYOUT
        )

    directory = file.read_at(dir_size, dir_offset)
    pos = 0
    members = {}
    while pos < dir_size:
        entry = unpack_from(ENTRY_LAYOUT, directory, pos)
        if entry[0] != DIRECTORY_ENTRY:
            raise ValueError(
                f"the central directory is damaged at byte {dir_offset + pos}"
            )
        method, (size, raw_size, name_len, extra_len, comment_len), header_pos = (
            entry[4],
            entry[8:13],
            entry[16],
        )
        extra = pos + calcsize(ENTRY_LAYOUT) + name_len
        name = directory[extra - name_len : extra].decode(errors="replace")
        pos = extra + extra_len + comment_len
        while extra + 4 <= pos - comment_len:
            field_id, field_len = unpack_from("<2H", directory, extra)
            if field_id == ZIP64_FIELD:
                zip64 = iter(unpack_from(f"<{field_len // 8}Q", directory, extra + 4))
                _, size, header_pos = (
                    next(zip64) if n == IN_ZIP64_FIELD else n
                    for n in (raw_size, size, header_pos)
                )
            extra += 4 + field_len
        *_, name_len, extra_len = _read_struct(
            file, header_pos, LOCAL_HEADER, LOCAL_LAYOUT
        )
        members[name] = ZipMember(
            header_pos + calcsize(LOCAL_LAYOUT) + name_len + extra_len, size, method
        )
    return members


def _inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def _read_index_entries(path: str, file: pa.NativeFile) -> Iterator[list[tuple]]:
    """Yield the entries of all indexes in a package in chunks, with offsets relative to the start of the package."""
    members = read_zip_members(file)
    indexes = [
        name
        for name in members
        if name.startswith("indexes/") and name.endswith((".cdx", ".cdxj", ".gz"))
    ]
    if not indexes:
        raise ValueError("the package has no index")
    for name in indexes:
        offset, size, method = members[name]
        chunks = (
            file.read_at(min(RANGE_BYTES, size - pos), offset + pos)
            for pos in range(0, size, RANGE_BYTES)
        )
        chunks = (
            chunks
            if method == zipfile.ZIP_STORED
            else _inflate(chunks, -zlib.MAX_WBITS)
        )
        partial_line = b""
        for chunk in chain(
            _inflate(chunks, GZIP_WBITS) if name.endswith(".gz") else chunks, [b"\n"]
        ):
            *lines, partial_line = (partial_line + chunk).split(b"\n")
            entries = []
            for line in lines:
                if line.strip() and not line.startswith(b"!"):
                    _, timestamp, entry_json = line.decode().split(" ", 2)
                    entry = json.loads(entry_json)
                    warc = members[f"archive/{entry['filename']}"]
                    start = int(entry["offset"])
                    length = int(entry["length"])
                    if warc.method != zipfile.ZIP_STORED or start + length > warc.size:
                        raise ValueError(
                            f"{entry['filename']} is compressed by ZIP or shorter than its index says"
                        )
                    entries.append(
                        (
                            path,
                            warc.offset + start,
                            length,
                            entry.get("url"),
                            timestamp,
                            entry.get("mime"),
                        )
                    )
            yield entries


def read_index(archives: DataFrame) -> DataFrame:
    """Return ``path``, ``offset``, ``length``, ``url``, ``timestamp`` and ``mime`` for each record in the packages.

    Packages are read from the ``path`` column, skipping nulls and duplicates. A corrupt package raises an error that
    includes its path.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [
            pa.string(),
            pa.int64(),
            pa.int64(),
            pa.string(),
            pa.string(),
            pa.string(),
        ]
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            fs, fs_path = _resolve_filesystem(path)
            try:
                with fs.open_input_file(fs_path) as file:
                    for entries in filter(None, _read_index_entries(path, file)):
                        columns = map(pa.array, zip(*entries, strict=True), types)
                        yield pa.record_batch(
                            list(columns),
                            ["path", "offset", "length", "url", "timestamp", "mime"],
                        )
            except (ValueError, KeyError, struct.error, zlib.error) as exc:
                raise ValueError(f"cannot read {path}: {exc}") from exc

    paths = (
        archives.select("path")
        .dropna()
        .repartition(get_task_count(archives.sparkSession), "path")
        .distinct()
    )
    return paths.mapInArrow(read_partition, INDEX_SCHEMA)


def _parse_record(data: bytes) -> tuple:
    """Parse a WARC record into its ``HEADER_COLUMNS`` values and payload."""
    head, _, body = (
        zlib.decompress(data, GZIP_WBITS) if data.startswith(b"\x1f\x8b") else data
    ).partition(b"\r\n\r\n")
    version, *lines = head.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("the index points at no whole WARC record")
    block = body[:length]
    is_http = headers.get("content-type", "").startswith("application/http")
    return *map(headers.get, HEADER_COLUMNS.values()), (
        block.partition(b"\r\n\r\n")[2] if is_http else block
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by ``read_index`` rows, returning ``HEADER_COLUMNS`` as strings and ``payload``.

    Nearby byte ranges are coalesced into one request, and large packages are split across tasks. Missing headers are
    null. The payload is the HTTP body as stored, which is empty for revisit records.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [*[pa.string()] * len(HEADER_COLUMNS), pa.binary()]
        for batch in batches:
            paths, starts = (
                batch["path"].to_numpy(zero_copy_only=False),
                batch["offset"].to_numpy(),
            )
            ends = starts + batch["length"].to_numpy()
            is_new_range = (paths[1:] != paths[:-1]) | (
                starts[1:] - ends[:-1] > GAP_BYTES
            )
            is_new_range |= np.diff(starts // RANGE_BYTES) != 0
            for rows in np.split(
                np.arange(len(batch)), np.flatnonzero(is_new_range) + 1
            ):
                fs, fs_path = _resolve_filesystem(paths[rows[0]])
                range_start = starts[rows[0]]
                with fs.open_input_file(fs_path) as file:
                    data = file.read_at(
                        int(ends[rows].max() - range_start), int(range_start)
                    )
                records = [
                    _parse_record(
                        data[starts[row] - range_start : ends[row] - range_start]
                    )
                    for row in rows
                ]
                columns = map(pa.array, zip(*records, strict=True), types)
                yield pa.record_batch(list(columns), [*HEADER_COLUMNS, "payload"])

    split_id = F.floor(F.col("offset") / SPLIT_BYTES)
    ranges = index.select("path", "offset", "length").repartition(
        get_task_count(index.sparkSession), "path", split_id
    )
    schema = ", ".join(
        [*[f"{name} string" for name in HEADER_COLUMNS], "payload binary"]
    )
    return ranges.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, schema
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WACZ and return each page's record type and resolved payload size and digest."""
    archives = write_archives(
        spark.read.parquet(f"{data_dir}/pages.parquet"),
        new_scratch_path(spark, "archives"),
    )
    records = materialize(
        read_records(read_index(archives)).select(
            F.col("page_id").cast("long"),
            "record_type",
            F.coalesce("refers_to", "record_id").alias("holder"),
            F.length("payload").cast("long").alias("payload_bytes"),
            base32_sha1(F.col("payload")).alias("payload_digest"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = (
        records.filter(~is_revisit)
        .withColumnRenamed("page_id", "holder_page")
        .drop("record_type")
        .distinct()
    )
    return lookup_join(
        records.select("page_id", "record_type", "holder"), responses, ["holder"]
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(is_revisit, F.col("holder_page")).alias("refers_to"),
    )
