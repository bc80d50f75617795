"""Track the files this library writes, so that overwriting a table never deletes anyone else's files.

Spark's overwrite mode deletes everything in the target directory. A *ledger* stored outside the directory therefore
records the name and size of every file written, and a directory containing any other file is rejected. Files from an
interrupted write are not yet recorded. They are identified by a random token, which is added to the ledger before the
write starts and which Spark includes in the name of each data file.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from kinweave.sources.files import FileSystem

LEDGERS_DIR = "_ledgers"
MANIFEST_FILE = "_manifest.json"
PROGRESS_FILE = "_progress.json"
# Hadoop option that sets the output file name prefix.
FILE_PREFIX_OPTION = "mapreduce.output.basename"
# Matches the write token, task ID, job ID, file counter, and Spark's codec and format extensions.
DATA_FILE_PATTERN = re.compile(
    r"part-(\w+)-\d+-[-0-9a-f]{36}[-.]c\d+(\.\w+)?\.(parquet|orc|avro|csv|json|txt|xml|gz|bz2|lz4|zst|snappy|deflate)"
)


class OwnedFolder:
    """A directory that may be overwritten only if every file in it is tracked by its ledger."""

    def __init__(self, files: FileSystem, folder: str, ledger_prefix: str) -> None:
        self._files = files
        self._folder = folder
        # The two copies are written sequentially, so a crash leaves at least one intact.
        self._ledgers = (f"{ledger_prefix}.json", f"{ledger_prefix}.copy.json")

    def refuse_foreign_files(self) -> dict[str, int]:
        """Return the directory's file sizes by name. Raise ``FileExistsError`` unless this library wrote every file."""
        file_sizes = self._files.sizes_under(self._folder)
        ledger = self._read_ledger()
        for name, size in sorted(file_sizes.items()):
            if ledger["files"].get(name) != size and not _matches_pending_write(
                ledger["tokens"], name
            ):
                path = f"{self._folder}/{name}".rstrip("/")
                raise FileExistsError(
                    f"{path} is not part of a stored table and would be lost"
                )
        return file_sizes

    @contextmanager
    def writing(self) -> Iterator[dict[str, str]]:
        """Check ownership and track a write to the directory. The write must use the yielded writer options."""
        existing_files = self.refuse_foreign_files()
        token = uuid4().hex[:16]
        # Keep earlier tokens valid, since tasks from a failed write may still be producing files.
        tokens = [*self._read_ledger()["tokens"], token]
        self._write_ledger(existing_files, tokens)
        yield {FILE_PREFIX_OPTION: f"part-{token}"}
        file_sizes = self._files.sizes_under(self._folder)
        owned_files = {
            name: size
            for name, size in file_sizes.items()
            if existing_files.get(name) == size or _matches_pending_write(tokens, name)
        }
        self._write_ledger(owned_files, [])

    def _read_ledger(self) -> dict:
        for path in filter(self._files.exists, self._ledgers):
            try:
                return json.loads(self._files.read_text(path))
            except json.JSONDecodeError:
                continue
        return {"files": {}, "tokens": []}

    def _write_ledger(self, files: dict[str, int], tokens: list[str]) -> None:
        for path in self._ledgers:
            self._files.write_text(path, json.dumps({"files": files, "tokens": tokens}))


def get_owned_folder(spark: SparkSession, path: str) -> OwnedFolder:
    """Return the ``OwnedFolder`` for ``path``, with its ledger stored under the parent directory."""
    files = FileSystem(spark, path)
    parent, _, name = files.qualified(path).rpartition("/")
    return OwnedFolder(files, f"{parent}/{name}", f"{parent}/{LEDGERS_DIR}/{name}")


def _matches_pending_write(tokens: list[str], path: str) -> bool:
    """Return whether ``path`` could be a data, marker or checksum file from a pending write with one of ``tokens``."""
    name = re.sub(r"^\.(.+)\.crc$", r"\1", path.rpartition("/")[2])
    if data_file_match := DATA_FILE_PATTERN.fullmatch(name):
        return data_file_match[1] in tokens
    is_marker = name.removesuffix(".draft") in (
        "_SUCCESS",
        MANIFEST_FILE,
        PROGRESS_FILE,
    )
    return bool(tokens) and is_marker
