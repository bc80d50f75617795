"""File helpers that resolve a path's file system through the session's Hadoop configuration."""

import re
from collections.abc import Iterator

from pyarrow.fs import FileSelector, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._uri = getattr(spark._jvm, "java.net.URI")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        # The local file system stores checksums in hidden files and omits any file named like one from listings.
        has_checksums = getattr(
            spark._jvm, "org.apache.hadoop.fs.ChecksumFileSystem"
        )._java_lang_class.isInstance
        self._plain = (
            self._fs.getRawFileSystem() if has_checksums(self._fs) else self._fs
        )

    def glob_descending(self, pattern: str) -> Iterator[str]:
        """Yield the paths matching a glob in descending name order, fetching them lazily from the JVM."""
        for status in reversed(self._fs.globStatus(self._path(pattern)) or ()):
            yield status.getPath().toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def sizes_under(self, path: str) -> dict[str, int]:
        """Return the size of every file under a directory, including hidden files, keyed by relative path.

        If ``path`` is itself a file, its key is the empty string.
        """
        if not self.exists(path):
            return {}
        root_status = self._plain.getFileStatus(self._path(path))
        if root_status.isDirectory() and self._plain.getUri().getScheme() == "file":
            # A mounted directory needs no Hadoop credentials, so list it with PyArrow to avoid per-file JVM calls.
            root_dir = root_status.getPath().toUri().getPath()
            entries = LocalFileSystem().get_file_info(
                FileSelector(root_dir, recursive=True)
            )
            return {
                entry.path.removeprefix(root_dir).lstrip("/"): entry.size
                for entry in entries
                if entry.is_file
            }
        sizes, pending = {}, [("", root_status)]
        while pending:
            rel_path, status = pending.pop()
            if status.isDirectory():
                entries = self._plain.listStatus(status.getPath())
                pending += [
                    (f"{rel_path}/{entry.getPath().getName()}".lstrip("/"), entry)
                    for entry in entries
                ]
            else:
                sizes[rel_path] = status.getLen()
        return sizes

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._plain.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file managed by the library, overwriting any existing content."""
        stream = self._plain.create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_text(f"{path}.draft", text)
        if not self._plain.rename(self._path(f"{path}.draft"), self._path(path)):
            raise OSError(f"could not create {path}")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path (absolute, with scheme) so that equivalent paths compare equal."""
        return self._fs.makeQualified(self._path(path)).toString()

    def path_of(self, uri: str) -> str:
        """Convert a percent-encoded URI, such as one from ``DataFrame.inputFiles``, to a path."""
        return self._path(self._uri(uri)).toString()

    def remove(self, path: str) -> None:
        """Recursively delete a scratch or staging path created by this run."""
        self._fs.delete(self._path(path), True)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the path or glob matches nothing."""
    if not any(FileSystem(spark, path).glob_descending(path)):
        raise FileNotFoundError(f"no such file or folder: {path}")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan that would leave most cores idle during expensive per-row work.

    An input that already has enough partitions is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() < cores else df
