"""Directory listing and small-file I/O on any file system that Spark can write to."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed through the session's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder doesn't exist."""
        folder = self._hadoop_path(self._path)
        entries = (
            self._files.listStatus(folder) if self._files.isDirectory(folder) else []
        )
        return sorted(
            name
            for name in (entry.getPath().getName() for entry in entries)
            if name[0] not in "._"
        )

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._files.exists(self._entry(name))

    def last_number(self, format_name: Callable[[int], str]) -> int:
        """Return the highest number among entries numbered consecutively from 1, or 0 if there are none.

        Uses exponential and binary search, so half a million entries take about forty lookups. Falls back to
        listing the folder only if the first entry has been deleted, which assumes oldest-first cleanup.
        """
        if not self.has(format_name(1)):
            return int(names[-1].partition(".")[0]) if (names := self.names()) else 0
        low, high = 1, 2
        while self.has(format_name(high)):
            low, high = high, 2 * high
        while (mid := (low + high) // 2) > low:
            low, high = (mid, high) if self.has(format_name(mid)) else (low, mid)
        return low

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._files.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """:meth:`create` a UTF-8 text file."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, or raise ``FileExistsError`` if it already exists."""
        staging_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(staging_name, self, name)

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move an entry into ``target``, or raise ``FileExistsError`` if ``new_name`` already exists there."""
        if target is not self:
            self._files.mkdirs(self._hadoop_path(target._path))
        if target.has(new_name) or not self._files.rename(
            self._entry(name), target._entry(new_name)
        ):
            raise FileExistsError(
                f"Another run has just written {target._path}/{new_name}"
            )

    def _entry(self, name: str):
        return self._hadoop_path(f"{self._path}/{name}")
