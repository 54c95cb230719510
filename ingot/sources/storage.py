"""Small-file I/O and folder operations on any file system Spark is configured for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Storage:
    """A folder accessed through the Hadoop FileSystem API, so it needs no credentials beyond Spark's own."""

    def __init__(self, spark: SparkSession, root: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(root)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._new_path(self._root, name)

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme, so it resolves identically in every session."""
        return self._files.makeQualified(self._root).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def create_folder(self, name: str = ".") -> None:
        self._files.mkdirs(self._path(name))

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def size(self) -> int:
        """Return the total size in bytes of the folder or file at the root path."""
        return self._files.getContentSummary(self._root).getLength()

    def names(self, folder: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._path(name)
        temp_path = self._path(f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was created by another job"
            )

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Yield a unique subfolder path and delete it on exit. Nothing else is ever deleted."""
        folder = self._path(f"{prefix}-{uuid4().hex}")
        try:
            yield folder.toString()
        finally:
            self._files.delete(folder, True)
