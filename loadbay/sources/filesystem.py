"""File operations missing from the DataFrame API, for any file system Spark is configured to use."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def open_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path, for access without the JVM."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._path = self._java_class("org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def for_python_tasks(self) -> tuple[arrow_fs.FileSystem, str]:
        """Return this location as a PyArrow file system and path, for use in Python code on the executors."""
        return open_file_system(self.qualified())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        """Create this folder and its parents, if they are missing."""
        self._system.mkdirs(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def count(self, pattern: str = "*") -> int:
        """Count the matching entries without fetching their names from the JVM."""
        return len(self._entries(pattern))

    def last_name(self, pattern: str = "*") -> str | None:
        """Return the last matching name in sort order, if any, without fetching the others from the JVM."""
        entries = self._entries(pattern)
        if not len(entries):
            return None
        sequence = self._java_class("scala.Predef").genericWrapArray(entries)
        collection = self._java_class(
            "scala.jdk.javaapi.CollectionConverters"
        ).asJavaCollection(sequence)
        return (
            self._java_class("java.util.Collections")
            .max(collection)
            .getPath()
            .getName()
        )

    def move_to(self, path: str) -> None:
        """Rename to a path that must not exist yet."""
        target = Location(self._spark, path)
        parent = target._path.getParent()
        if not self._system.exists(parent):
            self._system.mkdirs(parent)
        if target.exists():
            raise FileExistsError(path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {path}")

    def remove(self) -> None:
        """Recursively delete this path. Intended for work folders created by the current run."""
        self._system.delete(self._path, True)

    def read_text(self) -> str:
        """Read an entire small file as a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Atomically create a small file. An existing file is never overwritten."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self.path)

    def _entries(self, pattern: str):
        if not self.exists():
            return []
        return self._system.listStatus(
            self._path, self._java_class("org.apache.hadoop.fs.GlobFilter")(pattern)
        )

    def _java_class(self, name: str):
        return getattr(self._spark._jvm, name)
