"""Helpers for reading and writing custom file formats directly from Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from loadbay.sources.filesystem import Location
from loadbay.workers import ship_package


@dataclass(frozen=True)
class TaskFolder:
    """A directory shared by all executors."""

    system: FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> TaskFolder:
        """Open an existing directory."""
        ship_package(spark)
        return cls(*Location(spark, path).for_python_tasks())

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> TaskFolder:
        """Create an output directory. It must be new or empty so that files from different runs never mix."""
        location = Location(spark, path)
        if location.count():
            raise FileExistsError(f"{path} is not empty")
        location.make_folder()
        return cls.at(spark, path)

    def reading(self, name: str) -> pa.NativeFile:
        """Open an input stream over a file's raw bytes, without decompression."""
        return self.system.open_input_stream(f"{self.root}/{name}", compression=None)

    @contextmanager
    def writing(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a temporary file that is renamed on success. A task retry overwrites it idempotently."""
        temp_path = f"{self.root}/.{name}.{uuid.uuid4().hex}.pending"
        with self.system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        self.system.move(temp_path, f"{self.root}/{name}")


def part_name(suffix: str) -> str:
    """Return the part file name for the current task. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"
