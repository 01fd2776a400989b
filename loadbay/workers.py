"""Makes this package importable by the Python workers of a session."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from loadbay.session import new_work_folder
from loadbay.sources.filesystem import Location

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's source files to the executors, once per application. Call before planning a Python task."""
    package_dir = Path(__file__).parent
    # A package imported from an archive was submitted with `--py-files` and is already on the executors.
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    zip_location = Location(
        spark, f"{new_work_folder(spark, 'package')}/{package_dir.name}-sources.zip"
    )
    zip_location.create(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.qualified())
    _shipped_contexts.add(spark.sparkContext)
