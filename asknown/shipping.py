"""Distribute this package so the executors' Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from asknown.storage.files import Folder
from asknown.storage.scratch import create_scratch_folder

_ARCHIVE_NAME = "asknown-modules.zip"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to current and future executors, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    folder = Folder(spark, create_scratch_folder(spark))
    folder.create_bytes(_ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(folder / _ARCHIVE_NAME)
    _shipped_contexts.add(spark.sparkContext)
