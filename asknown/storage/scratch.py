"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from asknown.session import is_local
from asknown.storage.files import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        folder = Folder(spark, f"file://{tempfile.gettempdir()}").make_temporary(
            "asknown"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that lasts for the lifetime of the application."""
    return Folder(spark, get_shared_folder(spark)).make_temporary("asknown")


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates an empty shared folder and deletes it on exit."""
    return Folder(spark, get_shared_folder(spark)).temporary("asknown")


def spill(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table under ``folder`` or in scratch space, and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
