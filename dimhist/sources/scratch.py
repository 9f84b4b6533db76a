"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from dimhist.errors import InputError
from dimhist.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_PREFIX = "dimhist-"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folder_by_application: dict[str, ManagedFolder] = {}
_folder_of_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to the temp folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise InputError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. It is deleted when the enclosing
    ``scratch_scope`` exits or, outside any scope, when the Spark application exits."""
    folder = _folder_of_scope.get() or _application_folder(spark)
    return folder.path_of(f"{prefix}-{uuid4()}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Scope a scratch folder to a block so long-running applications do not accumulate files."""
    folder = ManagedFolder(spark, shared_folder(spark), _PREFIX)
    token = _folder_of_scope.set(folder)
    try:
        yield
    finally:
        _folder_of_scope.reset(token)
        folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each action in the block.

    The files would otherwise fill the executors' disks until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the row count observed during the write."""
    metrics = Observation()
    materialized_df = materialize(df.observe(metrics, count("*").alias("rows")))
    return materialized_df, metrics.get["rows"]


def _application_folder(spark: SparkSession) -> ManagedFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _folder_by_application:
        folder = ManagedFolder(spark, shared_folder(spark), _PREFIX)
        folder.remove_at_exit()
        _folder_by_application[app_id] = folder
    return _folder_by_application[app_id]
