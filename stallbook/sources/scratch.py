"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stallbook.sources.files import TemporaryFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar("scratch", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path shared by all executors, deleted when the scope or application ends."""
    folder = _scoped_folder.get() or session_folder(spark)
    return f"{folder.path}/{prefix}-{uuid4().hex}"


def pinned(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also preserves
    column pruning and gives downstream joins accurate size statistics. Broadcast decisions use that
    size, so only use a stronger ``compression`` than the session default for wide tables.
    """
    path = new_scratch_path(df.sparkSession, "pinned")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "pinned")
    with scratch_scope(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete each query's shuffle files as soon as the query ends.

    Otherwise they remain until garbage collection, even after the result has been materialized.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder, deleted on block exit, for long-running applications."""
    folder = TemporaryFolder(spark, _get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


@cache
def session_folder(spark: SparkSession) -> TemporaryFolder:
    """Return the scratch folder that lasts until the application exits, regardless of scope."""
    return TemporaryFolder(spark, _get_shared_folder(spark))


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
