"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pairsync.sources.storage import Storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the system temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


@cache
def _application_dir(spark: SparkSession) -> str:
    return Storage(spark, get_checkpoint_dir(spark)).folder_for_application()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path, deleted when the enclosing ``scratch_scope`` (or else the application) exits."""
    return f"{_scope.get() or _application_dir(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a dedicated temporary directory that is deleted on exit."""
    with Storage(spark, _application_dir(spark)).folder_for_block() as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using the ``spark`` session if given.

    This truncates the lineage like a checkpoint. Because the copy is Parquet, downstream steps also get column
    pruning and join planning based on its actual size.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
