"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Results that are reused, or that end an iteration step, are written there as Parquet. This lets
them survive executor loss and gives the planner accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardsieve.storage import Location, write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsieve-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    parent = _scope_folder.get() or f"{get_shared_folder(spark)}/cardsieve"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Truncate lineage by writing `rows` to Parquet and reading them back, in `spark` if given."""
    spark = spark or rows.sparkSession
    path = new_folder(spark, "rows")
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a new directory that is deleted on exit.

    Intended for jobs that write all their output to stored tables. DataFrames materialized in
    the block cannot be read after it exits.
    """
    scope_dir = new_folder(spark, "job")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_location = Location(spark, scope_dir)
        scope_location.filesystem.delete(scope_location.path, True)
