"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dockwatch import files
from dockwatch.session import is_local_mode

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def scratch_root(spark: SparkSession) -> str:
    """Return the scratch root under the checkpoint directory, falling back to the warehouse in local mode."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base_dir.rstrip('/')}/dockwatch"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, registering it for cleanup if a scope is active."""
    path = f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    scoped_paths = _scoped_scratch_paths.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block if it exits successfully.

    Jobs and micro-batches run in a scope so that long-running processes don't accumulate temporary files.
    """
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
    for path in scoped_paths:
        fs, hadoop_path = files.resolve_path(spark, path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, label: str = "stage") -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics, so later joins broadcast the result only if it is actually small.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame, label: str = "stage") -> Iterator[DataFrame]:
    """Yield the result of :func:`materialize` and delete its files if the block exits successfully."""
    with scratch_scope(rows.sparkSession):
        yield materialize(rows, label)
