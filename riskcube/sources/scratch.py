"""Persist intermediate results to shared storage so that they survive executor loss.

Cleanup only deletes folders that this module named and created during the current run.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from riskcube.sources.storage import Folder

_RUN_NAME = f"riskcube-{uuid.uuid4().hex}"
_SETUP_LOCK = threading.Lock()
_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint directory for local sessions. It is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="riskcube-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if path is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            path = _get_local_temp_dir().name
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path


def get_run_folder(spark: SparkSession) -> Folder:
    """Return this run's scratch root, creating it if needed. It is deleted on exit."""
    run_folder = Folder(spark, get_checkpoint_dir(spark)) / _RUN_NAME
    if not run_folder.exists():
        run_folder.file_system.mkdirs(run_folder.hadoop_path)
        run_folder.file_system.deleteOnExit(run_folder.hadoop_path)
    return run_folder


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique folder, deleted when the enclosing :func:`scratch_scope` exits or otherwise when the run ends."""
    scope_path = _SCOPE.get()
    return (
        Folder(spark, scope_path) if scope_path else get_run_folder(spark)
    ) / uuid.uuid4().hex


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's scratch tables on exit. DataFrames that read them must not be used afterwards."""
    scope_folder = create_scratch_folder(spark)
    token = _SCOPE.set(scope_folder.path)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        scope_folder.file_system.delete(scope_folder.hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow DataFrame, truncating its lineage and preserving its partitions."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table for compression, size statistics and column pruning."""
    return create_scratch_folder(df.sparkSession).write_table("rows", df)
