"""Spark session setup, concurrent actions and DataFrame size estimation."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# By default, a task sorts all its rows before writing a partitioned table. Concurrent writers keep one file open per
# partition to avoid that buffering. A task only falls back to sorting its remaining rows once it reaches this limit.
PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Categorical answers compress so well that even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    **PARTITIONED_WRITE_SETTINGS,
}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SETTINGS``. Configure resources via ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("riskcube").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block. A lock serializes blocks across threads."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on file sizes. It is very large if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
