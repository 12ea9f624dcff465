"""Make the library importable in Python tasks, so that executors only need its dependencies installed."""

from __future__ import annotations

import io
import zipfile
from contextlib import closing
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from riskcube.sources.scratch import get_run_folder

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to executors via shared storage, once per SparkContext.

    Does nothing if the package was loaded from a ``--py-files`` archive.
    """
    package_dir = Path(__file__).resolve().parents[1]
    with _LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        zip_path = get_run_folder(spark) / f"{package_dir.name}-sources.zip"
        with closing(zip_path.file_system.create(zip_path.hadoop_path, True)) as stream:
            stream.write(buffer.getvalue())
        spark.sparkContext.addPyFile(
            zip_path.file_system.makeQualified(zip_path.hadoop_path)
            .toUri()
            .toASCIIString()
        )
        _SHIPPED_CONTEXTS.add(spark.sparkContext)
