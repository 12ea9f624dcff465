"""Storage helpers for directories of named Parquet tables, CSV files and JSON documents.

Writing to an existing name overwrites only that entry and leaves the rest of the folder untouched.
A numbered version can only be deleted by the run that created it.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, nullcontext
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskcube.runtime import (
    PARTITIONED_WRITE_SETTINGS,
    session_settings,
    run_concurrently,
)
from riskcube.schema import ColumnTypes, to_ddl, require_columns

MANIFEST = "_manifest"
PARTITION_FOLDER = re.compile(r"/(\w+)=[^/]*(?=/)")
VERSION_NAME = re.compile(r"version-(\d+)")

# Retention period for superseded versions, so that jobs already reading them can finish.
RETENTION_SECONDS = 3600

_OWN_VERSIONS: set[str] = set()


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop file system available to the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        if not re.fullmatch(r"\w[\w.=-]*", name):
            raise ValueError(f"Not a plain table or folder name: {name!r}")
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self._hadoop_settings)

    @cached_property
    def _hadoop_settings(self):
        return self.spark.sparkContext._jsc.hadoopConfiguration()

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def require(self, description: str) -> Folder:
        """Return this folder, or raise ``FileNotFoundError`` if the path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found: {self}")
        return self

    def names(self) -> list[str]:
        """List the names of this folder's direct children."""
        entries = self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    # Parquet

    def _first_data_file(self, directory):
        entries = self.file_system.listStatusIterator(directory)
        while entries.hasNext():
            entry = entries.next()
            if not entry.getPath().getName().startswith(("_", ".")):
                file = (
                    self._first_data_file(entry.getPath())
                    if entry.isDirectory()
                    else entry
                )
                if file is not None and file.getLen() > 0:
                    return file
        return None

    def parquet_columns(self) -> list[str]:
        """Return the table's column names by reading one Parquet footer, without running a Spark job."""
        status = self.require("Table")._first_data_file(self.hadoop_path)
        if status is None:
            raise FileNotFoundError(f"Table has no data files: {self}")
        hadoop_conf = self._hadoop_settings
        file = self._java("org.apache.parquet.hadoop.util.HadoopInputFile").fromStatus(
            status, hadoop_conf
        )
        options = (
            self._java("org.apache.parquet.HadoopReadOptions")
            .builder(hadoop_conf)
            .build()
        )
        with closing(
            self._java("org.apache.parquet.hadoop.ParquetFileReader").open(
                file, options
            )
        ) as reader:
            schema = reader.getFileMetaData().getSchema()
            data_columns = [
                schema.getFieldName(i) for i in range(schema.getFieldCount())
            ]
        return data_columns + PARTITION_FOLDER.findall(status.getPath().toString())

    def as_parquet(self, types: ColumnTypes | None = None) -> DataFrame:
        """Read this path as Parquet. All declared columns must exist, since Spark would null-fill missing ones."""
        if types is None:
            return self.spark.read.parquet(self.require("Table").path)
        require_columns(self.parquet_columns(), types, self.path)
        return self.spark.read.schema(to_ddl(types)).parquet(self.path)

    def table(self, name: str) -> Folder:
        """Return the location of the named table."""
        return self / f"{name}.parquet"

    def read_table(self, name: str, types: ColumnTypes | None = None) -> DataFrame:
        return self.table(name).as_parquet(types)

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table in overwrite mode and return a DataFrame that reads the written files."""
        path = self.table(name).path
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        with (
            session_settings(df.sparkSession, PARTITIONED_WRITE_SETTINGS)
            if partition_by
            else nullcontext()
        ):
            writer.parquet(path, partitionBy=list(partition_by) or None)
        written_df = self.spark.read.schema(df.schema).parquet(path)
        return written_df.select(df.columns) if partition_by else written_df

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple tables concurrently."""
        writes = [partial(self.write_table, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    # CSV

    def read_csv(self, name: str, types: ColumnTypes) -> DataFrame:
        """Read CSV files with an explicit schema, failing on a header mismatch or a malformed value."""
        source = (self / f"{name}.csv").require("CSV data")
        return self.spark.read.csv(
            source.path,
            schema=to_ddl(types),
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
        )

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as a directory of CSV files with headers, overwriting any existing output."""
        df.write.csv(
            (self / f"{name}.csv").path, mode="overwrite", header=True, escape='"'
        )

    def write_csvs(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            [partial(self.write_csv, name, df) for name, df in tables.items()],
        )

    # JSON documents

    def read_json(self, name: str) -> Any:
        document = (self / f"{name}.json").require("File")
        with closing(document.file_system.open(document.hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, name: str, value: Any) -> None:
        document = self / f"{name}.json"
        with closing(document.file_system.create(document.hadoop_path, True)) as stream:
            stream.write(json.dumps(value, indent=2).encode())

    # Multi-write commits and versioning

    @contextmanager
    def writing(self) -> Iterator[dict[str, Any]]:
        """Mark the folder as unfinished, then commit it if the block exits without an error.

        Entries added to the yielded dict are saved in the folder's manifest.
        """
        self.write_json(MANIFEST, {"finished": False})
        manifest: dict[str, Any] = {}
        yield manifest
        self.write_json(
            MANIFEST, {**manifest, "finished": True, "finished_at": time.time()}
        )

    def manifest(self) -> dict[str, Any] | None:
        """Return the committed manifest, or None if the write never started or did not complete."""
        try:
            manifest = self.read_json(MANIFEST)
        except (FileNotFoundError, json.JSONDecodeError):
            return None
        return manifest if manifest["finished"] else None

    def require_finished(self, description: str) -> dict[str, Any]:
        """Return the manifest, or raise ``FileNotFoundError`` if the folder has not been committed."""
        manifest = self.manifest()
        if manifest is None:
            raise FileNotFoundError(f"{description} absent or unfinished: {self}")
        return manifest

    def _version_numbers(self) -> list[int]:
        return [
            int(match[1])
            for match in map(VERSION_NAME.fullmatch, self.names())
            if match
        ]

    def _version(self, number: int) -> Folder:
        return self / f"version-{number:06d}"

    def new_version(self) -> Folder:
        """Return the folder for the next version. It is not visible to readers until committed."""
        version = self._version(max(self._version_numbers(), default=0) + 1)
        _OWN_VERSIONS.add(version.path)
        return version

    def finished_versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in sorted(self._version_numbers(), reverse=True):
            folder = self._version(number)
            manifest = folder.manifest()
            if manifest:
                yield Version(number, folder, manifest)

    def newest_version(self, description: str) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        for version in self.finished_versions():
            return version
        raise FileNotFoundError(f"{description} absent or unfinished: {self}")


class Version(NamedTuple):
    """A committed version, stored in a numbered subfolder."""

    number: int
    folder: Folder
    manifest: dict[str, Any]

    def is_older_than(self, seconds: float) -> bool:
        return time.time() - self.manifest.get("finished_at", 0) >= seconds

    def discard(self) -> bool:
        """Delete this version if the current run created it, and return whether it was deleted."""
        if self.folder.path not in _OWN_VERSIONS:
            return False
        _OWN_VERSIONS.remove(self.folder.path)
        return self.folder.file_system.delete(self.folder.hadoop_path, True)
