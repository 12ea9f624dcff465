"""A versioned star schema that supports full refreshes and upserts alongside concurrent reads.

Every load and merge writes a new numbered version inside the warehouse folder. A version is visible
only once committed, so a job that fails midway has no effect. A load is a full snapshot and supersedes
all earlier versions; a merge is a delta of the changed rows. Tables stored directly in the folder
serve as the initial load. A run deletes the superseded versions that it wrote itself, once no reader
can need them; those from other runs are listed for cleanup by the storage's retention policy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcube.functions.sql import quoted
from riskcube.operators.cleaning import is_complete, null_non_finite
from riskcube.operators.star import StarSchema, check_keys, flatten, stack
from riskcube.operators.updates import REVISION_TYPES, get_latest_revisions, upsert_rows
from riskcube.presets import HEALTH_STAR
from riskcube.runtime import run_concurrently
from riskcube.schema import (
    ColumnTypes,
    StarSchemaSpec,
    absent_columns,
    to_ddl,
    require_columns,
)
from riskcube.sources.storage import RETENTION_SECONDS, Folder, Version


@dataclass(frozen=True)
class Warehouse:
    """A warehouse stored in a folder, read at its latest :meth:`version` or at version ``as_of`` (time travel).

    Supports any number of concurrent readers, but only one writer at a time.
    """

    folder: Folder
    spec: StarSchemaSpec = HEALTH_STAR
    as_of: int | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Warehouse:
        return cls(Folder(spark, str(path)))

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return next((version.number for version in self.folder.finished_versions()), 0)

    def _load_and_merges(self) -> tuple[Folder, list[Folder]]:
        """Return the folder of the latest load and the folders of the subsequent merges."""
        merge_folders, reached_fold = [], False
        for version in self.folder.finished_versions():
            if self.as_of is None or version.number <= self.as_of:
                if version.manifest["kind"] == "load":
                    return version.folder, merge_folders
                if not reached_fold:
                    merge_folders.append(version.folder)
                    reached_fold = version.manifest["kind"] == "fold"
        if not self.folder.table(self.spec.fact_table).exists():
            raise FileNotFoundError(f"Warehouse absent or unfinished: {self.folder}")
        return self.folder, merge_folders

    def read(self) -> StarSchema:
        """Read the tables with their declared schemas, replacing NaN and infinite values with null.

        Fact rows also include the changed_at and update_id of their most recent update, if any.
        """
        return self._read(*self._load_and_merges())

    def _read(self, load_folder: Folder, merge_folders: list[Folder]) -> StarSchema:
        spec = self.spec
        declared_types = self.spec.table_types
        stored_columns = {
            table: load_folder.table(table).parquet_columns()
            for table in declared_types
        }
        require_columns(
            _qualify_columns(stored_columns),
            _qualify_columns(declared_types),
            f"the warehouse {self.folder}",
        )

        def scan_table(
            table: str, folders: list[Folder], extra_types: ColumnTypes
        ) -> DataFrame:
            reader = self.folder.spark.read.schema(
                to_ddl({**declared_types[table], **extra_types})
            )
            df = reader.parquet(*[folder.table(table).path for folder in folders])
            return (
                null_non_finite(df)
                if "double" in declared_types[table].values()
                else df
            )

        if absent_columns(stored_columns[spec.fact_table], REVISION_TYPES):
            null_revision_columns = {
                name: F.expr(f"{data_type}(NULL)")
                for name, data_type in REVISION_TYPES.items()
            }
            fact_df = scan_table(spec.fact_table, [load_folder], {}).withColumns(
                null_revision_columns
            )
        else:
            fact_df = scan_table(spec.fact_table, [load_folder], REVISION_TYPES)
        if merge_folders:
            delta_df = scan_table(spec.fact_table, merge_folders, REVISION_TYPES)
            fact_df = upsert_rows(
                fact_df,
                (
                    get_latest_revisions(delta_df, spec.id_column)
                    if merge_folders[1:]
                    else delta_df
                ),
                spec.id_column,
            )
        dimensions = {
            dimension: scan_table(dimension.table, [load_folder, *merge_folders], {})
            for dimension in spec.dimensions
        }
        return StarSchema(spec, dimensions, fact_df)

    def flat(self, *, allow_empty: bool = True, revisions: bool = False) -> DataFrame:
        """Return a denormalized table with the id, attributes, measures and label.

        Fact rows without a match in every dimension are dropped. With ``revisions``, the result also
        includes changed_at and update_id.
        """
        star = self.read()
        if not allow_empty and star.fact.isEmpty():
            raise ValueError(f"The warehouse is empty: {self.folder}")
        return flatten(star, list(REVISION_TYPES) if revisions else [])

    def replace(
        self,
        star: StarSchema,
        *,
        check: bool = True,
        reports: Mapping[str, DataFrame] | None = None,
    ) -> StarSchema:
        """Write a full snapshot as a new version and return the stored tables.

        With ``check``, the version is committed only if keys are unique and every foreign key resolves.
        Any ``reports`` are committed atomically with the load.
        """
        version = self.folder.new_version()
        with version.writing() as manifest:
            manifest["kind"] = "load"
            version.write_tables({**self._typed(star.tables), **(reports or {})})
            stored_star = self._read(version, [])
            if check:
                check_keys(stored_star)
        return stored_star

    def report(self, name: str) -> DataFrame:
        """Read a report stored with the latest load."""
        load_folder, _ = self._load_and_merges()
        return load_folder.read_table(name)

    def amend(self, delta: StarSchema) -> None:
        """Append dimension rows and upsert fact rows without rewriting existing data.

        Nothing is committed if a new dimension key is already in use or a fact row has a null foreign key.
        """
        current_star = self.read()
        version = self.folder.new_version()
        with version.writing() as manifest:
            written_tables = version.write_tables(self._typed(delta.tables))
            dimension_keys = stack(
                df.select(
                    F.lit(dimension.name).alias("name"),
                    F.col(dimension.key).alias("key"),
                    is_new,
                )
                for dimension, existing_df in current_star.dimensions.items()
                for df, is_new in (
                    (existing_df, F.expr("false AS new")),
                    (written_tables[dimension.table], F.expr("true AS new")),
                )
            )
            collisions_df = (
                dimension_keys.groupBy("name", "key")
                .agg(F.expr("any(new) AND count(*) > 1 AS clash"))
                .filter("clash")
            )
            fact_counts_df = written_tables[self.spec.fact_table].select(
                F.count("*"), F.count_if(~is_complete(self.spec.keys))
            )
            collision, (fact_count, null_key_count) = run_concurrently(
                self.folder.spark, [collisions_df.first, fact_counts_df.first]
            )
            if collision:
                raise ValueError(
                    f"The new {collision.name} key {collision.key} is already in use"
                )
            if null_key_count:
                raise ValueError("A merged fact lacks one of its dimension rows")
            manifest.update(kind="merge", fact_rows=fact_count)

    def compact(self, min_delta_ratio: float = 0.0) -> None:
        """Compact the merges into a new load if their fact count is at least ``min_delta_ratio`` of the last load's."""
        load_folder, merge_folders = self._load_and_merges()
        delta_row_count = sum(
            folder.manifest().get("fact_rows", 0) for folder in merge_folders
        )
        if (
            merge_folders
            and delta_row_count
            >= min_delta_ratio * load_folder.read_table(self.spec.fact_table).count()
        ):
            self.replace(self._read(load_folder, merge_folders), check=False)

    def fold_merges(self, min_merges: int = 2) -> None:
        """Compact the merges since the last load into one delta, if there are at least ``min_merges``.

        The load itself is not rewritten.
        """
        spec, (_, merge_folders) = self.spec, self._load_and_merges()
        if len(merge_folders) < max(min_merges, 1):
            return
        paths = {
            table: [folder.table(table).path for folder in merge_folders]
            for table in spec.table_types
        }
        tables = {
            table: self.folder.spark.read.parquet(*paths[table]) for table in paths
        }
        tables[spec.fact_table] = get_latest_revisions(
            tables[spec.fact_table], spec.id_column
        )
        version = self.folder.new_version()
        with version.writing() as manifest:
            written_tables = version.write_tables(
                {table: df.hint("rebalance") for table, df in tables.items()}
            )
            manifest.update(
                kind="fold", fact_rows=written_tables[spec.fact_table].count()
            )

    def pin(self, reader_folder: Folder) -> int:
        """Pin and return the current :meth:`version`.

        It will not expire until ``reader_folder`` pins another version or is deleted.
        """
        version = self.version()
        if version:
            pin_id = hashlib.sha256(reader_folder.path.encode()).hexdigest()[:16]
            reader_uri = reader_folder.file_system.makeQualified(
                reader_folder.hadoop_path
            ).toString()
            reader_folder.file_system.mkdirs(reader_folder.hadoop_path)
            (self.folder / "pins").write_json(
                pin_id, {"reader": reader_uri, "version": version}
            )
        return version

    def superseded(self, retention_seconds: float = RETENTION_SECONDS) -> list[Version]:
        """Return the versions not needed by any snapshot that is pinned or was current within the retention period."""
        pins_folder = self.folder / "pins"
        versions = list(self.folder.finished_versions())
        cutoff_version = next(
            (
                version.number
                for version in versions
                if version.is_older_than(retention_seconds)
            ),
            0,
        )
        if not cutoff_version:
            return []
        pins = [
            pins_folder.read_json(name.removesuffix(".json"))
            for name in pins_folder.names()
        ]
        retained_versions = [
            cutoff_version,
            *[
                pin["version"]
                for pin in pins
                if Folder(self.folder.spark, pin["reader"]).exists()
            ],
        ]
        snapshots = [
            replace(self, as_of=number)._load_and_merges()
            for number in retained_versions
        ]
        referenced_paths = {
            folder.path
            for load_folder, merge_folders in snapshots
            for folder in (load_folder, *merge_folders)
        }
        return [
            version
            for version in versions
            if version.number < cutoff_version
            and version.folder.path not in referenced_paths
        ]

    def expire(self, retention_seconds: float = RETENTION_SECONDS) -> list[Folder]:
        """Delete the :meth:`superseded` versions written by this run, and return the folders of the remaining ones."""
        return [
            version.folder
            for version in self.superseded(retention_seconds)
            if not version.discard()
        ]

    def working_copy(self, folder: Folder) -> Warehouse:
        """Return the warehouse in ``folder``, initializing it as a copy of this one if it has no committed version."""
        copy = Warehouse(folder, self.spec)
        if not copy.version():
            copy.replace(self.read(), check=False)
        return copy

    def _typed(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        typed_tables = {}
        for table, df in tables.items():
            revision_types = {
                name: data_type
                for name, data_type in REVISION_TYPES.items()
                if name in df.columns
            }
            column_types = {**self.spec.table_types[table], **revision_types}
            casts = [
                f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
                for name, data_type in column_types.items()
            ]
            typed_tables[table] = df.selectExpr(*casts)
        return typed_tables


def _qualify_columns(
    columns_by_table: dict[str, ColumnTypes] | dict[str, list[str]],
) -> list[str]:
    return [
        f"{table}.{name}"
        for table, columns in columns_by_table.items()
        for name in columns
    ]
