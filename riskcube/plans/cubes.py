"""Save the warehouse's iceberg cube and refresh it incrementally from patient updates."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.operators.cube import (
    MinSupport,
    compute_base_cuboid,
    iceberg_cube,
    label_cells,
    risk_sort_order,
    roll_up,
    with_mean,
)
from riskcube.operators.ordering import rank_top_n
from riskcube.operators.star import stack
from riskcube.operators.updates import REVISION_TYPES, get_pending_updates, upsert_rows
from riskcube.plans.merging import validate_patient_updates
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import CUBE_DIMENSIONS
from riskcube.sources.scratch import materialize
from riskcube.sources.storage import Folder, Version

log = logging.getLogger(__name__)

CUBE_TABLE = "iceberg_cube"
MIN_SUPPORT = 1000
TOP_COUNT = 10

_TOTAL_COLUMNS = ("support", "measure_sum", "measure_count")


def _require_dimensions(dims: Sequence[str]) -> None:
    if not dims:
        raise ValueError("Name at least one dimension for the cube")


def save_cube(
    warehouse: Warehouse,
    out: Folder,
    dims: Sequence[str] = CUBE_DIMENSIONS,
    min_support: MinSupport | int = MIN_SUPPORT,
    top: int = TOP_COUNT,
    table: str = CUBE_TABLE,
) -> tuple[DataFrame, DataFrame]:
    """Write the cube of label rates to ``table`` and its top cells to ``<table>_top.csv``, and return both."""
    _require_dimensions(dims)
    if table.lower() in warehouse.spec.table_types:
        raise ValueError(
            f"The cube cannot take the name of the warehouse table {table}"
        )
    cube_df = iceberg_cube(warehouse.flat(), dims, warehouse.spec.label, min_support)
    saved_df = out.write_table(table, label_cells(cube_df, dims))
    top_cells_df = rank_top_n(saved_df, risk_sort_order(dims), top)
    out.write_csv(f"{table}_top", top_cells_df)
    log.info("Saved the cube over %s as %s", ", ".join(dims), out.table(table))
    return saved_df, top_cells_df


@dataclass(frozen=True)
class RefreshableCube:
    """A saved cube that can be refreshed incrementally without re-aggregating the warehouse.

    Each version stores the cube, its base cuboid (including cells below the minimum support, which may
    reach it later) and the updates applied so far. Tracking the applied updates makes refreshes idempotent.
    """

    folder: Folder

    def exists(self) -> bool:
        return any(self.folder.finished_versions())

    def _current(self) -> Version:
        return self.folder.newest_version("Saved cube")

    @staticmethod
    def _table(version: Version, name: str) -> DataFrame:
        return version.folder.read_table(name, version.manifest["types"][name])

    def read(self) -> DataFrame:
        """Read the labelled cells. ``previous_support`` is each cell's support before the last refresh."""
        return self._table(self._current(), "cube")

    def save(
        self,
        warehouse: Warehouse,
        dims: Sequence[str] = CUBE_DIMENSIONS,
        min_support: int = MIN_SUPPORT,
    ) -> None:
        """Build the cube from the current warehouse snapshot, which is pinned against expiry while the cube exists."""
        _require_dimensions(dims)
        settings = {
            "warehouse": warehouse.folder.path,
            "as_of": warehouse.pin(self.folder),
            "dims": list(dims),
            "min_support": MinSupport(min_support).rows,
        }
        cells_df = compute_base_cuboid(warehouse.flat(), dims, warehouse.spec.label)
        self._publish(
            settings,
            {"cells": cells_df.withColumn("previous_support", F.col("support"))},
        )

    def refresh(self, updates: DataFrame) -> bool:
        """Apply updates by subtracting each changed patient from their old cell and adding them to their new one.

        Returns False without writing anything if all updates are stale or duplicates.
        """
        current_version = self._current()
        settings = current_version.manifest["settings"]
        warehouse = Warehouse(
            Folder(self.folder.spark, settings["warehouse"]), as_of=settings["as_of"]
        )
        dims = settings["dims"]
        id_column = warehouse.spec.id_column
        label = warehouse.spec.label
        columns = list(dict.fromkeys([id_column, *REVISION_TYPES, *dims, label]))

        applied_df = (
            self._table(current_version, "updates")
            if "updates" in current_version.manifest["types"]
            else None
        )
        patients_df = warehouse.flat(revisions=True).select(columns)
        if applied_df is not None:
            patients_df = upsert_rows(patients_df, applied_df, id_column)
        valid_df = validate_patient_updates(updates)[0].select(columns)
        pending_df = materialize(
            get_pending_updates(
                valid_df, patients_df.filter("update_id IS NOT NULL"), id_column
            )
        )
        if pending_df.isEmpty():
            log.info("The cube %s already counts these updates", self.folder)
            return False

        superseded_df = patients_df.join(
            pending_df.select(id_column), id_column, "left_semi"
        )
        cell_dfs = [
            self._table(current_version, "cells").withColumn(
                "previous_support", F.col("support")
            ),
            compute_base_cuboid(superseded_df, dims, label).withColumns(
                {name: -F.col(name) for name in _TOTAL_COLUMNS}
            ),
            compute_base_cuboid(pending_df, dims, label),
        ]
        sums = [
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in (*_TOTAL_COLUMNS, "previous_support")
        ]
        cells_df = stack(cell_dfs).groupBy(*dims).agg(*sums)
        applied_df = (
            pending_df
            if applied_df is None
            else upsert_rows(applied_df, pending_df, id_column)
        )
        self._publish(settings, {"cells": cells_df, "updates": applied_df})
        return True

    def _publish(self, settings: dict, tables: dict[str, DataFrame]) -> None:
        version = self.folder.new_version()
        dims = settings["dims"]
        with version.writing() as manifest:
            saved_tables = version.write_tables(tables)
            cube_df = label_cells(
                with_mean(
                    roll_up(saved_tables["cells"], dims, settings["min_support"])
                ),
                dims,
            )
            saved_tables["cube"] = version.write_table("cube", cube_df)
            manifest.update(
                settings=settings,
                types={name: dict(df.dtypes) for name, df in saved_tables.items()},
            )
