"""Resumable four-stage pipeline from delivered files to trained models."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.ml.thresholds import with_thresholds
from riskcube.plans.cleaning import DEFAULT_CLEANING, CleaningConfig
from riskcube.plans.cubes import CUBE_TABLE, save_cube
from riskcube.plans.loading import load_deliveries
from riskcube.plans.splitting import read_splits, split_warehouse
from riskcube.plans.training import ModelOptions, train_models
from riskcube.plans.warehouse import Warehouse
from riskcube.runtime import run_concurrently
from riskcube.sources.storage import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RebuildPipeline:
    """Builds ``warehouse``, ``splits`` and ``models`` under ``root``.

    Each stage reads only the persisted output of upstream stages, and fails if that output is missing
    or incomplete. Progress is recorded in ``root/progress``.
    """

    deliveries: Folder
    root: Folder
    cleaning: CleaningConfig = DEFAULT_CLEANING
    model_options: ModelOptions = field(default_factory=dict)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.root / "warehouse")

    @property
    def stages(self) -> dict[str, Callable[[], object]]:
        return {
            "warehouse": lambda: load_deliveries(
                self.deliveries, self.warehouse, self.cleaning
            ),
            "cube": lambda: save_cube(self.warehouse, self.warehouse.folder),
            "split": lambda: split_warehouse(self.warehouse, self.root / "splits"),
            "training": self._train,
        }

    def _train(self) -> None:
        split_df, target = read_splits(self.root / "splits")
        train_models(
            split_df, self.root / "models", label=target, options=self.model_options
        )

    def run(self, resume: bool = True) -> list[str]:
        """Run the stages in order, and return the names of those that ran.

        An interrupted run with the same settings resumes from its first incomplete stage, unless
        ``resume`` is false. If the previous run completed, all stages run again.
        """
        progress = self.root / "progress"
        settings = {
            "deliveries": self.deliveries.path,
            "cleaning": asdict(self.cleaning),
            "models": self.model_options,
        }

        def is_done(stage: str, run_manifest: dict[str, Any]) -> bool:
            return ((progress / stage).manifest() or {}).get("run_id") == run_manifest[
                "run_id"
            ]

        run_manifest = progress.manifest()
        if not (
            resume and run_manifest and run_manifest["settings"] == settings
        ) or all(is_done(stage, run_manifest) for stage in self.stages):
            with progress.writing() as run_manifest:
                run_manifest.update(run_id=uuid.uuid4().hex, settings=settings)

        pending_stages = {
            stage: action
            for stage, action in self.stages.items()
            if not is_done(stage, run_manifest)
        }
        for stage, action in pending_stages.items():
            log.info("Starting the %s stage", stage)
            with (progress / stage).writing() as stage_manifest:
                action()
                stage_manifest["run_id"] = run_manifest["run_id"]
        return list(pending_stages)

    def summary(self) -> DataFrame:
        """Return one row per model with the stage output row counts, roc_auc and the tuned threshold, if any."""
        models_folder = (self.root / "models").newest_version("Models").folder
        split_df, target = read_splits(self.root / "splits")
        tables_to_count = {
            "warehouse_rows": self.warehouse.read().fact,
            "cube_cells": self.warehouse.folder.read_table(CUBE_TABLE),
            "test_positives": split_df.filter(
                (F.col("split") == "test") & (F.col(target) == 1)
            ),
        }
        row_counts = run_concurrently(
            self.root.spark, [df.count for df in tables_to_count.values()]
        )
        report = with_thresholds(
            models_folder.read_table("training_report").drop("threshold"), models_folder
        )
        return report.withColumns(
            {
                name: F.lit(count).cast("bigint")
                for name, count in zip(tables_to_count, row_counts)
            }
        ).selectExpr(
            "model_name AS model",
            "warehouse_rows",
            "cube_cells",
            "train_rows",
            "test_rows",
            "test_positives",
            "roc_auc",
            "if(is_default, NULL, threshold) AS threshold",
        )
