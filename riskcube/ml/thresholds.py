"""Tuned operating points, stored as JSON alongside the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions.metrics import DEFAULT_THRESHOLD
from riskcube.ml.models import find_latest_version
from riskcube.operators.lookup import lookup_join
from riskcube.schema import to_ddl
from riskcube.sources.storage import Folder

THRESHOLDS_FILENAME = "thresholds.json"
OPERATING_POINT_TYPES = {
    "model_name": "string",
    "criterion": "string",
    "threshold": "double",
    **dict.fromkeys(
        ("precision", "recall", "f1", "pred_positive_rate", "tpr", "fpr", "youden_j"),
        "double",
    ),
}


def save_operating_points(points: DataFrame, models: Folder) -> None:
    """Overwrite the saved operating points with those that have a non-null threshold."""
    tuned_df = points.filter("threshold IS NOT NULL").select(*OPERATING_POINT_TYPES)
    tuned_df.write.json((models / THRESHOLDS_FILENAME).path, mode="overwrite")


def read_operating_points(models: Folder) -> DataFrame:
    """Read the saved operating points, or return an empty DataFrame if none have been saved."""
    location = models / THRESHOLDS_FILENAME
    schema = to_ddl(OPERATING_POINT_TYPES)
    return models.spark.read.json(
        [location.path] if location.exists() else [], schema=schema, mode="FAILFAST"
    )


def read_threshold(models: Folder, model_name: str) -> float:
    """Return the threshold saved with the model's latest version, or 0.5 if the file or entry is missing."""
    row = (
        read_operating_points(find_latest_version(models, model_name))
        .filter(F.col("model_name") == model_name)
        .first()
    )
    return DEFAULT_THRESHOLD if row is None or row.threshold is None else row.threshold


def with_thresholds(df: DataFrame, models: Folder) -> DataFrame:
    """Add the saved ``threshold`` for each row's model_name, with ``is_default`` true where it falls back to 0.5."""
    joined_df = lookup_join(
        df,
        read_operating_points(models).select("model_name", "threshold"),
        ["model_name"],
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return joined_df.withColumns(
        {"is_default": F.isnull("threshold"), "threshold": threshold}
    )
