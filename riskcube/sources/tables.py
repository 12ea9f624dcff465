"""The standard input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskcube.presets import ANSWER_TYPES, ANSWER_COLUMNS, FEATURES
from riskcube.schema import ColumnTypes
from riskcube.sources.storage import Folder

_RAW_ANSWER_TYPES = dict.fromkeys(ANSWER_COLUMNS, "string")

TABLE_TYPES: dict[str, ColumnTypes] = {
    # Staged survey data: one row per interview, with answers as unparsed strings.
    "survey_raw": {"record_id": "bigint", "site_id": "bigint", **_RAW_ANSWER_TYPES},
    # Raw CSV files: one row per physical line.
    "survey_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    # Full-record upserts for existing and new patients in the warehouse.
    "survey_updates": {
        "update_id": "bigint",
        "patient_id": "bigint",
        "changed_at": "timestamp",
        **_RAW_ANSWER_TYPES,
    },
    # Labelled study data with a predefined train/test split.
    "study_rows": {"study_id": "bigint", "holdout": "boolean", **ANSWER_TYPES},
    # Patient scores from external models, with the ground-truth label.
    "model_scores": {
        "patient_id": "bigint",
        "model_name": "string",
        "scored_at": "timestamp",
        "score": "double",
        "margin": "double",
        "diabetes_binary": "bigint",
    },
    # Self-assessment forms, which collect age in years, height and weight.
    "intake_forms": {
        "form_id": "bigint",
        "site_id": "bigint",
        "submitted_at": "timestamp",
        "raw_age": "bigint",
        "height_cm": "double",
        "weight_kg": "double",
        **{name: ANSWER_TYPES[name] for name in FEATURES if name not in ("age", "bmi")},
    },
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, applying the declared schema if it is a standard table."""
    return Folder(spark, str(data_dir)).read_table(name, TABLE_TYPES.get(name))
