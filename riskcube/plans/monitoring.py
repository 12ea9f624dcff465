"""Monitoring of deployed models: score calibration and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskcube.functions.metrics import is_binary
from riskcube.operators.calibration import fit_calibration_bins
from riskcube.operators.cleaning import is_complete
from riskcube.operators.drift import compute_distribution_drift
from riskcube.operators.intake import valid_forms, with_features
from riskcube.plans.training import MODEL_GROUP_COLUMNS
from riskcube.presets import CATEGORICAL_FEATURES, FEATURES, LABEL
from riskcube.sources.storage import Folder


def calibrate_logged_scores(scores: DataFrame, out: Folder) -> DataFrame:
    """Run :func:`fit_calibration_bins` per logged model, then write and return the ``calibration`` table."""
    return out.write_table(
        "calibration", fit_calibration_bins(scores, "score", LABEL, MODEL_GROUP_COLUMNS)
    )


def intake_drift(
    forms: DataFrame, train_df: DataFrame, label: str = LABEL
) -> DataFrame:
    """Compute drift per site and feature between valid forms and the training rows usable by the random forest."""
    baseline_df = train_df.filter(is_binary(label) & is_complete(CATEGORICAL_FEATURES))
    drift_df = compute_distribution_drift(
        with_features(valid_forms(forms)), baseline_df, FEATURES, ["site_id"]
    )
    return drift_df.toDF(
        "site_id",
        "feature",
        "form_count",
        "form_mean",
        "train_count",
        "train_mean",
        "max_gap",
    )
