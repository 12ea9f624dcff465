"""Approximate queries with bounded error, for exploratory analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskcube.functions.metrics import is_binary
from riskcube.operators.estimates import (
    estimate_cube,
    estimate_distinct,
    estimate_quantiles,
)
from riskcube.operators.evaluation import downsample_roc
from riskcube.plans.training import MODEL_GROUP_COLUMNS
from riskcube.presets import ANSWER_COLUMNS, DIMENSIONS, LABEL, MEASURES
from riskcube.queries.cubes import DETAILED_DIMENSIONS
from riskcube.queries.inputs import read_flat_warehouse, read_typed_survey
from riskcube.queries.scores import roc_curves

PERCENTILES = (1, 25, 50, 75, 99)
MIN_CELL_SHARE = 0.02


def estimated_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's clipping bounds and quartiles, with a rank error of at most 0.1%."""
    return estimate_quantiles(
        read_typed_survey(spark, data_dir, *MEASURES), MEASURES, PERCENTILES
    )


def estimated_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per answer column, per dimension and across all answers, for warehouse sizing."""
    column_sets = {
        ("dimension", dimension.name): dimension.attributes for dimension in DIMENSIONS
    }
    return estimate_distinct(
        read_typed_survey(spark, data_dir),
        ANSWER_COLUMNS,
        {**column_sets, ("row", "answers"): ANSWER_COLUMNS},
    )


def outlined_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC curve to under 500 points for plotting, preserving its shape and AUC."""
    return downsample_roc(roc_curves(spark, data_dir), MODEL_GROUP_COLUMNS)


def estimated_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shares and rates for the eight-dimension cube cells that cover at least 2% of labelled patients."""
    labelled_df = read_flat_warehouse(spark, data_dir).filter(is_binary(LABEL))
    return estimate_cube(labelled_df, DETAILED_DIMENSIONS, LABEL, MIN_CELL_SHARE)
