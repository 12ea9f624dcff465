"""Assess intake forms using the saved random forest, its tuned threshold and rule-based explanations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.ml.models import ForestModel, find_latest_version
from riskcube.ml.thresholds import read_threshold
from riskcube.operators.intake import (
    FACTOR_COLUMNS,
    FORM_ID,
    SCORE_COLUMNS,
    rejected_forms,
    valid_forms,
    with_explanations,
    with_features,
)
from riskcube.runtime import run_concurrently
from riskcube.sources.storage import Folder

ASSESSMENTS = "assessments"
VALID_FORMS = "valid_forms"
REJECTED_FORMS = "rejected_forms"


@dataclass(frozen=True)
class RiskAssessor:
    """A random forest and the probability threshold at which a respondent is classified as at risk."""

    forest: ForestModel
    threshold: float

    @classmethod
    def load(cls, models: Folder) -> RiskAssessor:
        """Load the latest model and its threshold (0.5 if none is saved). Fails if a model artifact is missing."""
        version = find_latest_version(models, ForestModel.name)
        loaders = [
            lambda: ForestModel.load(version),
            lambda: read_threshold(version, ForestModel.name),
        ]
        return cls(*run_concurrently(models.spark, loaders))

    def assess(self, forms: DataFrame) -> DataFrame:
        """Return one assessment per valid form in a batch or streaming DataFrame.

        The model uses the age band and clipped measures; the rules use age in years and unclipped BMI.
        """
        scored_df = self.forest.score(
            with_explanations(with_features(valid_forms(forms)))
        )
        decision_cols = {
            "threshold": F.lit(self.threshold),
            "at_risk": F.col("probability") >= self.threshold,
        }
        columns = [
            FORM_ID,
            "age",
            "bmi",
            "probability",
            *decision_cols,
            *SCORE_COLUMNS,
            *FACTOR_COLUMNS,
        ]
        return scored_df.withColumns(decision_cols).select(columns)


def validate_forms(forms: DataFrame, out: Folder) -> tuple[DataFrame, DataFrame]:
    """Write ``valid_forms`` and ``rejected_forms``, and return both saved tables."""
    saved_tables = out.write_tables(
        {VALID_FORMS: valid_forms(forms), REJECTED_FORMS: rejected_forms(forms)}
    )
    return saved_tables[VALID_FORMS], saved_tables[REJECTED_FORMS]


def assess_forms(forms: DataFrame, models: Folder, out: Folder) -> DataFrame:
    """Write ``assessments`` and ``rejected_forms``, and return the saved assessments."""
    tables = {
        ASSESSMENTS: RiskAssessor.load(models).assess(forms),
        REJECTED_FORMS: rejected_forms(forms),
    }
    return out.write_tables(tables)[ASSESSMENTS]
