"""Batch and streaming transforms for intake forms: validation, feature derivation and explanations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions import intake
from riskcube.functions.batches import first_per_key
from riskcube.functions.sql import text
from riskcube.schema import require_columns

FORM_ID = "form_id"
SCORE_COLUMNS = tuple(f"{axis}_score" for axis in intake.AXIS_SCORE_EXPRS)
FINDING_COLUMNS = ("medical_finding", "lifestyle_finding")
FACTOR_COLUMNS = ("risk_factors", "protective_factors")


def deduplicate_forms(forms: DataFrame) -> DataFrame:
    """Deduplicate forms by ``form_id``."""
    if forms.isStreaming:
        # Streaming deduplication has no map-side aggregation, so all duplicates would be shuffled to one task.
        forms = forms.mapInArrow(partial(first_per_key, key=FORM_ID), forms.schema)
    return forms.dropDuplicates([FORM_ID])


def valid_forms(forms: DataFrame) -> DataFrame:
    """Return the deduplicated forms whose inputs are all present and within their valid ranges."""
    require_columns(forms.columns, [FORM_ID, *intake.VALID_RANGES])
    return deduplicate_forms(forms.filter(intake.is_valid()))


def rejected_forms(forms: DataFrame) -> DataFrame:
    """Return the deduplicated forms that fail validation, with their invalid inputs in ``violations``."""
    require_columns(forms.columns, [FORM_ID, *intake.VALID_RANGES])
    return deduplicate_forms(forms.filter(~intake.is_valid())).withColumn(
        "violations", intake.violations()
    )


def with_features(forms: DataFrame) -> DataFrame:
    """Add the two derived model features: the ``age`` band and ``bmi``."""
    return forms.withColumns(
        {"age": intake.age_band(), "bmi": intake.body_mass_index()}
    )


def decode_answers(forms: DataFrame) -> DataFrame:
    """Replace every coded answer with its label."""
    return forms.withColumns({name: intake.decode(name) for name in intake.CODE_BOOKS})


def with_explanations(forms: DataFrame) -> DataFrame:
    """Add rule scores, findings, and risk and protective factors. Requires the derived features."""
    scores = dict(zip(SCORE_COLUMNS, map(intake.axis_score, intake.AXIS_SCORE_EXPRS)))
    findings = dict(
        zip(FINDING_COLUMNS, [intake.medical_finding(), intake.lifestyle_finding()])
    )
    factors = dict(
        zip(
            FACTOR_COLUMNS,
            [intake.risk_factors(*findings), intake.protective_factors(*findings)],
        )
    )
    return forms.withColumns(scores | findings).withColumns(factors)


def build_risk_profile(explained_df: DataFrame) -> DataFrame:
    """Unpivot the rule scores to one row per form and axis, and add the warning threshold."""
    stack_args = ", ".join(
        f"{text(axis)}, {column}"
        for axis, column in zip(intake.AXIS_SCORE_EXPRS, SCORE_COLUMNS)
    )
    return explained_df.select(
        FORM_ID,
        F.expr(f"stack({len(SCORE_COLUMNS)}, {stack_args}) AS (axis, score)"),
        F.expr(f"{intake.WARNING_THRESHOLD}L AS warning_level"),
    )
