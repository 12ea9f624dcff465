"""Feature preparation of survey data for classifiers outside this package."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions.metrics import is_binary
from riskcube.functions.numbers import zero_small_values
from riskcube.ml.preparation import ClippingImputer, Standardizer, assemble_features
from riskcube.operators.classes import SEED, TEST_SHARE, class_sizes, stratified_split
from riskcube.operators.cleaning import coerce_types, fit_bounds, winsorize
from riskcube.operators.distribution import SUMMARY_COLUMNS, describe
from riskcube.operators.star import stack
from riskcube.plans.cleaning import DEFAULT_CLEANING, RECORD_ID, CleaningConfig
from riskcube.plans.splitting import build_model_exports, get_train_test_rows
from riskcube.presets import LABEL, MEASURES, VECTOR_FEATURES
from riskcube.runtime import run_concurrently
from riskcube.schema import ColumnRoles, absent_columns, require_columns
from riskcube.sources.storage import Folder

log = logging.getLogger(__name__)

# Floating-point error leaves the mean of standardized values within this distance of zero.
ROUNDING_TOLERANCE = 1e-9

SURVEY_ROLES = ColumnRoles(
    RECORD_ID,
    LABEL,
    MEASURES,
    tuple(name for name in VECTOR_FEATURES if name not in MEASURES),
)


@dataclass(frozen=True)
class PreparedSurvey:
    """Labelled rows with ``split`` and ``features``, the full typed and clipped table, and the fitted scaler."""

    rows: DataFrame
    clipped: DataFrame
    scaling: Standardizer
    roles: ColumnRoles


def prepare_survey(
    survey: DataFrame,
    out: Folder,
    roles: ColumnRoles = SURVEY_ROLES,
    cleaning: CleaningConfig = DEFAULT_CLEANING,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> PreparedSurvey:
    """Cast and clip the survey, make a stratified split, then scale and assemble the features.

    The input must have a unique id and the label. Missing feature columns are reported and skipped.
    Missing values stay null, and no labelled row is dropped. Clipping bounds are fitted on all rows
    and the scaler on the training set. Writes the table ``survey_clipped``, ``scaling.json`` and
    ``preparation_report.json``.
    """
    require_columns(survey.columns, [roles.id_column, roles.label], "the survey")
    available_roles = roles.among(survey.columns)
    label = roles.label
    if not available_roles.features:
        raise ValueError(
            f"The survey has none of the features {', '.join(roles.features)}"
        )
    typed_df = coerce_types(
        survey, available_roles.codes, available_roles.measures, label
    )
    should_clip = cleaning.clip and available_roles.measures
    bounds = (
        fit_bounds(typed_df, available_roles.measures, cleaning.low, cleaning.high)
        if should_clip
        else {}
    )
    clipped_df = out.write_table("survey_clipped", winsorize(typed_df, bounds))

    split_df = stratified_split(
        clipped_df.filter(is_binary(label)), roles.id_column, label, test_fraction, seed
    )
    train_df, _ = get_train_test_rows(split_df)
    scaler, overall_counts, train_counts = run_concurrently(
        out.spark,
        [
            lambda: Standardizer.fit(
                train_df, available_roles.measures, allow_empty=True
            ),
            lambda: class_sizes(split_df, label),
            lambda: class_sizes(train_df, label),
        ],
    )
    report = {
        "absent_columns": absent_columns(survey.columns, roles.features),
        "clipping_bounds": bounds,
        "class_balance": {
            "overall": _compute_class_ratios(overall_counts),
            "train": _compute_class_ratios(train_counts),
        },
    }
    scaler.save(out)
    out.write_json("preparation_report", report)
    log.info("Prepared the survey: %s", report)
    return PreparedSurvey(
        assemble_features(split_df, available_roles.features, scaler),
        clipped_df,
        scaler,
        available_roles,
    )


def _compute_class_ratios(class_counts: dict[int, int]) -> dict[int, dict[str, float]]:
    return {
        label: {"rows": count, "ratio": count / sum(class_counts.values())}
        for label, count in sorted(class_counts.items())
    }


def export_prepared_files(
    split_df: DataFrame, out: Folder, target: str = LABEL
) -> DataFrame:
    """Write preprocessed train and test CSVs for both models from a DataFrame with a ``split`` column.

    Measures are standardized for logistic regression, and imputed and clipped for the random forest.
    Both fitted transformers are saved. Returns training set statistics per ``stage`` and ``measure``.
    """
    train_df, _ = get_train_test_rows(split_df)
    scaler, imputer = run_concurrently(
        out.spark,
        [
            lambda: Standardizer.fit(train_df, MEASURES),
            lambda: ClippingImputer.fit(train_df, MEASURES),
        ],
    )
    with out.writing():
        scaler.save(out)
        imputer.save(out)
        out.write_csvs(
            build_model_exports(scaler.apply(split_df), "lr", target)
            | build_model_exports(imputer.apply(split_df), "rf", target)
        )

    stages = {
        "raw": train_df,
        "scaled": scaler.apply(train_df),
        "filled_clipped": imputer.apply(train_df),
    }
    combined_df = stack(
        df.select(F.lit(stage).alias("stage"), *MEASURES)
        for stage, df in stages.items()
    )
    return describe(combined_df, MEASURES, by=["stage"]).select(
        "stage",
        F.col("column_name").alias("measure"),
        F.col("non_missing").alias("value_count"),
        *[
            zero_small_values(name, ROUNDING_TOLERANCE).alias(name)
            for name in SUMMARY_COLUMNS
        ],
    )
