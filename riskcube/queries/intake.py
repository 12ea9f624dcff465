"""Queries that validate, explain and assess intake forms. Resubmitted forms are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskcube.functions.intake import CODE_BOOKS, VALID_RANGES
from riskcube.operators.cube import iceberg_cube, match_highest_risk_cell
from riskcube.operators.intake import (
    FACTOR_COLUMNS,
    FINDING_COLUMNS,
    FORM_ID,
    decode_answers,
    deduplicate_forms,
    build_risk_profile,
    valid_forms,
    with_explanations,
    with_features,
)
from riskcube.plans.cubes import MIN_SUPPORT
from riskcube.plans.intake import assess_forms, validate_forms
from riskcube.plans.monitoring import intake_drift
from riskcube.plans.splitting import get_train_test_rows
from riskcube.plans.training import train_models
from riskcube.presets import CATEGORICAL_FEATURES, CUBE_DIMENSIONS, FEATURES, LABEL
from riskcube.queries.cubes import SAVED_CUBE_SQL
from riskcube.queries.inputs import (
    STUDY_SQL,
    unpivot_sql,
    expand_sql_template,
    read_flat_warehouse,
    study,
)
from riskcube.sources.scratch import create_scratch_folder
from riskcube.sources.storage import Folder
from riskcube.sources.tables import read_input


def _read_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "intake_forms")


_VIOLATIONS_SQL = ", ".join(
    f"CASE WHEN (isfinite({name}::DOUBLE) AND {name} BETWEEN {low} AND {high}) IS NOT TRUE THEN '{name}' END"
    for name, (low, high) in sorted(VALID_RANGES.items())
)
VALIDATED_FORMS_SQL = f"""(
    SELECT *, list_filter([{_VIOLATIONS_SQL}], lambda name: name IS NOT NULL) AS violations, len(violations) = 0 AS is_valid,
        CASE WHEN raw_age IS NOT NULL THEN least(13, greatest(1, floor((raw_age::DOUBLE - 15) / 5)))::BIGINT END AS age,
        weight_kg / pow(height_cm / 100, 2) AS bmi
    FROM (SELECT DISTINCT * FROM intake_forms))"""


def form_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected forms separately, and return every form with the fields that failed range checks."""
    valid_df, rejected_df = validate_forms(
        _read_forms(spark, data_dir), create_scratch_folder(spark)
    )
    accepted_df = valid_df.selectExpr(
        FORM_ID, "true AS is_valid", "array() AS violations"
    )
    return accepted_df.unionByName(
        rejected_df.selectExpr(FORM_ID, "false AS is_valid", "violations")
    )


FORM_VALIDITY_SQL = f"SELECT form_id, is_valid, violations FROM {VALIDATED_FORMS_SQL}"


def form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each form's age band and BMI from age in years, height and weight."""
    return deduplicate_forms(
        with_features(_read_forms(spark, data_dir)).select(FORM_ID, "age", "bmi")
    )


FORM_FEATURES_SQL = f"""
    SELECT form_id, age, CASE WHEN isfinite(bmi) AND isfinite(height_cm) THEN bmi END AS bmi FROM {VALIDATED_FORMS_SQL}"""


def readable_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each form's coded answers into human-readable labels."""
    return decode_answers(
        deduplicate_forms(_read_forms(spark, data_dir).selectExpr(FORM_ID, *CODE_BOOKS))
    )


_DECODED_ANSWERS_SQL = ", ".join(
    f"CASE {name} "
    + " ".join(f"WHEN {code} THEN '{label}'" for code, label in code_book.items())
    + f" END AS {name}"
    for name, code_book in CODE_BOOKS.items()
)
READABLE_FORMS_SQL = (
    f"SELECT DISTINCT form_id, {_DECODED_ANSWERS_SQL} FROM intake_forms"
)


def risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid form's body, cardiovascular and lifestyle scores, along with the warning threshold."""
    return build_risk_profile(
        with_explanations(with_features(valid_forms(_read_forms(spark, data_dir))))
    )


RISK_PROFILES_SQL = f"""
    SELECT form_id, axis, least(10, greatest(0, points))::BIGINT AS score, 5::BIGINT AS warning_level FROM (
        SELECT form_id, unnest(['body', 'cardio', 'lifestyle']) AS axis, unnest([
            CASE WHEN bmi >= 30 THEN 7 WHEN bmi >= 25 THEN 4 ELSE 0 END
                + CASE WHEN raw_age >= 60 THEN 3 WHEN raw_age >= 45 THEN 1 ELSE 0 END,
            4 * highbp + 4 * highchol + 2 * heartdiseaseorattack,
            5 + 4 * smoker + 3 * hvyalcoholconsump - 3 * physactivity - 2 * fruits - 2 * veggies]) AS points
        FROM {VALIDATED_FORMS_SQL} WHERE is_valid)"""


def form_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid form's medical and lifestyle findings, classified as risk or protective factors."""
    explained_df = with_explanations(
        with_features(valid_forms(_read_forms(spark, data_dir)))
    )
    return explained_df.select(FORM_ID, *FINDING_COLUMNS, *FACTOR_COLUMNS)


FORM_FINDINGS_SQL = f"""
    WITH counted AS (
        SELECT *, highbp + highchol + stroke + heartdiseaseorattack AS issues, smoker + hvyalcoholconsump AS bad,
            physactivity + fruits + veggies AS good,
            ['stable_baseline', 'excellent_habits', 'positive_habits'] AS protective
        FROM {VALIDATED_FORMS_SQL} WHERE is_valid),
    found AS (
        SELECT form_id, protective,
            CASE WHEN issues >= 2 THEN if(bmi >= 25, 'metabolic_syndrome', 'circulatory_alert')
                WHEN 1 IN (highbp, highchol) THEN if(bmi >= 30, 'visceral_fat', 'early_warning')
                ELSE 'stable_baseline' END AS medical_finding,
            CASE WHEN bad > 0 AND good != 1 THEN if(good = 0, 'lifestyle_red_alert', 'conflicting_habits')
                WHEN good = 3 THEN 'excellent_habits'
                WHEN physactivity = 0 AND bmi >= 25 THEN 'sedentary_loop'
                WHEN good > 0 THEN 'positive_habits' END AS lifestyle_finding,
            [medical_finding, lifestyle_finding] AS findings
        FROM counted)
    SELECT form_id, medical_finding, lifestyle_finding,
        coalesce(nullif(list_filter(findings, lambda f: NOT list_contains(protective, f)), []),
            ['no_major_risk']) AS risk_factors,
        coalesce(nullif(list_filter(findings, lambda f: list_contains(protective, f)), []),
            ['rebuild_habits']) AS protective_factors
    FROM found"""


def riskiest_cell_of_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-risk matching cell of the warehouse's iceberg cube for each valid form."""
    cube_df = iceberg_cube(
        read_flat_warehouse(spark, data_dir), CUBE_DIMENSIONS, LABEL, MIN_SUPPORT
    )
    forms_df = with_features(valid_forms(_read_forms(spark, data_dir))).select(
        FORM_ID, *CUBE_DIMENSIONS
    )
    return match_highest_risk_cell(forms_df, cube_df, CUBE_DIMENSIONS)


RISKIEST_CELL_OF_FORMS_SQL = f"""
    SELECT form_id, {expand_sql_template("cell.#", CUBE_DIMENSIONS)}, support, diabetes_rate
    FROM {VALIDATED_FORMS_SQL} AS form
    JOIN ({SAVED_CUBE_SQL}) AS cell ON {expand_sql_template("cell.# IN ('ALL', form.#::VARCHAR)", CUBE_DIMENSIONS, " AND ")}
    WHERE is_valid AND diabetes_rate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY form_id ORDER BY diabetes_rate DESC, support DESC, {expand_sql_template("cell.#", CUBE_DIMENSIONS)}) = 1"""


def fit_tuned_forest(spark: SparkSession, data_dir: str) -> Folder:
    """Fit the random forest on the study, tune its threshold, and return the scratch folder containing both."""
    model_folder = create_scratch_folder(spark)
    train_models(study(spark, data_dir), model_folder, ["rf"])
    return model_folder


def form_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess every valid form with the saved random forest and the rules, and return the stored assessments."""
    return assess_forms(
        _read_forms(spark, data_dir),
        fit_tuned_forest(spark, data_dir),
        create_scratch_folder(spark),
    )


def drift_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the valid forms and the random forest's training data, per site and feature."""
    train_df, _ = get_train_test_rows(study(spark, data_dir))
    return intake_drift(_read_forms(spark, data_dir), train_df)


DRIFT_BY_SITE_SQL = f"""
    WITH valid AS (FROM {VALIDATED_FORMS_SQL} WHERE is_valid),
    usable AS (
        FROM {STUDY_SQL} WHERE NOT holdout AND diabetes_binary IN (0, 1) AND {expand_sql_template("# IS NOT NULL", CATEGORICAL_FEATURES, " AND ")}),
    forms AS (SELECT site_id, column_name, value, count(*) AS n FROM {unpivot_sql("valid", FEATURES, "site_id")}
        GROUP BY ALL),
    train AS (SELECT column_name, value, count(*) AS m FROM {unpivot_sql("usable", FEATURES)} WHERE value IS NOT NULL
        GROUP BY ALL),
    pooled AS (
        SELECT *, 0 AS m FROM forms
        UNION ALL SELECT site_id, column_name, value, 0, m FROM train, (SELECT DISTINCT site_id FROM forms)),
    shares AS (
        SELECT *, sum(n) OVER up_to / sum(n) OVER whole - sum(m) OVER up_to / nullif(sum(m) OVER whole, 0) AS gap
        FROM pooled
        WINDOW whole AS (PARTITION BY site_id, column_name),
            up_to AS (PARTITION BY site_id, column_name ORDER BY value))
    SELECT site_id, column_name AS feature, sum(n)::BIGINT AS form_count, sum(n * value) / sum(n) AS form_mean,
        sum(m)::BIGINT AS train_count, sum(m * value) / nullif(sum(m), 0) AS train_mean, max(abs(gap)) AS max_gap
    FROM shares GROUP BY ALL"""
