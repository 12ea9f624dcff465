"""Feature preparation queries: train/test splitting, scaling, imputation, class weighting and vector assembly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcube.functions.metrics import is_binary
from riskcube.ml.preparation import ClippingImputer, Standardizer, assemble_features
from riskcube.operators.classes import with_class_weights
from riskcube.operators.intake import FORM_ID, deduplicate_forms
from riskcube.plans.cleaning import RECORD_ID
from riskcube.plans.model_input import (
    SURVEY_ROLES,
    export_prepared_files,
    prepare_survey,
)
from riskcube.plans.splitting import (
    export_model_files,
    split_warehouse,
    get_train_test_rows,
)
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import CORE_FEATURES, LABEL, MEASURES, VECTOR_FEATURES
from riskcube.queries.inputs import (
    STUDY_SQL,
    unpivot_sql,
    clip_measures_sql,
    expand_sql_template,
    study,
)
from riskcube.schema import ColumnRoles
from riskcube.sources.scratch import materialize, create_scratch_folder
from riskcube.sources.tables import read_input

_SCALING_TEMPLATE = """(# - (SELECT avg(#) FROM train))
    / (SELECT CASE WHEN min(#) < max(#) THEN stddev_pop(#) ELSE 1 END FROM train) AS #"""
_PREPARED_STUDY_CTES = f"""
    study AS {STUDY_SQL},
    train AS (SELECT * FROM study WHERE NOT holdout),
    scaled AS (SELECT * REPLACE ({expand_sql_template(_SCALING_TEMPLATE, MEASURES)}) FROM study),
    filled AS (SELECT * REPLACE ({expand_sql_template("coalesce(#, (SELECT median(#) FROM train)) AS #", MEASURES)}) FROM study),
    filled_clipped AS {clip_measures_sql("filled", "filled WHERE NOT holdout")}"""


def split_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make a stratified 80/20 split of the warehouse, write both models' input files, and return the stored rows."""
    return split_warehouse(Warehouse.at(spark, data_dir), create_scratch_folder(spark))


def prepared_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the raw survey as model input: cast, clip, split with stratification, scale and assemble features."""
    prepared = prepare_survey(
        read_input(spark, data_dir, "survey_raw"), create_scratch_folder(spark)
    )
    return prepared.rows.selectExpr(RECORD_ID, "split", *MEASURES, LABEL, "features")


def prepared_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the intake forms as input for a heart disease model, omitting the age and bmi features they lack."""
    roles = ColumnRoles(
        FORM_ID,
        "heartdiseaseorattack",
        ("raw_age", "bmi", "height_cm", "weight_kg"),
        SURVEY_ROLES.codes,
    )
    forms_df = materialize(
        deduplicate_forms(read_input(spark, data_dir, "intake_forms"))
    )
    prepared = prepare_survey(forms_df, create_scratch_folder(spark), roles)
    return prepared.rows.selectExpr(
        FORM_ID, "split", *prepared.roles.measures, roles.label, "features"
    )


def preparation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both models' prepared study files, and return measure statistics before and after preprocessing."""
    return export_prepared_files(study(spark, data_dir), create_scratch_folder(spark))


PREPARATION_STATISTICS_SQL = f"""
    WITH {_PREPARED_STUDY_CTES},
    stages AS (
        SELECT 'raw' AS stage, * FROM train
        UNION ALL SELECT 'scaled', * FROM scaled WHERE NOT holdout
        UNION ALL SELECT 'filled_clipped', * FROM filled_clipped WHERE NOT holdout)
    SELECT stage, column_name AS measure, count(value) AS value_count,
        CASE WHEN abs(avg(value)) < 1e-9 THEN 0 ELSE avg(value) END AS mean, stddev_samp(value) AS std,
        min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median,
        quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM {unpivot_sql("stages", MEASURES, "stage")} GROUP BY ALL"""


def logistic_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logistic model's training and test CSV files from the study, and read both back."""
    return export_model_files(
        study(spark, data_dir), create_scratch_folder(spark), "lr"
    )


LOGISTIC_FILES_SQL = f"""
    SELECT CASE WHEN holdout THEN 'test' ELSE 'train' END AS split, {", ".join(CORE_FEATURES)}, diabetes_binary
    FROM {STUDY_SQL}"""


def scaled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the measures of all study rows using saved and reloaded training set statistics."""
    study_df = study(spark, data_dir)
    folder = create_scratch_folder(spark)
    train_df, _ = get_train_test_rows(study_df)
    Standardizer.fit(train_df, MEASURES).save(folder)
    scaled_df = Standardizer.load(folder).apply(study_df)
    return scaled_df.selectExpr(
        "study_id", "holdout", *[f"{name} AS {name}_z" for name in MEASURES]
    )


SCALED_MEASURES_SQL = f"WITH {_PREPARED_STUDY_CTES} SELECT study_id, holdout, {expand_sql_template('# AS #_z', MEASURES)} FROM scaled"


def filled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and then clip the measures of all study rows using saved and reloaded training set statistics."""
    study_df = study(spark, data_dir)
    folder = create_scratch_folder(spark)
    train_df, _ = get_train_test_rows(study_df)
    ClippingImputer.fit(train_df, MEASURES).save(folder)
    imputer = ClippingImputer.load(folder)
    imputed_df = imputer.fill(study_df).withColumns(
        {f"{name}_filled": F.col(name) for name in MEASURES}
    )
    columns = [
        column
        for name in MEASURES
        for column in (f"{name}_filled", f"{name} AS {name}_clipped")
    ]
    return imputer.apply(imputed_df).selectExpr("study_id", "holdout", *columns)


FILLED_MEASURES_SQL = f"""
    WITH {_PREPARED_STUDY_CTES}
    SELECT study_id, filled.holdout, {expand_sql_template("filled.# AS #_filled, filled_clipped.# AS #_clipped", MEASURES)}
    FROM filled JOIN filled_clipped USING (study_id)"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each study row's twelve core features into an unscaled array, with the measures first."""
    return assemble_features(study(spark, data_dir), VECTOR_FEATURES).selectExpr(
        "study_id", "holdout", LABEL, "features"
    )


FEATURE_VECTORS_SQL = f"""
    SELECT study_id, holdout, diabetes_binary, [{expand_sql_template("#::DOUBLE", VECTOR_FEATURES)}] AS features FROM {STUDY_SQL}"""


def balancing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights for the labelled training rows so that both classes have the same total weight."""
    train_df, _ = get_train_test_rows(study(spark, data_dir))
    return with_class_weights(
        train_df.filter(is_binary(LABEL)).select("study_id", LABEL), LABEL
    )


BALANCING_WEIGHTS_SQL = """
    SELECT study_id, diabetes_binary,
        count(*) OVER ()
            / (count(DISTINCT diabetes_binary) OVER () * count(*) OVER (PARTITION BY diabetes_binary)) AS weight
    FROM study_rows WHERE NOT holdout AND diabetes_binary IN (0, 1)"""
