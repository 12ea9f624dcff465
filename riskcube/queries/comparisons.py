"""Queries that compare model predictions with observed outcomes for groups of patients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcube.operators.comparison import prediction_cube, prediction_stats
from riskcube.operators.cube import MinSupport
from riskcube.operators.evaluation import score_curve, score_summary
from riskcube.plans.comparison import (
    compare_with_model,
    compare_with_scores,
    join_scores_with_answers,
)
from riskcube.plans.cubes import MIN_SUPPORT
from riskcube.plans.training import MODEL_GROUP_COLUMNS
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import COMPARISON_DIMENSIONS, LABEL
from riskcube.queries.cubes import TOP_GROUPS_SQL, cube_sql
from riskcube.queries.inputs import (
    FLAT_WAREHOUSE_SQL,
    EVALUABLE_SCORES_SQL,
    expand_sql_template,
    read_flat_warehouse,
)
from riskcube.queries.models import fit_and_save
from riskcube.queries.scores import metrics_sql
from riskcube.sources.scratch import create_scratch_folder
from riskcube.sources.tables import read_input


def _load_patient_scores(
    spark: SparkSession, data_dir: str, answer_columns: Sequence[str]
) -> DataFrame:
    return join_scores_with_answers(
        read_input(spark, data_dir, "model_scores"),
        read_flat_warehouse(spark, data_dir),
        answer_columns,
    )


_PATIENT_SCORES_SQL = f"""(
    SELECT scores.*, age, sex, highbp, highchol, smoker
    FROM {EVALUABLE_SCORES_SQL} AS scores JOIN {FLAT_WAREHOUSE_SQL} USING (patient_id))"""
_RATES_SQL = """count(*) AS n, avg(diabetes_binary) AS actual_rate, avg(score) AS pred_proba_mean,
    avg((score >= 0.5)::INT) AS pred_label_rate"""


def group_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and predicted rates per group, sorted by model and then by descending mean score."""
    scores_df = _load_patient_scores(spark, data_dir, COMPARISON_DIMENSIONS)
    stats_df = prediction_stats(
        scores_df, "score", LABEL, [*MODEL_GROUP_COLUMNS, *COMPARISON_DIMENSIONS]
    )
    return stats_df.orderBy(
        *MODEL_GROUP_COLUMNS, F.desc("pred_proba_mean"), F.desc("n")
    )


GROUP_PREDICTIONS_SQL = f"""
    SELECT model_name, age, highbp, highchol, smoker, {_RATES_SQL} FROM {_PATIENT_SCORES_SQL} GROUP BY ALL"""


def cubed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an iceberg cube of observed and predicted rates, to show where each model is miscalibrated."""
    scores_df = _load_patient_scores(spark, data_dir, COMPARISON_DIMENSIONS)
    return prediction_cube(
        scores_df,
        "score",
        LABEL,
        COMPARISON_DIMENSIONS,
        MinSupport(MIN_SUPPORT, share=0.01),
        MODEL_GROUP_COLUMNS,
    )


CUBED_PREDICTIONS_SQL = f"WITH used AS {_PATIENT_SCORES_SQL} " + cube_sql(
    "used",
    COMPARISON_DIMENSIONS,
    "least(1000, (SELECT count(*) / 100 FROM used))",
    _RATES_SQL,
    "model_name",
)


def metrics_by_age_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and ROC AUC by age band and sex."""
    group_columns = [*MODEL_GROUP_COLUMNS, "age", "sex"]
    summary_df = score_summary(
        score_curve(
            _load_patient_scores(spark, data_dir, ["age", "sex"]),
            "score",
            LABEL,
            group_columns,
        ),
        group_columns,
    )
    return summary_df.selectExpr(
        *group_columns,
        "positives + negatives AS n",
        "positives",
        "precision",
        "recall",
        "roc_auc",
    )


METRICS_BY_AGE_AND_SEX_SQL = f"""
    SELECT model_name, age, sex, tn + fp + fn + tp AS n, tp + fn AS positives, "precision", recall, roc_auc
    FROM {metrics_sql(_PATIENT_SCORES_SQL, "model_name, age, sex")}"""


def top_groups_against_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ten highest-risk groups with each model's logged scores."""
    scores_df = read_input(spark, data_dir, "model_scores")
    return compare_with_scores(
        Warehouse.at(spark, data_dir), scores_df, create_scratch_folder(spark)
    )


TOP_GROUPS_AGAINST_SCORES_SQL = f"""
    SELECT ranks.model_name, top.*, n, actual_rate, pred_proba_mean, pred_label_rate
    FROM (SELECT DISTINCT model_name, unnest(range(1, 11)) AS rank_no FROM model_scores) AS ranks
    JOIN ({TOP_GROUPS_SQL}) AS top ON ranks.rank_no = top.rank_no
    LEFT JOIN ({GROUP_PREDICTIONS_SQL}) AS stats
        ON stats.model_name = ranks.model_name
        AND {expand_sql_template("stats.# IS NOT DISTINCT FROM top.#", COMPARISON_DIMENSIONS, " AND ")}"""


def _compare_top_groups(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    _, model_folder, test_df = fit_and_save(spark, data_dir, model_name)
    return compare_with_model(
        Warehouse.at(spark, data_dir),
        test_df,
        model_folder,
        create_scratch_folder(spark),
        model_name,
    )


def top_groups_against_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ten highest-risk groups with the saved random forest's predictions on the study's test set."""
    return _compare_top_groups(spark, data_dir, "rf")


def top_groups_against_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ten highest-risk groups with the saved logistic model's predictions on the study's test set."""
    return _compare_top_groups(spark, data_dir, "lr")
