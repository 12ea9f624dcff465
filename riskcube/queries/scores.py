"""Evaluation and threshold tuning for scores logged by external models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcube.functions.numbers import finite
from riskcube.ml.thresholds import save_operating_points, with_thresholds
from riskcube.operators import evaluation
from riskcube.plans.monitoring import calibrate_logged_scores
from riskcube.plans.training import MODEL_GROUP_COLUMNS
from riskcube.presets import LABEL
from riskcube.queries.inputs import EVALUABLE_SCORES_SQL, expand_sql_template
from riskcube.sources.scratch import create_scratch_folder
from riskcube.sources.tables import read_input

CONFUSION_COUNTS_SQL = """
    count(*) FILTER (diabetes_binary = 0 AND score <= 0.5) AS tn,
    count(*) FILTER (diabetes_binary = 0 AND score > 0.5) AS fp,
    count(*) FILTER (diabetes_binary = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (diabetes_binary = 1 AND score > 0.5) AS tp"""
POSITIVE_CLASS_METRICS_SQL = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def metrics_sql(source: str, group_columns: str) -> str:
    """Build SQL for per-group metrics. ROC AUC uses the rank sum of the positives, not curve integration."""
    return f"""(
        SELECT *, (tp + tn) / (tn + fp + fn + tp) AS accuracy, {POSITIVE_CLASS_METRICS_SQL},
            (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc
        FROM (
            SELECT {group_columns}, {CONFUSION_COUNTS_SQL}, sum(mid_rank) FILTER (diabetes_binary = 1) AS rank_sum,
                avg(precision_here) FILTER (diabetes_binary = 1) AS mean_precision
            FROM (
                SELECT *, avg(diabetes_binary) OVER (PARTITION BY {group_columns} ORDER BY score DESC) AS precision_here,
                    (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
                FROM {source} WINDOW rising AS (PARTITION BY {group_columns} ORDER BY score))
            GROUP BY ALL))"""


def compute_logged_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative class counts at each logged score, per model."""
    return evaluation.score_curve(
        read_input(spark, data_dir, "model_scores"), "score", LABEL, MODEL_GROUP_COLUMNS
    )


_CURVES_SQL = f"""(
    SELECT *, positives - tp AS fn FROM (
        SELECT DISTINCT model_name, score AS threshold,
            count(*) FILTER (diabetes_binary = 1) OVER falling AS tp,
            count(*) FILTER (diabetes_binary = 0) OVER falling AS fp,
            count(*) FILTER (diabetes_binary = 1) OVER model AS positives,
            count(*) FILTER (diabetes_binary = 0) OVER model AS negatives
        FROM {EVALUABLE_SCORES_SQL}
        WINDOW model AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY score DESC)))"""


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix, including zero-count cells."""
    counts_df = evaluation.confusion_counts(
        read_input(spark, data_dir, "model_scores"), "score", LABEL, MODEL_GROUP_COLUMNS
    )
    return evaluation.confusion_matrix(counts_df, MODEL_GROUP_COLUMNS)


CONFUSION_MATRICES_SQL = f"""
    SELECT model_name, unnest([0, 0, 1, 1])::BIGINT AS actual, unnest([0, 1, 0, 1])::BIGINT AS predicted,
        unnest([tn, fp, fn, tp]) AS row_count
    FROM (SELECT model_name, {CONFUSION_COUNTS_SQL} FROM {EVALUABLE_SCORES_SQL} GROUP BY model_name)"""


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, precision, recall, F1 and ROC AUC, with one row per model and metric."""
    return evaluation.unpivot_metrics(
        evaluation.score_summary(
            compute_logged_curves(spark, data_dir), MODEL_GROUP_COLUMNS
        ),
        MODEL_GROUP_COLUMNS,
    )


MODEL_METRICS_SQL = f"""
    SELECT model_name, unnest([{expand_sql_template("'#'", evaluation.HEADLINE_METRICS)}]) AS metric,
        unnest([{expand_sql_template('"#"', evaluation.HEADLINE_METRICS)}]) AS metric_value
    FROM {metrics_sql(EVALUABLE_SCORES_SQL, "model_name")}"""


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact ROC AUC and average precision."""
    summary_df = evaluation.score_summary(
        compute_logged_curves(spark, data_dir), MODEL_GROUP_COLUMNS
    )
    return summary_df.select(
        "model_name", "positives", "negatives", "roc_auc", "average_precision"
    )


CURVE_AREAS_SQL = f"""
    SELECT model_name, tp + fn AS positives, tn + fp AS negatives, roc_auc,
        CASE WHEN roc_auc IS NOT NULL THEN mean_precision END AS average_precision
    FROM {metrics_sql(EVALUABLE_SCORES_SQL, "model_name")}"""


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's ROC curve."""
    return evaluation.roc_points(
        compute_logged_curves(spark, data_dir), MODEL_GROUP_COLUMNS
    )


ROC_CURVES_SQL = f"""
    WITH curves AS (SELECT * FROM {_CURVES_SQL} WHERE positives > 0 AND negatives > 0)
    SELECT model_name, threshold, tp, fp, tp / positives AS tpr, fp / negatives AS fpr FROM curves
    UNION ALL SELECT DISTINCT model_name, NULL, 0, 0, 0, 0 FROM curves"""


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's precision-recall curve."""
    return evaluation.precision_recall_points(
        compute_logged_curves(spark, data_dir), MODEL_GROUP_COLUMNS
    )


PRECISION_RECALL_CURVES_SQL = f"""
    WITH curves AS (SELECT * FROM {_CURVES_SQL} WHERE positives > 0)
    SELECT model_name, threshold, tp + fp AS flagged, tp / (tp + fp) AS precision, tp / positives AS recall FROM curves
    UNION ALL SELECT DISTINCT model_name, NULL, 0, 1, 0 FROM curves"""


def best_f1_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes each model's F1 on a 91-point grid from 0.05 to 0.95."""
    return evaluation.find_best_f1_points(
        read_input(spark, data_dir, "model_scores"), "score", LABEL, MODEL_GROUP_COLUMNS
    )


BEST_F1_THRESHOLDS_SQL = f"""
    WITH trials AS (
        SELECT *, 5e-2 + grid_no * ((95e-2 - 5e-2) / 90) AS threshold
        FROM (SELECT *, unnest(range(91)) AS grid_no FROM {EVALUABLE_SCORES_SQL}))
    SELECT model_name, grid_no, threshold, {POSITIVE_CLASS_METRICS_SQL}, (tp + fp) / n AS pred_positive_rate FROM (
        SELECT model_name, grid_no, threshold, count(*) AS n,
            count(*) FILTER (diabetes_binary = 1 AND score >= threshold) AS tp,
            count(*) FILTER (diabetes_binary = 0 AND score >= threshold) AS fp,
            count(*) FILTER (diabetes_binary = 1 AND score < threshold) AS fn
        FROM trials GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, grid_no) = 1"""


def youden_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operating point that maximizes Youden's J for each model."""
    return evaluation.find_youden_points(
        compute_logged_curves(spark, data_dir), MODEL_GROUP_COLUMNS
    )


YOUDEN_THRESHOLDS_SQL = f"""
    WITH curves AS (SELECT * FROM {_CURVES_SQL} WHERE positives > 0 AND negatives > 0)
    SELECT model_name, 'youden_j' AS criterion, threshold, {POSITIVE_CLASS_METRICS_SQL},
        (tp + fp) / (positives + negatives) AS pred_positive_rate,
        tp / positives AS tpr, fp / negatives AS fpr, tpr - fpr AS youden_j
    FROM (
        SELECT * FROM curves
        UNION ALL SELECT DISTINCT model_name, NULL, 0, 0, positives, negatives, positives FROM curves)
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY tp * negatives - fp * positives DESC, threshold DESC NULLS FIRST) = 1"""


def stored_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model's tuned threshold as JSON, reload it (default 0.5) and count the predicted positives."""
    thresholds_folder = create_scratch_folder(spark)
    save_operating_points(youden_thresholds(spark, data_dir), thresholds_folder)
    scores_df = read_input(spark, data_dir, "model_scores").withColumn(
        "score", finite("score")
    )
    return (
        with_thresholds(scores_df, thresholds_folder)
        .groupBy("model_name", "threshold", "is_default")
        .agg(
            F.expr("count(score) AS scored_rows"),
            F.expr("count_if(score >= threshold) AS flagged_rows"),
        )
    )


STORED_THRESHOLDS_SQL = f"""
    SELECT model_name, coalesce(tuned, 0.5) AS threshold, tuned IS NULL AS is_default,
        count(*) FILTER (isfinite(score)) AS scored_rows,
        count(*) FILTER (isfinite(score) AND score >= coalesce(tuned, 0.5)) AS flagged_rows
    FROM model_scores
    LEFT JOIN (SELECT model_name, threshold AS tuned FROM ({YOUDEN_THRESHOLDS_SQL})) USING (model_name)
    GROUP BY model_name, tuned"""


def logged_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a probability and predicted class per logged row, using the margin if there is no finite score."""
    predictions_df = evaluation.with_predictions(
        read_input(spark, data_dir, "model_scores"), "score", "margin"
    )
    return predictions_df.selectExpr(
        "patient_id",
        "model_name",
        "scored_at",
        "probability",
        "from_margin",
        "predicted",
    )


LOGGED_DECISIONS_SQL = """
    SELECT patient_id, model_name, scored_at,
        CASE WHEN isfinite(score) THEN score WHEN odds_based < 1e-300 THEN 0 ELSE odds_based END AS probability,
        isfinite(score) IS NOT TRUE AS from_margin, (probability >= 0.5)::BIGINT AS predicted
    FROM (SELECT *, 1 / (1 + exp(least(-margin, 700))) AS odds_based FROM model_scores)
    WHERE isfinite(score) OR isfinite(margin)"""


def calibrated_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each model's isotonic calibration from score to observed rate, and return its bands."""
    return calibrate_logged_scores(
        read_input(spark, data_dir, "model_scores"), create_scratch_folder(spark)
    )
