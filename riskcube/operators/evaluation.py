"""Exact evaluation of scores against a binary label, computed per ``by`` group.

Rows without a finite score or a label of 0 or 1 are ignored. Scores are never binned or rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskcube.functions.metrics import (
    DEFAULT_THRESHOLD,
    confusion_metrics,
    is_binary,
    predict_class,
    predict_at_threshold,
    sigmoid,
)
from riskcube.functions.numbers import finite, zero_small_values
from riskcube.functions.sql import double, quoted
from riskcube.operators.ordering import with_running_totals
from riskcube.schema import require_columns

HEADLINE_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
MIN_PROBABILITY = 1e-300

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def filter_evaluable_rows(df: DataFrame, score: str, label: str) -> DataFrame:
    """Keep rows that have a finite score and a label of 0 or 1."""
    require_columns(df.columns, [score, label])
    return (
        df.filter(is_binary(label))
        .withColumn(score, finite(score))
        .filter(f"{quoted(score)} IS NOT NULL")
    )


def with_predictions(
    df: DataFrame, score: str, margin: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add probability, from_margin and predicted columns.

    A missing score falls back to the sigmoid of the margin. Rows with neither are dropped.
    """
    require_columns(df.columns, [score, margin])
    return (
        df.withColumns({"_score": finite(score), "_margin": finite(margin)})
        .filter("coalesce(_score, _margin) IS NOT NULL")
        .withColumn("_margin", sigmoid("_margin"))
        .withColumn(
            "probability",
            F.coalesce("_score", zero_small_values("_margin", MIN_PROBABILITY)),
        )
        .withColumns(
            {
                "from_margin": F.expr("_score IS NULL"),
                "predicted": predict_at_threshold("probability", threshold),
            }
        )
        .drop("_score", "_margin")
    )


def confusion_counts(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Count tn, fp, fn and tp using the model's decision rule (score > 0.5). Supports streaming DataFrames."""
    count_exprs = [
        F.expr(
            f"count_if({quoted(label)} = {actual} AND _predicted = {predicted}) AS {cell}"
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return (
        filter_evaluable_rows(df, score, label)
        .withColumn("_predicted", predict_class(score))
        .groupBy(*by)
        .agg(*count_exprs)
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, with actual, predicted and row_count."""
    stack_args = ", ".join(
        f"{actual}L, {predicted}L, {cell}"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts.select(
        *by, F.expr(f"stack(4, {stack_args}) AS (actual, predicted, row_count)")
    )


def score_curve(df: DataFrame, score: str, label: str, by: Sequence[str]) -> DataFrame:
    """Compute class counts per distinct score, the basis for all curves and ranking metrics.

    Returns the score as ``threshold``; ``pos`` and ``neg``, the class counts at that score; ``tp``
    and ``fp``, the class counts at or above it; and the group totals ``positives`` and ``negatives``.
    """
    counts = (
        filter_evaluable_rows(df, score, label)
        .groupBy(*by, F.expr(f"{quoted(score)} AS threshold"))
        .agg(
            F.expr(f"count_if({quoted(label)} = 1) AS pos"),
            F.expr(f"count_if({quoted(label)} = 0) AS neg"),
        )
    )
    curve = with_running_totals(
        counts, [F.desc("threshold")], {"tp": "pos", "fp": "neg"}, by
    )
    return curve.withColumnsRenamed({"tp_total": "positives", "fp_total": "negatives"})


def score_summary(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate a :func:`score_curve` into one row of confusion counts and metrics per group.

    roc_auc gives tied pairs half credit. roc_auc and average_precision are null for single-class groups.
    """
    pair_count_sql = "(double(sum(pos)) * sum(neg))"
    agg_exprs = {
        "positives": "sum(pos)",
        "negatives": "sum(neg)",
        "tn": "sum(neg * (1 - _predicted))",
        "fp": "sum(neg * _predicted)",
        "fn": "sum(pos * (1 - _predicted))",
        "tp": "sum(pos * _predicted)",
        "mean_score": "sum(threshold * (pos + neg)) / sum(pos + neg)",
        "roc_auc": f"try_divide(sum(neg * (tp - pos / 2)), {pair_count_sql})",
        "average_precision": f"if({pair_count_sql} > 0, try_divide(sum(pos * (tp / (tp + fp))), sum(pos)), NULL)",
    }
    return (
        curve.withColumn("_predicted", predict_class("threshold"))
        .groupBy(*by)
        .agg(*[F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()])
        .select("*", *confusion_metrics("accuracy", "precision", "recall", "f1"))
    )


def unpivot_metrics(
    summary: DataFrame, by: Sequence[str], metrics: Sequence[str] = HEADLINE_METRICS
) -> DataFrame:
    """Unpivot a :func:`score_summary` into one row per group and metric."""
    return summary.unpivot(list(by), list(metrics), "metric", "metric_value")


def _with_origin(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each curve's origin: the threshold above all scores, where no row is predicted positive."""
    point_sql = "struct(threshold, tp, fp)"
    origin_sql = "struct(double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    points_sql = f"inline(if(tp + fp = pos + neg, array({origin_sql}, {point_sql}), array({point_sql})))"
    return curve.selectExpr(*map(quoted, by), "positives", "negatives", points_sql)


def roc_points(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return all ROC curve points for each group that has both classes."""
    return _with_origin(curve.filter("positives > 0 AND negatives > 0"), by).selectExpr(
        *map(quoted, by),
        "threshold",
        "tp",
        "fp",
        "tp / positives AS tpr",
        "fp / negatives AS fpr",
    )


def precision_recall_points(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return all precision-recall curve points for each group that has positives."""
    return _with_origin(curve.filter("positives > 0"), by).selectExpr(
        *map(quoted, by),
        "threshold",
        "tp + fp AS flagged",
        "coalesce(try_divide(tp, tp + fp), 1D) AS precision",
        "tp / positives AS recall",
    )


def downsample_roc(
    points: DataFrame, by: Sequence[str], num_segments: int = 240
) -> DataFrame:
    """Downsample :func:`roc_points` to at most 2 * num_segments + 1 numbered points, with their trapezoidal AUC.

    The curve is split into equal-width segments of tpr + fpr, keeping the first and last point of each.
    The result is within 1 / num_segments of the full curve, and its area within 1 / (2 * num_segments).
    """
    point_sql = "struct(threshold, tpr, fpr)"
    sort_key_sql = "tp + fp"
    endpoints = (
        points.groupBy(*by, F.expr(f"floor((tpr + fpr) * {num_segments} / 2)"))
        .agg(
            F.expr(
                f"array_distinct(array(min_by({point_sql}, {sort_key_sql}), max_by({point_sql}, {sort_key_sql}))) AS _ends"
            )
        )
        .select(*by, F.inline("_ends"))
    )
    window = Window.partitionBy(*by).orderBy(F.desc_nulls_first("threshold"))
    trapezoid_area = (
        (F.col("fpr") - F.lag("fpr").over(window))
        * (F.col("tpr") + F.lag("tpr").over(window))
        / 2
    )
    point_no = (F.row_number().over(window) - 1).cast("bigint")
    numbered_points = endpoints.withColumns(
        {"point_no": point_no, "_trapezoid": trapezoid_area}
    )
    area = F.sum("_trapezoid").over(Window.partitionBy(*by))
    return numbered_points.select(
        *by, "point_no", "threshold", "tpr", "fpr", area.alias("area")
    )


def find_youden_points(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the operating point that maximises Youden's J (tpr - fpr) for each group that has both classes.

    Candidates are compared with exact arithmetic, and ties go to the highest threshold. If none beats
    chance, no row is predicted positive: the threshold is null and the metrics are 0.
    """
    scaled_j_sql = "tp::decimal(18) * negatives::decimal(18) - fp::decimal(18) * positives::decimal(18)"
    best_counts = (
        curve.filter("positives > 0 AND negatives > 0")
        .groupBy(*by, "positives", "negatives")
        .agg(
            F.expr(
                f"max(struct({scaled_j_sql} AS gain, threshold, tp, fp)) FILTER (WHERE {scaled_j_sql} > 0) AS _best"
            )
        )
        .selectExpr(
            "*",
            "_best.threshold",
            "coalesce(_best.tp, 0) AS tp",
            "coalesce(_best.fp, 0) AS fp",
        )
        .selectExpr("*", "positives - tp AS fn", "negatives - fp AS tn")
    )
    metrics = confusion_metrics(
        "precision", "recall", "f1", "pred_positive_rate", "tpr", "fpr"
    )
    points = best_counts.select(
        *by, F.expr("'youden_j' AS criterion"), "threshold", *metrics
    )
    return points.withColumn("youden_j", F.expr("tpr - fpr"))


def find_best_f1_points(
    df: DataFrame,
    score: str,
    label: str,
    by: Sequence[str],
    min_threshold: float = 0.05,
    max_threshold: float = 0.95,
    num_thresholds: int = 91,
) -> DataFrame:
    """Grid-search evenly spaced thresholds for the best F1 score. Ties go to the lowest threshold.

    Rows are bucketed by the highest threshold they meet, so a single pass evaluates the whole grid.
    """
    if num_thresholds < 2 or min_threshold >= max_threshold:
        raise ValueError(
            "The grid needs two or more candidates, from a lower to a higher threshold"
        )
    last_index = num_thresholds - 1
    step = double((max_threshold - min_threshold) / (num_thresholds - 1))

    def threshold_sql(index: str) -> str:
        return f"{double(min_threshold)} + {index} * {step}"

    nearest_index = f"least(greatest(rint(({quoted(score)} - {double(min_threshold)}) / {step}), 0D), {last_index}D)"
    counts = (
        filter_evaluable_rows(df, score, label)
        .groupBy(
            *by,
            F.expr(
                f"bigint({nearest_index}) - int({quoted(score)} < {threshold_sql(nearest_index)}) AS _reached"
            ),
        )
        .agg(
            F.expr(f"count_if({quoted(label)} = 1) AS pos"),
            F.expr(f"count_if({quoted(label)} = 0) AS neg"),
        )
    )
    confusion_exprs = [
        F.expr(
            f"sum(if(int(_reached >= grid_no) = {predicted}, {'pos' if actual else 'neg'}, 0)) AS {cell}"
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    grid = (
        counts.selectExpr("*", f"explode(sequence(0L, {last_index}L)) AS grid_no")
        .groupBy(*by, "grid_no")
        .agg(*confusion_exprs)
    )
    metrics = confusion_metrics("precision", "recall", "f1", "pred_positive_rate")
    point = F.struct(
        "grid_no", F.expr(threshold_sql("grid_no")).alias("threshold"), *metrics
    )
    candidate_points = grid.select(*by, point.alias("_point"))
    best_points = candidate_points.groupBy(*by).agg(
        F.expr("max_by(_point, struct(_point.f1, -_point.grid_no)) AS _point")
    )
    return best_points.select(*by, "_point.*")
