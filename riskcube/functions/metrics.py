"""Column expressions that convert scores to predictions and confusion matrix counts to classification metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskcube.functions.sql import double, quoted

DEFAULT_THRESHOLD = 0.5

# Numerator and denominator of each metric. Precision, recall and F1 treat class 1 as positive.
CONFUSION_RATIOS = {
    "accuracy": ("tp + tn", "tp + tn + fp + fn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
    "pred_positive_rate": ("tp + fp", "tp + tn + fp + fn"),
    "tpr": ("tp", "tp + fn"),
    "fpr": ("fp", "fp + tn"),
}


def confusion_metrics(*metric_names: str) -> list[Column]:
    """Compute the given metrics from the tn, fp, fn and tp columns; 0 when the denominator is 0."""
    ratios = [(name, *CONFUSION_RATIOS[name]) for name in metric_names]
    return [
        F.expr(f"coalesce(try_divide({numer}, {denom}), 0D) AS {name}")
        for name, numer, denom in ratios
    ]


def sigmoid(margin_col: str) -> Column:
    """Convert log-odds to a probability. Extreme margins saturate at 0 or 1."""
    return F.expr(f"1D / (1D + exp(-{quoted(margin_col)}))")


def predict_at_threshold(
    score_col: str, threshold: float = DEFAULT_THRESHOLD
) -> Column:
    """Return 1 if the score is at or above ``threshold``, else 0."""
    return F.expr(f"bigint({quoted(score_col)} >= {double(threshold)})")


def predict_class(probability_col: str) -> Column:
    """Return the model's default prediction: 1 only if the probability of class 1 is strictly above 0.5."""
    return F.expr(f"bigint({quoted(probability_col)} > 0.5D)")


def is_binary(label_col: str) -> Column:
    """Return whether a label is 0 or 1, and therefore usable for training or evaluation."""
    return F.expr(f"{quoted(label_col)} IN (0, 1)")
