"""Compare observed label rates with model predictions by group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions.metrics import DEFAULT_THRESHOLD, predict_at_threshold
from riskcube.functions.sql import quoted
from riskcube.operators.cube import MinSupport, label_cells, roll_up
from riskcube.operators.evaluation import filter_evaluable_rows
from riskcube.schema import require_columns


def _aggregate_totals(
    df: DataFrame, score: str, label: str, by: Sequence[str], threshold: float
) -> DataFrame:
    """Aggregate the additive per-group totals used to compute the rates."""
    require_columns(df.columns, by)
    return (
        filter_evaluable_rows(df, score, label)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS support"),
            F.expr(f"sum({quoted(label)}) AS _positives"),
            F.expr(f"sum({quoted(score)}) AS _scores"),
            F.sum(predict_at_threshold(score, threshold)).alias("_flagged"),
        )
    )


def _compute_rates(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    return totals.selectExpr(
        *map(quoted, by),
        "support AS n",
        "_positives / support AS actual_rate",
        "_scores / support AS pred_proba_mean",
        "_flagged / support AS pred_label_rate",
    )


def prediction_stats(
    df: DataFrame,
    score: str,
    label: str,
    by: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each group's scored row count ``n``, mean label, mean score and fraction at or above the threshold."""
    return _compute_rates(_aggregate_totals(df, score, label, by, threshold), by)


def prediction_cube(
    df: DataFrame,
    score: str,
    label: str,
    dims: Sequence[str],
    min_support: MinSupport | int,
    within: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute :func:`prediction_stats` for every cube cell that meets the minimum support.

    ``within`` columns are never rolled up.
    """
    by = [*within, *dims]
    cells = roll_up(
        _aggregate_totals(df, score, label, by, threshold), dims, min_support, within
    )
    return _compute_rates(label_cells(cells, dims), by)
