"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd

from riskcube.presets import CORE_FEATURES, LABEL, MEASURES


def cube(rows: Sequence[tuple], min_support: int) -> list[tuple]:
    """Compute the labelled iceberg cube, treating the last value of each row as the measure."""
    cells = defaultdict(list)
    for *dim_values, measure in rows:
        for cell in itertools.product(
            *[(None if value is None else str(value), "ALL") for value in dim_values]
        ):
            cells[cell].append(measure)
    result = []
    for cell, measures in cells.items():
        non_null = [measure for measure in measures if measure is not None]
        if len(measures) >= min_support:
            result.append(
                (
                    *cell,
                    len(measures),
                    float(sum(non_null)),
                    sum(non_null) / len(non_null) if non_null else None,
                )
            )
    return result


def roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs[~np.isnan(score_diffs)]).mean() + 1) / 2)


def youden_threshold(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]

    def scaled_youden_index(threshold: float) -> int:
        return (positives >= threshold).sum() * len(negatives) - (
            negatives >= threshold
        ).sum() * len(positives)

    return float(
        max(
            set(scores),
            key=lambda threshold: (scaled_youden_index(threshold), threshold),
        )
    )


def load_study_split(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Load the study's train and test sets, indexed by study_id, with NaN for all missing values."""
    df = (
        pd.read_parquet(f"{data_dir}/study_rows.parquet")
        .replace([np.inf, -np.inf], np.nan)
        .set_index("study_id")
    )
    return df[~df.holdout], df[df.holdout]


def usable(df: pd.DataFrame, required_columns: Sequence[str]) -> pd.DataFrame:
    return df[df[LABEL].isin([0, 1])].dropna(subset=list(required_columns))


class ReferenceLogisticRegression:
    """L2-regularised logistic regression, fitted with Newton's method."""

    def __init__(self, train: pd.DataFrame, balanced: bool = True):
        df = usable(train, CORE_FEATURES)
        self.means = df[list(MEASURES)].mean()
        self.deviations = df[list(MEASURES)].std(ddof=0)
        design = self._design(df)
        labels = df[LABEL].to_numpy(dtype=int)
        weights = (
            len(df) / (2 * np.bincount(labels)[labels])
            if balanced
            else np.ones(len(df))
        )
        penalty = np.diag([1.0] * len(CORE_FEATURES) + [0.0])
        self.coefficients = np.zeros(len(penalty))
        for _ in range(30):
            fitted = 1 / (1 + np.exp(-design @ self.coefficients))
            gradient = (
                design.T @ (weights * (fitted - labels)) + penalty @ self.coefficients
            )
            hessian = (design.T * (weights * fitted * (1 - fitted))) @ design + penalty
            self.coefficients -= np.linalg.solve(hessian, gradient)

    def _design(self, df: pd.DataFrame) -> np.ndarray:
        scaled = df.assign(
            **((df[list(MEASURES)] - self.means) / self.deviations), intercept=1.0
        )
        return scaled[[*CORE_FEATURES, "intercept"]].to_numpy(dtype=float)

    def probabilities(self, df: pd.DataFrame) -> pd.Series:
        return pd.Series(
            1 / (1 + np.exp(-self._design(df) @ self.coefficients)), df.index
        )
