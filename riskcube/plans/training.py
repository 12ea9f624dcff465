"""Training, persistence, evaluation and batch scoring of the two models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions.metrics import is_binary
from riskcube.functions.sql import text
from riskcube.ml.models import (
    MODEL_TYPES,
    TOP_FEATURES,
    RiskModel,
    load_models,
    save_models,
)
from riskcube.ml.thresholds import save_operating_points
from riskcube.operators.evaluation import (
    CONFUSION_CELLS,
    confusion_matrix,
    unpivot_metrics,
    precision_recall_points,
    roc_points,
    score_curve,
    score_summary,
    find_youden_points,
)
from riskcube.operators.star import stack
from riskcube.plans.splitting import MODEL_FEATURES, get_train_test_rows
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import LABEL
from riskcube.runtime import run_concurrently
from riskcube.sources.scratch import checkpoint
from riskcube.sources.storage import Folder

MODEL_GROUP_COLUMNS = ("model_name",)
ALL_MODEL_NAMES = tuple(MODEL_TYPES)

ModelOptions = Mapping[str, Mapping[str, Any]]


def fit_models(
    train_df: DataFrame,
    model_names: Sequence[str] = ALL_MODEL_NAMES,
    label: str = LABEL,
    options: ModelOptions | None = None,
) -> dict[str, RiskModel]:
    """Fit models concurrently. ``options`` maps each model name to keyword arguments for its ``fit``."""

    def fit_model(name: str) -> RiskModel:
        features = [feature for feature in MODEL_FEATURES[name] if feature != label]
        return MODEL_TYPES[name].fit(
            train_df, features, label=label, **(options or {}).get(name, {})
        )

    return dict(
        zip(
            model_names,
            run_concurrently(
                train_df.sparkSession,
                [partial(fit_model, name) for name in model_names],
            ),
        )
    )


def score_test_rows(
    models: Mapping[str, RiskModel], test_df: DataFrame, label: str = LABEL
) -> DataFrame:
    """Return model_name, label and probability for the labelled test rows that each model can score.

    The result is checkpointed, since Spark would otherwise rerun inference for every filter on probability.
    """
    labelled_df = test_df.filter(is_binary(label))
    scored_df = stack(
        model.score(model.scorable(labelled_df)).withColumn("model_name", F.lit(name))
        for name, model in models.items()
    )
    return checkpoint(scored_df.select("model_name", label, "probability"))


def compute_model_curves(
    models: Mapping[str, RiskModel], test_df: DataFrame, label: str = LABEL
) -> DataFrame:
    """Compute each model's :func:`score_curve` on the test set."""
    return score_curve(
        score_test_rows(models, test_df, label),
        "probability",
        label,
        MODEL_GROUP_COLUMNS,
    )


def summarize_models(models: Mapping[str, RiskModel], curves: DataFrame) -> DataFrame:
    """Return each model's :func:`score_summary` with train_rows and test_rows, even if it has no test rows."""
    values_sql = ", ".join(
        f"({text(name)}, {model.train_rows}L)" for name, model in models.items()
    )
    train_counts_df = curves.sparkSession.sql(
        f"SELECT * FROM VALUES {values_sql} AS models(model_name, train_rows)"
    )
    summary = train_counts_df.join(
        score_summary(curves, MODEL_GROUP_COLUMNS), "model_name", "left"
    )
    zero_fill_columns = [
        "positives",
        "negatives",
        *CONFUSION_CELLS,
        "accuracy",
        "precision",
        "recall",
        "f1",
    ]
    return summary.fillna(0, zero_fill_columns).withColumn(
        "test_rows", F.expr("positives + negatives")
    )


def train_models(
    split_df: DataFrame,
    models_folder: Folder,
    model_names: Sequence[str] = ALL_MODEL_NAMES,
    label: str = LABEL,
    options: ModelOptions | None = None,
) -> DataFrame:
    """Fit models on the training set, evaluate them and tune thresholds on the test set, and save the results.

    ``split_df`` must have a ``split`` column. The previous models stay available until the save completes.
    Returns the stored ``training_report``. Its metrics at the tuned threshold are slightly optimistic,
    since the threshold was selected on the same test set.
    """
    train_df, test_df = get_train_test_rows(split_df)
    models = fit_models(train_df, model_names, label, options)
    curves = compute_model_curves(models, test_df, label)
    operating_points = checkpoint(find_youden_points(curves, MODEL_GROUP_COLUMNS))
    report = (
        summarize_models(models, curves)
        .select(
            "model_name",
            "train_rows",
            "test_rows",
            "accuracy",
            "precision",
            "recall",
            "f1",
            "roc_auc",
        )
        .join(
            operating_points.select(
                "model_name", "threshold", "tpr", "fpr", "youden_j"
            ),
            "model_name",
            "left",
        )
    )
    artifact_writers = [
        lambda version: version.write_table("training_report", report),
        partial(save_operating_points, operating_points),
    ]
    return save_models(models, models_folder, *artifact_writers).read_table(
        "training_report", dict(report.dtypes)
    )


def evaluate_models(
    models: Mapping[str, RiskModel], test_df: DataFrame, out: Folder, label: str = LABEL
) -> dict[str, DataFrame]:
    """Evaluate both models on the test set, write the report tables and return them keyed by name."""
    curves = compute_model_curves(models, test_df, label)
    summary = out.write_table("summary", summarize_models(models, curves))
    tables = {
        "metrics": unpivot_metrics(summary, MODEL_GROUP_COLUMNS),
        "confusion_matrix": confusion_matrix(summary, MODEL_GROUP_COLUMNS),
        "roc_points": roc_points(curves, MODEL_GROUP_COLUMNS),
        "precision_recall_points": precision_recall_points(curves, MODEL_GROUP_COLUMNS),
        "top_features": models["rf"].importances(out.spark, TOP_FEATURES),
    }
    return {"summary": summary, **out.write_tables(tables)}


def compare_model_probabilities(
    left_models: Mapping[str, RiskModel],
    right_models: Mapping[str, RiskModel],
    df: DataFrame,
) -> DataFrame:
    """Return the maximum absolute probability difference (``largest_gap``) between two versions of each model."""
    return stack(
        right_models[name]
        .score(model.score(df, "_one"), "_other")
        .selectExpr(
            f"{text(name)} AS model_name",
            "coalesce(max(abs(_one - _other)), 0D) AS largest_gap",
        )
        for name, model in left_models.items()
    )


def score_warehouse(
    warehouse: Warehouse, models_folder: Folder, out: Folder
) -> DataFrame:
    """Score every patient with both saved models, then write and return the ``predictions`` table."""
    df = warehouse.flat()
    models = load_models(models_folder)
    for name, model in models.items():
        df = model.score(df, f"{name}_probability")
    columns = [
        warehouse.spec.id_column,
        warehouse.spec.label,
        *(f"{name}_probability" for name in models),
    ]
    return out.write_table("predictions", df.select(columns))
