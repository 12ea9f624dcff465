"""Queries that train, apply and evaluate the two models. Each fits the models it needs on the study's training set."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcube.functions.metrics import predict_class, predict_at_threshold
from riskcube.ml.models import (
    ForestModel,
    LogisticModel,
    RiskModel,
    load_models,
    save_models,
)
from riskcube.operators.evaluation import CONFUSION_CELLS
from riskcube.plans.rebuild import RebuildPipeline
from riskcube.plans.splitting import get_train_test_rows
from riskcube.plans.training import (
    evaluate_models,
    fit_models,
    compute_model_curves,
    summarize_models,
    compare_model_probabilities,
    score_warehouse,
    train_models,
)
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import LABEL
from riskcube.queries.deliveries import archived_deliveries
from riskcube.queries.inputs import study
from riskcube.runtime import run_concurrently
from riskcube.sources.scratch import create_scratch_folder
from riskcube.sources.storage import Folder


class SavedModels(NamedTuple):
    """The fitted models, the scratch folder they were saved to, and the study's test set."""

    fitted: dict[str, RiskModel]
    folder: Folder
    test: DataFrame


def fit_and_save(spark: SparkSession, data_dir: str, *model_names: str) -> SavedModels:
    """Fit the named models on the study's training set and save them."""
    train_df, test_df = get_train_test_rows(study(spark, data_dir))
    saved_models = SavedModels(
        fit_models(train_df, model_names), create_scratch_folder(spark), test_df
    )
    save_models(saved_models.fitted, saved_models.folder)
    return saved_models


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the class-balanced logistic baseline, and return its coefficients."""
    return fit_and_save(spark, data_dir, "lr").fitted["lr"].coefficients(spark)


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the reloaded logistic model, predicting 1 when the probability is at least 0.5."""
    saved_models = fit_and_save(spark, data_dir, "lr")
    model = LogisticModel.load(saved_models.folder)
    scored_df = model.score(model.scorable(saved_models.test))
    return scored_df.select(
        "study_id",
        "probability",
        predict_at_threshold("probability").alias("predicted"),
    )


def class_weight_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model with and without class weights, and compare the two on the test set."""
    train_df, test_df = get_train_test_rows(study(spark, data_dir))
    fit_tasks = [
        partial(LogisticModel.fit, train_df, balanced=balanced)
        for balanced in (True, False)
    ]
    fitted_models = dict(zip(("balanced", "none"), run_concurrently(spark, fit_tasks)))
    return summarize_models(
        fitted_models, compute_model_curves(fitted_models, test_df)
    ).selectExpr(
        "model_name AS weighting",
        "test_rows",
        "mean_score AS mean_probability",
        "roc_auc",
        "precision",
        "recall",
    )


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the class-balanced random forest, and return its features ranked by importance."""
    return fit_and_save(spark, data_dir, "rf").fitted["rf"].importances(spark)


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the reloaded random forest, applying its saved imputation and clipping first."""
    saved_models = fit_and_save(spark, data_dir, "rf")
    model = ForestModel.load(saved_models.folder)
    scored_df = model.score(model.scorable(saved_models.test))
    return scored_df.select(
        "study_id",
        LABEL,
        "probability",
        predict_class("probability").alias("predicted"),
    )


def patient_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every warehouse patient with both saved models, write the probabilities, and read them back."""
    model_folder = fit_and_save(spark, data_dir, "lr", "rf").folder
    return score_warehouse(
        Warehouse.at(spark, data_dir), model_folder, create_scratch_folder(spark)
    )


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate both models, and tune and store a decision threshold for each."""
    return train_models(
        study(spark, data_dir), create_scratch_folder(spark)
    ).withColumnRenamed("model_name", "model")


def reloaded_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full evaluation of both reloaded models; return its summary and the max score change after reload."""
    fitted_models, model_folder, test_df = fit_and_save(spark, data_dir, "lr", "rf")
    reloaded_models = load_models(model_folder)
    summary_df = evaluate_models(
        reloaded_models, test_df, create_scratch_folder(spark)
    )["summary"]
    return summary_df.join(
        compare_model_probabilities(fitted_models, reloaded_models, test_df),
        "model_name",
    ).select(
        F.col("model_name").alias("model"),
        "positives",
        "negatives",
        *CONFUSION_CELLS,
        "roc_auc",
        "average_precision",
        F.col("largest_gap").alias("reload_gap"),
    )


def rebuild_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse, cube, split and models from the delivered files, and summarise each stage's output."""
    pipeline = RebuildPipeline(
        archived_deliveries(spark, data_dir), create_scratch_folder(spark)
    )
    pipeline.run()
    return pipeline.summary()
