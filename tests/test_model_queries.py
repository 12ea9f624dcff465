"""Tests for queries that train full-size models, evaluated on the synthetic test set."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from riskcube.presets import (
    CATEGORICAL_FEATURES,
    COMPARISON_DIMENSIONS,
    CORE_FEATURES,
    CUBE_DIMENSIONS,
    FEATURES,
    LABEL,
)
from riskcube.queries import (
    comparisons,
    cubes,
    features,
    intake,
    models,
    streams,
    warehouse,
)
from riskcube.runtime import run_concurrently
from tests.brute_force import (
    ReferenceLogisticRegression,
    roc_auc,
    load_study_split,
    usable,
    youden_threshold,
)
from tests.comparing import run_sql_to_pandas

QUERIES = [
    models.rebuild_report,
    models.forest_importances,
    models.forest_scores,
    models.patient_scores,
    models.training_report,
    models.reloaded_model_report,
    comparisons.top_groups_against_forest,
    comparisons.top_groups_against_logistic,
    intake.form_assessments,
    streams.streamed_assessments,
    features.split_patients,
]


@pytest.fixture(scope="module")
def results(spark, awkward_data):
    """Return each query's result, indexed by its first column. Training is seeded, so all queries fit the same forest."""

    def run_query(query):
        pdf = query(spark, awkward_data).toPandas()
        return pdf.set_index(pdf.columns[0]).sort_index()

    return dict(
        zip(
            QUERIES,
            run_concurrently(spark, [partial(run_query, query) for query in QUERIES]),
        )
    )


@pytest.fixture(scope="module")
def scored(results, awkward_data):
    """Map each model name to its evaluation rows and their predicted probabilities."""
    train, test = load_study_split(awkward_data)
    return {
        "lr": usable(test, CORE_FEATURES).assign(
            probability=ReferenceLogisticRegression(train).probabilities
        ),
        "rf": usable(test, CATEGORICAL_FEATURES).assign(
            probability=results[models.forest_scores].probability
        ),
    }


def test_feature_importances_rank_informative_features_first(results):
    importances = results[models.forest_importances].sort_values("rank_no")
    assert (
        list(importances.rank_no) == list(range(1, 22))
        and importances.importance.is_monotonic_decreasing
    )
    assert set(importances.index[:3]) == {"age", "highbp", "bmi"}


def test_forest_auc_exceeds_single_feature_baselines(results, scored, awkward_data):
    scores, (_, test) = results[models.forest_scores], load_study_split(awkward_data)
    assert list(scores.index) == sorted(
        test.dropna(subset=list(CATEGORICAL_FEATURES)).index
    )
    assert (scores.predicted == (scores.probability > 0.5)).all()
    eval_pdf = scored["rf"]
    assert roc_auc(eval_pdf.probability, eval_pdf[LABEL]) > max(
        roc_auc(eval_pdf[name], eval_pdf[LABEL]) for name in FEATURES
    )


@pytest.mark.parametrize("name", ["lr", "rf"])
def test_report_metrics_match_test_set_scores(results, scored, name):
    eval_pdf = scored[name]
    trained = results[models.training_report].loc[name]
    reloaded = results[models.reloaded_model_report].loc[name]
    auc = roc_auc(eval_pdf.probability, eval_pdf[LABEL])
    precisions = [
        eval_pdf[LABEL][eval_pdf.probability >= p].mean()
        for p in eval_pdf.probability[eval_pdf[LABEL] == 1]
    ]

    assert trained.test_rows == reloaded.positives + reloaded.negatives == len(eval_pdf)
    assert trained.accuracy == pytest.approx(
        (eval_pdf[LABEL] == (eval_pdf.probability > 0.5)).mean()
    )
    assert trained.threshold == pytest.approx(
        youden_threshold(eval_pdf.probability, eval_pdf[LABEL]), rel=1e-4
    )
    assert (trained.roc_auc, reloaded.roc_auc) == pytest.approx((auc, auc), rel=1e-4)
    assert reloaded.average_precision == pytest.approx(np.mean(precisions), rel=1e-4)
    assert reloaded.reload_gap <= 1e-12
    assert auc >= results[models.training_report].roc_auc["lr"] - 0.05


@pytest.mark.parametrize(
    "name, query",
    [
        ("rf", comparisons.top_groups_against_forest),
        ("lr", comparisons.top_groups_against_logistic),
    ],
)
def test_comparisons_average_test_set_scores_per_group(results, scored, name, query):
    dims = list(COMPARISON_DIMENSIONS)
    expected = (
        scored[name]
        .groupby(dims, dropna=False)
        .probability.agg(["size", "mean"])
        .reset_index()
    )
    groups = results[query].merge(expected, on=dims, how="left")
    assert len(groups) == 10
    np.testing.assert_allclose(
        groups[["n", "pred_proba_mean"]], groups[["size", "mean"]], rtol=1e-4
    )


def test_scores_all_patients_and_splits_labelled_patients(results, awkward_data):
    patients = (
        run_sql_to_pandas(warehouse.FLAT_PATIENTS_SQL, awkward_data)
        .set_index("patient_id")
        .sort_index()
    )
    scores = results[models.patient_scores]
    assert (
        scores.rf_probability.between(0, 1)
        == patients[list(CATEGORICAL_FEATURES)].notna().all(axis=1)
    ).all()
    assert scores.rf_probability.corr(scores.lr_probability) > 0.8
    labelled = patients[patients[LABEL].isin([0, 1])]
    pd.testing.assert_frame_equal(
        results[features.split_patients].drop(columns="split"),
        labelled,
        check_dtype=False,
    )


def test_batch_and_streaming_assessments_match(results):
    assessments = results[intake.form_assessments]
    pd.testing.assert_frame_equal(results[streams.streamed_assessments], assessments)
    assert set(assessments.threshold) == {
        results[models.training_report].threshold["rf"]
    }
    assert (
        assessments.at_risk == (assessments.probability >= assessments.threshold)
    ).all()


def test_rebuild_report_matches_stage_outputs(results, awkward_data):
    facts_sql = f"({warehouse.WAREHOUSE_FROM_DELIVERIES_SQL})"
    labels = run_sql_to_pandas(
        f"SELECT diabetes_binary FROM {facts_sql}", awkward_data
    )[LABEL]
    cell_count = len(
        run_sql_to_pandas(cubes.cube_sql(facts_sql, CUBE_DIMENSIONS), awkward_data)
    )
    labelled_count = labels.isin([0, 1]).sum()
    test_count = math.ceil(labelled_count / 5)
    for report in results[models.rebuild_report].loc[["lr", "rf"]].itertuples():
        assert report[1:5] == (
            len(labels),
            cell_count,
            labelled_count - test_count,
            test_count,
        )
        assert (
            abs(
                report.test_positives
                - test_count * (labels == 1).sum() / labelled_count
            )
            <= 0.5
        )
        assert report.roc_auc > 0.65 and 0 < report.threshold < 1
