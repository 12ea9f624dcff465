import shutil
from contextlib import contextmanager
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from riskcube.ml.forest import class_quotas, downsample_by_class, partition_examples
from riskcube.ml.models import (
    ForestModel,
    LogisticModel,
    load_models,
    find_latest_version,
)
from riskcube.ml.preparation import ClippingImputer, Standardizer
from riskcube.ml.thresholds import read_threshold
from riskcube.operators.intake import valid_forms, with_features
from riskcube.plans.comparison import compare_with_model
from riskcube.plans.intake import assess_forms
from riskcube.plans.splitting import get_train_test_rows
from riskcube.plans.training import (
    evaluate_models,
    compare_model_probabilities,
    score_warehouse,
    train_models,
)
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import (
    CATEGORICAL_FEATURES,
    COMPARISON_DIMENSIONS,
    CORE_FEATURES,
    FEATURES,
    LABEL,
)
from riskcube.queries import cubes, intake
from riskcube.queries.inputs import study
from riskcube.queries.models import (
    class_weight_effect,
    logistic_coefficients,
    logistic_scores,
)
from riskcube.sources.tables import read_input
from tests.brute_force import (
    ReferenceLogisticRegression,
    roc_auc,
    load_study_split,
    usable,
    youden_threshold,
)
from tests.comparing import assert_rows_equal, max_partition_size, collect_rows, run_sql
from tests.made_up import NAN, make_df


@pytest.fixture(scope="module")
def fitted(saved_models):
    return load_models(saved_models)


@pytest.fixture(scope="module")
def held_out(spark, awkward_data):
    return get_train_test_rows(study(spark, awkward_data))[1]


def test_preprocessing_uses_population_stddev_and_exact_median(spark, out):
    df = make_df(
        spark, "x double, same double", [(x, 0.1) for x in (1.0, 2.0, 3.0, 10.0, NAN)]
    )
    Standardizer.fit(df, df.columns).save(out)
    assert Standardizer.load(out).deviations == {
        "x": pytest.approx(12.5**0.5),
        "same": 1.0,
    }
    ClippingImputer.fit(df, ["x"]).save(out)
    assert_rows_equal(
        ClippingImputer.load(out).apply(df).select("x"),
        zip([1.04, 2.0, 3.0, 9.72, 2.5]),
    )


@pytest.mark.parametrize("preparation", [Standardizer, ClippingImputer])
def test_fit_rejects_column_without_training_values(spark, preparation):
    with pytest.raises(ValueError, match="No training values to fit for: x"):
        preparation.fit(make_df(spark, "x double, y double", [(NAN, 1.0)]), ["x", "y"])


def test_allow_empty_scales_empty_column_to_null(spark):
    df = make_df(spark, "x double, y double", [(NAN, 1.0), (None, 3.0)])
    assert_rows_equal(
        Standardizer.fit(df, ["x", "y"], allow_empty=True).apply(df),
        [(None, -1.0), (None, 1.0)],
    )


@pytest.mark.parametrize("model", [LogisticModel, ForestModel])
def test_training_requires_both_classes(held_out, model):
    with pytest.raises(ValueError, match="both classes"):
        model.fit(held_out.where(f"{LABEL} != 1"))


def test_logistic_coefficients_and_scores_match_reference(spark, awkward_data):
    train, test = load_study_split(awkward_data)
    reference_model = ReferenceLogisticRegression(train)
    coefficients = dict(collect_rows(logistic_coefficients(spark, awkward_data)))
    assert coefficients == pytest.approx(
        dict(zip([*CORE_FEATURES, "intercept"], reference_model.coefficients)), abs=1e-5
    )

    scores = (
        logistic_scores(spark, awkward_data)
        .toPandas()
        .set_index("study_id")
        .sort_index()
    )
    expected = reference_model.probabilities(test).dropna().sort_index()
    assert list(scores.index) == list(expected.index)
    np.testing.assert_allclose(scores.probability, expected, rtol=1e-4)
    assert (scores.predicted == (scores.probability >= 0.5)).all()


def test_class_weights_trade_precision_for_recall(spark, awkward_data):
    train, test = load_study_split(awkward_data)
    eval_pdf = usable(test, CORE_FEATURES)
    metrics = class_weight_effect(spark, awkward_data).toPandas().set_index("weighting")
    for weighting, actual in metrics.iterrows():
        reference_scores = ReferenceLogisticRegression(
            train, balanced=weighting == "balanced"
        ).probabilities(eval_pdf)
        expected = (
            len(eval_pdf),
            reference_scores.mean(),
            roc_auc(reference_scores, eval_pdf[LABEL]),
        )
        assert (
            actual.test_rows,
            actual.mean_probability,
            actual.roc_auc,
        ) == pytest.approx(expected, rel=1e-4)
    assert (
        metrics.recall["balanced"] > metrics.recall["none"]
        and metrics.precision["balanced"] < metrics.precision["none"]
    )


def test_forest_ranks_informative_features_first_and_beats_single_feature_auc(
    spark, fitted, held_out
):
    importances = fitted["rf"].importances(spark).toPandas().set_index("feature")
    assert set(importances.index[importances.rank_no <= 3]) == {"age", "highbp", "bmi"}
    assert (
        importances.importance.sum() == pytest.approx(1)
        and importances.importance["cholcheck"] == 0
    )

    scored = fitted["rf"].score(held_out).toPandas()
    assert (
        scored.probability.isna()
        == scored[list(CATEGORICAL_FEATURES)].isna().any(axis=1)
    ).all()
    eval_pdf = usable(scored, CATEGORICAL_FEATURES)
    assert roc_auc(eval_pdf.probability, eval_pdf[LABEL]) > max(
        roc_auc(eval_pdf[name], eval_pdf[LABEL]) for name in FEATURES
    )


def test_training_rows_are_partitioned_evenly_despite_duplicates(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, -1, id) AS x")
    partitioned_df = partition_examples(df.groupBy("x").count(), 9000, trees=100_000)
    assert_rows_equal(partitioned_df, collect_rows(df))
    assert max_partition_size(partitioned_df) < 2000


def test_forest_is_unchanged_by_repartitioning_and_reloading(held_out, out):
    first, second = (
        ForestModel.fit(df, trees=5, max_depth=3)
        for df in (held_out, held_out.repartition(5))
    )
    second.save(out)
    reloaded = ForestModel.load(out)
    assert collect_rows(
        compare_model_probabilities({"rf": first}, {"rf": reloaded}, held_out)
    ) == [("rf", 0.0)]
    assert len(reloaded.classifier.trees) == 5
    assert len((find_latest_version(out, "rf") / "rf").read_json("top_features")) == 15


@contextmanager
def cluster_of(spark, cores):
    conf = spark.sparkContext._jsc.sc().conf()
    conf.set("spark.default.parallelism", str(cores))
    try:
        assert spark.sparkContext.defaultParallelism == cores
        yield
    finally:
        conf.remove("spark.default.parallelism")


def test_downsampled_forest_is_independent_of_parallelism_and_scores_all_rows(
    spark, awkward_data, fitted, held_out, out
):
    options = {"rf": {"trees": 40, "max_training_rows": fitted["rf"].train_rows // 2}}
    run_results = []
    for cores in (2, 11):
        with cluster_of(spark, cores):
            train_models(
                study(spark, awkward_data).repartition(cores),
                out,
                ["rf"],
                options=options,
            )
            forest = ForestModel.load(out)
            scored = forest.score(held_out).toPandas().sort_values("study_id")
        run_results.append(
            (
                list(scored.probability.dropna()),
                forest.ranked_features(),
                read_threshold(out, "rf"),
            )
        )
    assert run_results[0] == run_results[1]

    assert (forest.train_rows, forest.preparation) == (
        fitted["rf"].train_rows,
        fitted["rf"].preparation,
    )
    importances = dict(forest.ranked_features())
    assert (
        sum(importances.values()) == pytest.approx(1) and importances["cholcheck"] == 0
    )
    assert set(list(importances)[:5]) >= {"age", "highbp", "bmi"}
    assert (
        scored.probability.isna()
        == scored[list(CATEGORICAL_FEATURES)].isna().any(axis=1)
    ).all()
    eval_pdf = usable(scored, CATEGORICAL_FEATURES)
    assert roc_auc(eval_pdf.probability, eval_pdf[LABEL]) > max(
        roc_auc(eval_pdf[name], eval_pdf[LABEL]) for name in FEATURES
    )


def test_downsampling_preserves_minority_class_and_total_class_weights(spark):
    assert class_quotas({0: 99_000, 1: 1000}, 10_000) == {0: 9000, 1: 1000}
    df = spark.range(100_000).selectExpr(
        "if(id % 3 = 0, 0, id) _values", "int(id < 1000) _label", "1D _weight"
    )
    sampled = downsample_by_class(
        df.groupBy(df.columns).count(), {0: 9000 / 99_000, 1: 1}, seed=1
    ).toPandas()
    assert list(sampled.groupby("_label")["count"].sum()) == pytest.approx(
        [9000, 1000], rel=0.03
    )
    weights = (sampled["count"] * sampled["_weight"]).groupby(sampled["_label"]).sum()
    assert list(weights) == pytest.approx([99_000, 1000], rel=0.03)


@pytest.mark.parametrize(
    "part", ["lr", "scaling.json", "filling.json", "classifier", "_manifest.json"]
)
def test_load_fails_on_missing_artifact(saved_models, out, part):
    shutil.copytree(
        saved_models.path, (out / "models").path, ignore=shutil.ignore_patterns(part)
    )
    with pytest.raises(FileNotFoundError):
        load_models(out / "models")


def test_failed_fit_or_save_preserves_existing_models_and_thresholds(
    spark, saved_models, awkward_data, out, monkeypatch
):
    models_dir = out / "models"
    study_df = study(spark, awkward_data)
    shutil.copytree(saved_models.path, models_dir.path)
    with pytest.raises(ValueError, match="both classes"):
        train_models(study_df.where(f"{LABEL} = 0"), models_dir, ["lr"])
    assert LogisticModel.load(models_dir).train_rows > 0

    def read_state():
        return (
            LogisticModel.load(models_dir).train_rows,
            read_threshold(models_dir, "lr"),
            read_threshold(models_dir, "rf"),
        )

    initial_state = read_state()
    subset_df = study_df.where("age < 13")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Standardizer, "save", Mock(side_effect=InterruptedError))
        train_models(subset_df, models_dir, ["lr"])
    assert read_state() == initial_state

    train_models(subset_df, models_dir, ["lr"])
    assert [
        current == initial for current, initial in zip(read_state(), initial_state)
    ] == [False, False, True]


def test_reports_and_thresholds_match_model_scores(
    saved_models, fitted, held_out, awkward_data, out
):
    train, _ = load_study_split(awkward_data)
    report = (
        find_latest_version(saved_models, "rf")
        .read_table("training_report")
        .toPandas()
        .set_index("model_name")
    )
    tables = {
        name: df.toPandas()
        for name, df in evaluate_models(fitted, held_out, out).items()
    }
    for name, model in fitted.items():
        eval_pdf = usable(model.score(held_out).toPandas(), model.required)
        auc = roc_auc(eval_pdf.probability, eval_pdf[LABEL])
        threshold = youden_threshold(eval_pdf.probability, eval_pdf[LABEL])
        assert (report.train_rows[name], report.test_rows[name]) == (
            len(usable(train, model.required)),
            len(eval_pdf),
        )
        assert report.threshold[name] == read_threshold(saved_models, name) == threshold

        summary = tables["summary"].set_index("model_name").loc[name]
        assert (report.roc_auc[name], summary.roc_auc) == pytest.approx((auc, auc))
        assert list(summary[["tn", "fp", "fn", "tp"]]) == list(
            pd.crosstab(eval_pdf[LABEL], eval_pdf.probability > 0.5).stack()
        )
        for curve in ("roc_points", "precision_recall_points"):
            assert (
                tables[curve].model_name == name
            ).sum() == eval_pdf.probability.nunique() + 1
    assert (
        len(tables["metrics"]),
        len(tables["confusion_matrix"]),
        len(tables["top_features"]),
    ) == (10, 8, 15)


def test_warehouse_scores_are_null_exactly_where_features_are_missing(
    spark, saved_models, awkward_data, out
):
    warehouse = Warehouse.at(spark, awkward_data)
    patients = warehouse.flat().toPandas().set_index("patient_id").sort_index()
    scores = (
        score_warehouse(warehouse, saved_models, out)
        .toPandas()
        .set_index("patient_id")
        .sort_index()
    )
    expected = ReferenceLogisticRegression(
        load_study_split(awkward_data)[0]
    ).probabilities(patients)
    np.testing.assert_allclose(scores.lr_probability, expected, rtol=1e-4)
    assert (
        scores.rf_probability.isna()
        == patients[list(CATEGORICAL_FEATURES)].isna().any(axis=1)
    ).all()


def test_top_groups_are_compared_with_matching_test_rows(
    spark, saved_models, held_out, awkward_data, out, tmp_path
):
    comparison = compare_with_model(
        Warehouse.at(spark, awkward_data),
        held_out,
        saved_models,
        out,
        "lr",
        threshold=0.4,
    )
    assert_rows_equal(
        comparison.select(comparison.columns[:7]),
        run_sql(cubes.TOP_GROUPS_SQL, awkward_data)[1],
    )

    train, test = load_study_split(awkward_data)
    eval_pdf = usable(test, CORE_FEATURES)
    reference_model = ReferenceLogisticRegression(train)
    groups = comparison.collect()
    for group in groups:
        group_pdf = eval_pdf[
            (eval_pdf[list(COMPARISON_DIMENSIONS)] == list(group[1:5])).all(axis=1)
        ]
        scores = reference_model.probabilities(group_pdf)
        expected = (
            len(group_pdf),
            group_pdf[LABEL].mean(),
            scores.mean(),
            (scores >= 0.4).mean(),
        )
        assert group[7:] == (
            pytest.approx(expected, rel=1e-4) if len(group_pdf) else (None,) * 4
        )
    assert any(group.n for group in groups)
    written = pd.concat(
        map(pd.read_csv, sorted((tmp_path / "comparison_lr.csv").glob("*.csv")))
    )
    assert list(written.rank_no) == list(range(1, 11))


def test_assessments_combine_forest_scores_threshold_and_rules(
    spark, saved_models, fitted, awkward_data, out
):
    forms = read_input(spark, awkward_data, "intake_forms")
    assessments = assess_forms(forms, saved_models, out)
    threshold = read_threshold(saved_models, "rf")
    scores = collect_rows(
        fitted["rf"]
        .score(with_features(valid_forms(forms)))
        .select("form_id", "bmi", "probability")
    )
    decisions = assessments.select(
        "form_id", "bmi", "probability", "threshold", "at_risk"
    )
    assert_rows_equal(
        decisions, [(*row, threshold, row[-1] >= threshold) for row in scores]
    )

    factors_sql = f"SELECT form_id, bmi, risk_factors, protective_factors FROM ({intake.FORM_FINDINGS_SQL})"
    columns, expected = run_sql(
        f"{factors_sql} JOIN ({intake.FORM_FEATURES_SQL}) USING (form_id)", awkward_data
    )
    assert_rows_equal(assessments.select(columns), expected)
    assert out.read_table("rejected_forms").count() == 600 - len(scores)
