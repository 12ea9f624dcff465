import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskcube.ml.preparation import ClippingImputer, Standardizer
from riskcube.operators.classes import (
    with_class_weights,
    class_balance,
    holdout_quotas,
    stratified_split,
)
from riskcube.plans.cleaning import CleaningConfig
from riskcube.plans.model_input import export_prepared_files, prepare_survey
from riskcube.plans.splitting import (
    export_model_files,
    read_splits,
    split_warehouse,
    get_train_test_rows,
)
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import (
    ANSWER_TYPES,
    CORE_FEATURES,
    FEATURES,
    HEALTH_STAR,
    LABEL,
    MEASURES,
    VECTOR_FEATURES,
)
from riskcube.queries.features import feature_vectors, prepared_forms, prepared_survey
from riskcube.queries.inputs import (
    FLAT_WAREHOUSE_SQL,
    TYPED_SURVEY_SQL,
    clip_measures_sql,
    study,
)
from riskcube.schema import ColumnRoles
from tests.comparing import assert_rows_equal, collect_rows, run_sql_to_pandas, run_sql
from tests.made_up import make_df, write_table


def test_null_labels_count_as_class_and_single_class_has_unit_weight(spark):
    labels_df = make_df(spark, "y bigint", zip([1, 1, 2, None]))
    assert_rows_equal(
        class_balance(labels_df, "y"), [(1, 2, 0.5), (2, 1, 0.25), (None, 1, 0.25)]
    )
    assert_rows_equal(
        with_class_weights(labels_df.where("y = 1"), "y"), [(1, 1.0), (1, 1.0)]
    )


@settings(database=None, derandomize=True)
@given(st.lists(st.integers(1, 10**13), min_size=1, max_size=5))
def test_holdout_quotas_sum_to_test_size_and_are_proportional(class_counts):
    sizes = dict(enumerate(class_counts))
    total = sum(class_counts)
    quotas = holdout_quotas(sizes, 0.2)
    assert sum(quotas.values()) == (test_size := (total + 4) // 5)
    assert all(
        abs(quotas[label] * total - test_size * size) < total
        for label, size in sizes.items()
    )


def test_holdout_quotas_break_remainder_ties_by_lowest_label():
    assert holdout_quotas({1: 7, 0: 7}, 0.2) == {0: 2, 1: 1}
    assert holdout_quotas({0: 100}, 0.07) == {0: 7}


def test_stratified_split_is_exact_unbiased_and_independent_of_partitioning(spark):
    df = spark.range(200_001).selectExpr("id", "int(id % 8 = 0) AS y")

    def get_test_split(input_df, seed=42):
        return (
            stratified_split(input_df, "id", "y", seed=seed)
            .where("split = 'test'")
            .toPandas()
        )

    test_pdf = get_test_split(df)
    assert test_pdf.y.value_counts().to_dict() == {0: 35_001, 1: 5000}
    assert np.bincount(test_pdf.id // 20_001) == pytest.approx(4000, abs=250)
    assert set(get_test_split(df.repartition(3).sortWithinPartitions("y")).id) == set(
        test_pdf.id
    )
    assert len(set(get_test_split(df, seed=43).id) & set(test_pdf.id)) == pytest.approx(
        8000, abs=400
    )


@pytest.mark.parametrize(
    "key, label, share",
    [("id", "1", 1.0), ("id", "int(NULL)", 0.2), ("id", "id", 0.2), ("1", "1", 0.2)],
)
def test_stratified_split_rejects_invalid_inputs(spark, key, label, share):
    with pytest.raises(ValueError):
        stratified_split(
            spark.range(200).selectExpr(f"{key} AS key", f"{label} AS y"),
            "key",
            "y",
            share,
        )


def test_split_files_contain_exactly_the_labelled_patients(spark, awkward_data, out):
    with pytest.raises(FileNotFoundError, match="run the split job first"):
        read_splits(out)
    split_warehouse(Warehouse.at(spark, awkward_data), out)
    splits_df, target = read_splits(out)
    _, labelled = run_sql(
        f"FROM {FLAT_WAREHOUSE_SQL} WHERE diabetes_binary IN (0, 1)", awkward_data
    )
    assert_rows_equal(splits_df.drop("split"), labelled)
    assert target == LABEL and splits_df.where("split = 'test'").count() == math.ceil(
        len(labelled) / 5
    )

    columns_by_suffix = {
        "": HEALTH_STAR.flat_columns,
        "_lr": [*CORE_FEATURES, LABEL],
        "_rf": [*FEATURES, LABEL],
    }
    for suffix, columns in columns_by_suffix.items():
        for split in ("train", "test"):
            written_df = out.read_csv(
                split + suffix,
                {name: ANSWER_TYPES.get(name, "bigint") for name in columns},
            )
            assert_rows_equal(
                written_df,
                collect_rows(splits_df.where(splits_df.split == split).select(columns)),
            )


def test_export_error_lists_all_missing_features(spark, small_data, out):
    with pytest.raises(ValueError, match="sex, bmi"):
        export_model_files(
            study(spark, small_data).drop("bmi", "sex", "stroke"), out, "lr"
        )


def test_exported_files_match_saved_preprocessor_output(spark, awkward_data, out):
    study_df = study(spark, awkward_data)
    export_prepared_files(study_df, out)
    _, test_df = get_train_test_rows(study_df)
    for name, preprocessor, features in [
        ("test_lr", Standardizer, CORE_FEATURES),
        ("test_rf", ClippingImputer, FEATURES),
    ]:
        expected = preprocessor.load(out).apply(test_df).select(*features, LABEL)
        assert_rows_equal(
            out.read_csv(name, dict(expected.dtypes)), collect_rows(expected)
        )


def test_prepared_survey_is_standardized_with_training_statistics(spark, awkward_data):
    prepared = (
        prepared_survey(spark, awkward_data)
        .toArrow()
        .to_pandas()
        .set_index("record_id")
        .sort_index()
    )
    clipped_sql = (
        f"WITH typed AS {TYPED_SURVEY_SQL} FROM {clip_measures_sql('typed', 'typed')}"
    )
    labelled = run_sql_to_pandas(
        f"{clipped_sql} WHERE diabetes_binary IN (0, 1)", awkward_data
    )
    expected = labelled.set_index("record_id").sort_index()

    test_rows = prepared[prepared.split == "test"]
    assert test_rows[LABEL].value_counts().to_dict() == holdout_quotas(
        expected[LABEL].value_counts().to_dict(), 0.2
    )
    measures = expected[list(MEASURES)]
    np.testing.assert_allclose(prepared[list(MEASURES)], measures)
    train = measures[prepared.split == "train"]
    features = expected.assign(**((measures - train.mean()) / train.std(ddof=0)))[
        list(VECTOR_FEATURES)
    ]
    np.testing.assert_allclose(np.stack(prepared.features), features)


def test_feature_vectors_list_numeric_then_categorical_features_in_fixed_order(
    spark, out
):
    feature_order = "bmi physhlth menthlth age sex income education genhlth highbp highchol smoker physactivity".split()
    write_table(
        out.path,
        "study_rows",
        [
            {"study_id": 1, "holdout": False}
            | {name: i for i, name in enumerate(feature_order)}
        ],
    )
    assert feature_vectors(spark, out.path).first().features == list(range(12))


def test_prepare_survey_supports_custom_roles_and_skips_missing_features(spark, out):
    schema = "sale bigint, price string, shop bigint, returned bigint"
    sales_df = make_df(spark, schema, [(i, str(i), 7, i % 2) for i in range(11)])
    roles = ColumnRoles("sale", "returned", ("weight", "price"), ("shop", "colour"))
    prepared = (
        prepare_survey(sales_df, out, roles, CleaningConfig(low=0.1, high=0.8))
        .rows.toPandas()
        .sort_values("sale")
    )

    assert list(prepared.price) == [1, 1, 2, 3, 4, 5, 6, 7, 8, 8, 8]
    train = prepared.price[prepared.split == "train"]
    expected = [
        [(price - train.mean()) / train.std(ddof=0), 7] for price in prepared.price
    ]
    np.testing.assert_allclose(list(prepared.features), expected, atol=1e-12)
    assert out.read_json("preparation_report")["absent_columns"] == ["weight", "colour"]
    with pytest.raises(ValueError, match="returned"):
        prepare_survey(sales_df.drop("returned"), out, roles)


def test_forms_are_deduplicated_and_prepared_for_heart_disease_model(
    spark, sample_data
):
    measures = ["raw_age", "height_cm", "weight_kg"]
    label = "heartdiseaseorattack"
    categorical_cols = (
        "sex income education genhlth highbp highchol smoker physactivity".split()
    )
    forms = run_sql_to_pandas(
        "SELECT DISTINCT * FROM intake_forms ORDER BY form_id", sample_data
    ).set_index("form_id")
    values = forms[measures].astype(float).replace([np.inf, -np.inf], np.nan)
    clipped = values.clip(values.quantile(0.01), values.quantile(0.99), axis=1)[
        forms[label].isin([0, 1])
    ]

    actual = (
        prepared_forms(spark, sample_data).toPandas().set_index("form_id").sort_index()
    )
    assert list(actual.columns) == ["split", *measures, label, "features"] and list(
        actual.index
    ) == list(clipped.index)
    assert (actual.split == "test").sum() == math.ceil(len(actual) / 5)
    train = clipped[actual.split == "train"]
    np.testing.assert_allclose(actual[measures], clipped)
    scaled = ((clipped - train.mean()) / train.std(ddof=0)).join(
        forms[categorical_cols].astype(float)
    )
    np.testing.assert_allclose(
        np.stack(actual.features).astype(float), scaled, atol=1e-9
    )
