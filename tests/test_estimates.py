import math

import numpy as np
import pytest

from riskcube.operators.estimates import (
    estimate_cube,
    estimate_distinct,
    estimate_quantiles,
)
from riskcube.presets import ANSWER_COLUMNS, DIMENSIONS
from riskcube.queries import cubes, estimates, scores
from riskcube.queries.inputs import FLAT_WAREHOUSE_SQL, TYPED_SURVEY_SQL
from tests.comparing import assert_rows_equal, collect_rows, run_sql_to_pandas, run_sql
from tests.made_up import make_df


@pytest.fixture(scope="module")
def survey(sample_data):
    return run_sql_to_pandas(f"FROM {TYPED_SURVEY_SQL}", sample_data)


def test_quantile_estimates_are_within_rank_error_bound(spark, sample_data, survey):
    quantiles = collect_rows(estimates.estimated_quantiles(spark, sample_data))
    assert len(quantiles) == 15
    for measure, percentile, count, estimate in quantiles:
        values = np.sort(survey[measure].dropna())
        min_rank = math.floor((percentile / 100 - 0.001) * count)
        max_rank = math.ceil((percentile / 100 + 0.001) * count)
        assert (
            count == len(values)
            and values[min_rank - 1] <= estimate <= values[max_rank]
        )


def test_distinct_counts_are_within_five_percent(spark, sample_data, survey):
    exact_counts = {("column", name): survey[name].nunique() for name in ANSWER_COLUMNS}
    exact_counts |= {
        ("dimension", d.name): len(survey[list(d.attributes)].drop_duplicates())
        for d in DIMENSIONS
    }
    exact_counts["row", "answers"] = len(survey[list(ANSWER_COLUMNS)].drop_duplicates())
    approx_counts = {
        (kind, subject): n
        for kind, subject, n in collect_rows(
            estimates.estimated_cardinalities(spark, sample_data)
        )
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_estimates_handle_nulls(spark):
    df = make_df(
        spark, "a double, b double, none double", [(1.0, None, None), (None, 1.0, None)]
    )
    counts_df = estimate_distinct(df, ["none"], {("row", "pair"): ["a", "b"]})
    assert_rows_equal(counts_df, [("column", "none", 0), ("row", "pair", 2)])
    assert_rows_equal(estimate_quantiles(df, ["none"], [50]), [("none", 50, 0, None)])


def test_downsampled_roc_curves_approximate_full_curves(spark, sample_data):
    downsampled_curves = (
        estimates.outlined_roc_curves(spark, sample_data)
        .toPandas()
        .sort_values("point_no")
    )
    full_curves = run_sql_to_pandas(scores.ROC_CURVES_SQL, sample_data).sort_values(
        ["tp", "fp"]
    )
    assert set(downsampled_curves.model_name) == set(full_curves.model_name)
    for model, curve in full_curves.groupby("model_name"):
        downsampled = downsampled_curves[downsampled_curves.model_name == model]
        assert (
            list(downsampled.point_no) == list(range(len(downsampled)))
            and len(downsampled) <= 500
        )
        assert len(downsampled.merge(curve, on=["threshold", "tpr", "fpr"])) == len(
            downsampled
        )
        assert list(downsampled.tpr.iloc[[0, -1]] + downsampled.fpr.iloc[[0, -1]]) == [
            0,
            2,
        ]
        interpolated_tpr = np.interp(
            curve.tpr + curve.fpr, downsampled.tpr + downsampled.fpr, downsampled.tpr
        )
        assert np.abs(interpolated_tpr - curve.tpr).max() < 0.01
        np.testing.assert_allclose(
            downsampled.area, np.trapezoid(downsampled.tpr, downsampled.fpr)
        )
        np.testing.assert_allclose(
            downsampled.area, np.trapezoid(curve.tpr, curve.fpr), atol=1 / 480
        )


def test_estimated_cube_is_exact_for_small_warehouse(spark, awkward_data):
    row_count_sql = "(SELECT count(*) FROM labelled)"
    aggregates_sql = f"count(*) / {row_count_sql}, avg(diabetes_binary)"
    cube_sql = cubes.cube_sql(
        "labelled", cubes.DETAILED_DIMENSIONS, f"{row_count_sql} / 50", aggregates_sql
    )
    labelled_sql = f"FROM {FLAT_WAREHOUSE_SQL} WHERE diabetes_binary IN (0, 1)"
    _, expected = run_sql(f"WITH labelled AS ({labelled_sql}) {cube_sql}", awkward_data)
    assert_rows_equal(estimates.estimated_cube(spark, awkward_data), expected)


def test_estimated_cube_is_exact_for_large_table(spark):
    df = spark.range(2_000_000).selectExpr(
        "id", "int(id >= 20000) + int(id >= 500000) AS g"
    )
    cube_df = estimate_cube(
        df.selectExpr("g", "int(id % 4 < g) AS y"), ["g"], "y", 0.02
    )
    assert_rows_equal(
        cube_df, [("ALL", 1.0, 0.435), ("1", 0.24, 0.25), ("2", 0.75, 0.5)]
    )
