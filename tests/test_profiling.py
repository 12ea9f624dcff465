import numpy as np
import pandas as pd
import pytest

from riskcube.operators.correlation import (
    correlation_matrix,
    label_correlations,
    top_correlated_features,
)
from riskcube.operators.distribution import (
    compute_code_percentages,
    describe,
    histogram,
    kernel_density,
    value_counts,
)
from riskcube.plans.exploration import explore_survey
from riskcube.queries import profiles
from riskcube.runtime import session_settings
from riskcube.sources.tables import read_input
from tests.comparing import assert_rows_equal, collect_rows, run_sql
from tests.made_up import INF, NAN, make_df


def test_describe_is_exact_across_partitions(spark, large_table_plans):
    values = np.concatenate(
        [np.random.default_rng(0).normal(1e6, 1, 700), np.full(300, 1e6)]
    )
    df = make_df(spark, "x double", zip([*values, NAN, INF, None]))
    quartiles = np.quantile(values, [0.25, 0.5, 0.75]).tolist()
    statistics = [
        float(value)
        for value in (values.mean(), values.std(ddof=1), values.min(), values.max())
    ]
    assert_rows_equal(
        describe(df, ["x"]), [("x", 1000, 3, 701, *statistics, *quartiles)]
    )


def test_describe_handles_constant_single_and_missing_values(spark):
    rows = [(0.1, 4.0, None), (0.1, None, NAN), (0.1, None, None)]
    df = make_df(spark, "same double, one double, none double", rows)
    assert sorted(collect_rows(describe(df, df.columns, {"median": 0.5}))) == [
        ("none", 0, 3, 0, None, None, None, None, None),
        ("one", 1, 2, 1, 4.0, None, 4.0, 4.0, 4.0),
        ("same", 3, 0, 1, 0.1, 0.0, 0.1, 0.1, 0.1),
    ]
    assert_rows_equal(
        describe(df.limit(0), ["one"], {}), [("one", 0, 0, 0, None, None, None, None)]
    )


@pytest.mark.parametrize("values", [[i / 10 for i in range(31)], [5.0, 5.0]])
def test_histogram_matches_numpy_at_bin_edges(spark, values):
    counts, edges = (array.tolist() for array in np.histogram(values, 30))
    bins = histogram(
        value_counts(
            make_df(spark, "x double, none double", [(v, None) for v in values]),
            ["x", "none"],
        )
    )
    assert_rows_equal(
        bins, [("x", i, edges[i], edges[i + 1], counts[i]) for i in range(30)]
    )


def test_kernel_density_integrates_to_one_and_requires_two_distinct_values(spark):
    df = make_df(
        spark,
        "g string, x double",
        [("spread", float(x)) for x in range(40)] + [("flat", 1.0)] * 2,
    )
    curve = (
        kernel_density(value_counts(df, ["x"], ["g"]), ["g"])
        .toPandas()
        .sort_values("x")
    )
    assert list(curve.g) == ["spread"] * 200
    assert np.trapezoid(curve.density, curve.x) == pytest.approx(1, abs=1e-3)


def test_percentages_round_half_to_even(spark):
    rows = [("x", 1, 1), ("x", 2, 3), ("x", 3, 796)]
    counts_df = make_df(
        spark, "column_name string, value double, row_count bigint", rows
    )
    assert_rows_equal(
        compute_code_percentages(counts_df).select("percentage"),
        [(0.12,), (0.38,), (99.5,)],
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.normal(size=(400, 3)).cumsum(axis=1), columns=list("abc")
    ).mask(rng.random((400, 3)) < 0.2)
    expected = pdf.corr()
    pair_counts = pdf.notna().astype(int).T @ pdf.notna().astype(int)
    shifted_df = make_df(
        spark, "a double, b double, c double", (pdf + 1e4).itertuples(index=False)
    ).repartition(5)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            correlation_matrix(shifted_df, list("abc")),
            [
                (a, b, int(pair_counts[a][b]), float(expected[a][b]), a > b)
                for a in "abc"
                for b in "abc"
            ],
        )


def test_correlation_is_null_when_column_is_constant_on_pairwise_complete_rows(spark):
    rows = [(0.1, 0.1, None, float(y)) for y in range(30)] + [(0.1, 7.3, 1.0, None)]
    df = make_df(
        spark, "constant double, constant_here double, apart double, y double", rows
    ).repartition(4)
    actual = label_correlations(df, df.columns[:3], "y")
    assert_rows_equal(
        actual,
        [("constant", 30, None), ("constant_here", 30, None), ("apart", 0, None)],
    )


def test_features_are_ranked_by_signed_correlation_then_name(spark):
    df = make_df(
        spark,
        "b bigint, a bigint, against bigint, y bigint",
        [(y % 7, y % 7, -y, y) for y in range(9)],
    )
    ranked_df = top_correlated_features(
        label_correlations(df, ["b", "a", "against"], "y"), 2
    )
    assert_rows_equal(ranked_df.select("rank_no", "feature"), [(1, "a"), (2, "b")])


def test_explore_survey_writes_all_tables(spark, awkward_data, out):
    tables = explore_survey(read_input(spark, awkward_data, "survey_raw"), out)
    sql_by_table = {
        "column_summary": profiles.SURVEY_PROFILE_SQL,
        "value_distribution": profiles.CODE_DISTRIBUTION_SQL,
        "class_balance": f"""
            SELECT * EXCLUDE (population) FROM ({profiles.LABEL_BALANCE_SQL}) WHERE population = 'survey'""",
        "label_crosstab": profiles.CODES_BY_LABEL_SQL,
        "correlation_matrix": profiles.ANSWER_CORRELATIONS_SQL,
        "top_correlations": profiles.TOP_CORRELATIONS_SQL,
        "histograms": profiles.MEASURE_HISTOGRAMS_SQL,
        "bmi_density": profiles.BMI_DENSITY_SQL,
    }
    assert tables.keys() == sql_by_table.keys()
    for name, sql in sql_by_table.items():
        assert_rows_equal(out.read_table(name), run_sql(sql, awkward_data)[1])
    missing_count = sum(row.missing for row in tables["column_summary"].collect())
    assert out.read_json("overview") == {
        "rows": 3000,
        "columns": 22,
        "missing_cells": missing_count,
    }
