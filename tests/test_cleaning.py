import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskcube.operators.cleaning import (
    coerce_types,
    fit_bounds,
    quantile_bounds,
    winsorize,
)
from riskcube.plans.cleaning import (
    CleaningConfig,
    clean_survey,
    quarantine_incomplete_rows,
)
from riskcube.sources.tables import TABLE_TYPES
from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import INF, NAN, INVALID_NUMERIC_STRINGS, make_df, make_raw_answers


def coerce_cells(spark, cells):
    df = make_df(spark, "code string, measure string", [(cell, cell) for cell in cells])
    return collect_rows(coerce_types(df, ["code"], ["measure"]))


def test_equivalent_numeric_strings_parse_to_same_value(spark):
    assert set(
        coerce_cells(spark, ["1", "1.0", " 1 ", "\t1\t", "+01", "10E-1", "1.", ".1e1"])
    ) == {(1, 1.0)}


def test_invalid_numeric_strings_become_null(spark):
    # Synthetic values, intentionally corrupted.
    assert set(coerce_cells(spark, [*INVALID_NUMERIC_STRINGS, "0,1.0", "1.0,1"])) == {
        (None, None)
    }


def test_fractional_or_out_of_range_codes_become_null(spark):
    assert coerce_cells(spark, ["1.5", "1e15", "-999999999999999"]) == [
        (None, 1.5),
        (None, 1e15),
        (-999999999999999, -999999999999999.0),
    ]


def test_negative_zero_becomes_zero(spark):
    [(code, measure)] = coerce_cells(spark, ["-0.0"])
    assert code == 0 and math.copysign(1, measure) == 1


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("0123456789..eE+- \t\n,d", max_size=6), min_size=100, max_size=200)
)
def test_parsing_matches_python_reference(spark, cells):
    def parse(cell):
        is_number = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell.strip(" \t")
        )
        if not is_number or not math.isfinite(value := float(cell)):
            return None, None
        return (int(value) if value.is_integer() and abs(value) < 1e15 else None), value

    assert coerce_cells(spark, cells) == [parse(cell) for cell in cells]


def test_coerce_types_casts_numeric_columns_and_skips_missing_columns(spark):
    df = make_df(
        spark,
        "Age double, BMI double, y int, note string",
        [(2.0, INF, 1, "a"), (2.5, 3.0, None, "b")],
    )
    typed_df = coerce_types(df, ["age", "absent"], ["bmi"], "y")
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "bigint",
        "string",
    ]
    assert_rows_equal(typed_df, [(2, None, 1, "a"), (None, 3.0, None, "b")])


def test_winsorize_uses_interpolated_bounds_preserves_nulls_and_is_idempotent(spark):
    df = make_df(
        spark,
        "x double, empty double",
        [(x, None) for x in (1.0, 2.0, 3.0, 10.0, None)],
    )
    bounds = fit_bounds(df, ["x", "empty"])
    assert bounds == {"x": pytest.approx((1.03, 9.79)), "empty": (None, None)}
    clipped_df = winsorize(df, bounds)
    assert_rows_equal(clipped_df, [(x, None) for x in (1.03, 2.0, 3.0, 9.79, None)])
    assert collect_rows(winsorize(clipped_df, bounds)) == collect_rows(clipped_df)


def test_winsorize_ignores_nan_bounds_and_missing_columns(spark):
    df = make_df(spark, "x double, y double", [(9.0, 9.0)])
    assert_rows_equal(
        winsorize(df, {"x": (0, 5), "y": (NAN, 5), "absent": (0, 1)}), [(5.0, 9.0)]
    )


@pytest.mark.parametrize("low, high", [(0.9, 0.1), (-0.1, 0.5), (0.5, 1.1)])
def test_invalid_quantiles_are_rejected(spark, low, high):
    with pytest.raises(ValueError):
        CleaningConfig(low=low, high=high)
    with pytest.raises(ValueError):
        quantile_bounds(spark.range(1), ["id"], low, high)


@pytest.fixture
def survey(spark):
    row_overrides = [
        {"bmi": 10, "age": "NA"},
        {"bmi": 20},
        {"bmi": 30},
        {"bmi": None, "sex": ""},
    ]
    answers = [make_raw_answers(**overrides) for overrides in row_overrides]
    return make_df(
        spark,
        TABLE_TYPES["survey_raw"],
        [{"record_id": i, **row} for i, row in enumerate(answers)],
    )


def test_bounds_are_fitted_before_rows_are_dropped(survey, out):
    out.write_table("survey_clean", survey)
    cleaned_df = clean_survey(survey, out, CleaningConfig(low=0.25, high=0.75))
    assert_rows_equal(cleaned_df.select("record_id", "bmi"), [(1, 20.0), (2, 25.0)])
    assert out.read_json("cleaning_report") == {
        "rows_read": 4,
        "rows_kept": 2,
        "rows_dropped": 2,
    }


def test_quarantine_splits_complete_and_incomplete_rows(survey, out):
    complete_df, quarantined_df = quarantine_incomplete_rows(survey, out)
    assert_rows_equal(complete_df.select("record_id", "bmi"), [(1, 20.0), (2, 30.0)])
    assert_rows_equal(
        quarantined_df.select("record_id", "missing_columns"),
        [(0, ["age"]), (3, ["bmi", "sex"])],
    )


def test_error_lists_all_missing_columns(survey, out):
    with pytest.raises(ValueError, match="age, stroke, bmi"):
        clean_survey(survey.drop("bmi", "age", "stroke"), out)
