from riskcube.operators.intake import (
    FINDING_COLUMNS,
    SCORE_COLUMNS,
    decode_answers,
    with_explanations,
    with_features,
)
from riskcube.plans.intake import validate_forms
from riskcube.sources.tables import TABLE_TYPES
from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import NAN, form, make_df

# Each case is (age in years, bmi, flags set to 1, expected three scores and two findings).
RULE_EXAMPLES = [
    (
        60,
        30,
        "highbp highchol smoker hvyalcoholconsump",
        (10, 8, 10, "metabolic_syndrome", "lifestyle_red_alert"),
    ),
    (
        45,
        24.9,
        "stroke heartdiseaseorattack smoker fruits veggies",
        (1, 2, 5, "circulatory_alert", "conflicting_habits"),
    ),
    (
        44,
        30,
        "highbp physactivity fruits veggies",
        (7, 4, 0, "visceral_fat", "excellent_habits"),
    ),
    (59, 25, "highchol fruits", (5, 4, 3, "early_warning", "sedentary_loop")),
    (
        30,
        22,
        "stroke smoker physactivity",
        (0, 0, 6, "stable_baseline", "positive_habits"),
    ),
    (18, 22, "", (0, 0, 5, "stable_baseline", None)),
]


def forms(spark, *row_overrides):
    return make_df(
        spark,
        TABLE_TYPES["intake_forms"],
        [form(i, **overrides) for i, overrides in enumerate(row_overrides)],
    )


def test_age_bands(spark):
    expected_bands = {
        0: 1,
        18: 1,
        24: 1,
        25: 2,
        29: 2,
        30: 3,
        44: 5,
        45: 6,
        59: 8,
        60: 9,
        79: 12,
        80: 13,
        120: 13,
        None: None,
    }
    features_df = with_features(
        forms(spark, *({"raw_age": age} for age in expected_bands))
    )
    assert dict(collect_rows(features_df.select("raw_age", "age"))) == expected_bands


def test_rules_produce_expected_scores_and_findings(spark):
    row_overrides = [
        {"raw_age": age, "weight_kg": 4.0 * bmi, **dict.fromkeys(flags.split(), 1)}
        for age, bmi, flags, _ in RULE_EXAMPLES
    ]
    explained_df = with_explanations(with_features(forms(spark, *row_overrides)))
    assert collect_rows(explained_df.select(*SCORE_COLUMNS, *FINDING_COLUMNS)) == [
        expected for *_, expected in RULE_EXAMPLES
    ]


def test_null_inputs_produce_null_scores_and_findings(spark):
    explained_df = with_explanations(
        with_features(forms(spark, {"height_cm": None, "highbp": None, "smoker": None}))
    )
    assert collect_rows(explained_df.select(*SCORE_COLUMNS, *FINDING_COLUMNS)) == [
        (None,) * 5
    ]


def test_valid_ranges_are_inclusive(spark, out):
    min_values = {
        "raw_age": 18,
        "height_cm": 100.0,
        "weight_kg": 30.0,
        "menthlth": 0.0,
        "income": 1,
        "genhlth": 1,
    }
    max_values = {
        "raw_age": 120,
        "height_cm": 250.0,
        "weight_kg": 200.0,
        "physhlth": 30.0,
    }
    max_values |= {"income": 8, "education": 6, "genhlth": 5, "sex": 1}
    below_min = {name: v - 1 for name, v in min_values.items()}
    above_max = {name: v + 1 for name, v in max_values.items()}
    missing_values = {"physhlth": NAN, "stroke": None}
    valid_df, rejected_df = validate_forms(
        forms(spark, min_values, max_values, below_min, above_max, missing_values), out
    )
    assert_rows_equal(valid_df.select("form_id"), [(0,), (1,)])
    expected = [
        (2, sorted(min_values)),
        (3, sorted(max_values)),
        (4, ["physhlth", "stroke"]),
    ]
    assert_rows_equal(rejected_df.select("form_id", "violations"), expected)


def test_decode_answers_maps_codes_to_labels(spark):
    labels = {
        "sex": ["female", "male"],
        "education": [
            None,
            "below primary",
            "primary",
            "lower secondary",
            "upper secondary",
            "some college",
        ]
        + ["college graduate"],
        "income": [
            None,
            "under 10k",
            "10k-15k",
            "15k-20k",
            "20k-25k",
            "25k-35k",
            "35k-50k",
            "50k-75k",
            "over 75k",
        ],
        "genhlth": [None, "excellent", "very good", "good", "fair", "poor"],
    }
    flags = """smoker physactivity fruits veggies hvyalcoholconsump diffwalk highbp highchol cholcheck stroke
        heartdiseaseorattack anyhealthcare nodocbccost"""
    labels |= dict.fromkeys(flags.split(), ["no", "yes"])
    forms_df = make_df(
        spark,
        TABLE_TYPES["intake_forms"],
        [form(code, **dict.fromkeys(labels, code)) for code in range(10)],
    )
    expected = [
        (code, *[dict(enumerate(names)).get(code) for names in labels.values()])
        for code in range(10)
    ]
    assert_rows_equal(decode_answers(forms_df).select("form_id", *labels), expected)
