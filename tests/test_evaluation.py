import math

from riskcube.ml.thresholds import (
    OPERATING_POINT_TYPES,
    save_operating_points,
    read_threshold,
    with_thresholds,
)
from riskcube.operators.evaluation import (
    find_best_f1_points,
    score_curve,
    score_summary,
    find_youden_points,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import make_df

SAMPLE_SCORES = [
    (0.9, 1),
    (0.8, 0),
    (0.7, 1),
    (0.5, 1),
    (0.5, 0),
    (0.3, 0),
    (0.2, 1),
    (0.1, 0),
]


def test_metrics_and_thresholds_match_known_values(spark):
    scores_df = make_df(spark, "score double, y bigint", SAMPLE_SCORES)
    curve_df = score_curve(scores_df, "score", "y", [])
    summary_df = score_summary(curve_df, []).select(
        "tn", "fp", "fn", "tp", "roc_auc", "average_precision"
    )
    assert_rows_equal(
        summary_df, [(3, 1, 2, 2, 0.65625, (1 + 2 / 3 + 3 / 5 + 4 / 7) / 4)]
    )
    assert_rows_equal(
        find_youden_points(curve_df, []).select("threshold", "youden_j"), [(0.9, 0.25)]
    )
    assert_rows_equal(
        find_best_f1_points(scores_df, "score", "y", []).select("threshold", "f1"),
        [(0.11, 8 / 11)],
    )


def test_score_at_threshold_is_positive_and_next_lower_double_is_negative(spark):
    thresholds = [0.05 + i * ((0.95 - 0.05) / 90) for i in range(91)]
    rows = [
        row
        for i, threshold in enumerate(thresholds)
        for row in [(i, threshold, 1), (i, math.nextafter(threshold, 0), 0)]
    ]
    best_f1_df = find_best_f1_points(
        make_df(spark, "model bigint, score double, y bigint", rows),
        "score",
        "y",
        ["model"],
    )
    assert sorted(collect_rows(best_f1_df.select("model", "threshold", "f1"))) == [
        (i, threshold, 1.0) for i, threshold in enumerate(thresholds)
    ]


def test_youden_comparison_is_exact_at_a_trillion_rows(spark):
    positives, negatives = 10**12, 10**12 + 1
    points = [(0.9, 6 * 10**11, 10**11), (0.8, 6 * 10**11 + 1, 10**11 + 1)]
    schema = (
        "threshold double, tp bigint, fp bigint, positives bigint, negatives bigint"
    )
    curve_df = make_df(
        spark, schema, [(*point, positives, negatives) for point in points]
    )
    assert find_youden_points(curve_df, []).first().threshold == 0.8


def test_thresholds_round_trip_and_fall_back_to_default(spark, out):
    assert read_threshold(out, "rf") == 0.5
    save_operating_points(
        make_df(
            spark, OPERATING_POINT_TYPES, [{"model_name": "old", "threshold": 0.2}]
        ),
        out,
    )
    exact_threshold = math.nextafter(0.3, 1)
    points = [
        {"model_name": "rf", "threshold": exact_threshold},
        {"model_name": "useless"},
    ]
    save_operating_points(make_df(spark, OPERATING_POINT_TYPES, points), out)

    assert read_threshold(out, "rf") == exact_threshold
    thresholds_df = with_thresholds(
        make_df(spark, "model_name string", zip(["rf", "old", "useless"])), out
    )
    assert sorted(collect_rows(thresholds_df)) == [
        ("old", 0.5, True),
        ("rf", exact_threshold, False),
        ("useless", 0.5, True),
    ]
