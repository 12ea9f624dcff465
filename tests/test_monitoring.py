import random
from collections import defaultdict

import pytest

from riskcube.operators import calibration
from riskcube.operators.calibration import fit_calibration_bins
from riskcube.operators.drift import compute_distribution_drift
from riskcube.queries.inputs import EVALUABLE_SCORES_SQL
from riskcube.queries.scores import calibrated_bands
from tests.comparing import assert_rows_equal, run_sql
from tests.made_up import NAN, make_df


def reference_isotonic_bands(rows):
    """Yield isotonic regression bands for each model.

    Each band is the longest prefix of the remaining sorted scores with the lowest positive rate.
    """
    by_model = defaultdict(list)
    for model, score, label in rows:
        by_model[model].append((score, label))
    for model, remaining in by_model.items():
        remaining, band_no = sorted(remaining), 0
        while remaining:
            positives, best, band_no = 0, (1, 1), band_no + 1
            for n, (score, label) in enumerate(remaining, 1):
                positives += label
                if (
                    n == len(remaining) or remaining[n][0] > score
                ) and positives * best[0] <= best[1] * n:
                    best = n, positives
            scores, remaining = [score for score, _ in remaining[: best[0]]], remaining[
                best[0] :
            ]
            yield model, band_no, scores[0], scores[-1], *best, sum(scores) / best[
                0
            ], best[1] / best[0]


@pytest.mark.parametrize("tables", ["sample_data", "awkward_data"])
def test_calibrated_bands_match_reference_isotonic_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, rows = run_sql(
        f"SELECT model_name, score, diabetes_binary FROM {EVALUABLE_SCORES_SQL}",
        data_dir,
    )
    assert_rows_equal(calibrated_bands(spark, data_dir), reference_isotonic_bands(rows))


def test_calibration_bins_are_merged_across_partitions(
    spark, large_table_plans, monkeypatch
):
    monkeypatch.setattr(calibration, "FAN_IN", 2)
    rng = random.Random(0)
    rows = [
        ("rising", score / 300, int(rng.randrange(300) < score))
        for score in rng.choices(range(300), k=900)
    ]
    rows += [("falling", float(i), int(i < 200)) for i in range(400)] + [
        (None, 0.5, i % 2) for i in range(700)
    ]
    scores_df = make_df(
        spark,
        "model string, score double, y bigint",
        [*rows, ("rising", NAN, 1), ("rising", 0.1, 2)],
    )
    assert_rows_equal(
        fit_calibration_bins(scores_df, "score", "y", ["model"]),
        reference_isotonic_bands(rows),
    )
    assert_rows_equal(fit_calibration_bins(scores_df.filter("y = 2"), "score", "y"), [])


def test_ks_statistic_includes_baseline_only_values(spark):
    current_df = make_df(
        spark,
        "site bigint, x double, y double",
        [(1, 5.0, 1.0), (None, 1.0, 1.0), (None, 3.0, 1.0)],
    )
    baseline_df = make_df(
        spark, "x double, y double", [(x, None) for x in (1.0, 2.0, 3.0, 6.0, NAN)]
    )
    assert_rows_equal(
        compute_distribution_drift(current_df, baseline_df, ["x", "y"], ["site"]),
        [(1, "x", 1, 5.0, 4, 3.0, 0.75), (None, "x", 2, 2.0, 4, 3.0, 0.25)]
        + [(1, "y", 1, 1.0, 0, None, None), (None, "y", 2, 1.0, 0, None, None)],
    )
