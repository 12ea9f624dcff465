"""Per-group distribution drift from a baseline, measured by the exact two-sample Kolmogorov-Smirnov statistic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.operators.distribution import sum_value_counts, value_counts
from riskcube.operators.ordering import with_running_totals
from riskcube.runtime import run_concurrently
from riskcube.sources.scratch import materialize


def compute_distribution_drift(
    df: DataFrame, baseline: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return value_count, mean, baseline_count, baseline_mean and max_gap per group and column_name.

    max_gap is the largest absolute difference between the two empirical CDFs, or null if the baseline has no
    values. Missing values are skipped. A group's CDF steps only at its own values, so the maximum occurs at
    or just below one of them, and the baseline CDF is computed once instead of once per group.
    """
    counts = materialize(value_counts(df, columns, by).filter("value IS NOT NULL"))
    evaluation_points = counts.selectExpr("column_name", "value", "0L AS row_count")
    baseline_counts = sum_value_counts(
        value_counts(baseline, columns)
        .filter("value IS NOT NULL")
        .union(evaluation_points)
    )
    group_cumulative, baseline_cumulative = run_concurrently(
        df.sparkSession,
        [
            lambda: with_running_totals(
                counts, ["value"], {"_own": "row_count"}, [*by, "column_name"]
            ),
            lambda: with_running_totals(
                baseline_counts.withColumnRenamed("row_count", "_base_count"),
                ["value"],
                {"_base": "_base_count", "_base_sum": "_base_count * value"},
                ["column_name"],
            ),
        ],
    )
    cdf_gap_at_value = "abs(_own / _own_total - try_divide(_base, _base_total))"
    cdf_gap_below_value = "abs((_own - row_count) / _own_total - try_divide(_base - _base_count, _base_total))"
    return (
        group_cumulative.join(baseline_cumulative, ["column_name", "value"])
        .groupBy(*by, "column_name")
        .agg(
            F.expr("sum(row_count) AS value_count"),
            F.expr("sum(row_count * value) / sum(row_count) AS mean"),
            F.expr("max(_base_total) AS baseline_count"),
            F.expr("max(try_divide(_base_sum_total, _base_total)) AS baseline_mean"),
            F.expr(
                f"max(greatest({cdf_gap_at_value}, {cdf_gap_below_value})) AS max_gap"
            ),
        )
    )
