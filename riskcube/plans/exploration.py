"""Profile the raw survey, computing all exploration report tables in two passes over the data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions.sql import text
from riskcube.operators.classes import class_balance
from riskcube.operators.correlation import (
    correlation_matrix,
    label_correlations_from_matrix,
    top_correlated_features,
)
from riskcube.operators.distribution import (
    SUMMARY_COLUMNS,
    sum_value_counts,
    compute_code_percentages,
    describe_counts,
    histogram,
    kernel_density,
    label_crosstab,
    value_counts,
)
from riskcube.plans.cleaning import cast_answers
from riskcube.presets import ANSWER_TYPES, ANSWER_COLUMNS, LABEL, MEASURES
from riskcube.runtime import run_concurrently
from riskcube.sources.scratch import materialize
from riskcube.sources.storage import Folder

log = logging.getLogger(__name__)

DISTRIBUTION_COLUMNS = ("genhlth", "education", "income")
CROSSTAB_COLUMNS = ("age", "income", "genhlth")


def compute_class_densities(counts_df: DataFrame) -> DataFrame:
    """Estimate densities for each ``cohort`` ('0', '1' and 'all') from one column's value counts by label.

    The 'all' curve is overlaid on a histogram, so it is limited to the range of the data.
    """
    cohort_sql = f"explode(if({LABEL} IN (0, 1), array(string({LABEL}), 'all'), array('all'))) AS cohort"
    cohort_counts_df = materialize(
        sum_value_counts(counts_df.selectExpr("*", cohort_sql), ["cohort"])
    )
    return kernel_density(
        cohort_counts_df, ["cohort"], overhang="if(cohort = 'all', 0, 3)"
    )


def _label_balance(counts_df: DataFrame) -> DataFrame:
    return class_balance(counts_df, LABEL, ["column_name"], weight="row_count").drop(
        "column_name"
    )


def _column_summary(counts_df: DataFrame, corr_df: DataFrame) -> DataFrame:
    type_map_args = ", ".join(
        f"{text(name)}, {text(data_type)}" for name, data_type in ANSWER_TYPES.items()
    )
    label_corr_df = corr_df.filter(f"column_b = {text(LABEL)}").selectExpr(
        "column_a AS column_name", "r AS label_r"
    )
    return (
        describe_counts(sum_value_counts(counts_df), ANSWER_COLUMNS)
        .join(label_corr_df, "column_name")
        .selectExpr(
            "column_name",
            f"map({type_map_args})[column_name] AS data_type",
            "non_missing",
            "missing",
            "distinct_values",
            *SUMMARY_COLUMNS,
            "label_r",
        )
    )


def explore_survey(survey: DataFrame, out: Folder) -> dict[str, DataFrame]:
    """Write the exploration tables and ``overview.json`` to ``out``, and return the tables by name."""
    typed_df = cast_answers(survey)
    counts_df, corr_df = run_concurrently(
        out.spark,
        [
            lambda: materialize(value_counts(typed_df, ANSWER_COLUMNS, [LABEL])),
            lambda: out.write_table(
                "correlation_matrix", correlation_matrix(typed_df, ANSWER_COLUMNS)
            ),
        ],
    )

    def filter_counts(columns: Sequence[str]) -> DataFrame:
        return counts_df.filter(F.col("column_name").isin(*columns))

    def write_report(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return out.write_table(name, compute())

    reports = {
        "column_summary": lambda: _column_summary(counts_df, corr_df),
        "value_distribution": lambda: compute_code_percentages(
            sum_value_counts(filter_counts(DISTRIBUTION_COLUMNS))
        ),
        "class_balance": lambda: _label_balance(filter_counts([LABEL])),
        "label_crosstab": lambda: label_crosstab(
            filter_counts(CROSSTAB_COLUMNS), LABEL
        ),
        "top_correlations": lambda: top_correlated_features(
            label_correlations_from_matrix(corr_df, LABEL)
        ),
        "histograms": lambda: histogram(sum_value_counts(filter_counts(MEASURES))),
        "bmi_density": lambda: compute_class_densities(filter_counts(["bmi"])),
    }
    tables = dict(
        zip(
            reports,
            run_concurrently(
                out.spark,
                [partial(write_report, *report) for report in reports.items()],
            ),
        )
    )

    overview_exprs = [
        "max(non_missing + missing) AS rows",
        "count(*) AS columns",
        "sum(missing) AS missing_cells",
    ]
    overview = tables["column_summary"].selectExpr(*overview_exprs).first().asDict()
    out.write_json("overview", overview)
    log.info(
        "The survey has %(rows)d rows, %(columns)d answers and %(missing_cells)d missing cells",
        overview,
    )
    return {**tables, "correlation_matrix": corr_df}
