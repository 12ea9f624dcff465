"""Type coercion, outlier clipping and filtering of incomplete rows."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from riskcube.functions.numbers import clip, finite, parse_code, parse_measure, whole
from riskcube.functions.sql import quoted, text
from riskcube.operators.distribution import describe
from riskcube.schema import absent_columns, require_columns

Bounds = Mapping[str, Sequence[float | None]]

LOW_QUANTILE = 0.01
HIGH_QUANTILE = 0.99


def coerce_types(
    df: DataFrame,
    codes: Sequence[str],
    measures: Sequence[str],
    label: str | None = None,
) -> DataFrame:
    """Cast codes and the label to ``bigint`` and measures to ``double``. Invalid values become null.

    Columns missing from the DataFrame are skipped, and other columns pass through unchanged.
    """
    code_names = {name.lower() for name in (*codes, label) if name}
    measure_names = {name.lower() for name in measures}
    casts = {}
    for field in df.schema:
        name, is_string = field.name, isinstance(field.dataType, StringType)
        if name.lower() in measure_names:
            casts[name] = parse_measure(name) if is_string else finite(name)
        elif name.lower() in code_names and isinstance(field.dataType, IntegralType):
            casts[name] = F.expr(f"bigint({quoted(name)})")
        elif name.lower() in code_names:
            casts[name] = parse_code(name) if is_string else whole(name)
    return df.withColumns(casts)


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    finite_cols = {
        name: finite(name) for name, data_type in df.dtypes if data_type == "double"
    }
    return df.withColumns(finite_cols) if finite_cols else df


def quantile_bounds(
    df: DataFrame,
    columns: Sequence[str],
    low: float = LOW_QUANTILE,
    high: float = HIGH_QUANTILE,
) -> DataFrame:
    """Return one row per column with measure, value_count and the exact ``low`` and ``high`` quantiles."""
    if low > high:
        raise ValueError(f"The low quantile {low} lies above the high quantile {high}")
    summary_df = describe(df, columns, {"low": low, "high": high})
    return summary_df.selectExpr(
        "column_name AS measure", "non_missing AS value_count", "low", "high"
    )


def fit_bounds(
    df: DataFrame,
    columns: Sequence[str],
    low: float = LOW_QUANTILE,
    high: float = HIGH_QUANTILE,
) -> Bounds:
    """Collect :func:`quantile_bounds` into a (low, high) pair per column, for use with :func:`winsorize`."""
    return {
        row.measure: (row.low, row.high)
        for row in quantile_bounds(df, columns, low, high).collect()
    }


def _filter_valid_bounds(df: DataFrame, bounds: Bounds) -> Bounds:
    missing_cols = absent_columns(df.columns, bounds)
    return {
        name: limits
        for name, limits in bounds.items()
        if name not in missing_cols
        and not any(bound is None or math.isnan(bound) for bound in limits)
    }


def winsorize(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Clip columns to their (low, high) bounds, skipping missing columns and those with a null or NaN bound."""
    return df.withColumns(
        {
            name: clip(name, *limits)
            for name, limits in _filter_valid_bounds(df, bounds).items()
        }
    )


def is_complete(required: Sequence[str]) -> Column:
    """Return a predicate that is true when all required columns are non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in required) or "true"
    )


def missing_columns(required: Sequence[str]) -> Column:
    """Return an array of the required column names that are null in each row, in alphabetical order."""
    names_sql = ", ".join(
        f"if({quoted(name)} IS NULL, {text(name)}, NULL)" for name in sorted(required)
    )
    return F.expr(f"array_compact(array({names_sql}))")


def split_by_completeness(
    df: DataFrame, required: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into complete and incomplete rows, adding ``missing_columns`` to the incomplete ones.

    The input row count is reported to query listeners as an observed metric. ``observe`` also blocks
    predicate pushdown below the parsing expressions, which would otherwise be evaluated twice.
    """
    require_columns(df.columns, required)
    observed_df = df.observe(
        f"completeness_{uuid.uuid4().hex}", F.expr("count(1) AS rows_examined")
    )
    has_required = is_complete(required)
    return observed_df.filter(has_required), observed_df.filter(
        ~has_required
    ).withColumn("missing_columns", missing_columns(required))


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column."""
    return split_by_completeness(df, required)[0]


def cleaning_impact(
    df: DataFrame,
    by: Sequence[str],
    required: Sequence[str],
    bounds: Bounds,
    label: str,
) -> DataFrame:
    """Report per group how many rows cleaning would drop or clip, and the mean label before and after."""
    is_out_of_bounds = F.lit(False)
    for name, limits in _filter_valid_bounds(df, bounds).items():
        is_out_of_bounds |= ~F.col(quoted(name)).between(*limits)
    return (
        df.withColumns({"_kept": is_complete(required), "_outside": is_out_of_bounds})
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(NOT _kept) AS dropped_rows"),
            F.expr("count_if(_kept AND _outside) AS clipped_rows"),
            F.expr(f"avg({quoted(label)}) AS rate_before"),
            F.expr(f"avg(if(_kept, {quoted(label)}, NULL)) AS rate_after"),
        )
    )
