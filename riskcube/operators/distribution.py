"""Exact statistics for numeric columns.

All statistics derive from :func:`value_counts`, which Spark pre-aggregates before its single shuffle.
A heavily skewed value collapses to one row, while a high-cardinality column stays distributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions.numbers import finite, zero_small_values
from riskcube.functions.sql import double, double_array, quoted, text_array
from riskcube.operators.lookup import lookup_join
from riskcube.operators.ordering import with_running_totals
from riskcube.schema import require_columns
from riskcube.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_COLUMNS = ("mean", "std", "min_value", *QUARTILES, "max_value")

# Beyond this many bandwidths, the normal density underflows to zero in double precision.
KERNEL_CUTOFF_BANDWIDTHS = 39
MIN_DENSITY = 1e-12


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` per ``by`` group, ``column_name`` and ``value``. Missing values are counted as null."""
    require_columns(df.columns, [*by, *columns])
    group_cols = [quoted(name) for name in by]
    unpivoted = df.selectExpr(
        *group_cols, f"posexplode({double_array(columns)}) AS (_column, value)"
    )
    counts = (
        unpivoted.withColumn("value", finite("value"))
        .groupBy(*by, "_column", "value")
        .count()
    )
    return counts.selectExpr(
        *group_cols,
        f"{text_array(columns)}[_column] AS column_name",
        "value",
        "count AS row_count",
    )


def sum_value_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum value counts over every grouping column that is not in ``by``."""
    return counts.groupBy(*by, "column_name", "value").agg(
        F.expr("sum(row_count) AS row_count")
    )


def describe(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Summarise numeric columns, with one row per ``by`` group and ``column_name``.

    Returns non_missing, missing, distinct_values, mean, std (sample), min_value, max_value and the
    named quantiles. Quantiles are exact, using linear interpolation at the sorted position q(n - 1).
    """
    return describe_counts(value_counts(df, columns, by), columns, quantiles, by)


def describe_counts(
    counts: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the :func:`describe` statistics from precomputed value counts."""
    if not all(0 <= quantile <= 1 for quantile in quantiles.values()):
        raise ValueError(f"Quantiles must lie from 0 to 1: {dict(quantiles)}")
    if not by:
        # Add zero-count placeholder rows so that every column appears even when the input is empty.
        placeholder_sql = f"SELECT explode({text_array(columns)}) AS column_name, double(NULL) AS value, 0L AS row_count"
        counts = counts.unionByName(counts.sparkSession.sql(placeholder_sql))

    group_keys = [*by, "column_name"]
    running_total_exprs = {
        "_seen": "nvl2(value, row_count, 0)",
        "_sum": "coalesce(value * row_count, 0D)",
    }
    cumulative_counts = with_running_totals(
        counts, ["value"], running_total_exprs, group_keys
    )

    sum_squares_sql = (
        "sum(row_count * pow(value - try_divide(_sum_total, _seen_total), 2))"
    )
    statistics = {
        "non_missing": "max(_seen_total)",
        "missing": "sum(row_count) - max(_seen_total)",
        "distinct_values": "count(value)",
        "mean": "if(count(value) = 1, min(value), try_divide(sum(value * row_count), max(_seen_total)))",
        "std": f"sqrt(try_divide(if(count(value) = 1, 0D, {sum_squares_sql}), max(_seen_total) - 1))",
        "min_value": "min(value)",
        "max_value": "max(value)",
        **{name: _quantile_sql(quantile) for name, quantile in quantiles.items()},
    }
    return cumulative_counts.groupBy(*group_keys).agg(
        *[F.expr(f"{sql} AS {quoted(name)}") for name, sql in statistics.items()]
    )


def _quantile_sql(quantile: float) -> str:
    position = f"{double(quantile)} * (_seen_total - 1)"
    lower_value = f"min(if(_seen > {position}, value, NULL))"
    upper_value = f"min(if(_seen - 1 >= {position}, value, NULL))"
    return f"{lower_value} + ({upper_value} - {lower_value}) * (max({position}) % 1)"


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Add SQL aggregates over each row's ``by`` group. Avoids a window, which would put a whole group in one task."""
    aggregates = [F.expr(f"{sql} AS {quoted(name)}") for name, sql in agg_exprs.items()]
    if not by:
        return df.withColumns(
            {
                name: F.lit(value)
                for name, value in df.agg(*aggregates).first().asDict().items()
            }
        )
    return lookup_join(
        df, materialize(df.groupBy(*by).agg(*aggregates)), by, "inner", match_nulls=True
    )


def histogram(counts: DataFrame, bins: int = 30) -> DataFrame:
    """Bucket value counts into equal-width bins between each column's minimum and maximum.

    Bins include their lower edge; the last also includes its upper edge. Empty bins have a count of 0.
    A constant column gets a range of width 1 centred on its value.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {bins}")
    padding_sql = "if(min(value) = max(value), 0.5D, 0D)"
    bound_exprs = {
        "_low": f"min(value) - {padding_sql}",
        "_high": f"max(value) + {padding_sql}",
    }
    counts_with_bounds = with_group_aggregates(
        counts.filter("value IS NOT NULL"), ["column_name"], bound_exprs
    )

    def bin_edge_sql(index: str) -> str:
        return (
            f"if({index} = {bins}, _high, _low + ({index}) * ((_high - _low) / {bins}))"
        )

    # Count the edges at or below each value; dividing by the bin width could disagree with the reported edges.
    bin_index = F.expr(
        f"size(filter(sequence(0, {bins - 1}), i -> i > 0 AND {bin_edge_sql('i')} <= value)) AS _bin"
    )
    bin_counts = counts_with_bounds.groupBy(
        "column_name", "_low", "_high", bin_index
    ).agg(F.expr("sum(row_count) AS row_count"))
    return (
        bin_counts.selectExpr("*", f"explode(sequence(0L, {bins - 1}L)) AS bin_no")
        .withColumns(
            {
                "bin_low": F.expr(bin_edge_sql("bin_no")),
                "bin_high": F.expr(bin_edge_sql("bin_no + 1")),
            }
        )
        .groupBy("column_name", "bin_no", "bin_low", "bin_high")
        .agg(F.expr("sum(if(_bin = bin_no, row_count, 0)) AS row_count"))
    )


def kernel_density(
    counts: DataFrame,
    by: Sequence[str] = ("column_name",),
    overhang: str = "3",
    num_points: int = 200,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth for each ``by`` group of value counts.

    Each curve has ``num_points`` evenly spaced points and extends ``overhang`` bandwidths past the data on
    both sides. ``overhang`` is a SQL expression over ``by``. Groups with one distinct value have no curve.
    """
    if num_points < 2 or not by:
        raise ValueError(
            "A curve needs a column that names it, and at least two points"
        )
    non_null_counts = counts.filter("value IS NOT NULL")
    grids = _build_density_grids(non_null_counts, by, overhang, num_points)

    def grid_index_sql(offset_bandwidths: int) -> str:
        return f"bigint(least(greatest((value + {offset_bandwidths} * bandwidth - _first) / _step, 0D), {num_points - 1}D))"

    x_sql = "(_first + point_no * _step)"
    nearby_points_sql = f"explode(sequence({grid_index_sql(-KERNEL_CUTOFF_BANDWIDTHS)}, {grid_index_sql(KERNEL_CUTOFF_BANDWIDTHS)})) AS point_no"
    weight_sql = (
        f"row_count * exp(-0.5D * pow(({x_sql} - value) / bandwidth, 2)) AS _weight"
    )
    weights = (
        lookup_join(non_null_counts, grids, by, "inner", match_nulls=True)
        .selectExpr("*", nearby_points_sql)
        .selectExpr(*map(quoted, grids.columns), "point_no", weight_sql)
    )
    all_grid_points = grids.selectExpr(
        "*", f"explode(sequence(0L, {num_points - 1}L)) AS point_no", "0D AS _weight"
    )
    return (
        weights.unionByName(all_grid_points)
        .groupBy(*by, "point_no", F.expr(f"{x_sql} AS x"), "bandwidth")
        .agg(
            F.expr(
                "sum(_weight) / (max(_rows) * bandwidth * sqrt(2 * pi())) AS density"
            )
        )
        .select(
            *by,
            "point_no",
            "x",
            zero_small_values("density", MIN_DENSITY).alias("density"),
            "bandwidth",
        )
    )


def _build_density_grids(
    counts: DataFrame, by: Sequence[str], overhang: str, num_points: int
) -> DataFrame:
    """Materialize each group's row count, bandwidth, first grid point and grid spacing."""
    variance_sql = (
        "try_divide(sum(row_count * pow(value - _mean, 2)), sum(row_count) - 1)"
    )
    group_stats = (
        with_group_aggregates(
            counts, by, {"_mean": "sum(value * row_count) / sum(row_count)"}
        )
        .groupBy(*by)
        .agg(
            F.expr("sum(row_count) AS _rows"),
            F.expr("min(value) AS _min"),
            F.expr("max(value) AS _max"),
            F.expr(f"sqrt({variance_sql}) * pow(sum(row_count), -0.2D) AS bandwidth"),
        )
    )
    return materialize(
        group_stats.filter("_min < _max AND bandwidth > 0").selectExpr(
            *map(quoted, by),
            "_rows",
            "bandwidth",
            f"_min - ({overhang}) * bandwidth AS _first",
            f"(_max - _min + 2 * ({overhang}) * bandwidth) / {num_points - 1} AS _step",
        )
    )


def compute_code_percentages(counts: DataFrame) -> DataFrame:
    """Compute each code's percentage of its column's non-missing values, from value counts.

    Percentages are rounded half to even at two decimals, using exact integer arithmetic.
    """
    code_counts = with_group_aggregates(
        counts.filter("value IS NOT NULL"),
        ["column_name"],
        {"_total": "sum(row_count)"},
    )
    basis_points = "(10000 * row_count DIV _total)"
    twice_remainder = "2 * (10000 * row_count % _total)"
    percentage_sql = f"({basis_points} + int({twice_remainder} + {basis_points} % 2 > _total)) / 100D"
    return code_counts.selectExpr(
        "column_name",
        "bigint(value) AS code",
        "row_count",
        f"{percentage_sql} AS percentage",
    )


def label_crosstab(counts: DataFrame, label: str) -> DataFrame:
    """Return row counts per column, code and label from value counts grouped by label, excluding missing values."""
    non_null_counts = counts.filter(
        f"value IS NOT NULL AND {quoted(label)} IS NOT NULL"
    )
    return non_null_counts.selectExpr(
        "column_name", "bigint(value) AS code", quoted(label), "row_count"
    )
