"""Pearson correlations over pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions.batches import MOMENTS, pair_moments
from riskcube.functions.numbers import finite
from riskcube.functions.sql import quoted, text, text_array
from riskcube.operators.ordering import rank_top_n
from riskcube.schema import require_columns

# Correlations equal to this many decimals differ only by summation order, so treat them as ties.
TIE_DECIMALS = 12


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered pair of columns: column_a, column_b, pair_rows, r and lower_triangle.

    ``r`` is null if either column is constant over the pair's rows.
    """
    column_names_sql = text_array(columns)
    lower_triangle = _compute_pairwise_correlations(df, columns).filter("a >= b")
    symmetric_matrix = lower_triangle.selectExpr(
        "inline(array_distinct(array(struct(a, b), struct(b AS a, a AS b))))",
        "pair_rows",
        "r",
    )
    return symmetric_matrix.selectExpr(
        f"{column_names_sql}[a] AS column_a",
        f"{column_names_sql}[b] AS column_b",
        "pair_rows",
        "r",
        "a > b AS lower_triangle",
    )


def label_correlations(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return one row per ``feature``, with pair_rows and its correlation ``r`` with the label."""
    require_columns(df.columns, [*features, label])
    unpivoted = df.select(
        finite(label).alias("y"),
        F.posexplode(F.array(*map(finite, features))).alias("a", "x"),
    )
    correlation_sql = (
        "nanvl(try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), NULL)"
    )
    complete_pairs = unpivoted.filter("x IS NOT NULL AND y IS NOT NULL")
    feature_indices = df.sparkSession.sql(
        f"SELECT explode(sequence(0, {len(features) - 1})) AS a"
    )
    grouped = complete_pairs.unionByName(
        feature_indices, allowMissingColumns=True
    ).groupBy("a")
    return grouped.agg(
        F.count("x").alias("pair_rows"), F.expr(f"{correlation_sql} AS r")
    ).selectExpr(
        f"{text_array(features)}[a] AS feature",
        "pair_rows",
        "if(abs(r) > 1, sign(r), r) AS r",
    )


def label_correlations_from_matrix(matrix: DataFrame, label: str) -> DataFrame:
    """Extract the :func:`label_correlations` result from a precomputed correlation matrix."""
    label_pairs = matrix.filter(f"column_b = {text(label)} AND column_a != column_b")
    return label_pairs.selectExpr("column_a AS feature", "pair_rows", "r")


def top_correlated_features(correlations: DataFrame, count: int = 10) -> DataFrame:
    """Rank the top ``count`` features by signed correlation, breaking ties by name."""
    sort_order = [F.round("r", TIE_DECIMALS).desc(), "feature"]
    return rank_top_n(
        correlations.filter("r IS NOT NULL").select("feature", "r"), sort_order, count
    )


def _compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pair_rows and r for each pair of column indices.

    Plain SQL would need hundreds of aggregates, each updated once per row. Instead, matrix products
    reduce each partition to one row of moments per pair, which Spark then merges.
    """
    require_columns(df.columns, columns)
    schema = "a int, b int, " + ", ".join(f"{name} double" for name in MOMENTS)
    numeric_df = df.selectExpr(
        *[f"double({quoted(name)}) AS _{i}" for i, name in enumerate(columns)]
    )
    partition_moments = numeric_df.mapInArrow(pair_moments, schema)
    column_indices_sql = f"explode(sequence(0, {len(columns) - 1}))"
    all_pairs = df.sparkSession.sql(f"SELECT {column_indices_sql} AS a").selectExpr(
        "a", f"{column_indices_sql} AS b"
    )

    def mean_delta_sql(side: str) -> str:
        window_sql = "OVER (PARTITION BY a, b)"
        return f"mean_{side} - sum(n * mean_{side}) {window_sql} / sum(n) {window_sql} AS gap_{side}"

    def centered_norm_sql(side: str) -> str:
        has_variance = f"max(squares_{side}) > 0 OR min(mean_{side}) < max(mean_{side})"
        return f"if({has_variance}, sqrt(sum(squares_{side} + n * gap_{side} * gap_{side})), NULL)"

    correlation_sql = f"nanvl(try_divide(sum(products + n * gap_a * gap_b), {centered_norm_sql('a')} * {centered_norm_sql('b')}), NULL)"
    return (
        partition_moments.unionByName(all_pairs, allowMissingColumns=True)
        .selectExpr("*", mean_delta_sql("a"), mean_delta_sql("b"))
        .groupBy("a", "b")
        .agg(
            F.expr("coalesce(sum(bigint(n)), 0) AS pair_rows"),
            F.expr(f"{correlation_sql} AS r"),
        )
        .withColumn("r", F.expr("if(a = b OR abs(r) > 1, sign(r), r)"))
    )
