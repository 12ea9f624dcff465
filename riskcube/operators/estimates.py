"""Fast approximate statistics with known error, for profiling a table before running the exact jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskcube.functions.numbers import finite
from riskcube.functions.sql import double, quoted, text
from riskcube.operators.cube import (
    MinSupport,
    compute_base_cuboid,
    label_cells,
    roll_up,
    total_support,
)
from riskcube.schema import require_columns
from riskcube.sources.scratch import checkpoint

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
HYPERLOGLOG_BITS = 14

# A single task merges the sketches from all partitions, so their number must not grow with the table.
MAX_SKETCHES = 10_000


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles in one pass with mergeable sketches. Returns measure, percent_point, value_count, estimate."""
    require_columns(df.columns, columns)
    percentiles_sql = (
        f"array({', '.join(f'{percentile}L' for percentile in percentiles)})"
    )
    quantiles_sql = (
        f"array({', '.join(double(percentile / 100) for percentile in percentiles)})"
    )
    accuracy = int(2 / rank_error)
    sketch_exprs = [
        f"struct({text(name)} AS measure, count({quoted(name)}) AS value_count, "
        f"percentile_approx({quoted(name)}, {quantiles_sql}, {accuracy}) AS estimates)"
        for name in columns
    ]
    return (
        df.select(*[finite(name).alias(name) for name in columns])
        .coalesce(MAX_SKETCHES)
        .selectExpr(f"inline(array({', '.join(sketch_exprs)}))")
        .selectExpr("*", f"posexplode({percentiles_sql}) AS (slot, percent_point)")
        .selectExpr(
            "measure",
            "percent_point",
            "value_count",
            "get(estimates, slot) AS estimate",
        )
    )


def estimate_distinct(
    df: DataFrame,
    columns: Sequence[str],
    combinations: Mapping[tuple[str, str], Sequence[str]],
) -> DataFrame:
    """Estimate distinct counts in one pass with HyperLogLog sketches. Returns kind, subject, estimate.

    Each of ``columns`` produces a row of kind 'column' that ignores nulls. ``combinations`` maps a
    (kind, subject) pair to columns counted as a composite key, with null treated as a distinct value.
    """
    require_columns(
        df.columns,
        [*columns, *(name for names in combinations.values() for name in names)],
    )
    hash_exprs = {
        ("column", name): f"nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL)"
        for name in columns
    }
    for subject, names in combinations.items():
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_exprs[subject] = (
            f"xxhash64({', '.join(f'{quoted(name)} IS NULL, {quoted(name)}' for name in names)})"
        )
    sketch_exprs = [
        f"struct({text(kind)} AS kind, {text(subject)} AS subject, "
        f"hll_sketch_estimate(hll_sketch_agg(_{i}, {HYPERLOGLOG_BITS})) AS estimate)"
        for i, (kind, subject) in enumerate(hash_exprs)
    ]
    hashed_df = df.selectExpr(
        *[f"{sql} AS _{i}" for i, sql in enumerate(hash_exprs.values())]
    )
    return hashed_df.coalesce(MAX_SKETCHES).selectExpr(
        f"inline(array({', '.join(sketch_exprs)}))"
    )


def estimate_cube(
    df: DataFrame, dims: Sequence[str], label: str, min_share: float
) -> DataFrame:
    """Return the labelled cells containing at least ``min_share`` of the rows, with ``est_share`` and ``est_rate``.

    The results are exact. Sampling would still scan every row, and categorical dimensions reduce the
    input to a bounded number of base cuboid cells before the shuffle.
    """
    cells = checkpoint(compute_base_cuboid(df, dims, label))
    total_rows = total_support(cells)
    return label_cells(
        roll_up(cells, dims, MinSupport(share=min_share).rows_among(total_rows)), dims
    ).selectExpr(
        *map(quoted, dims),
        f"try_divide(support, {total_rows}) AS est_share",
        "try_divide(measure_sum, measure_count) AS est_rate",
    )
