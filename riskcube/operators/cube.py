"""Iceberg cubes: aggregate over every subset of dimensions, keeping cells that meet a minimum support.

Rows are first aggregated to the base cuboid, which is then rolled up a few dimensions at a time.
After each step, cells that can no longer reach the minimum support are pruned. This implements the
pruning of bottom-up cubing (Beyer and Ramakrishnan, SIGMOD 1999) with joins and aggregations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcube.functions.numbers import finite
from riskcube.functions.sql import quoted, quoted_list, text
from riskcube.operators.lookup import lookup_join
from riskcube.schema import require_columns
from riskcube.sources.scratch import checkpoint, materialize

ALL = "ALL"
RATE = "diabetes_rate"

# Each step multiplies the cell count by at most 2 ** STEP_DIMENSIONS before pruning and merging.
STEP_DIMENSIONS = 5
# Each dimension takes one bit of the rolled_up column.
MAX_DIMENSIONS = 62
# Inline up to this many frequent values in the query plan; above that, use a join.
MAX_LISTED_VALUES = 10_000


@dataclass(frozen=True)
class MinSupport:
    """Minimum rows per cell: an absolute count, a fraction of all rows, or the lesser of the two."""

    rows: int | None = None
    share: float | None = None

    def __post_init__(self) -> None:
        if self.rows is None and self.share is None:
            raise ValueError("Minimum support needs a number of rows or a share")
        if self.rows is not None and self.rows < 1:
            raise ValueError(f"Minimum support must be at least 1, not {self.rows}")
        if self.share is not None and not 0 < self.share <= 1:
            raise ValueError(
                f"A share of rows must lie above 0 and at most at 1, not {self.share}"
            )

    @classmethod
    def of(cls, value: MinSupport | int) -> MinSupport:
        return value if isinstance(value, MinSupport) else cls(rows=value)

    def rows_among(self, total_rows: int) -> int:
        """Return the minimum support as a row count for a table with ``total_rows`` rows."""
        if self.share is None:
            return self.rows
        rows_from_share = max(1, math.ceil(Fraction(str(self.share)) * total_rows))
        return min(rows_from_share, self.rows or rows_from_share)


def total_support(cells: DataFrame) -> int:
    """Return the number of source rows aggregated into the base cuboid."""
    return cells.selectExpr("coalesce(sum(support), 0)").first()[0]


def compute_base_cuboid(df: DataFrame, dims: Sequence[str], measure: str) -> DataFrame:
    """Group by all dimensions and compute the additive totals support, measure_sum and measure_count."""
    require_columns(df.columns, [*dims, measure])
    if len({name.lower() for name in dims}) < len(dims):
        raise ValueError(f"A dimension is named twice: {', '.join(dims)}")
    return (
        df.withColumn("_measure", finite(measure))
        .groupBy(*dims)
        .agg(
            F.expr("count(*) AS support"),
            F.expr("coalesce(sum(_measure), 0D) AS measure_sum"),
            F.expr("count(_measure) AS measure_count"),
        )
    )


def roll_up(
    cells: DataFrame,
    dims: Sequence[str],
    min_support: MinSupport | int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the base cuboid over every subset of ``dims``, keeping cells that meet ``min_support``.

    The ``within`` columns are never rolled up, and all other columns are summed. A rolled-up
    dimension is null and sets its bit in ``rolled_up``; the last dimension has the lowest bit.
    """
    if len(dims) > MAX_DIMENSIONS:
        raise ValueError(f"A cube can have at most {MAX_DIMENSIONS} dimensions")
    group_keys = {name.lower() for name in (*within, *dims)}
    sum_exprs = [
        F.expr(f"sum({quoted(name)}) AS {quoted(name)}")
        for name in cells.columns
        if name.lower() not in group_keys
    ]

    def merge_cells(partial_cells: DataFrame) -> DataFrame:
        return partial_cells.groupBy(*within, *dims, "rolled_up").agg(*sum_exprs)

    is_multi_step = len(dims) > STEP_DIMENSIONS
    cells, threshold = _resolve_support_threshold(
        cells, MinSupport.of(min_support), store=is_multi_step
    )
    cells, steps = cells.withColumn("rolled_up", F.expr("0L")), [list(dims)]
    if is_multi_step:
        cells, max_support_by_dim = _roll_up_rare_values(cells, dims, threshold)
        steps = _plan_expansion_steps(dims, max_support_by_dim)

    *pruning_steps, last_step = steps
    expanded_dims: list[str] = []
    for step_dims in pruning_steps:
        cells = checkpoint(cells) if expanded_dims else cells
        expanded_dims += step_dims
        cells = merge_cells(
            _expand_and_prune_cells(
                cells, step_dims, dims, [*within, *expanded_dims], threshold
            )
        )
    return merge_cells(_expand_rollups(cells, last_step, dims)).filter(
        f"support >= {threshold}"
    )


def _expand_and_prune_cells(
    cells: DataFrame,
    step_dims: Sequence[str],
    dims: Sequence[str],
    prefix_cols: Sequence[str],
    threshold: int,
) -> DataFrame:
    """Expand cells over ``step_dims`` and prune those whose prefix is below the support threshold.

    A cell's prefix is its roll-up over the dimensions not yet expanded. Prefixes are matched by hash;
    a collision can only retain extra cells, which the final support filter removes.
    """
    prefix_bits_sql = f"rolled_up & {_grouping_bitmask(prefix_cols, dims)}L"
    support = F.sum("support").alias("support")
    prefix_hash = F.expr(
        f"xxhash64({prefix_bits_sql}, {quoted_list(prefix_cols)}) AS _prefix"
    )
    base_prefixes = cells.groupBy(
        *prefix_cols, F.expr(f"{prefix_bits_sql} AS rolled_up")
    ).agg(support)
    frequent_prefixes = (
        _expand_rollups(base_prefixes, step_dims, dims)
        .groupBy(prefix_hash)
        .agg(support)
        .filter(f"support >= {threshold}")
    )
    expanded_cells = _expand_rollups(cells, step_dims, dims).select("*", prefix_hash)
    return lookup_join(
        expanded_cells,
        materialize(frequent_prefixes.select("_prefix")),
        ["_prefix"],
        "left_semi",
    )


def _resolve_support_threshold(
    cells: DataFrame, min_support: MinSupport, store: bool = False
) -> tuple[DataFrame, int]:
    """Return the cells, checkpointed if they will be reused, and the minimum support as a row count."""
    cells = checkpoint(cells) if store or min_support.share else cells
    threshold = (
        min_support.rows_among(total_support(cells))
        if min_support.share
        else min_support.rows
    )
    return cells, threshold


def _roll_up_rare_values(
    cells: DataFrame, dims: Sequence[str], threshold: int
) -> tuple[DataFrame, dict[str, int]]:
    """Roll up dimension values that are too rare to meet the support threshold, ahead of expansion.

    Also returns the highest single-value support for each dimension that has a frequent value.
    """
    hash_exprs = {name: f"xxhash64({quoted(name)})" for name in dims}
    value_hashes = cells.selectExpr(
        f"posexplode(array({', '.join(hash_exprs.values())})) AS (place, _hash)",
        "support",
    )
    frequent_values = (
        value_hashes.groupBy("place", "_hash")
        .agg(F.sum("support").alias("rows"))
        .filter(f"rows >= {threshold}")
    )
    frequent_rows, is_frequent, flagged_cells = (
        frequent_values.take(MAX_LISTED_VALUES + 1),
        {},
        cells,
    )
    if len(frequent_rows) <= MAX_LISTED_VALUES:
        for dim_index, name in enumerate(dims):
            hash_literals = ", ".join(
                f"{row['_hash']}L" for row in frequent_rows if row.place == dim_index
            )
            is_frequent[name] = (
                f"{hash_exprs[name]} IN ({hash_literals})" if hash_literals else "false"
            )
    else:
        frequent_values = materialize(frequent_values)
        frequent_rows = (
            frequent_values.groupBy("place").agg(F.max("rows").alias("rows")).collect()
        )
        for dim_index, name in enumerate(dims):
            is_frequent[name] = f"_common_{dim_index}"
            dim_lookup = frequent_values.filter(f"place = {dim_index}").selectExpr(
                "_hash", f"true AS {is_frequent[name]}"
            )
            flagged_cells = lookup_join(
                flagged_cells.withColumn("_hash", F.expr(hash_exprs[name])),
                dim_lookup,
                ["_hash"],
            )

    masked_dims = {
        name: F.expr(f"if({is_frequent[name]}, {quoted(name)}, NULL)") for name in dims
    }
    bitmask_sql = " | ".join(
        f"if({is_frequent[name]}, 0L, {_grouping_bitmask([name], dims)}L)"
        for name in dims
    )
    max_support_by_dim = {
        dims[row.place]: row.rows
        for row in sorted(frequent_rows, key=lambda row: row.rows)
    }
    return (
        flagged_cells.withColumns(
            {**masked_dims, "rolled_up": F.expr(bitmask_sql)}
        ).select(cells.columns),
        max_support_by_dim,
    )


def _plan_expansion_steps(
    dims: Sequence[str], max_support_by_dim: dict[str, int]
) -> list[list[str]]:
    """Split the dimensions into similarly sized steps. The least skewed go first because they prune the most."""
    sorted_dims = sorted(dims, key=lambda name: max_support_by_dim.get(name, 0))
    num_steps = math.ceil(len(dims) / STEP_DIMENSIONS)
    return [
        sorted_dims[i * len(dims) // num_steps : (i + 1) * len(dims) // num_steps]
        for i in range(num_steps)
    ]


def _grouping_bitmask(names: Sequence[str], dims: Sequence[str]) -> int:
    return sum(
        1 << bit_index for bit_index, name in enumerate(reversed(dims)) if name in names
    )


def _expand_rollups(
    cells: DataFrame, step_dims: Sequence[str], dims: Sequence[str]
) -> DataFrame:
    """Emit one copy of each cell per subset of its remaining ``step_dims``, with that subset rolled up."""
    subset_masks = [0]
    for name in step_dims:
        subset_masks += [
            mask | _grouping_bitmask([name], dims) for mask in subset_masks
        ]
    masked_dims = {
        name: F.expr(
            f"if(_subset & {_grouping_bitmask([name], dims)}L = 0, {quoted(name)}, NULL)"
        )
        for name in step_dims
    }
    return (
        cells.selectExpr(
            "*",
            f"explode(array({', '.join(f'{mask}L' for mask in subset_masks)})) AS _subset",
        )
        .filter("_subset & rolled_up = 0")
        .withColumns({**masked_dims, "rolled_up": F.expr("rolled_up | _subset")})
        .drop("_subset")
    )


def with_mean(
    cells: DataFrame, sum_name: str = "positive_count", mean_name: str = RATE
) -> DataFrame:
    """Convert the additive totals to named sum and mean columns. The mean is null for cells with no values."""
    cells_with_mean = cells.withColumn(
        "measure_count", F.expr("try_divide(measure_sum, measure_count)")
    )
    return cells_with_mean.withColumnsRenamed(
        {"measure_sum": sum_name, "measure_count": mean_name}
    )


def iceberg_cube(
    df: DataFrame,
    dims: Sequence[str],
    measure: str,
    min_support: MinSupport | int,
    sum_name: str = "positive_count",
    mean_name: str = RATE,
) -> DataFrame:
    """Return every cube cell that meets the minimum support.

    Each cell has its typed dimensions, ``rolled_up``, ``support`` and the measure's sum and mean.
    Support counts all rows in a cell; sum and mean skip missing values. A null dimension value forms
    its own group. With no dimensions, the only cell is the grand total.
    """
    return with_mean(
        roll_up(compute_base_cuboid(df, dims, measure), dims, min_support),
        sum_name,
        mean_name,
    )


def label_cells(cube: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Cast dimensions to strings, using 'ALL' where rolled up. Missing dimension values stay null."""

    def label_expr(name: str) -> Column:
        return F.expr(
            f"if(rolled_up & {_grouping_bitmask([name], dims)}L = 0, string({quoted(name)}), {text(ALL)})"
        )

    return cube.withColumns({name: label_expr(name) for name in dims}).drop("rolled_up")


def aggregate_iceberg_groups(
    df: DataFrame,
    dims: Sequence[str],
    measure: str,
    min_support: MinSupport | int,
    mean_name: str = RATE,
) -> DataFrame:
    """Return the support and mean of base cuboid groups that meet the minimum support, without roll-ups."""
    cells, threshold = _resolve_support_threshold(
        compute_base_cuboid(df, dims, measure), MinSupport.of(min_support)
    )
    return with_mean(
        cells.filter(f"support >= {threshold}"), mean_name=mean_name
    ).select(*dims, "support", mean_name)


def risk_sort_order(dims: Sequence[str], mean_name: str = RATE) -> list[Column]:
    """Return sort keys: mean descending, support descending, then dimensions ascending, all with nulls last."""
    return [
        F.desc_nulls_last(mean_name),
        F.desc("support"),
        *map(F.asc_nulls_last, dims),
    ]


def match_highest_risk_cell(
    rows: DataFrame, cube: DataFrame, dims: Sequence[str], mean_name: str = RATE
) -> DataFrame:
    """Replace each row's dimensions with the labelled matching cell that has the highest mean.

    ``cube`` comes from :func:`iceberg_cube`. Ties are broken as in :func:`risk_sort_order`, and rows
    that match no cell with a non-null mean are dropped. The lookup runs once per distinct
    combination of dimensions, not per row.
    """
    distinct_keys = (
        rows.select(*dims)
        .distinct()
        .selectExpr("*", f"struct({quoted_list(dims)}) AS _own", "0L AS rolled_up")
    )
    cells = materialize(cube.filter(f"{quoted(mean_name)} IS NOT NULL"))
    matching_cells = lookup_join(
        _expand_rollups(distinct_keys, dims, dims),
        cells,
        [*dims, "rolled_up"],
        "inner",
        match_nulls=True,
    )
    cell_sql = f"struct({quoted_list([*dims, 'support', mean_name])})"
    highest_risk_cells = (
        label_cells(matching_cells, dims)
        .groupBy("_own")
        .agg(
            F.expr(
                f"min_by({cell_sql}, struct(-{quoted(mean_name)}, -support, {quoted_list(dims)})) AS _cell"
            )
        )
        .select("_own.*", "_cell")
    )
    matched_rows = lookup_join(
        rows, materialize(highest_risk_cells), dims, "inner", match_nulls=True
    )
    return matched_rows.drop(*dims).select("*", "_cell.*").drop("_cell")
