"""Distributed running totals, ranks and row numbers that avoid moving a whole table or group to one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcube.functions.sql import quoted
from riskcube.operators.lookup import join_matching_nulls
from riskcube.sources.scratch import checkpoint, materialize

SortOrder = Sequence[str | Column]

# Unique integer keys that differ only in their lowest 12 bits form a block of at most 4096 rows.
BLOCK_BITS = 12


def with_running_totals(
    df: DataFrame,
    order: SortOrder,
    sum_exprs: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals in the given order within each ``by`` group.

    For each name and SQL expression in ``sum_exprs``, the column ``<name>`` holds the cumulative sum including
    the current row, and ``<name>_total`` holds the group total. The expressions must not evaluate to null.

    Rows are range-partitioned, so a large group spans many similarly sized partitions. Each partition
    is summed independently and then offset by the totals of the preceding partitions.
    """
    # Range boundaries are resampled on every evaluation, so checkpoint to keep them stable.
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order).withColumn("_slice", F.spark_partition_id())
    )
    num_partitions = partitioned_df.rdd.getNumPartitions()
    sums = {name: F.expr(f"sum({expr})") for name, expr in sum_exprs.items()}

    partition_window = Window.partitionBy(*by, "_slice")
    running_window = partition_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The window sorts by its partition columns first, which is slow unless the rows are already sorted.
    sorted_df = partitioned_df.repartitionById(
        max(num_partitions, 1), "_slice"
    ).sortWithinPartitions(*order)
    running_df = sorted_df.withColumns(
        {name: total.over(running_window) for name, total in sums.items()}
    )
    if num_partitions <= 1:
        totals = {
            f"{name}_total": total.over(partition_window)
            for name, total in sums.items()
        }
        return running_df.withColumns(totals).drop("_slice")

    global_sums = {
        name: F.expr(f"{quoted(name)} + coalesce({quoted(f'_before_{name}')}, 0)")
        for name in sums
    }
    joined_df = join_matching_nulls(
        running_df, _compute_slice_offsets(partitioned_df, sums, by), [*by, "_slice"]
    )
    return joined_df.withColumns(global_sums).drop(
        "_slice", *[f"_before_{name}" for name in sums]
    )


def _compute_slice_offsets(
    partitioned_df: DataFrame, sums: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Materialize each group's partition offsets and totals. The windows process only one row per partition."""
    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = partitioned_df.groupBy(*by, "_slice").agg(
        *[total.alias(name) for name, total in sums.items()]
    )
    return materialize(
        subtotals_df.select(
            *by,
            "_slice",
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in sums
            ],
            *[F.sum(name).over(full_window).alias(f"{name}_total") for name in sums],
        )
    )


def rank_rows(
    df: DataFrame, order: SortOrder, output_col: str = "rank_no", by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group. The sort order must have no ties."""
    return with_running_totals(df, order, {output_col: "1"}, by).drop(
        f"{output_col}_total"
    )


def rank_top_n(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank_no`` as the first column."""
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(n).select(rank.alias("rank_no"), "*")


def limit_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the first ``n`` rows by a unique key. Only the key is fully scanned; data skipping prunes most other reads."""
    max_key = df.select(key).orderBy(key).limit(n).agg(F.max(key)).first()[0]
    return df.filter(F.col(key) <= F.lit(max_key)).orderBy(key).limit(n)


@dataclass(frozen=True)
class RowIndexer:
    """Assigns zero-based row indexes ordered by a unique, non-null key whose last column is an integer.

    Fitting reads only the key columns, to count the rows in each block of adjacent keys. The index can
    then be added to any table with the same keys, whatever its other columns, with one shuffle on the block ID.
    """

    key: Sequence[str]
    block_starts: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, key: Sequence[str]) -> RowIndexer:
        blocked_df, block_cols = _with_block_id(df, key)
        block_ends_df = with_running_totals(
            blocked_df.groupBy(*block_cols).count(), block_cols, {"_end": "count"}
        )
        return cls(
            key,
            materialize(
                block_ends_df.select(*block_cols, F.expr("_end - count AS _start"))
            ),
        )

    def add_to(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the row index as the first column. ``df`` must contain exactly the fitted keys."""
        blocked_df, block_cols = _with_block_id(df, self.key)
        row_index = (
            F.col("_start")
            + F.row_number().over(Window.partitionBy(*block_cols).orderBy(self.key[-1]))
            - 1
        )
        indexed_df = blocked_df.join(self.block_starts, block_cols).withColumn(
            output_col, row_index
        )
        return indexed_df.selectExpr(*map(quoted, [output_col, *df.columns]))


def _with_block_id(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, list[str]]:
    *leading_cols, last_col = key
    return df.withColumn("_block", F.shiftright(quoted(last_col), BLOCK_BITS)), [
        *leading_cols,
        "_block",
    ]


def with_row_index(df: DataFrame, key: Sequence[str], output_col: str) -> DataFrame:
    """Add a zero-based row index as the first column. See :class:`RowIndexer`."""
    return RowIndexer.fit(df, key).add_to(df, output_col)
