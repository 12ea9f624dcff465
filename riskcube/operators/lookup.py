"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions.sql import quoted
from riskcube.runtime import estimate_size_bytes

BROADCAST_BYTES = 10 * 1024 * 1024

# Hot keys are detected from a sample. Any key outside the top 1000 accounts for less than 0.1% of the rows.
HOT_KEY_ROWS = 20_000
HOT_KEY_SAMPLE = 0.01
HOTTEST_KEYS = 1000


def join_matching_nulls(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left``."""
    aliases = {name: f"_other_{i}" for i, name in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Check if the estimated size allows a broadcast. Only materialized tables and their filters or aggregates qualify."""
    return estimate_size_bytes(table) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key; ``how`` must not be a right or full outer join.

    The table is broadcast if Spark estimates its size at no more than ``BROADCAST_BYTES``. Otherwise a
    shuffle join is used, with the hot keys of ``rows`` salted to spread them across tasks.
    """
    join = join_matching_nulls if match_nulls else DataFrame.join
    if is_broadcastable(table):
        return join(rows, F.broadcast(table), list(on), how)

    key_hash = _key_hash_sql(rows, table, on)
    hot_hashes = _find_skewed_values(rows, key_hash)
    if not hot_hashes:
        return join(rows, table, list(on), how)

    # Salt by input partition ID: it spreads out identical rows and is deterministic across task retries.
    is_hot = f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn(
        "_salt", F.expr(f"if({is_hot}, spark_partition_id() % {num_salts}, 0)")
    )
    replicated_df = table.withColumn(
        "_salt", F.expr(f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0)))")
    )
    return join(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def _key_hash_sql(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> str:
    """Build a SQL expression that hashes the join key identically on both sides, even if their types differ."""
    common_types = rows.select(*on).union(table.select(*on)).dtypes
    return f"xxhash64({', '.join(f'CAST({quoted(name)} AS {data_type})' for name, data_type in common_types)})"


def _find_skewed_values(rows: DataFrame, expression: str) -> list[int]:
    counts_df = (
        rows.selectExpr(f"{expression} AS value")
        .sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy("value")
        .count()
    )
    skewed_df = counts_df.filter(
        F.col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE
    ).orderBy(F.desc("count"))
    return [row.value for row in skewed_df.take(HOTTEST_KEYS)]
