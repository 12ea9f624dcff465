"""Operators for full-row updates that may arrive late, duplicated or out of order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions.sql import quoted, quoted_list, text
from riskcube.operators.cleaning import split_by_completeness
from riskcube.operators.star import (
    StarSchema,
    assign_surrogate_keys,
    extract_distinct_combinations,
    split_dimension_tables,
    resolve_surrogate_keys,
    deduplicate_dimensions,
    stack,
)

# Updates to the same row are ordered by these columns. A null timestamp sorts as the oldest.
REVISION_TYPES = {"changed_at": "timestamp", "update_id": "bigint"}
_REVISION_SQL = f"struct({quoted_list(REVISION_TYPES)})"

# Dropping this many low bits groups keys into 128 buckets. Free keys are found between the buckets' used ranges.
KEY_RANGE_BITS = 56
MAX_KEY = 2**63 - 1


def validate_updates(
    updates: DataFrame, id_column: str, value_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split typed updates into valid rows (ID and all values present) and rejected rows with a ``reason``."""
    valid_df, rejected_df = split_by_completeness(updates, [id_column, *value_cols])
    reason = F.expr("'missing ' || array_join(missing_columns, ', ')")
    return valid_df, rejected_df.withColumn("reason", reason).drop("missing_columns")


def get_latest_revisions(updates: DataFrame, id_column: str) -> DataFrame:
    """Return the latest update for each ID. Uses an aggregate so that hot keys are reduced before the shuffle."""
    value_cols = [name for name in updates.columns if name != id_column]
    latest = F.expr(
        f"max_by(struct({quoted_list(value_cols)}), {_REVISION_SQL}) AS _newest"
    )
    return updates.groupBy(id_column).agg(latest).select(id_column, "_newest.*")


def get_pending_updates(
    updates: DataFrame, applied_df: DataFrame, id_column: str
) -> DataFrame:
    """Return the latest update for each ID, unless ``applied_df`` already has that revision or a later one."""
    applied_revisions_df = applied_df.selectExpr(
        quoted(id_column), f"{_REVISION_SQL} AS _applied"
    )
    candidates_df = get_latest_revisions(updates, id_column).join(
        applied_revisions_df, id_column, "left"
    )
    return candidates_df.filter(f"_applied IS NULL OR {_REVISION_SQL} > _applied").drop(
        "_applied"
    )


def upsert_rows(
    target_df: DataFrame, source_df: DataFrame, id_column: str
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``, replacing rows with a matching ID and inserting the rest."""
    return target_df.join(
        source_df.select(id_column), id_column, "left_anti"
    ).unionByName(source_df)


def find_free_key_ranges(
    star: StarSchema, previous_ranges: Mapping[str, range] | None = None
) -> dict[str, range]:
    """Map each dimension name to a large range of keys unused by both its table and the fact table.

    The range usually starts above the highest key and runs to the maximum, or to a sentinel such as the largest
    bigint. Reusing a key that a fact references could link an orphan fact to an unrelated dimension row.
    Passing ``previous_ranges`` skips the fact table scan, which is safe because a merge adds no orphans.
    """
    dimension_key_dfs = [
        table.select(dimension.key) for dimension, table in star.dimensions.items()
    ]
    stack_args = ", ".join(
        f"{text(dimension.name)}, {quoted(dimension.key)}"
        for dimension in star.dimensions
    )
    keys_df = stack(
        dimension_key_dfs
        if previous_ranges
        else [*dimension_key_dfs, star.fact.select(star.spec.keys)]
    )
    used_keys_df = keys_df.selectExpr(
        f"stack({len(dimension_key_dfs)}, {stack_args}) AS (name, key)"
    ).filter("key >= 0")
    buckets = (
        used_keys_df.groupBy("name", F.shiftright("key", KEY_RANGE_BITS))
        .agg(F.min("key"), F.max("key"))
        .collect()
    )

    def find_largest_gap(name: str) -> range:
        bounds = previous_ranges[name] if previous_ranges else range(MAX_KEY)
        used_ranges = sorted(
            (low, high + 1)
            for dimension_name, _, low, high in buckets
            if dimension_name == name
        )
        edges = [0, *chain.from_iterable(used_ranges), MAX_KEY]
        gaps = zip(edges[::2], edges[1::2])
        return max(
            (
                range(max(start, bounds.start), min(stop, bounds.stop))
                for start, stop in gaps
            ),
            key=len,
        )

    return {
        dimension.name: find_largest_gap(dimension.name)
        for dimension in star.dimensions
    }


def build_star_delta(
    star: StarSchema, revisions: DataFrame, free_keys: Mapping[str, range]
) -> StarSchema:
    """Build the delta for flat revisions: dimension rows for new combinations, and one fact row per revision."""
    spec = star.spec
    existing_df = stack(
        df.selectExpr(f"{text(d.name)} AS dimension_name", "*")
        for d, df in star.dimensions.items()
    )
    # Structs are compared field by field with nulls treated as equal, so this join key is null-safe.
    join_key_sql = (
        f"struct(dimension_name, {quoted_list(spec.attributes)}) AS _combination"
    )
    incoming_df = extract_distinct_combinations(
        revisions, spec.dimensions, spec.id_column
    ).selectExpr("*", join_key_sql)
    unmatched_df = incoming_df.join(
        existing_df.selectExpr(join_key_sql), "_combination", "left_anti"
    ).drop("_combination")
    keyed_df = assign_surrogate_keys(
        unmatched_df, {name: keys.start for name, keys in free_keys.items()}
    )
    key_limits_sql = ", ".join(
        f"{text(name)}, {keys.stop}L" for name, keys in free_keys.items()
    )
    key_range_check = f"assert_true(dimension_key < map({key_limits_sql})[dimension_name], 'No free key is left') IS NULL"
    new_dims = split_dimension_tables(keyed_df.filter(key_range_check), spec.dimensions)
    merged_dims = {
        d: table.unionByName(new_dims[d])
        for d, table in deduplicate_dimensions(star.dimensions).items()
    }
    fact_df = resolve_surrogate_keys(revisions, merged_dims)
    return StarSchema(
        spec, new_dims, fact_df.select(*spec.fact_columns, *REVISION_TYPES)
    )
