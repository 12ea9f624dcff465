"""Build a star schema from a flat table, denormalize it, and audit its key integrity."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions.sql import quoted, quoted_list, text, text_array
from riskcube.operators.lookup import is_broadcastable, lookup_join
from riskcube.operators.ordering import rank_rows
from riskcube.runtime import run_concurrently
from riskcube.schema import Dimension, StarSchemaSpec, require_columns
from riskcube.sources.scratch import materialize

DimensionTables = Mapping[Dimension, DataFrame]


@dataclass(frozen=True)
class StarSchema:
    """A fact table with its dimension tables."""

    spec: StarSchemaSpec
    dimensions: DimensionTables
    fact: DataFrame

    @property
    def tables(self) -> dict[str, DataFrame]:
        """All tables keyed by name, with the fact table last."""
        return {
            **{dimension.table: df for dimension, df in self.dimensions.items()},
            self.spec.fact_table: self.fact,
        }

    def create_views(self) -> None:
        """Register each table as a temporary view under its name."""
        for name, table in self.tables.items():
            table.createOrReplaceTempView(name)


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def extract_distinct_combinations(
    df: DataFrame, dimensions: Sequence[Dimension], order_col: str
) -> DataFrame:
    """Return the distinct attribute combinations of all dimensions, computed in a single pass.

    Each row contains the ``dimension_name``, that dimension's attributes (the others are null), the
    combination's minimum ``order_col`` value as ``first_seen``, and its ``row_count``.
    """
    attributes = [name for dimension in dimensions for name in dimension.attributes]
    require_columns(df.columns, [order_col, *attributes])
    cases = [
        f"WHEN grouping({quoted(d.attributes[0])}) = 0 THEN {text(d.name)}"
        for d in dimensions
    ]
    return df.groupingSets(
        [list(dimension.attributes) for dimension in dimensions], *attributes
    ).agg(
        F.expr(f"CASE {' '.join(cases)} END AS dimension_name"),
        F.expr(f"min({quoted(order_col)}) AS first_seen"),
        F.expr("count(*) AS row_count"),
    )


def assign_surrogate_keys(
    combinations_df: DataFrame, start_keys: Mapping[str, int] | None = None
) -> DataFrame:
    """Assign each combination a consecutive ``dimension_key`` in order of first appearance.

    Keys start at 0, or at the value in ``start_keys`` for the dimension's name.
    """
    ranked_df = rank_rows(
        combinations_df, ["first_seen"], "dimension_key", by=["dimension_name"]
    )
    map_args = ", ".join(
        f"{text(name)}, {key}L" for name, key in (start_keys or {}).items()
    )
    start_key_sql = f"map({map_args})[dimension_name]" if map_args else "0"
    return ranked_df.withColumn(
        "dimension_key", F.expr(f"dimension_key - 1 + {start_key_sql}")
    )


def split_dimension_tables(
    keyed_df: DataFrame, dimensions: Sequence[Dimension]
) -> DimensionTables:
    """Split keyed combinations into one table per dimension, materializing them first so their size is known."""
    materialized_df = materialize(keyed_df)
    tables = [
        materialized_df.filter(f"dimension_name = {text(dimension.name)}").selectExpr(
            f"dimension_key AS {quoted(dimension.key)}",
            *map(quoted, dimension.attributes),
        )
        for dimension in dimensions
    ]
    if not is_broadcastable(materialized_df):
        # Materialize each dimension separately so that small ones do not inherit the combined size estimate.
        tables = run_concurrently(
            keyed_df.sparkSession, [partial(materialize, table) for table in tables]
        )
    return dict(zip(dimensions, tables))


def deduplicate_dimensions(tables: DimensionTables) -> DimensionTables:
    """Deduplicate each dimension table by its attributes, keeping the smallest surrogate key."""
    return {
        dimension: table.groupBy(*dimension.attributes).agg(
            F.min(dimension.key).alias(dimension.key)
        )
        for dimension, table in tables.items()
    }


def resolve_surrogate_keys(df: DataFrame, tables: DimensionTables) -> DataFrame:
    """Replace attributes with surrogate keys using null-safe joins. Unmatched combinations get a null key."""
    for dimension, table in tables.items():
        df = lookup_join(df, table, dimension.attributes, match_nulls=True)
    return df.drop(*[name for dimension in tables for name in dimension.attributes])


def build_dimension_tables(
    df: DataFrame, dimensions: Sequence[Dimension], order_col: str
) -> DimensionTables:
    """Build dimension tables from a flat table, with keys from 0 in order of first appearance by ``order_col``."""
    return split_dimension_tables(
        assign_surrogate_keys(extract_distinct_combinations(df, dimensions, order_col)),
        dimensions,
    )


def build_star_schema(df: DataFrame, spec: StarSchemaSpec) -> StarSchema:
    """Split a flat table into dimension tables and a fact table. Rows must already have IDs."""
    require_columns(df.columns, spec.flat_columns)
    tables = build_dimension_tables(df, spec.dimensions, spec.id_column)
    return StarSchema(
        spec, tables, resolve_surrogate_keys(df, tables).select(spec.fact_columns)
    )


def flatten(
    star: StarSchema, extra_cols: Sequence[str] = (), keep_orphans: bool = False
) -> DataFrame:
    """Denormalize to one row per fact, placing the fact columns in ``extra_cols`` after the ID.

    Facts with an unmatched dimension are dropped unless ``keep_orphans`` is set, in which case those attributes are null.
    """
    df = star.fact
    for dimension, table in star.dimensions.items():
        df = lookup_join(
            df, table, [dimension.key], "left" if keep_orphans else "inner"
        )
    id_column, *value_cols = star.spec.flat_columns
    return df.selectExpr(*map(quoted, [id_column, *extra_cols, *value_cols]))


def _count_key_usage(star: StarSchema) -> DataFrame:
    """For each table and key value, count the rows that define the key and the facts that reference it."""
    # Tables are numbered in StarSchema.tables order. A fact references its dimension keys and defines its own ID.
    key_cols_sql = quoted_list(
        [*(dimension.key for dimension in star.dimensions), star.spec.id_column]
    )
    fact_keys_df = star.fact.selectExpr(
        f"posexplode(array({key_cols_sql})) AS (table_no, key)"
    ).selectExpr("*", f"table_no = {len(star.dimensions)} AS defines")
    dimension_key_dfs = [
        table.selectExpr(
            f"{i} AS table_no", f"{quoted(dimension.key)} AS key", "true AS defines"
        )
        for i, (dimension, table) in enumerate(star.dimensions.items())
    ]
    return (
        stack([fact_keys_df, *dimension_key_dfs])
        .groupBy("table_no", "key")
        .agg(
            F.expr("count_if(defines) AS definitions"),
            F.expr("count_if(NOT defines) AS uses"),
        )
        .selectExpr(
            f"{text_array(star.tables)}[table_no] AS table_name",
            "key",
            "definitions",
            "uses",
        )
    )


def check_keys(star: StarSchema) -> None:
    """Raise ``ValueError`` unless all primary keys are unique and non-null and all foreign keys resolve."""
    violations = (
        _count_key_usage(star)
        .filter("definitions != 1 OR key IS NULL")
        .groupBy("table_name")
        .count()
        .collect()
    )
    if violations:
        details = ", ".join(
            f"{count} for {table}" for table, count in sorted(violations)
        )
        raise ValueError(f"Key values that are repeated, null or undefined: {details}")


def audit(star: StarSchema) -> DataFrame:
    """Return integrity metrics per table: duplicate keys and combinations, unused rows, and null and orphan keys."""
    key_metrics_df = (
        _count_key_usage(star)
        .groupBy("table_name")
        .agg(
            F.expr("sum(definitions) AS row_count"),
            F.expr("sum(greatest(definitions - 1, 0)) AS duplicate_keys"),
            F.expr("sum(if(uses = 0, definitions, 0)) AS unused_rows"),
            F.expr("sum(if(key IS NULL, uses, 0)) AS null_key_facts"),
            F.expr(
                "sum(if(key IS NOT NULL AND definitions = 0, uses, 0)) AS orphan_facts"
            ),
        )
    )
    duplicate_count_dfs = [
        table.groupBy(*dimension.attributes)
        .count()
        .selectExpr(
            f"{text(dimension.table)} AS table_name",
            "count - 1 AS duplicate_combinations",
        )
        for dimension, table in star.dimensions.items()
    ]
    table_names_df = star.fact.sparkSession.sql(
        f"SELECT explode({text_array(star.tables)}) AS table_name"
    )
    metrics_df = stack(
        [
            table_names_df,
            key_metrics_df,
            _count_invalid_key_facts(star),
            *duplicate_count_dfs,
        ]
    )
    totals_df = metrics_df.groupBy("table_name").agg(
        *[
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in metrics_df.columns[1:]
        ]
    )
    is_dimension = f"table_name != {text(star.spec.fact_table)}"
    return totals_df.selectExpr(
        "table_name",
        "row_count",
        "duplicate_keys",
        f"if({is_dimension}, duplicate_combinations, NULL) AS duplicate_combinations",
        f"if({is_dimension}, unused_rows, NULL) AS unused_rows",
        "null_key_facts",
        "orphan_facts",
        "duplicate_keys + null_key_facts + orphan_facts = 0 AS passed",
    )


def _count_invalid_key_facts(star: StarSchema) -> DataFrame:
    """Count the facts with at least one null foreign key, and those with at least one orphan foreign key."""
    fact_df = star.fact
    null_conditions = []
    orphan_conditions = []
    for i, (dimension, table) in enumerate(star.dimensions.items()):
        dimension_keys_df = table.selectExpr(
            quoted(dimension.key), f"true AS _known_{i}"
        ).distinct()
        fact_df = lookup_join(fact_df, dimension_keys_df, [dimension.key])
        null_conditions.append(f"{quoted(dimension.key)} IS NULL")
        orphan_conditions.append(
            f"{quoted(dimension.key)} IS NOT NULL AND _known_{i} IS NULL"
        )
    return fact_df.selectExpr(
        f"{text(star.spec.fact_table)} AS table_name",
        f"count_if({' OR '.join(null_conditions)}) AS null_key_facts",
        f"count_if({' OR '.join(orphan_conditions)}) AS orphan_facts",
    )
