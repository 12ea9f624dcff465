"""Queries that build, read, audit and update the star-schema warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskcube.functions.sql import double_array, text
from riskcube.operators.cleaning import drop_incomplete, null_non_finite
from riskcube.operators.star import (
    assign_surrogate_keys,
    audit,
    build_star_schema,
    extract_distinct_combinations,
    flatten,
    resolve_surrogate_keys,
    deduplicate_dimensions,
)
from riskcube.plans.cleaning import NO_CLEANING, RECORD_ID
from riskcube.plans.loading import load_deliveries, load_survey
from riskcube.plans.merging import merge_updates, with_merge_outcomes
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import ANSWER_COLUMNS, DIMENSIONS, HEALTH_STAR
from riskcube.queries.deliveries import PARSED_LINES_SQL, archived_deliveries
from riskcube.queries.inputs import (
    ANSWER_COLUMNS_SQL,
    FLAT_WAREHOUSE_SQL,
    IS_COMPLETE_SQL,
    TYPED_SURVEY_SQL,
    LATEST_UPDATES_SQL,
    clip_measures_sql,
    expand_sql_template,
    cast_answers_sql,
    read_typed_survey,
    read_update_batches,
)
from riskcube.schema import Dimension, StarSchemaSpec
from riskcube.sources.scratch import create_scratch_folder
from riskcube.sources.tables import read_input

ORDERS_STAR = StarSchemaSpec(
    fact_table="fact_orders",
    id_column="o_orderkey",
    dimensions=(
        Dimension("profile", ("o_orderpriority", "order_year")),
        Dimension("customer", ("o_custkey",)),
    ),
    measures=("o_totalprice",),
    label="is_finished",
    types={
        "o_orderkey": "bigint",
        "o_orderpriority": "string",
        "order_year": "int",
        "o_custkey": "bigint",
        "o_totalprice": "double",
        "is_finished": "bigint",
    },
)


def _keyed_facts_sql(source: str, spec: StarSchemaSpec, value_exprs: str) -> str:
    min_id_exprs = [
        f"min({spec.id_column}) OVER (PARTITION BY {', '.join(d.attributes)}) AS first_{d.name}"
        for d in spec.dimensions
    ]
    key_exprs = expand_sql_template(
        "dense_rank() OVER (ORDER BY first_#) - 1 AS #_key",
        [d.name for d in spec.dimensions],
    )
    return f"SELECT {spec.id_column}, {key_exprs}, {value_exprs} FROM (SELECT *, {', '.join(min_id_exprs)} FROM {source})"


def _combination_sql(dimension: Dimension, prefix: str = "") -> str:
    return (
        "["
        + expand_sql_template(
            f"CASE WHEN isfinite({prefix}#::DOUBLE) THEN {prefix}#::DOUBLE END",
            dimension.attributes,
        )
        + "]"
    )


_NUMBERED_SURVEY_SQL = f"(SELECT row_number() OVER (ORDER BY record_id) - 1 AS patient_id, * FROM {TYPED_SURVEY_SQL})"
_CLEANED_PATIENTS_SQL = f"(SELECT * FROM {clip_measures_sql('patients', 'patients')} WHERE {IS_COMPLETE_SQL})"


def warehouse_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the delivered CSV files and return the facts with their keys and answers."""
    star = load_deliveries(
        archived_deliveries(spark, data_dir), Warehouse(create_scratch_folder(spark))
    )
    return flatten(star, HEALTH_STAR.keys)


WAREHOUSE_FROM_DELIVERIES_SQL = f"""
    WITH patients AS (
        SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS patient_id, {ANSWER_COLUMNS_SQL}
        FROM {cast_answers_sql(PARSED_LINES_SQL)} WHERE kind = 'record' AND len(absent_columns) = 0)
    {_keyed_facts_sql(_CLEANED_PATIENTS_SQL, HEALTH_STAR, ANSWER_COLUMNS_SQL)}"""


def cleaned_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the staged survey with default cleaning and return the stored fact table."""
    star = load_survey(
        read_input(spark, data_dir, "survey_raw"),
        Warehouse(create_scratch_folder(spark)),
    )
    return star.fact.select(HEALTH_STAR.fact_columns)


CLEANED_FACTS_SQL = f"""
    WITH patients AS {_NUMBERED_SURVEY_SQL}
    {_keyed_facts_sql(_CLEANED_PATIENTS_SQL, HEALTH_STAR, "bmi, diabetes_binary")}"""


def uncleaned_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from all rows, keeping nulls and outliers, and return the stored fact table."""
    star = load_survey(
        read_input(spark, data_dir, "survey_raw"),
        Warehouse(create_scratch_folder(spark)),
        NO_CLEANING,
    )
    return star.fact.select(HEALTH_STAR.fact_columns)


UNCLEANED_FACTS_SQL = _keyed_facts_sql(
    _NUMBERED_SURVEY_SQL, HEALTH_STAR, "bmi, diabetes_binary"
)


def dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five dimensions from the complete survey rows, with surrogate keys and respondent counts."""
    complete_df = drop_incomplete(read_typed_survey(spark, data_dir), ANSWER_COLUMNS)
    when_clauses = " ".join(
        f"WHEN {text(d.name)} THEN {double_array(d.attributes)}" for d in DIMENSIONS
    )
    return assign_surrogate_keys(
        extract_distinct_combinations(complete_df, DIMENSIONS, RECORD_ID)
    ).selectExpr(
        "dimension_name",
        "dimension_key",
        f"CASE dimension_name {when_clauses} END AS attribute_values",
        "row_count AS respondents",
    )


DIMENSION_ROWS_SQL = (
    f"WITH complete AS (SELECT * FROM {TYPED_SURVEY_SQL} WHERE {IS_COMPLETE_SQL}) "
    + " UNION ALL ".join(
        f"""SELECT '{d.name}' AS dimension_name, row_number() OVER (ORDER BY min(record_id)) - 1 AS dimension_key,
            {_combination_sql(d)} AS attribute_values, count(*) AS respondents
        FROM complete GROUP BY attribute_values"""
        for d in DIMENSIONS
    )
)


def facts_by_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each survey row's surrogate keys in the stored dimensions. Unmatched combinations get a null key."""
    dimensions = deduplicate_dimensions(Warehouse.at(spark, data_dir).read().dimensions)
    facts_df = resolve_surrogate_keys(read_typed_survey(spark, data_dir), dimensions)
    return facts_df.select(RECORD_ID, *HEALTH_STAR.fact_columns[1:])


FACTS_BY_STORED_KEYS_SQL = (
    f"SELECT record_id, {', '.join(HEALTH_STAR.keys)}, bmi, diabetes_binary FROM {TYPED_SURVEY_SQL} AS typed "
) + " ".join(
    f"""LEFT JOIN (SELECT {_combination_sql(d)} AS combination, min({d.key}) AS {d.key} FROM {d.table} GROUP BY 1)
        AS {d.name} ON {d.name}.combination IS NOT DISTINCT FROM {_combination_sql(d, "typed.")}"""
    for d in DIMENSIONS
)


def flat_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to its five dimensions, returning one row per patient with the 22 answer columns."""
    return Warehouse.at(spark, data_dir).flat(allow_empty=False)


FLAT_PATIENTS_SQL = f"SELECT * FROM {FLAT_WAREHOUSE_SQL}"


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse table: repeated keys and combinations, unused rows, and facts with null or unknown keys."""
    return audit(Warehouse.at(spark, data_dir).read())


_DIMENSION_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{d.table}' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT {d.key}) AS duplicate_keys,
            count(*) - count(DISTINCT {_combination_sql(d)}) AS duplicate_combinations,
            (SELECT count(*) FROM {d.table} ANTI JOIN fact_patient_health USING ({d.key})) AS unused_rows,
            (SELECT count(*) FROM fact_patient_health WHERE {d.key} IS NULL) AS null_key_facts,
            (SELECT count({d.key}) FROM fact_patient_health ANTI JOIN {d.table} USING ({d.key})) AS orphan_facts
        FROM {d.table}"""
    for d in DIMENSIONS
)
KEY_AUDIT_SQL = f"""
    SELECT *, duplicate_keys + null_key_facts + orphan_facts = 0 AS passed FROM (
        {_DIMENSION_AUDIT_SQL}
        UNION ALL
        SELECT 'fact_patient_health', count(*), count(*) - count(DISTINCT patient_id), NULL, NULL,
            count(*) FILTER ({expand_sql_template("# IS NULL", HEALTH_STAR.keys, " OR ")}),
            count(*) FILTER ({expand_sql_template("#_key NOT IN (SELECT #_key FROM dim_#)", [d.name for d in DIMENSIONS], " OR ")})
        FROM fact_patient_health)"""


def merged_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into a working copy of the warehouse and return each patient with its merge outcome."""
    warehouse = Warehouse.at(spark, data_dir)
    working_copy = warehouse.working_copy(create_scratch_folder(spark))
    merge_updates(
        read_input(spark, data_dir, "survey_updates"), working_copy, working_copy.folder
    )
    return flatten(
        with_merge_outcomes(warehouse.read(), working_copy.read()), ["outcome"]
    )


MERGED_PATIENTS_SQL = f"""
    WITH winners AS {LATEST_UPDATES_SQL}
    SELECT patient_id, 'kept' AS outcome, {ANSWER_COLUMNS_SQL} FROM {FLAT_WAREHOUSE_SQL} ANTI JOIN winners USING (patient_id)
    UNION ALL
    SELECT patient_id,
        CASE WHEN patient_id IN (SELECT patient_id FROM fact_patient_health) THEN 'updated' ELSE 'inserted' END,
        {ANSWER_COLUMNS_SQL}
    FROM winners"""


def compacted_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge update batches 0-2, compact, merge batch 3, replay batch 0, and return all facts denormalized."""
    working_copy = Warehouse.at(spark, data_dir).working_copy(
        create_scratch_folder(spark)
    )
    batches = read_update_batches(spark, data_dir)

    def merge_batches(*batch_ids: int) -> None:
        for batch_id in batch_ids:
            merge_updates(
                batches[batch_id],
                working_copy,
                working_copy.folder / "rejects" / f"batch={batch_id}",
            )

    merge_batches(0, 1, 2)
    working_copy.compact()
    working_copy.expire(retention_seconds=0)
    compacted_updates_df = working_copy.read().fact.filter("update_id IS NOT NULL")
    merge_batches(3, 0)

    final_star = working_copy.read()
    facts_df = final_star.fact.join(
        compacted_updates_df.selectExpr(
            "patient_id", "update_id AS compacted_update_id"
        ),
        "patient_id",
        "left",
    )
    extra_columns = ["compacted_update_id", "update_id", *HEALTH_STAR.keys]
    return flatten(replace(final_star, fact=facts_df), extra_columns, keep_orphans=True)


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an orders star schema, whose customer dimension grows with the data, and return the stored fact table."""
    orders_df = null_non_finite(read_input(spark, data_dir, "orders")).selectExpr(
        "*",
        "year(o_orderdate) AS order_year",
        "bigint(o_orderstatus = 'F') AS is_finished",
    )
    star = Warehouse(create_scratch_folder(spark), ORDERS_STAR).replace(
        build_star_schema(orders_df, ORDERS_STAR)
    )
    return star.fact.select(ORDERS_STAR.fact_columns)


ORDER_FACTS_SQL = _keyed_facts_sql(
    "(SELECT *, year(o_orderdate) AS order_year FROM orders)",
    ORDERS_STAR,
    """CASE WHEN isfinite(o_totalprice) THEN o_totalprice END AS o_totalprice,
    (o_orderstatus = 'F')::BIGINT AS is_finished""",
)
