"""Shared query inputs and their equivalent SQL definitions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskcube.plans.cleaning import cast_answers
from riskcube.plans.splitting import split_by_holdout
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import ANSWER_COLUMNS, DIMENSIONS, MEASURES
from riskcube.sources.tables import read_input


def expand_sql_template(
    template: str, names: Iterable[str], separator: str = ", "
) -> str:
    """Substitute each name for ``#`` in the SQL template, and join the results with ``separator``."""
    return separator.join(template.replace("#", name) for name in names)


ANSWER_COLUMNS_SQL = ", ".join(ANSWER_COLUMNS)
IS_COMPLETE_SQL = expand_sql_template("# IS NOT NULL", ANSWER_COLUMNS, " AND ")
FINITE_MEASURES_SQL = expand_sql_template(
    "CASE WHEN isfinite(#) THEN # + 0.0 END AS #", MEASURES
)


def cast_answers_sql(source: str) -> str:
    """Build SQL that casts the string answer columns of ``source`` to numeric types."""
    number_pattern = r"'[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*'"
    cast_template = "TRY_CAST(trim(#, ' ' || chr(9)) AS DOUBLE)"
    double_casts = expand_sql_template(
        f"CASE WHEN regexp_full_match(#, {number_pattern}) THEN {cast_template} END AS #",
        ANSWER_COLUMNS,
    )
    bigint_casts = expand_sql_template(
        "CASE WHEN abs(#) < 1e15 AND # = floor(#) THEN CAST(# AS BIGINT) END AS #",
        [name for name in ANSWER_COLUMNS if name not in MEASURES],
    )
    return f"(SELECT * REPLACE ({bigint_casts}, {FINITE_MEASURES_SQL}) FROM (SELECT * REPLACE ({double_casts}) FROM {source}))"


def clip_measures_sql(source: str, fit_source: str) -> str:
    """Build SQL that clips the measures of ``source`` to the 1st and 99th percentiles of ``fit_source``."""
    low, high = (
        f"(SELECT quantile_cont(#, {quantile}::DOUBLE) FROM {fit_source})"
        for quantile in (0.01, 0.99)
    )
    clip_exprs = expand_sql_template(
        f"CASE WHEN # < {low} THEN {low} WHEN # > {high} THEN {high} ELSE # END AS #",
        MEASURES,
    )
    return f"(SELECT * REPLACE ({clip_exprs}) FROM {source})"


def unpivot_sql(source: str, columns: Sequence[str], id_columns: str = "") -> str:
    """Build SQL that unpivots ``columns`` into (column_name, value) rows, retaining any ``id_columns``."""
    union_sql = expand_sql_template(
        f"SELECT '#' AS column_name, #::DOUBLE AS value, {id_columns} FROM {source}",
        columns,
        " UNION ALL ",
    )
    return f"({union_sql})"


def read_typed_survey(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the staged survey and cast its answers to numeric types, selecting only ``columns`` if given."""
    survey_df = read_input(spark, data_dir, "survey_raw")
    return cast_answers(survey_df.selectExpr(*columns) if columns else survey_df)


TYPED_SURVEY_SQL = cast_answers_sql("survey_raw")


def read_flat_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored warehouse, denormalised to one row per patient."""
    return Warehouse.at(spark, data_dir).flat()


FLAT_WAREHOUSE_SQL = f"""(
    SELECT * REPLACE ({FINITE_MEASURES_SQL}) FROM (
        SELECT patient_id, {ANSWER_COLUMNS_SQL}
        FROM fact_patient_health {expand_sql_template("JOIN dim_# USING (#_key)", [d.name for d in DIMENSIONS], " ")}))"""


def study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled study dataset, adding a ``split`` column and normalising missing values to null."""
    return split_by_holdout(read_input(spark, data_dir, "study_rows"))


STUDY_SQL = f"(SELECT * REPLACE ({FINITE_MEASURES_SQL}) FROM study_rows)"

EVALUABLE_SCORES_SQL = (
    "(SELECT * FROM model_scores WHERE isfinite(score) AND diabetes_binary IN (0, 1))"
)

NUM_UPDATE_BATCHES = 4


def read_update_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the updates into out-of-order batches by ``update_id`` modulo the number of batches."""
    updates_df = read_input(spark, data_dir, "survey_updates")
    return [
        updates_df.filter(f"pmod(update_id, {NUM_UPDATE_BATCHES}) = {batch_no}")
        for batch_no in range(NUM_UPDATE_BATCHES)
    ]


def latest_updates_sql(num_batches: int = NUM_UPDATE_BATCHES) -> str:
    """Build SQL for each patient's latest valid update in the first ``num_batches`` of :func:`read_update_batches`."""
    return f"""(
        SELECT * FROM {cast_answers_sql("survey_updates")}
        WHERE patient_id IS NOT NULL AND {IS_COMPLETE_SQL} AND update_id & {NUM_UPDATE_BATCHES - 1} < {num_batches}
        QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1)"""


LATEST_UPDATES_SQL = latest_updates_sql()
