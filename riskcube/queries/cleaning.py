"""Cleaning queries for the staged survey: type casting, outlier clipping and completeness filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskcube.operators.cleaning import (
    cleaning_impact,
    fit_bounds,
    quantile_bounds,
    winsorize,
)
from riskcube.operators.ordering import limit_by_key, with_row_index
from riskcube.plans.cleaning import (
    RECORD_ID,
    clean_survey,
    quarantine_incomplete_rows,
    select_typed_records,
)
from riskcube.presets import ANSWER_COLUMNS, LABEL, MEASURES
from riskcube.queries.inputs import (
    ANSWER_COLUMNS_SQL,
    IS_COMPLETE_SQL,
    TYPED_SURVEY_SQL,
    clip_measures_sql,
    expand_sql_template,
    read_typed_survey,
)
from riskcube.sources.scratch import create_scratch_folder
from riskcube.sources.tables import read_input

PREVIEW_ROWS = 5


def typed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast survey codes to integers and measures to doubles; non-numeric values become null."""
    return select_typed_records(read_input(spark, data_dir, "survey_raw"))


TYPED_ANSWERS_SQL = f"SELECT record_id, {ANSWER_COLUMNS_SQL} FROM {TYPED_SURVEY_SQL}"


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five typed survey rows in source order."""
    return select_typed_records(
        limit_by_key(read_input(spark, data_dir, "survey_raw"), RECORD_ID, PREVIEW_ROWS)
    )


FIRST_ROWS_SQL = f"{TYPED_ANSWERS_SQL} ORDER BY record_id LIMIT 5"


def source_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record_id to the patient_id assigned by a warehouse load, to trace fact rows to their source."""
    return with_row_index(
        read_input(spark, data_dir, "survey_raw").select(RECORD_ID),
        [RECORD_ID],
        "patient_id",
    )


SOURCE_POSITIONS_SQL = "SELECT row_number() OVER (ORDER BY record_id) - 1 AS patient_id, record_id FROM survey_raw"


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete and incomplete rows separately, and return the incomplete ones with their missing columns."""
    _, incomplete_df = quarantine_incomplete_rows(
        read_input(spark, data_dir, "survey_raw"), create_scratch_folder(spark)
    )
    return incomplete_df.select(RECORD_ID, "missing_columns", "missing_count")


INCOMPLETE_ROWS_SQL = f"""
    SELECT record_id,
        list_filter([{expand_sql_template("CASE WHEN # IS NULL THEN '#' END", sorted(ANSWER_COLUMNS))}], lambda name: name IS NOT NULL)
            AS missing_columns,
        len(missing_columns) AS missing_count
    FROM {TYPED_SURVEY_SQL} WHERE NOT ({IS_COMPLETE_SQL})"""


def clipping_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 1% and 99% quantiles of each measure."""
    return quantile_bounds(read_typed_survey(spark, data_dir, *MEASURES), MEASURES)


CLIPPING_BOUNDS_SQL = f"WITH typed AS {TYPED_SURVEY_SQL} " + expand_sql_template(
    """SELECT '#' AS measure, count(#) AS value_count,
        quantile_cont(#, 0.01::DOUBLE) AS low, quantile_cont(#, 0.99::DOUBLE) AS high FROM typed""",
    MEASURES,
    " UNION ALL ",
)


def clipped_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's measures, winsorized at the 1% and 99% quantiles."""
    measures_df = read_typed_survey(spark, data_dir, RECORD_ID, *MEASURES)
    return winsorize(measures_df, fit_bounds(measures_df, MEASURES))


CLIPPED_MEASURES_SQL = f"""
    WITH typed AS {TYPED_SURVEY_SQL}
    SELECT record_id, bmi, physhlth, menthlth FROM {clip_measures_sql("typed", "typed")}"""


def cleaned_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed, clipped and complete survey rows, and return the stored table."""
    return clean_survey(
        read_input(spark, data_dir, "survey_raw"), create_scratch_folder(spark)
    )


CLEANED_SURVEY_SQL = f"""
    WITH typed AS {TYPED_SURVEY_SQL}
    SELECT record_id, {ANSWER_COLUMNS_SQL} FROM {clip_measures_sql("typed", "typed")} WHERE {IS_COMPLETE_SQL}"""


def cleaning_impact_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dropped and clipped row counts per site, with the diabetes rate before and after cleaning."""
    bounds = fit_bounds(read_typed_survey(spark, data_dir, *MEASURES), MEASURES)
    return cleaning_impact(
        read_typed_survey(spark, data_dir), ["site_id"], ANSWER_COLUMNS, bounds, LABEL
    )


CLEANING_IMPACT_BY_SITE_SQL = f"""
    WITH typed AS (SELECT *, {IS_COMPLETE_SQL} AS kept, [bmi, physhlth, menthlth] AS given FROM {TYPED_SURVEY_SQL})
    SELECT site_id, count(*) AS row_count, count(*) FILTER (NOT kept) AS dropped_rows,
        count(*) FILTER (kept AND given != [bmi, physhlth, menthlth]) AS clipped_rows,
        avg(diabetes_binary) AS rate_before, avg(diabetes_binary) FILTER (kept) AS rate_after
    FROM {clip_measures_sql("typed", "typed")} GROUP BY site_id"""
