"""Streaming job backfills: each query replays a stored table in micro-batches and returns the final table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from riskcube.plans.cubes import CUBE_TABLE
from riskcube.plans.intake import ASSESSMENTS
from riskcube.plans.warehouse import Warehouse
from riskcube.queries.cubes import COMPLETE_SURVEY_CUBE_SQL
from riskcube.queries.inputs import (
    ANSWER_COLUMNS_SQL,
    FINITE_MEASURES_SQL,
    FLAT_WAREHOUSE_SQL,
    IS_COMPLETE_SQL,
    TYPED_SURVEY_SQL,
    LATEST_UPDATES_SQL,
    clip_measures_sql,
)
from riskcube.queries.intake import VALIDATED_FORMS_SQL, fit_tuned_forest
from riskcube.queries.scores import POSITIVE_CLASS_METRICS_SQL, CONFUSION_COUNTS_SQL
from riskcube.runtime import PARTITIONED_WRITE_SETTINGS, session_settings
from riskcube.sources.scratch import create_scratch_folder
from riskcube.sources.storage import Folder
from riskcube.sources.tables import TABLE_TYPES
from riskcube.streaming.intake import start_assessment_stream
from riskcube.streaming.monitoring import (
    INTAKE_REPORT,
    SCORE_REPORT,
    start_intake_report_stream,
    start_score_report_stream,
)
from riskcube.streaming.runner import await_all, read_latest_report, replay
from riskcube.streaming.survey import (
    start_cleaning_stream,
    start_cube_stream,
    start_warehouse_merge_stream,
    read_cleaned_survey,
    compute_warehouse_bounds,
)

log = logging.getLogger(__name__)


def _replay_as_stream(data_dir: str, table_name: str, output: Folder) -> DataFrame:
    return replay(
        Folder(output.spark, str(data_dir)).table(table_name),
        TABLE_TYPES[table_name],
        output / "replay",
    )


def streamed_clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the survey stream using clipping bounds precomputed from the warehouse, and return the complete rows."""
    output = create_scratch_folder(spark)
    bounds = compute_warehouse_bounds(Warehouse.at(spark, data_dir))
    with session_settings(spark, PARTITIONED_WRITE_SETTINGS):
        await_all(
            start_cleaning_stream(
                _replay_as_stream(data_dir, "survey_raw", output), bounds, output
            )
        )
    complete_df, incomplete_df = read_cleaned_survey(output)
    log.info("Set %d incomplete rows aside", incomplete_df.count())
    return complete_df


STREAMED_CLEAN_SURVEY_SQL = f"""
    WITH stored AS (
        SELECT {FINITE_MEASURES_SQL} FROM fact_patient_health LEFT JOIN dim_health_status USING (health_status_key))
    SELECT record_id, {ANSWER_COLUMNS_SQL} FROM {clip_measures_sql(TYPED_SURVEY_SQL, "stored")} WHERE {IS_COMPLETE_SQL}"""


def streamed_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the survey and return the final published cube of diabetes rates."""
    output = create_scratch_folder(spark)
    await_all(
        start_cube_stream(_replay_as_stream(data_dir, "survey_raw", output), output)
    )
    return read_latest_report(output, CUBE_TABLE)


STREAMED_CUBE_SQL = COMPLETE_SURVEY_CUBE_SQL


def streamed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed updates into a working copy of the warehouse and return each patient with its latest update."""
    working_copy = Warehouse.at(spark, data_dir).working_copy(
        create_scratch_folder(spark)
    )
    await_all(
        start_warehouse_merge_stream(
            _replay_as_stream(data_dir, "survey_updates", working_copy.folder),
            working_copy,
        )
    )
    return working_copy.flat(revisions=True).drop("changed_at")


STREAMED_PATIENTS_SQL = f"""
    WITH winners AS {LATEST_UPDATES_SQL}
    SELECT patient_id, update_id, {ANSWER_COLUMNS_SQL} FROM winners
    UNION ALL SELECT patient_id, NULL, {ANSWER_COLUMNS_SQL} FROM {FLAT_WAREHOUSE_SQL} ANTI JOIN winners USING (patient_id)"""


def streamed_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the intake forms and return one assessment per valid form, computed on its first arrival."""
    output = create_scratch_folder(spark)
    await_all(
        *start_assessment_stream(
            _replay_as_stream(data_dir, "intake_forms", output),
            fit_tuned_forest(spark, data_dir),
            output,
        )
    )
    return output.read_table(ASSESSMENTS)


def daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the intake forms and return the final form count, valid form count and mean BMI per day and site."""
    output = create_scratch_folder(spark)
    await_all(
        start_intake_report_stream(
            _replay_as_stream(data_dir, "intake_forms", output), output
        )
    )
    return read_latest_report(output, INTAKE_REPORT)


DAILY_INTAKE_SQL = f"""
    SELECT make_timestamp(epoch_us(submitted_at))::DATE AS utc_day, site_id, count(*) AS forms,
        count(*) FILTER (is_valid) AS valid_forms, avg(bmi) FILTER (is_valid) AS mean_bmi
    FROM {VALIDATED_FORMS_SQL} GROUP BY ALL"""


def daily_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged scores and return the final confusion counts, precision, recall and F1 per model and day."""
    output = create_scratch_folder(spark)
    await_all(
        start_score_report_stream(
            _replay_as_stream(data_dir, "model_scores", output), output
        )
    )
    return read_latest_report(output, SCORE_REPORT)


DAILY_SCORE_METRICS_SQL = f"""
    SELECT *, {POSITIVE_CLASS_METRICS_SQL} FROM (
        SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS utc_day, {CONFUSION_COUNTS_SQL}
        FROM model_scores WHERE isfinite(score) AND diabetes_binary IN (0, 1) GROUP BY ALL)"""
