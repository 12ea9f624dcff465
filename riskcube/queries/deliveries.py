"""Queries that validate and parse delivered CSV files."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from riskcube.plans.loading import check_deliveries, scan_deliveries
from riskcube.presets import ANSWER_COLUMNS
from riskcube.queries.inputs import (
    ANSWER_COLUMNS_SQL,
    FLAT_WAREHOUSE_SQL,
    expand_sql_template,
    read_flat_warehouse,
    cast_answers_sql,
)
from riskcube.sources.scratch import create_scratch_folder
from riskcube.sources.storage import Folder


def archived_deliveries(spark: SparkSession, data_dir: str) -> Folder:
    """Return the location of the table containing the raw lines of all delivered files."""
    return Folder(spark, str(data_dir)).table("survey_lines")


_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
PARSED_LINES_SQL = f"""(
    WITH trimmed AS (
        SELECT file_id, line_no, regexp_replace(regexp_replace(line_text, '^' || chr(65279), ''), '\\r$', '') AS content
        FROM survey_lines),
    split AS (
        SELECT *, trim(content, ' ') = '' AS blank,
            CASE WHEN regexp_full_match(content, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
                THEN list_transform(regexp_extract_all(content || ',', '{_CSV_FIELD_PATTERN},', 1),
                    lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END)
            END AS fields
        FROM trimmed),
    headers AS (
        SELECT file_id, line_no AS header_line,
            list_transform(fields,
                lambda name: translate(name, '{string.ascii_uppercase}', '{string.ascii_lowercase}')) AS header
        FROM split WHERE NOT blank QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1)
    SELECT file_id, line_no,
        CASE WHEN blank THEN 'blank' WHEN line_no = header_line THEN 'header'
            WHEN len(fields) <= len(header) THEN 'record' ELSE 'malformed' END AS kind,
        list_filter([{expand_sql_template("'#'", sorted(ANSWER_COLUMNS))}],
            lambda name: list_contains(header, name) IS NOT TRUE) AS absent_columns,
        {expand_sql_template("fields[list_position(header, '#')] AS #", ANSWER_COLUMNS)}
    FROM split LEFT JOIN headers USING (file_id))"""


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's blank, malformed and valid line counts, missing columns, and whether it can be loaded."""
    return check_deliveries(archived_deliveries(spark, data_dir))


DELIVERY_REPORT_SQL = f"""
    SELECT file_id, count(*) AS line_count, count(*) FILTER (kind = 'blank') AS blank_lines,
        count(*) FILTER (kind = 'malformed') AS malformed_lines, count(*) FILTER (kind = 'record') AS records,
        absent_columns, len(absent_columns) = 0 AS accepted
    FROM {PARSED_LINES_SQL} GROUP BY file_id, absent_columns"""


def delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered files into typed records, mapping columns by header and numbering rows in source order."""
    return scan_deliveries(
        archived_deliveries(spark, data_dir), create_scratch_folder(spark)
    )


DELIVERED_RECORDS_SQL = f"""
    SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS row_id, file_id, {ANSWER_COLUMNS_SQL}
    FROM {cast_answers_sql(PARSED_LINES_SQL)} WHERE kind = 'record'"""


def exported_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse's answers as CSV files with headers, and read them back as a downstream consumer would."""
    output_folder = create_scratch_folder(spark)
    output_folder.write_csv(
        "answers", read_flat_warehouse(spark, data_dir).selectExpr(*ANSWER_COLUMNS)
    )
    return scan_deliveries(output_folder / "answers.csv", output_folder).selectExpr(
        *ANSWER_COLUMNS
    )


EXPORTED_ANSWERS_SQL = f"SELECT {ANSWER_COLUMNS_SQL} FROM {FLAT_WAREHOUSE_SQL}"
