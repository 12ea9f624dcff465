"""Full refreshes of the warehouse, from the staged survey or from delivered CSV files.

A patient's id is their row index in the source. It is assigned before cleaning, so dropped rows
leave gaps in the sequence.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.operators.cleaning import is_complete, winsorize
from riskcube.operators.deliveries import (
    LINE_KEY,
    check_files,
    extract_file_headers,
    parse_lines,
)
from riskcube.operators.ordering import RowIndexer, with_row_index
from riskcube.operators.star import (
    StarSchema,
    build_star_schema,
    build_dimension_tables,
    resolve_surrogate_keys,
)
from riskcube.plans.cleaning import (
    DEFAULT_CLEANING,
    RECORD_ID,
    CleaningConfig,
    report_row_counts,
    cast_answers,
    select_typed_records,
)
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import ANSWER_COLUMNS
from riskcube.runtime import run_concurrently
from riskcube.sources.deliveries import read_deliveries
from riskcube.sources.scratch import materialize
from riskcube.sources.storage import Folder

log = logging.getLogger(__name__)


def load_survey(
    survey: DataFrame, warehouse: Warehouse, cleaning: CleaningConfig = DEFAULT_CLEANING
) -> StarSchema:
    """Rebuild the warehouse from a staged survey, using ``record_id`` as the source order."""
    spec = warehouse.spec
    typed_df = select_typed_records(survey)
    bounds, row_indexer = run_concurrently(
        survey.sparkSession,
        [lambda: cleaning.fit(typed_df), lambda: RowIndexer.fit(survey, [RECORD_ID])],
    )
    dimensions = build_dimension_tables(
        cleaning.apply(typed_df, bounds), spec.dimensions, RECORD_ID
    )

    # Resolve surrogate keys before assigning row indexes, so the only large shuffle moves narrow fact rows.
    clipped_df = winsorize(
        typed_df.withColumn(
            "_kept", is_complete(ANSWER_COLUMNS) if cleaning.drop else F.lit(True)
        ),
        bounds,
    )
    fact_df = row_indexer.add_to(
        resolve_surrogate_keys(clipped_df, dimensions), spec.id_column
    ).filter("_kept")

    stored_star = warehouse.replace(StarSchema(spec, dimensions, fact_df))
    report_row_counts(survey, stored_star.fact, warehouse.folder)
    return stored_star


def check_deliveries(source: Folder) -> DataFrame:
    """Return one row per delivered file, summarizing its contents and whether a load would accept it."""
    lines = read_deliveries(source)
    headers = extract_file_headers(lines, ANSWER_COLUMNS)
    return check_files(
        parse_lines(lines, headers, ANSWER_COLUMNS), headers, ANSWER_COLUMNS
    )


def scan_deliveries(source: Folder, out: Folder) -> DataFrame:
    """Parse the delivered files into records with row_id (the source row index), file_id and typed answers.

    Malformed lines are written to the ``quarantine`` table in ``out``.
    """
    records_df, quarantine_tables = _parse_deliveries(source, reject_files=False)
    tasks = [
        lambda: _log_quarantine_counts(out.write_tables(quarantine_tables)),
        lambda: with_row_index(records_df, LINE_KEY, "row_id"),
    ]
    _, indexed_df = run_concurrently(out.spark, tasks)
    return indexed_df.selectExpr("row_id", "file_id", *ANSWER_COLUMNS)


def load_deliveries(
    source: Folder, warehouse: Warehouse, cleaning: CleaningConfig = DEFAULT_CLEANING
) -> StarSchema:
    """Rebuild the warehouse from the delivered files that have all 22 answer columns.

    Two reports are available through :meth:`Warehouse.report`: ``rejected_files`` lists the other
    files with all their missing columns, and ``quarantine`` lists the malformed lines.
    """
    spec, (accepted_df, quarantine_tables) = warehouse.spec, _parse_deliveries(
        source, reject_files=True
    )
    records_df = materialize(
        with_row_index(accepted_df, LINE_KEY, spec.id_column).select(
            spec.id_column, *ANSWER_COLUMNS
        )
    )
    stored_star = warehouse.replace(
        build_star_schema(cleaning.clean(records_df), spec), reports=quarantine_tables
    )
    _log_quarantine_counts({name: warehouse.report(name) for name in quarantine_tables})
    report_row_counts(records_df, stored_star.fact, warehouse.folder)
    return stored_star


def _parse_deliveries(
    source: Folder, reject_files: bool
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the typed records and the quarantine tables, keyed by table name."""
    lines = read_deliveries(source)
    headers = extract_file_headers(lines, ANSWER_COLUMNS)
    parsed_df = materialize(cast_answers(parse_lines(lines, headers, ANSWER_COLUMNS)))
    records_df = parsed_df.filter("kind = 'record'")
    quarantine_tables = {
        "quarantine": parsed_df.filter("kind = 'malformed'").select(
            *LINE_KEY, "line_text"
        )
    }
    if reject_files:
        records_df = records_df.filter("accepted")
        quarantine_tables["rejected_files"] = (
            check_files(parsed_df, headers, ANSWER_COLUMNS)
            .filter("NOT accepted")
            .drop("accepted")
        )
    return records_df, quarantine_tables


def _log_quarantine_counts(tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        if row_count := df.count():
            log.warning("%d entries were set aside in the table %s", row_count, name)
