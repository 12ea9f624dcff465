"""Survey cleaning: cast column types, winsorize the measures, then drop incomplete rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.operators.cleaning import (
    HIGH_QUANTILE,
    LOW_QUANTILE,
    Bounds,
    coerce_types,
    drop_incomplete,
    fit_bounds,
    is_complete,
    missing_columns,
    winsorize,
)
from riskcube.presets import ANSWER_COLUMNS, CATEGORICAL_FEATURES, LABEL, MEASURES
from riskcube.runtime import run_concurrently
from riskcube.schema import require_columns
from riskcube.sources.storage import Folder

log = logging.getLogger(__name__)

RECORD_ID = "record_id"


@dataclass(frozen=True)
class CleaningConfig:
    """The cleaning steps to run and the quantiles to clip at."""

    clip: bool = True
    drop: bool = True
    low: float = LOW_QUANTILE
    high: float = HIGH_QUANTILE

    def __post_init__(self) -> None:
        if not 0 <= self.low <= self.high <= 1:
            raise ValueError(
                f"Clipping needs quantiles with 0 <= low <= high <= 1, not {self.low} and {self.high}"
            )

    def fit(self, typed_df: DataFrame) -> Bounds:
        """Compute the clipping bounds from all rows, including incomplete ones."""
        return fit_bounds(typed_df, MEASURES, self.low, self.high) if self.clip else {}

    def apply(self, typed_df: DataFrame, bounds: Bounds) -> DataFrame:
        return winsorize(
            drop_incomplete(typed_df, ANSWER_COLUMNS) if self.drop else typed_df, bounds
        )

    def clean(self, typed_df: DataFrame) -> DataFrame:
        """Clean typed rows with bounds fitted on those same rows."""
        return self.apply(typed_df, self.fit(typed_df))


DEFAULT_CLEANING = CleaningConfig()
NO_CLEANING = CleaningConfig(clip=False, drop=False)


def cast_answers(df: DataFrame) -> DataFrame:
    """Cast whichever of the 22 answer columns are present to their expected types."""
    return coerce_types(df, CATEGORICAL_FEATURES, MEASURES, LABEL)


def select_typed_records(survey: DataFrame) -> DataFrame:
    """Select ``record_id`` and the 22 typed answer columns. Raises an error listing any missing columns."""
    require_columns(survey.columns, [RECORD_ID, *ANSWER_COLUMNS], "the survey")
    return cast_answers(survey.selectExpr(RECORD_ID, *ANSWER_COLUMNS))


def report_row_counts(input_df: DataFrame, output_df: DataFrame, out: Folder) -> None:
    """Log the number of rows read, kept and dropped, and write the counts to ``cleaning_report.json``."""
    rows_read, rows_kept = run_concurrently(
        out.spark, [input_df.count, output_df.count]
    )
    log.info(
        "Dropped %d of %d rows for missing answers", rows_read - rows_kept, rows_read
    )
    out.write_json(
        "cleaning_report",
        {
            "rows_read": rows_read,
            "rows_kept": rows_kept,
            "rows_dropped": rows_read - rows_kept,
        },
    )


def clean_survey(
    survey: DataFrame, out: Folder, cleaning: CleaningConfig = DEFAULT_CLEANING
) -> DataFrame:
    """Write the cleaned survey to ``survey_clean`` and return the saved table."""
    saved_df = out.write_table(
        "survey_clean", cleaning.clean(select_typed_records(survey))
    )
    report_row_counts(survey, saved_df, out)
    return saved_df


def with_completeness_status(typed_df: DataFrame) -> DataFrame:
    """Add ``status`` ('kept' or 'dropped') and, for dropped rows, ``missing_columns``."""
    complete = is_complete(ANSWER_COLUMNS)
    return typed_df.withColumns(
        {
            "missing_columns": F.when(~complete, missing_columns(ANSWER_COLUMNS)),
            "status": F.when(complete, "kept").otherwise("dropped"),
        }
    )


def split_by_status(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into kept and dropped by ``status``, adding ``missing_count`` to the dropped rows."""
    kept_df = df.filter("status = 'kept'").drop("status", "missing_columns")
    dropped_df = df.filter("status = 'dropped'").drop("status")
    return kept_df, dropped_df.selectExpr(
        "*", "bigint(size(missing_columns)) AS missing_count"
    )


def quarantine_incomplete_rows(
    survey: DataFrame, out: Folder
) -> tuple[DataFrame, DataFrame]:
    """Write the typed survey to ``survey_by_status`` in a single pass and return its kept and dropped rows."""
    saved_df = out.write_table(
        "survey_by_status",
        with_completeness_status(select_typed_records(survey)),
        partition_by=["status"],
    )
    kept_df, dropped_df = split_by_status(saved_df)
    report_row_counts(survey, kept_df, out)
    return kept_df, dropped_df
