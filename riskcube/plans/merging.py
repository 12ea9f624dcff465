"""Incremental upserts of new and corrected survey responses into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.operators.star import StarSchema
from riskcube.operators.updates import (
    REVISION_TYPES,
    find_free_key_ranges,
    get_pending_updates,
    validate_updates,
    build_star_delta,
)
from riskcube.plans.cleaning import cast_answers
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import ANSWER_COLUMNS, HEALTH_STAR
from riskcube.runtime import run_concurrently
from riskcube.schema import require_columns
from riskcube.sources.scratch import materialize
from riskcube.sources.storage import Folder

log = logging.getLogger(__name__)


def validate_patient_updates(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast and split updates into valid rows (patient id and all answers present) and rejects with a ``reason``."""
    columns = [HEALTH_STAR.id_column, *REVISION_TYPES, *ANSWER_COLUMNS]
    require_columns(updates.columns, columns, "the updates")
    return validate_updates(
        cast_answers(updates.selectExpr(*columns)),
        HEALTH_STAR.id_column,
        ANSWER_COLUMNS,
    )


def merge_updates(
    updates: DataFrame,
    warehouse: Warehouse,
    rejects_folder: Folder,
    free_keys: Mapping[str, range] | None = None,
) -> None:
    """Upsert each patient's latest valid update, unless it or a later one has already been applied.

    Existing surrogate keys are preserved. Invalid updates are written to ``rejected_updates`` in
    ``rejects_folder``. To avoid scanning the fact table on frequent merges, pass any earlier result
    of :func:`find_free_key_ranges` for this warehouse as ``free_keys``.
    """
    star = warehouse.read()
    id_column = warehouse.spec.id_column
    valid_df, rejected_df = validate_patient_updates(updates)
    # Restrict previously applied updates to the patients in this batch to reduce the shuffle.
    patient_ids = updates.select(id_column).distinct()
    applied_df = star.fact.filter("update_id IS NOT NULL").join(
        patient_ids, id_column, "left_semi"
    )
    pending_df = get_pending_updates(valid_df, applied_df, id_column)
    pending_df, current_free_keys, _ = run_concurrently(
        updates.sparkSession,
        [
            lambda: materialize(pending_df),
            lambda: find_free_key_ranges(star, free_keys),
            lambda: rejects_folder.write_table("rejected_updates", rejected_df),
        ],
    )
    if pending_df.isEmpty():
        log.info("The warehouse %s already has these updates", warehouse.folder)
    else:
        warehouse.amend(build_star_delta(star, pending_df, current_free_keys))


def with_merge_outcomes(before: StarSchema, after: StarSchema) -> StarSchema:
    """Return ``after`` with an ``outcome`` column on the fact table: 'inserted', 'updated' or 'kept'."""
    id_column = after.spec.id_column
    previous_df = before.fact.select(
        id_column,
        F.lit(True).alias("_stored"),
        F.col("update_id").alias("_earlier_update"),
    )
    outcome_sql = """CASE
        WHEN _stored IS NULL THEN 'inserted'
        WHEN update_id = _earlier_update THEN 'kept'
        ELSE 'updated'
    END"""
    revised_df = after.fact.filter("update_id IS NOT NULL").join(
        previous_df, id_column, "left"
    )
    unchanged_df = after.fact.filter("update_id IS NULL").withColumn(
        "outcome", F.lit("kept")
    )
    fact_df = unchanged_df.unionByName(
        revised_df.withColumn("outcome", F.expr(outcome_sql)).drop(
            "_stored", "_earlier_update"
        )
    )
    return StarSchema(after.spec, after.dimensions, fact_df)
