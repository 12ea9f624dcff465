"""Streaming jobs for survey records and survey updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskcube.operators.cleaning import Bounds, drop_incomplete, fit_bounds, winsorize
from riskcube.operators.cube import compute_base_cuboid, label_cells, roll_up, with_mean
from riskcube.operators.lookup import lookup_join
from riskcube.operators.updates import find_free_key_ranges
from riskcube.plans.cleaning import (
    RECORD_ID,
    split_by_status,
    select_typed_records,
    with_completeness_status,
)
from riskcube.plans.cubes import CUBE_TABLE, MIN_SUPPORT
from riskcube.plans.merging import merge_updates
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import (
    ANSWER_TYPES,
    ANSWER_COLUMNS,
    CUBE_DIMENSIONS,
    LABEL,
    MEASURES,
)
from riskcube.schema import to_ddl
from riskcube.sources.scratch import scratch_scope
from riskcube.sources.storage import RETENTION_SECONDS, Folder
from riskcube.streaming.runner import build_append_writer, build_report_writer, start

COMPACT_SHARE = 0.2
FOLD_EVERY = 16
ARRIVED_TABLE = "survey_arrived"
ARRIVED_TYPES = {
    RECORD_ID: "bigint",
    **ANSWER_TYPES,
    "missing_columns": "array<string>",
    "status": "string",
}


def compute_warehouse_bounds(warehouse: Warehouse) -> Bounds:
    """Fit clipping bounds on one value per fact row. Facts with no dimension match still contribute their own measures."""
    star = warehouse.read()
    df = star.fact
    for dimension, dimension_df in star.dimensions.items():
        if set(dimension.attributes) & set(MEASURES):
            df = lookup_join(df, dimension_df, [dimension.key])
    return fit_bounds(df, MEASURES)


def start_cleaning_stream(
    survey: DataFrame, bounds: Bounds, out: Folder, interval: str | None = None
) -> StreamingQuery:
    """Cast and winsorize incoming rows, and append them to ``survey_arrived``.

    Complete and incomplete rows are written to separate partitions in a single commit. Each micro-batch
    reports its incomplete row count as an observed metric in the query progress. Writes avoid a sort as long
    as the session has ``PARTITIONED_WRITE_SETTINGS``, which ``build_session`` applies.
    """
    cleaned_df = winsorize(
        with_completeness_status(select_typed_records(survey)), bounds
    )
    observed_df = cleaned_df.observe(
        "cleaning", F.expr("count_if(status = 'dropped') AS rows_dropped")
    )
    return start(
        build_append_writer(observed_df, out, ARRIVED_TABLE, ["status"]),
        out,
        ARRIVED_TABLE,
        interval,
    )


def read_cleaned_survey(out: Folder) -> tuple[DataFrame, DataFrame]:
    """Return the complete and incomplete rows written so far by :func:`start_cleaning_stream`."""
    table = out.table(ARRIVED_TABLE).require("Table")
    return split_by_status(
        out.spark.read.schema(to_ddl(ARRIVED_TYPES)).parquet(table.path)
    )


def start_cube_stream(
    survey: DataFrame,
    out: Folder,
    dims: Sequence[str] = CUBE_DIMENSIONS,
    min_support: int = MIN_SUPPORT,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the cube of all complete rows so far as ``iceberg_cube`` after each micro-batch.

    The state holds the unpruned base cuboid, so a cell appears as soon as it reaches ``min_support``.
    """

    def build_cube(base_cuboid: DataFrame) -> DataFrame:
        return label_cells(with_mean(roll_up(base_cuboid, dims, min_support)), dims)

    base_cuboid = compute_base_cuboid(
        drop_incomplete(select_typed_records(survey), ANSWER_COLUMNS), dims, LABEL
    )
    return start(
        build_report_writer(base_cuboid, out, CUBE_TABLE, build_cube),
        out,
        CUBE_TABLE,
        interval,
    )


def start_warehouse_merge_stream(
    updates: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    compact_share: float = COMPACT_SHARE,
    retention_seconds: float = RETENTION_SECONDS,
) -> StreamingQuery:
    """Upsert each micro-batch into the warehouse, writing rejected updates to its ``rejects/batch=<id>`` folder.

    The warehouse tracks the latest update applied to each patient, so the stream is stateless and
    stale or replayed updates are no-ops. The tables are fully compacted only once the merged facts
    reach ``compact_share`` of their size. Until then, the deltas are periodically combined into one to
    limit read amplification.
    """
    free_key_ranges = find_free_key_ranges(warehouse.read())

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.folder.spark):
            merge_updates(
                batch_df,
                warehouse,
                warehouse.folder / "rejects" / f"batch={batch_id}",
                free_key_ranges,
            )
            warehouse.compact(compact_share)
            warehouse.fold_merges(FOLD_EVERY)
        warehouse.expire(retention_seconds)

    return start(
        updates.writeStream.foreachBatch(merge_batch),
        warehouse.folder,
        "updates",
        interval,
    )
