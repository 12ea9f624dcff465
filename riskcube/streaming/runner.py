"""Helpers for reading file streams and running checkpointed streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskcube.runtime import session_settings
from riskcube.schema import ColumnTypes, to_ddl
from riskcube.sources.scratch import scratch_scope
from riskcube.sources.storage import RETENTION_SECONDS, Folder

# Use RocksDB to keep unbounded state, such as deduplication keys, on disk instead of the JVM heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
FILES_PER_BATCH = 1000
MIN_REPLAY_FILE_ROWS = 20_000

# By default, Spark silently skips files that are more than a week older than the newest file.
MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    source_dir: Folder, types: ColumnTypes, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a directory with an explicit schema, regardless of file age."""
    reader = source_dir.spark.readStream.schema(to_ddl(types))
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
    return reader.parquet(source_dir.require("Inbox").path)


def replay(
    table: Folder, types: ColumnTypes, staging_dir: Folder, num_batches: int = 3
) -> DataFrame:
    """Replay a table as a stream of roughly ``num_batches`` micro-batches to backfill a streaming job.

    A table with enough files is read in place. Otherwise it is first split into smaller files in
    ``staging_dir``. The split happens only once, so a restarted stream sees the files in its checkpoint.
    """
    df = table.as_parquet(types)
    if len(df.inputFiles()) < num_batches:
        table = staging_dir.table("rows")
        if staging_dir.manifest() is None:
            with staging_dir.writing():
                writer = df.write.option(
                    "maxRecordsPerFile", _compute_rows_per_file(df, num_batches)
                )
                writer.parquet(table.path, mode="overwrite")
    return read_parquet_stream(
        table, types, math.ceil(len(table.as_parquet(types).inputFiles()) / num_batches)
    )


def _compute_rows_per_file(df: DataFrame, num_batches: int) -> int:
    """Return a row limit that gives each batch one file per core, or fewer if the files would be too small."""
    rows_per_batch = math.ceil(df.count() / num_batches)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        rows_per_batch / min(num_cores, rows_per_batch // MIN_REPLAY_FILE_ROWS + 1)
    )


def start(
    writer: DataStreamWriter,
    out: Folder,
    name: str,
    interval: str | None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``out/checkpoints/<name>``.

    The query triggers every ``interval``, e.g. '1 minute'. With no interval, it processes all available data and stops.
    """
    writer = writer.option("checkpointLocation", (out / "checkpoints" / name).path)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with session_settings(out.spark, LARGE_STATE_SETTINGS if large_state else {}):
        return writer.start()


def build_append_writer(
    df: DataFrame, out: Folder, name: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table. The sink's metadata log ensures exactly-once output."""
    return (
        df.writeStream.format("parquet")
        .option("path", out.table(name).path)
        .partitionBy(*partition_by)
    )


def build_report_writer(
    aggregates: DataFrame,
    out: Folder,
    name: str,
    build_report: Callable[[DataFrame], DataFrame] = lambda df: df,
    retention_seconds: float = RETENTION_SECONDS,
) -> DataStreamWriter:
    """Build a writer that publishes a report on the running aggregates after each micro-batch.

    The aggregation has no watermark, so late data is always included. Each report is written as a new
    version and retained for ``retention_seconds`` after it is superseded. Use :func:`read_latest_report`
    to read it.
    """

    def publish_report(batch_df: DataFrame, batch_id: int) -> None:
        version = (out / name).new_version()
        with scratch_scope(out.spark), version.writing() as manifest:
            report_df = version.write_table("report", build_report(batch_df))
            manifest.update(batch_id=batch_id, types=dict(report_df.dtypes))
        for successor, superseded in pairwise((out / name).finished_versions()):
            if successor.is_older_than(retention_seconds) and not superseded.discard():
                break

    return aggregates.writeStream.outputMode("complete").foreachBatch(publish_report)


def read_latest_report(out: Folder, name: str) -> DataFrame:
    """Read the latest committed version of the named report."""
    latest = (out / name).newest_version("Published report")
    return latest.folder.read_table("report", latest.manifest["types"])


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
