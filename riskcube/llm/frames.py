"""Shared helpers for the text operators: materialization, passthrough columns and size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskcube.functions.sql import quoted
from riskcube.llm.shipping import ship_library
from riskcube.runtime import session_settings
from riskcube.sources.scratch import create_scratch_folder, scratch_scope
from riskcube.sources.storage import Folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 4 * 1024 * 1024

# Shuffle files are never read again once a DataFrame is materialized, so they can be cleaned up immediately.
MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
}


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Compute ``df`` once, write it as a table on shared storage, and clean up its shuffle files."""
    with session_settings(df.sparkSession, MATERIALIZE_CONF):
        return (folder or create_scratch_folder(df.sparkSession)).write_table(
            "rows", df
        )


def materialize_and_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate tables it created."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        return materialize(build_df(), folder)


def column(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def bytes_or_empty(name: str) -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return F.coalesce(column(name).cast("string"), F.lit("")).cast("binary")


def text_digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def pack_passthrough(df: DataFrame, keep: Sequence[str] | None) -> Column:
    """Pack the caller's columns into a ``carried`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(column, keep or df.columns)).alias("carried")


def unpack_passthrough(df: DataFrame, *output_cols: str) -> DataFrame:
    """Select the passthrough columns followed by ``output_cols``, which replace passthrough columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *[F.col("carried")[name].alias(name) for name in passthrough_cols], *output_cols
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches until each is at most ``max_bytes`` or contains a single row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            slice_rows = max(1, int(0.9 * batch.num_rows * max_bytes / batch.nbytes))
            yield from split_batches(
                (
                    batch.slice(start, slice_rows)
                    for start in range(0, batch.num_rows, slice_rows)
                ),
                max_bytes,
            )
        elif batch.num_rows:
            yield batch


def map_batches(
    df: DataFrame, transform: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with this library shipped to the workers, releasing unused Arrow memory after each task."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        pa.default_memory_pool().release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def compute_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Iterable],
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``input_cols`` with the columns defined by ``output_ddl``, producing one output row per input row.

    ``compute`` is called per chunk with one Arrow array per input column and returns one sequence per output column.
    """
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    output_fields = StructType.fromDDL(output_ddl)
    schema = StructType([*passthrough_fields, *output_fields])
    names = schema.names
    output_types = to_arrow_schema(output_fields).types

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, chunk_bytes):
            results = compute(*[chunk[name] for name in input_cols])
            arrays = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(results, output_types, strict=True)
            ]
            yield pa.record_batch(
                [*[chunk[field.name] for field in passthrough_fields], *arrays],
                names=names,
            )

    return map_batches(df, process_partition, schema)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
