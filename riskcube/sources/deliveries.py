"""Read delivered CSV files as a table of raw lines: file_id, line_no and line_text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskcube.sources.scratch import materialize
from riskcube.sources.storage import Folder
from riskcube.sources.tables import TABLE_TYPES


def read_deliveries(source: Folder) -> DataFrame:
    """Read raw lines from a CSV file, a folder of CSV files, or a ``.parquet`` archive table."""
    if source.path.rstrip("/").endswith(".parquet"):
        return source.as_parquet(TABLE_TYPES["survey_lines"])
    return read_csv_lines(source)


def read_csv_lines(source: Folder) -> DataFrame:
    """Read all files under ``source`` recursively, with 1-based line numbers and the file path as ``file_id``.

    Spark splits large files into blocks. Lines are numbered within each block and then offset by the
    line count of the file's preceding blocks, which avoids sorting the lines themselves.
    """
    raw_df = source.spark.read.text(
        source.require("Deliveries").path, lineSep="\n", recursiveFileLookup=True
    )
    lines_df = materialize(
        raw_df.selectExpr(
            "_metadata.file_path AS file_id",
            "_metadata.file_block_start AS _block",
            "monotonically_increasing_id() AS _sequence",
            "value AS line_text",
        )
    )
    if lines_df.isEmpty():
        raise FileNotFoundError(f"No delivered lines in {source}")
    cumulative_window = Window.partitionBy("file_id").orderBy("_block")
    block_offsets_df = (
        lines_df.groupBy("file_id", "_block")
        .agg(F.count("*").alias("_lines"), F.max("_sequence").alias("_last"))
        .select(
            "file_id",
            "_block",
            (F.sum("_lines").over(cumulative_window) - F.col("_last")).alias("_offset"),
        )
    )
    joined_df = lines_df.join(materialize(block_offsets_df), ["file_id", "_block"])
    return joined_df.selectExpr(
        "file_id", "_sequence + _offset AS line_no", "line_text"
    )
