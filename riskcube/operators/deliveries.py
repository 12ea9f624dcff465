"""Parse and validate delivered CSV files from a table of lines (file_id, line_no, line_text).

Each file has its own header. Only the headers are aggregated by file; the lines keep their
partitioning, so a very large file is parsed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions.csv_text import ascii_lower, is_blank, clean_line, split_fields
from riskcube.functions.sql import quoted, text_array
from riskcube.operators.lookup import lookup_join
from riskcube.schema import require_columns
from riskcube.sources.scratch import materialize

LINE_KEY = ("file_id", "line_no")


def _with_line_content(lines: DataFrame) -> DataFrame:
    require_columns(lines.columns, [*LINE_KEY, "line_text"])
    return lines.withColumn("_content", clean_line("line_text"))


def extract_file_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each file's first non-blank line as its header and materialize the result.

    Returns header_line, field_count, the zero-based ``positions`` of the required columns (-1 if absent)
    and ``absent_columns``. Matching ignores ASCII case and uses the first occurrence of a duplicate name.
    """
    required_columns = [name.lower() for name in columns]
    first_lines = (
        _with_line_content(lines)
        .filter(~is_blank("_content"))
        .groupBy("file_id")
        .agg(
            F.expr("min(line_no) AS header_line"),
            F.expr("min_by(_content, line_no) AS _content"),
        )
    )
    return materialize(
        first_lines.withColumn("_content", ascii_lower("_content"))
        .withColumn("_names", F.coalesce(split_fields("_content"), F.array()))
        .selectExpr(
            "file_id",
            "header_line",
            "size(_names) AS field_count",
            f"transform({text_array(required_columns)}, name -> int(array_position(_names, name)) - 1) AS positions",
            f"array_except({text_array(sorted(required_columns))}, _names) AS absent_columns",
        )
    )


def parse_lines(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return every line with its ``kind``, its file's ``accepted`` flag and its fields as named columns.

    The kind is 'blank', 'header', 'malformed' (invalid quoting, or more fields than the header) or
    'record'. A file is accepted if it has all required columns. Only malformed lines keep their line_text.
    """
    kind_sql = """CASE
        WHEN _blank THEN 'blank'
        WHEN line_no = header_line THEN 'header'
        WHEN _fields IS NULL OR size(_fields) > field_count THEN 'malformed'
        ELSE 'record'
    END"""
    return (
        lookup_join(_with_line_content(lines), headers, ["file_id"])
        .withColumns(
            {"_blank": is_blank("_content"), "_fields": split_fields("_content")}
        )
        .selectExpr(
            "*",
            f"{kind_sql} AS kind",
            "transform(positions, position -> get(_fields, position)) AS _cells",
        )
        .selectExpr(
            *LINE_KEY,
            "kind",
            "absent_columns <=> array() AS accepted",
            "if(kind = 'malformed', line_text, NULL) AS line_text",
            *[f"get(_cells, {i}) AS {quoted(name)}" for i, name in enumerate(columns)],
        )
    )


def check_files(
    parsed_lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Summarise :func:`parse_lines` output per file: line counts by kind, missing columns and the accepted flag."""
    line_counts = parsed_lines.groupBy("file_id", "accepted").agg(
        F.expr("count(*) AS line_count"),
        F.expr("count_if(kind = 'blank') AS blank_lines"),
        F.expr("count_if(kind = 'malformed') AS malformed_lines"),
        F.expr("count_if(kind = 'record') AS records"),
    )
    all_columns_sql = text_array(sorted(name.lower() for name in columns))
    return line_counts.join(headers, "file_id", "left").selectExpr(
        "file_id",
        "line_count",
        "blank_lines",
        "malformed_lines",
        "records",
        f"coalesce(absent_columns, {all_columns_sql}) AS absent_columns",
        "accepted",
    )
