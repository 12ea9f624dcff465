"""Helpers for comparing Spark results with independently computed expected rows."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def max_partition_size(df: DataFrame) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_sql_to_pandas(sql: str, data_dir: str | Path) -> pd.DataFrame:
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns)


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, datetime.datetime):
        return (1, value.timestamp())
    return (1, float(f"{value:.10g}") if isinstance(value, float) else value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with identical types and a relative tolerance of 1e-9 for floats."""
    actual_rows = collect_rows(df)
    expected_rows = list(map(tuple, expected))
    if sorted(map(repr, actual_rows)) == sorted(map(repr, expected_rows)):
        return
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{df.columns}: got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)
