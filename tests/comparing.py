"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cartloom.sources.schemas import EXTRACT_COLUMNS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` on the extracts in DuckDB and return its Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for name in EXTRACT_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as a sorted list of plain tuples."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, with a tolerance of 1e-9 for floats."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    sorted_rows = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        is_equal = actual_row == expected_row or all(
            _values_equal(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert is_equal, f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of ``sql``."""
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes
    column_values = (column.to_pylist() for column in df.toArrow().columns)
    assert_same_rows(list(zip(*column_values, strict=True)), expected_rows)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error can't misalign the rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]
