"""Compare a job's rows and schema against its reference SQL query in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection and register the folder's Parquet tables as views."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch(folder: str, query: str) -> list[tuple]:
    """Run a query against the folder's tables and return all rows."""
    with connect(folder) as connection:
        return connection.sql(query).fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_key = tuple(
        (value is not None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    )
    return (
        tuple(value is None for value in row),
        non_float_key,
        tuple(value for value in row if isinstance(value, float)),
    )


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: str, folder: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the query's output on the folder's tables."""
    with connect(folder) as connection:
        expected = connection.sql(query)
        types = (str(data_type).lower() for data_type in expected.types)
        expected_dtypes = [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, types)
        ]
        assert (
            result_df.dtypes == expected_dtypes
        ), f"got {result_df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(result_df.collect(), expected.fetchall())
