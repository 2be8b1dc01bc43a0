"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-6


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result's rows as plain tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order. Floats are compared with a tolerance for rounding error."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    float_indices = {
        index
        for row in actual
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        indices = sorted(range(len(row)), key=float_indices.__contains__)
        return [(row[index] is not None, row[index]) for index in indices]

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        rows_match = len(left) == len(right) and all(map(_values_match, left, right))
        assert (
            rows_match
        ), f"got {left}, expected {right} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def open_tables(directory: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for table_path in Path(directory).glob("*.parquet"):
        path_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{path_glob}')"
        )
    return connection
