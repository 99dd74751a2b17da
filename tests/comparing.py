"""Compare Spark results with DuckDB query results and with rows computed in plain Python."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from roadtally import schemas
from roadtally.sources.archive import table_path

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in an archive directory."""
    connection = duckdb.connect()
    for name in schemas.ARCHIVE:
        path = table_path(data_dir, name)
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return (math.isnan(first) and math.isnan(second)) or math.isclose(
            first, second, rel_tol=1e-9, abs_tol=1e-9
        )
    return first == second


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query's output."""
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE TABLE expected AS {query}")
    expected_types = {
        name: dtype
        for name, dtype, *_ in connection.sql("DESCRIBE expected").fetchall()
    }
    assert {
        name: _DUCKDB_TYPES[dtype] for name, dtype in result.dtypes
    } == expected_types
    columns = ", ".join(f'"{name}"' for name in result.columns)
    assert_same_rows(
        result, connection.sql(f"SELECT {columns} FROM expected").fetchall()
    )
