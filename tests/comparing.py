"""Assertions for comparing a DataFrame with expected rows or with a job's reference SQL."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fundtrail.plans import sql
from fundtrail.sources.tables import TABLE_SCHEMAS, table_path

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def assert_matches_sql(result: DataFrame, statement_name: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the output of the named reference SQL statement."""
    expected = connect_duckdb(data_dir).sql(sql.get_statement(statement_name))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types))
    assert_rows_equal(result, expected.fetchall())


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    min_len = min(len(actual), len(expected))
    assert len(actual) == len(
        expected
    ), f"surplus {actual[min_len:][:3]}, missing {expected[min_len:][:3]}"


def _sorted_rows(rows: DataFrame | list) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    normalized = [
        tuple(round(v.timestamp() * 1e6) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]
    return sorted(normalized, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 7))
    return (2, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return (
            math.isclose(got, wanted, rel_tol=1e-11, abs_tol=2e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
