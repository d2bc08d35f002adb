"""Helpers for comparing Spark results with DuckDB results or with each other."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` in DuckDB over the tables in `data_dir` and return the schema (as Spark dtypes) and the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same schema and rows as the DuckDB query result, ignoring row order."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert actual.dtypes == expected_dtypes
    assert_same_rows(actual.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float | int):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
