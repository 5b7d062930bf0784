"""Helpers for comparing Spark results with each other and with DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal ignoring order: floats within a tolerance, other values exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, open_columns: Sequence[str] = ()
) -> None:
    """Assert that the result matches the query, plus ``open_columns`` whose values are unchecked."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert sorted(result.columns) == sorted([*expected.columns, *open_columns])
        columns = result.toArrow().select(expected.columns).to_pydict().values()
        assert_same_rows(zip(*columns), expected.fetchall())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(
            [(is_null, _normalise_value(value)) for is_null, value in non_floats]
        ), _rounded_floats(row)

    return sorted(map(tuple, rows), key=sort_key)


def _normalise_value(value: object) -> object:
    return value.normalize() + 0 if hasattr(value, "normalize") else value


def _rounded_floats(row: tuple) -> list[float]:
    return [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
