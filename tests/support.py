"""Helpers for comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from classmill import queries

Query = Callable[[SparkSession, str], DataFrame]


def queries_with_sql() -> list[Query]:
    """Return the query function that corresponds to each SQL file."""
    modules = [
        import_module(f"{queries.__name__}.{info.name}")
        for info in iter_modules(queries.__path__)
    ]
    members_by_name = {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if getattr(value, "__module__", None) == module.__name__
    }
    return [
        members_by_name[path.stem]
        for path in sorted(Path(queries.__path__[0], "sql").glob("*.sql"))
    ]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet file in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def read_pandas(folder: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table_name}.parquet")


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, with floats within tolerance. Null differs from NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value:.5g}" if isinstance(value, float) else "" for value in row
    ]
