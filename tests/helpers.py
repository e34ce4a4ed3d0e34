"""Helpers for comparing tables and reading input data without Spark."""

import math
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for every table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query and return a pandas DataFrame, with numeric nulls as NaN."""
    return database(data_dir).sql(sql).to_arrow_table().to_pandas()


def collect_rows(
    table: DataFrame | pa.Table | pd.DataFrame | Iterable[tuple],
) -> list[tuple]:
    """Collect a table into a list of tuples. NaN is treated as null only for pandas input."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    elif isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(
    actual, expected, rel: float = 1e-9, absolute: float = 1e-12
) -> None:
    """Assert that the rows match in any order, including duplicates, comparing floats within the tolerances."""
    actual, expected = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, rel, absolute
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = database(data_dir).sql(sql).to_arrow_table()
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, rel: float, absolute: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, rel, absolute) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=absolute) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
