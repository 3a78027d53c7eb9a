"""Helpers for comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lanewise.sql_checks import check_sql

# Reference query for the expected contents of each table after a CSV load.
LOADED_TABLE_SQL = {
    "customers": "loaded_customers",
    "sellers": "loaded_sellers",
    "products": "loaded_products",
    "market_orders": "loaded_orders",
    "order_items": "loaded_items",
    "shipments": "loaded_shipments",
}


def connect_duckdb(data_dir: str | Path):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _sort_key(row: tuple) -> tuple:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return tuple(
        f"{value:.6g}" if isinstance(value, float) else str(value)
        for value in floats_last
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same columns and rows as the named reference query."""
    result = connect_duckdb(data_dir).execute(check_sql(query_name))
    assert df.columns == [column[0] for column in result.description]
    assert_same_rows(rows(df), result.fetchall())
