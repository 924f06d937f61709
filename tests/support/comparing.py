"""Helpers for order-insensitive row comparison and computing expected results with DuckDB."""

import math
from collections.abc import Iterable
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from squadlake.sources import datasets
from tests.support.data_folders import SCHEMAS


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, selecting only ``columns`` if given."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def assert_same_rows(result_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float rounding error."""
    actual_rows = to_sorted_tuples(result_df)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_duckdb_query(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(datasets.path(data_dir, table)).create_view(table)
        result = conn.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    columns, expected = run_duckdb_query(query, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


def _normalize_value(value):
    """Convert timezone-aware datetimes to naive UTC to match the SQL results."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.replace(tzinfo=None) - value.utcoffset()
    return value


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, _normalize_value(value)) for value in row]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return _normalize_value(left) == _normalize_value(right)
