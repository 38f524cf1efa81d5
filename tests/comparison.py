"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from curbtime.sources.tables import TABLE_SPECS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SPECS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _normalize_type(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list of {_normalize_type(dtype.value_type)}"
    if pa.types.is_timestamp(dtype):
        return "instant" if dtype.tz else "wall clock"
    return str(dtype)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (x is None, x) for x, is_float in zip(row, float_mask) if not is_float
        ]
        rounded_key = [
            (x is None, round(x or 0, 6))
            for x, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact_key, rounded_key

    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order (float tolerance 1e-9)."""
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_table(result_df.toArrow(), run_sql(sql, data_dir))
