"""Helpers for comparing a result with DuckDB's output on the same Parquet tables."""

from __future__ import annotations

from itertools import compress
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest


def query(folder: str, sql: str) -> pa.Table:
    """Register each Parquet table in the folder as a view and run the query."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def rows(folder: str, sql: str) -> list[tuple]:
    return _to_tuples(query(folder, sql))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_mask = [not pa.types.is_floating(field.type) for field in table.schema]
    return sorted(
        _to_tuples(table), key=lambda row: repr(list(compress(row, non_float_mask)))
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
