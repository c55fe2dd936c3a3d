"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.schemas import CAPTURE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("set timezone = 'UTC'")
        for name in CAPTURE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def records(table: DataFrame | pa.Table) -> list[dict[str, Any]]:
    """Return rows as dicts, with timestamps as microseconds since the epoch."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, table.column_names).to_pylist()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in records(table)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert rows match in any order. Zero tolerance requires exact doubles, even signed zeros."""
    actual_rows = sorted(to_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row, tolerance
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, to_tuples(expected))


def _row_sort_key(row: tuple) -> tuple[str, str]:
    exact_values = [value for value in row if not isinstance(value, float | list)]
    return repr(exact_values), repr(
        [f"{value:.6e}" for value in row if isinstance(value, float)]
    )


def _is_close(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        within_tolerance = tolerance and math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
        return repr(a) == repr(b) or within_tolerance
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(
            _is_close(a[key], b[key], tolerance) for key in a
        )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    return type(a) is type(b) and a == b
