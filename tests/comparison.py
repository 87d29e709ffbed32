"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starsift.schemas import COLLECTIONS

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
    "DOUBLE[]": "array<double>",
}


def connect(database_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each collection in a Parquet database."""
    connection = duckdb.connect()
    for name in COLLECTIONS:
        path = Path(database_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as a list of tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows are equal, comparing floats to nine digits. Row order is ignored unless ``ordered``."""
    actual, expected = list(actual), list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row!r} != {expected_row!r}"


def assert_matches_sql(
    df: DataFrame,
    connection: duckdb.DuckDBPyConnection,
    sql: str,
    ordered: bool = False,
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    relation = connection.sql(sql)
    assert dict(df.dtypes) == {
        name: DUCKDB_TYPES[str(dtype)]
        for name, dtype in zip(relation.columns, relation.types)
    }
    column_indices = [relation.columns.index(name) for name in df.columns]
    assert_same_rows(
        rows(df),
        ([row[index] for index in column_indices] for row in relation.fetchall()),
        ordered,
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
