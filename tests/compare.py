"""Compare result tables regardless of row order."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from motionlake.schemas import TABLE_SCHEMAS
from tests.brute_force import NOT_JSON, loads

Rows = DataFrame | pa.Table | Iterable[dict]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``.

    DuckDB parses -INF as a number and keeps the first value of a duplicate key, so JSON validation
    and parsing are delegated to Python's parser.
    """
    with duckdb.connect() as connection:
        connection.create_function(
            "as_python_reads", _normalize_json, null_handling="special"
        )
        connection.sql(
            "CREATE MACRO json_valid(text) AS as_python_reads(text) IS NOT NULL"
        )
        connection.sql(
            "CREATE MACRO json(text) AS json_extract(as_python_reads(text), '$')"
        )
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def as_dicts(rows: Rows) -> list[dict]:
    """Convert rows to dictionaries, normalizing timestamps to naive UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. Floats may differ by ``tolerance``; NaN equals NaN."""
    actual_rows, expected_rows = (
        sorted(as_dicts(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row.keys() == expected_row.keys()
        mismatches = [
            name
            for name in row
            if not _values_match(row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ:\nfound  {row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_json(text: str) -> str:
    value = loads(text)
    return None if value is NOT_JSON else json.dumps(value)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: dict) -> tuple:
    items = sorted(row.items())
    non_floats = [
        (name, str(value)) for name, value in items if not isinstance(value, float)
    ]
    return non_floats, [
        f"{value + 0.0:.5g}" for _, value in items if isinstance(value, float)
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    return a == b
