"""Helpers for comparing query results, ignoring row order and floating-point rounding."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from bargain_radar.plans import sql
from bargain_radar.sources.inputs import TABLE_SCHEMAS

Rows = list[dict]


def collect_rows(df: DataFrame) -> Rows:
    """Collect rows as dictionaries, with timestamps as naive UTC datetimes."""
    return [_strip_timezones(row) for row in df.toArrow().to_pylist()]


def _strip_timezones(row: Mapping) -> dict:
    return {
        name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
        for name, value in row.items()
    }


def run_reference_sql(query_name: str, input_dir: str | Path) -> Rows:
    """Run the named reference query in DuckDB against the tables in `input_dir`."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(table)
        return (
            connection.sql(sql.build_statement(query_name)).to_arrow_table().to_pylist()
        )


def assert_same_rows(actual: DataFrame | Rows, expected: DataFrame | Rows) -> None:
    actual, expected = (
        _sort_rows(collect_rows(side) if isinstance(side, DataFrame) else side)
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_rows(rows: Iterable[dict]) -> Rows:
    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row)]
        exact_values = [
            repr(value) for value in values if not isinstance(value, float | dict)
        ]
        return exact_values, [
            f"{value:.5g}" for value in values if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def select_columns(rows: Iterable[Mapping], *columns: str) -> Rows:
    return [{name: row[name] for name in columns} for row in rows]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows
