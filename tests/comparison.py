"""Helpers for comparing a job's output with its reference SQL query."""

import datetime as dt
import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.sql import load_sql


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _null_safe_sort_key(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        value = value.astimezone(dt.UTC)
    return (0, 0) if value is None else (1, value)


def _sorted_rows(table: pa.Table, columns: Sequence[str]) -> list[tuple]:
    return sorted(
        zip(
            *(
                [_null_safe_sort_key(value) for value in table[name].to_pylist()]
                for name in columns
            )
        )
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same rows in any order, comparing floats with a relative tolerance of 1e-9."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        differences = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row)
            if a[0] != b[0] or not _values_match(a[1], b[1])
        }
        assert (
            not differences
        ), f"(found, expected) in the row {actual_row[:3]}: {differences}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(data_dir, load_sql(query_name)))
