"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
from collections.abc import Container, Iterable, Mapping
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from grandstand.sources.schemas import DAILY_TABLES, DIMENSION_TABLES, TABLE_SCHEMAS
from grandstand.statements import build_statement

INPUT_TABLES = (
    *DIMENSION_TABLES,
    *DAILY_TABLES,
    "daily_feed",
    "schedule_responses",
    "game_responses",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "BIGINT[]": "array<bigint>",
    "TIMESTAMP": "timestamp_ntz",
}

parse_date = dt.date.fromisoformat
parse_datetime = dt.datetime.fromisoformat


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as sf0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file with the table's schema, filling missing columns with nulls."""
    rows = list(rows)
    unknown_columns = {name for row in rows for name in row} - set(TABLE_SCHEMAS[table])
    assert not unknown_columns, f"{table} has no columns {unknown_columns}"
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in TABLE_SCHEMAS[table].items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in the data directory."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the data directory and return its rows."""
    return connect_duckdb(data_dir).execute(sql).fetchall()


def query_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query and return a pandas DataFrame, for brute-force reference implementations of the models."""
    return connect_duckdb(data_dir).execute(sql).df()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order, with a float tolerance of 1e-9."""
    actual_rows = collect_sorted(df)
    expected_rows = (
        collect_sorted(expected)
        if isinstance(expected, DataFrame)
        else sorted(map(tuple, expected), key=_sort_key)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {dict(zip(df.columns, actual_row))}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_statement(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the result of the named SQL statement in DuckDB."""
    duckdb_schema = query_rows(data_dir, f"DESCRIBE {build_statement(name)}")
    expected_dtypes = [
        (column, _SPARK_TYPES.get(data_type, data_type.lower()))
        for column, data_type, *_ in duckdb_schema
    ]
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(df, query_rows(data_dir, build_statement(name)))


def get_file_mtimes(directory: Path | str, pattern: str = "part-*") -> dict[str, int]:
    """Map each data file under a directory to its modification time, to detect which files a run rewrote."""
    return {
        str(file.relative_to(directory)): file.stat().st_mtime_ns
        for file in Path(directory).rglob(pattern)
    }


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def inject_crash(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    name: str,
    calls: Container[int] = (1,),
) -> None:
    """Patch a function to raise ``Stopped`` instead of running on the given calls (1-based)."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def crash_wrapper(*args, **kwargs):
        if next(call_counter) in calls:
            raise Stopped(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, crash_wrapper)
