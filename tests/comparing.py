"""Helpers for comparing results as multisets of rows."""

import math
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from docktide.plans import sql
from docktide.sources.schemas import TABLE_SCHEMAS


def run_statement(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows in a deterministic order, with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    for actual_row, expected_row in zip_longest(rows_of(actual), rows_of(expected)):
        if actual_row != expected_row:
            assert (
                actual_row
                and expected_row
                and all(map(_is_close, actual_row, expected_row))
            ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, name: str, data_dir: str) -> None:
    assert_rows_equal(actual, run_statement(data_dir, sql.build_statement(name)))


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def _sort_key(row: tuple) -> list:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]
