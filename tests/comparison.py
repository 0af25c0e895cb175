"""Helpers for comparing query results with each other and with DuckDB reference results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.plant import SCHEMAS


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a landing directory."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates. For two tables, also compare column names and types."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        actual_schema, expected_schema = (
            [(f.name, str(f.type)) for f in result.schema]
            for result in (actual, expected)
        )
        assert (
            actual_schema == expected_schema
        ), f"{actual_schema} instead of {expected_schema}"
        # Sorting in Python is slow, so try an exact comparison in Arrow first for large tables.
        sort_keys = [(name, "ascending") for name in actual.column_names]
        if (
            len(actual) > 10_000
            and actual.sort_by(sort_keys).columns == expected.sort_by(sort_keys).columns
        ):
            return
    actual, expected = (
        collect_rows(result) if isinstance(result, pa.Table) else result
        for result in (actual, expected)
    )
    actual_rows = sorted(actual, key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = row == expected_row or all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{row} instead of {expected_row} ({len(actual_rows)} rows, {len(expected_rows)} expected)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_data_file_mtimes(directory) -> dict[Path, int]:
    """Return the modification time of each data file under a directory."""
    return {file: file.stat().st_mtime_ns for file in Path(directory).rglob("part-*")}
