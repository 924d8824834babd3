"""Helpers to inspect Spark results and query plans, and to compare results against DuckDB."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from playstrata.sources.tables import INPUT_TABLES
from playstrata.statements import with_shared_ctes

_NAIVE_TIMESTAMP = pa.timestamp("us")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in (table.name for table in INPUT_TABLES):
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(with_shared_ctes(sql)))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the rows from :func:`run_sql` as tuples."""
    return _to_tuples(_normalize_types(run_sql(sql, data_dir)))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` and ``sql`` yield the same columns, types and rows, ignoring row order."""
    actual = _normalize_types(df.toArrow())
    expected = _normalize_types(run_sql(sql, data_dir))
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    # Compare timestamps as integers, because Python's datetime cannot cover Spark's full range.
    assert_same_rows(
        _to_tuples(_normalize_types(actual, pa.int64())),
        _to_tuples(_normalize_types(expected, pa.int64())),
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps as naive UTC datetimes."""
    return sorted(_to_tuples(_normalize_types(df.toArrow())), key=_sort_key)


def collect_values(df: DataFrame) -> list:
    """Collect the values of a single-column DataFrame, preserving row order."""
    (column,) = _normalize_types(df.toArrow()).columns
    return column.to_pylist()


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def _normalize_types(
    table: pa.Table, timestamp_type: pa.DataType = _NAIVE_TIMESTAMP
) -> pa.Table:
    types = (
        timestamp_type if pa.types.is_timestamp(t) else t for t in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
