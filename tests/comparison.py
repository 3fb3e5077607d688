"""Comparing results as bags of rows, and running the library's DuckDB SQL over a snapshot."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Two engines may round the last of nine decimals differently.
TOLERANCE = 1e-8

Rows = DataFrame | pa.Table | Iterable[Sequence]


def run_sql(sql: str, folder: str) -> pa.Table:
    """The result of DuckDB SQL over the tables in `folder`."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def to_arrow_table(rows: DataFrame | pa.Table) -> pa.Table:
    """Arrow data in which instants are plain timestamps in UTC."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(kind) else kind
        for kind in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def to_sorted_rows(rows: Rows) -> list[tuple]:
    """The rows as sorted tuples."""
    if isinstance(rows, DataFrame | pa.Table):
        rows = zip(*[column.to_pylist() for column in to_arrow_table(rows).columns])
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: Rows, expected: Rows, tolerance: float = TOLERANCE
) -> None:
    """Both hold the same rows the same number of times. NaN equals NaN, but not null."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        same = len(got) == len(wanted) and all(
            _values_equal(a, b, tolerance) for a, b in zip(got, wanted)
        )
        assert same, f"{got} != {wanted} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(
        expected
    ), f"extra: {actual[len(expected):][:3]}, lost: {expected[len(actual):][:3]}"


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Both have the same column names, types and rows."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert_same_rows(actual, expected)


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 5))
    return (1, value)


def _values_equal(one: object, other: object, tolerance: float) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=0, abs_tol=tolerance) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
