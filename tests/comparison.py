"""Helpers for comparing a query's result with its reference SQL, run by DuckDB on the same data."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from reeltide import schemas


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in schemas.TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).to_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        elif actual[name] != expected[name]:
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            raise AssertionError(f"{name}: got {actual_row}, expected {expected_row}")


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones, convert nested values to strings and sort by non-float columns first."""

    def normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray | pa.Array:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.timestamp("us"))
        if pa.types.is_nested(column.type):
            return pa.array(map(repr, column.to_pylist()), pa.string())
        return column

    table = pa.table(
        [normalize_column(column) for column in table.columns], names=table.column_names
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
