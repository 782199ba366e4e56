"""Helpers for comparing a DataFrame with DuckDB or pure Python results computed from the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, sql: str, **extra_tables: DataFrame | pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and any extra tables passed by name."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, as_arrow_table(table))
        return connection.sql(sql).to_arrow_table()


def as_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort rows by all non-floating-point columns, nulls first."""
    table = as_arrow_table(data)
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    return table.sort_by(sort_keys, null_placement="at_start") if sort_keys else table


def collect_sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, ordered by :func:`sort_rows`."""
    return list(zip(*(column.to_pylist() for column in sort_rows(data).columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = sort_rows(actual), sort_rows(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(
                    f"{row} != {expected_row}"
                    for row, expected_row in row_pairs
                    if row[name] != expected_row[name]
                )
            )


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    assert_same_rows(actual, run_sql(data_dir, sql))
