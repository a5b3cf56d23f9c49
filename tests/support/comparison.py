"""Helpers for comparing DataFrames with SQL query results and plain Python values."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def row_multiset(df, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def open_database(data_dir):
    """Open an in-memory DuckDB database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch(data_dir, sql):
    """Run a query in DuckDB and return its rows as tuples."""
    with open_database(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` matches the query's schema and rows, ignoring row order and floating-point error."""
    with open_database(data_dir) as connection:
        actual = _sort_table(connection, df.toArrow())
        expected = _sort_table(connection, connection.sql(sql).to_arrow_table())
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _sort_table(connection, table):
    exact_keys = [
        f'"{field.name}"' for field in table.schema if field.type != pa.float64()
    ]
    rounded_keys = [
        f'round("{field.name}", 7)'
        for field in table.schema
        if field.type == pa.float64()
    ]
    return (
        connection.from_arrow(table)
        .order(", ".join(exact_keys + rounded_keys))
        .to_arrow_table()
    )
