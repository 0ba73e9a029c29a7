"""Helpers for comparing tables, ignoring row order and allowing a floating-point tolerance."""

from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barcast.queries import sql
from barcast.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB."""
    return (
        connect_duckdb(data_dir).sql(sql.build_statement(query_name)).to_arrow_table()
    )


def group_reference_rows(
    data_dir: str, query_name: str, *key_cols: str
) -> dict[tuple, list[dict]]:
    """Group a reference query's rows by key, sorted by `bar_date` if present. Missing keys map to an empty list."""
    groups = defaultdict(list)
    for row in sorted(
        run_reference_query(data_dir, query_name).to_pylist(),
        key=lambda row: row.get("bar_date", 0),
    ):
        groups[tuple(row[column] for column in key_cols)].append(row)
    return groups


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    non_float_fields = [
        field for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in non_float_fields
        if not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_struct(actual.type):
        for field, actual_values, expected_values in zip(
            actual.type, actual.flatten(), expected.flatten(), strict=True
        ):
            _assert_same_values(actual_values, expected_values, f"{name}.{field.name}")
    elif pa.types.is_floating(actual.type):
        assert (
            actual.type == expected.type
        ), f"{name}: {actual.type}, expected {expected.type}"
        rtol, atol = (1e-6, 1e-6) if actual.type == pa.float32() else (1e-11, 1e-9)
        actual_values, expected_values = (
            values.to_numpy(zero_copy_only=False) for values in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=rtol, atol=atol, err_msg=name
        )
    elif pa.types.is_timestamp(actual.type):
        assert actual.cast("int64").equals(
            expected.cast("int64")
        ), f"{name}: instants differ"
    else:
        assert actual.equals(expected), f"{name}: {actual.diff(expected)[:500]}"
