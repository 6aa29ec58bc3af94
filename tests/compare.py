"""Helpers for comparing Spark results with reference queries run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in an in-process DuckDB with a view for each table in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(path.stem)
        return pa.table(conn.sql(query))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns, then by floats rounded to ignore floating-point error."""
    exact_keys, float_keys = {}, {}
    for name, column in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_floating(column.type):
            float_keys[name] = pc.round(column, 5)
        elif not pa.types.is_list(column.type):
            exact_keys[name] = column
        elif pa.types.is_integer(column.type.value_type):
            exact_keys[name] = pc.binary_join(column.cast(pa.list_(pa.string())), ",")
    keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _assert_column_equal(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has nulls in other rows"
    if pa.types.is_list(expected.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        actual = pc.list_flatten(actual)
        expected = pc.list_flatten(expected)
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(expected.type):
        expected_values = expected.to_numpy()
        # Scale the tolerance with magnitude, since subtracting large numbers loses precision.
        atol = 1e-10 * np.abs(expected_values[np.isfinite(expected_values)]).max(
            initial=1.0
        )
        np.testing.assert_allclose(
            actual.to_numpy(), expected_values, rtol=1e-9, atol=atol, err_msg=name
        )
    else:
        assert actual.equals(expected), f"{name} differs"


def assert_rows_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in expected.column_names:
        _assert_column_equal(name, actual[name], expected[name])


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result_df`` matches the output of ``query`` on the tables in ``data_dir``."""
    assert_rows_equal(result_df.toArrow(), run_sql(query, data_dir))
