"""Helpers for comparing tables regardless of row order, with a floating-point tolerance."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.sources.dataset import TABLE_SCHEMAS, get_table_path

TOLERANCE = 1e-9


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query, registering the dataset tables it references as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if name in query:
                connection.read_parquet(get_table_path(data_dir, name)).create_view(
                    name
                )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order.

    `expected` may be a list of tuples, or of dictionaries that contain at least the columns of `actual`.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, list):
        expected = pa.Table.from_pylist(
            [_as_dict(row, actual.column_names) for row in expected], actual.schema
        )
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} instead of {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def _as_dict(row: tuple | dict, columns: list[str]) -> dict:
    return (
        {name: row[name] for name in columns}
        if isinstance(row, dict)
        else dict(zip(columns, row, strict=True))
    )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        (field for field in table.schema if not pa.types.is_nested(field.type)),
        key=_is_float,
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _is_float(column) -> bool:
    return pa.types.is_floating(column.type)


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, f"type of {name}"
    if _is_float(actual):
        np.testing.assert_allclose(
            actual.drop_null(),
            expected.drop_null(),
            rtol=1e-12,
            atol=TOLERANCE,
            err_msg=name,
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )
