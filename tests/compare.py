"""Helpers for comparing results with DuckDB and with each other, ignoring row order."""

import contextlib
import io
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Floating-point values are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_schema_signature(actual) == _get_schema_signature(
        expected
    ), f"{_get_schema_signature(actual)} != {_get_schema_signature(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_columns = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    if sort_columns:
        actual, expected = (
            table.sort_by([(name, "ascending") for name in sort_columns])
            for table in (actual, expected)
        )
    for name in actual.column_names:
        _assert_column_equal(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _get_schema_signature(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _assert_column_equal(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null on other rows"
    if pa.types.is_list(actual.type):
        _assert_column_equal(
            f"length of {name}",
            pc.list_value_length(actual),
            pc.list_value_length(expected),
        )
        _assert_column_equal(name, actual.flatten(), expected.flatten())
        return
    actual_values, expected_values = (
        values.drop_null().to_numpy(zero_copy_only=False)
        for values in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        tolerance = 1e-6 if actual.type == pa.float32() else 1e-9
        np.testing.assert_allclose(
            actual_values,
            expected_values,
            rtol=tolerance,
            atol=1e-9,
            equal_nan=False,
            err_msg=name,
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_shuffles_above_scan(df: DataFrame, table: str) -> int:
    """Count the Exchange nodes above each scan of ``table`` in the physical plan."""
    ancestors, exchanges = {}, 0
    for line in get_physical_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {
            level: node for level, node in ancestors.items() if level < depth
        } | {depth: line[depth:]}
        if "FileScan" in line and table in line:
            exchanges += sum(node.startswith("Exchange") for node in ancestors.values())
    return exchanges


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
