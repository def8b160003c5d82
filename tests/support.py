"""Test helpers for session setup and order-independent table comparison."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pumpcast.files import Folder
from pumpcast.queries import (
    ingestion,
    modelling,
    monitoring,
    preparation,
    steps,
    streams,
    tracking,
)
from pumpcast.session import build_session
from pumpcast.sources.landing import SCHEMAS


def build_local_session() -> SparkSession:
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            # Disable the optimising JIT compiler: it does not pay off on the many tiny plans the tests run.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    original_options = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_before_commit(table_name: str):
    """Return a patch that fails writes to the table after the files are written but before the commit."""
    original_publish = Folder.publish_text

    def publish_or_fail(directory: Folder, name: str, text: str) -> None:
        if directory.path.endswith(f"/{table_name}/_commits"):
            raise Stopped(table_name)
        original_publish(directory, name, text)

    return mock.patch.object(Folder, "publish_text", publish_or_fail)


def iter_builtin_queries() -> Iterator[Callable[[SparkSession, str], DataFrame]]:
    for module in (
        modelling,
        ingestion,
        preparation,
        tracking,
        monitoring,
        streams,
        steps,
    ):
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not name.startswith("_"):
                yield query


def statement_of(query: Callable) -> str | None:
    """Return the reference SQL for a built-in query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def run_sql(connection: duckdb.DuckDBPyConnection, sql: str) -> pa.Table:
    return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _as_arrow(table: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(table, DataFrame):
        return table.toArrow()
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table


def _sort_table(table: pa.Table) -> pa.Table:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        f.name
        for f in table.schema
        if f.name not in float_columns and not pa.types.is_list(f.type)
    ]
    return table.sort_by(
        [(name, "ascending") for name in exact_columns + float_columns]
    )


def assert_same_rows(
    actual, expected, tolerance: float = 1e-9, relative: float = 0.0
) -> None:
    """Assert that both tables have the same columns and multiset of rows, comparing floats within a tolerance."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected.cast(actual.schema))
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=relative, atol=tolerance, err_msg=name
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), err_msg=name
            )
