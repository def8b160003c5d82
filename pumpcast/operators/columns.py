"""Projections, filters and unions that fail fast when a named column is missing.

Spark's ``drop`` and ``withColumnsRenamed`` silently ignore unknown columns, which would hide
upstream schema changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit
from pyspark.sql.types import StructType

from pumpcast.config import DAY, SERIES
from pumpcast.functions.text import strip


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def require_columns(
    df: DataFrame, columns: Iterable[str], dataset_name: str = "the data"
) -> None:
    """Raise ``SchemaError`` if any column is missing. Matching is case-insensitive, as in Spark."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in existing]
    if missing:
        raise SchemaError(
            f"{dataset_name} lacks the columns {missing}; it has {df.columns}"
        )


def require_schema(
    df: DataFrame,
    schema: str,
    dataset_name: str = "the data",
    optional: Sequence[str] = (),
) -> None:
    """Raise ``SchemaError`` if a DDL ``schema`` column has the wrong type, or is missing and not ``optional``."""
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    require_columns(
        df, [name for name in expected_types if name not in optional], dataset_name
    )
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    mismatches = [
        f"{name} is {actual_types[name.lower()]}, not {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name.lower(), dtype) != dtype
    ]
    if mismatches:
        raise SchemaError(f"in {dataset_name}, {'; '.join(mismatches)}")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns in the given order."""
    require_columns(df, columns)
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns."""
    require_columns(df, columns)
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns using a mapping of old names to new names."""
    require_columns(df, mapping)
    return df.withColumnsRenamed(dict(mapping))


def suffix_columns(df: DataFrame, suffix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Add a suffix to every column not in ``keep``, to disambiguate the two sides of a join."""
    require_columns(df, keep)
    return df.toDF(*[name if name in keep else name + suffix for name in df.columns])


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing Unicode whitespace from every string column."""
    return df.withColumns(
        {name: strip(df[name]) for name, dtype in df.dtypes if dtype == "string"}
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match the DDL ``schema``, filling missing columns with null."""
    source_cols = {name: col(name) for name in df.columns}
    fields = StructType.fromDDL(schema)
    return df.select(
        [
            source_cols.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in fields
        ]
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column and block predicate pushdown, for expensive expressions that are filtered on later.

    Spark pushes filters below a projection by inlining the expression, so a parsed column is
    parsed again for every reference. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default).

    Per-column predicates can be pushed down to the scan. The single predicate from ``dropna``
    cannot, and on wide tables it costs the optimizer minutes of constraint propagation.
    """
    columns = df.columns if columns is None else columns
    require_columns(df, columns)
    float_cols = {
        name.lower() for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    predicates = [f"`{name}` IS NOT NULL" for name in columns]
    predicates += [
        f"NOT isnan(`{name}`)" for name in columns if name.lower() in float_cols
    ]
    return df.filter(" AND ".join(predicates))


def slice_dates(
    df: DataFrame,
    start: Column | date | None = None,
    end: Column | date | None = None,
    date_col: str = DAY,
) -> DataFrame:
    """Filter to dates from ``start`` to ``end``, inclusive. Either bound may be omitted."""
    if start is not None:
        df = df.filter(col(date_col) >= start)
    if end is not None:
        df = df.filter(col(date_col) <= end)
    return df


def sort_by_date(
    df: DataFrame, keys: Sequence[str] = SERIES, date_col: str = DAY
) -> DataFrame:
    """Sort by series and date for final output.

    The remaining columns break ties, so Spark can split a skewed date across range partitions.
    """
    sort_keys = [*keys, date_col]
    return df.orderBy(
        *sort_keys, *[name for name in df.columns if name not in sort_keys]
    )


def union_with_labels(
    dfs_by_label: Mapping[str | int, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames by column name, tagging rows with their source label. Missing columns are null."""
    labelled_dfs = [
        df.withColumn(label_col, lit(label)) for label, df in dfs_by_label.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def melt(
    df: DataFrame,
    id_vars: Sequence[str],
    value_vars: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot the ``value_vars`` columns into one name-value row each.

    Unlike ``unpivot``, this preserves partitioning, so a later grouping by series needs no shuffle.
    """
    structs_sql = ", ".join(
        f"struct('{name}' AS `{name_col}`, `{name}` AS `{value_col}`)"
        for name in value_vars
    )
    return df.select(*id_vars, expr(f"inline(array({structs_sql}))"))
