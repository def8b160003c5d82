"""Read crude price and exchange rate CSVs from a file system or a raw text column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    explode,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from pumpcast.config import CsvLayout
from pumpcast.functions.numbers import finite
from pumpcast.operators.columns import require_columns, with_column_no_pushdown

STANDARD_LAYOUT = CsvLayout()

# Matches a field and its trailing comma: quoted (inner quotes doubled) or unquoted (no quotes allowed).
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def scan_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files that share a header.

    Columns in the DDL ``schema`` are matched by name and cast to their declared types, with null
    for values that can't be cast; other columns remain strings. Without a schema, types are inferred
    in an extra pass. The job fails if a file's header differs from the first file's.
    """
    reader = spark.read.options(header=True, enforceSchema=False, escape='"')
    if schema is None:
        return reader.csv(path, inferSchema=True)
    raw_df = reader.csv(path)
    target_schema = StructType.fromDDL(schema)
    require_columns(raw_df, target_schema.names, path)
    return raw_df.withColumns(
        {f.name: col(f"`{f.name}`").try_cast(f.dataType) for f in target_schema}
    )


def _fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes and stopping before the first with malformed quoting."""
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _with_header(files_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add each file's ``lines``, column count (``width``), date and price indices, and ``usable`` flag."""
    lines = split(regexp_replace("csv_text", "\\A\ufeff", ""), "\r?\n")
    column_names = transform("header", _unquote)
    valid_header_sql = (
        "array_join(header, ',') = lines[0] AND date_at >= 0 AND price_at >= 0"
    )
    return (
        files_df.withColumn("lines", lines)
        .withColumn("header", _fields(get("lines", 0)))
        .withColumns(
            {
                "date_at": array_position(column_names, layout.date_column).cast("int")
                - 1,
                "price_at": array_position(column_names, layout.price_column).cast(
                    "int"
                )
                - 1,
                "width": size("header"),
            }
        )
        .withColumn("usable", expr(f"coalesce({valid_header_sql}, false)"))
    )


def parse_quote_files(
    files_df: DataFrame, layout: CsvLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Parse each ``csv_text`` into rows of ``date_text`` and ``price``, keeping the other input columns.

    Every file has its own header and column order, which ``from_csv`` does not support. A file
    without the date or price column is rejected as ``bad_header``, and a malformed line as
    ``bad_quoting`` or ``wrong_field_count``. Blank lines are skipped.
    """
    passthrough_columns = [name for name in files_df.columns if name != "csv_text"]
    data_lines_sql = (
        "if(usable, array_remove(slice(lines, 2, size(lines)), ''), array(csv_text))"
    )
    reason = """CASE WHEN NOT usable THEN 'bad_header'
                     WHEN array_join(fields, ',') != line THEN 'bad_quoting'
                     WHEN size(fields) != width THEN 'wrong_field_count' END"""
    lines_df = _with_header(files_df, layout).withColumn(
        "line", explode(expr(data_lines_sql))
    )
    parsed_df = with_column_no_pushdown(
        lines_df, "fields", _fields(expr("if(usable, line, NULL)"))
    ).withColumns(
        {
            "reason": expr(reason),
            "date_text": _unquote(get("fields", "date_at")),
            "price": _unquote(get("fields", "price_at")),
        }
    )
    price = when(
        col("price").rlike(_PLAIN_DECIMAL_PATTERN),
        finite(col("price").try_cast("double")),
    )
    return parsed_df.select(
        *passthrough_columns,
        expr("nullif(date_text, '') AS date_text"),
        price.alias("price"),
        "reason",
        expr("if(reason IS NULL, NULL, line) AS rejected_text"),
    )
