"""Parsers for the statistics feed's JSON responses: record pages and column descriptions.

Both are objects whose ``value`` field is an array of objects. They are parsed as variants
rather than with ``from_json``, which would coerce between numbers and strings. With variants,
a field of the wrong JSON type becomes null without affecting the rest of the record.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    transform_values,
    try_parse_json,
    when,
)

from pumpcast.config import SERIES, FeedLayout
from pumpcast.functions.numbers import finite
from pumpcast.functions.text import strip
from pumpcast.operators.columns import SchemaError, with_column_no_pushdown
from pumpcast.operators.joins import estimate_key_counts, salted_join

# Source field names of a feed record. The corresponding column names are lowercased.
ID_FIELD = "ID"
DATE_FIELD = "Perioden"
PRICE_FIELDS = ("BenzineEuro95_1", "Diesel_2", "Lpg_3")
_STANDARD_FIELDS = {
    field.lower(): field for field in (ID_FIELD, DATE_FIELD, *PRICE_FIELDS)
}

# Maps each JSON type to the prefixes of the matching Spark variant type names.
_JSON_TYPES = {
    "number": ("BIGINT", "DECIMAL", "DOUBLE"),
    "string": ("STRING",),
    "boolean": ("BOOLEAN",),
    "array": ("ARRAY",),
    "object": ("OBJECT",),
}

# Maps the fields of a column description to output column names.
DESCRIPTION_FIELDS = {"Key": "column_key", "Title": "title", "Unit": "unit"}

# Randomized so that input text cannot spoof the sentinel.
_END_SENTINEL = uuid.uuid4().hex


def scan_json_files(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read one ``json_text`` row per file. Partition directories such as ``series_id=7`` add a column.

    With a ``separator``, such as a newline, a file holds multiple pages and can be split across tasks.
    """
    df = spark.read.text(path, wholetext=separator is None, lineSep=separator)
    return df.withColumnRenamed("value", "json_text")


def _build_variant_struct_ddl(fields: Iterable[str]) -> str:
    return "struct<" + ", ".join(f"{field}: variant" for field in fields) + ">"


def _parse_entries(responses: DataFrame, entry_type: str) -> DataFrame:
    """Replace ``json_text`` with its ``entries`` array, or with a rejection reason if it has none.

    Non-object entries become null. The parser ignores anything after the first value, so to detect
    trailing content the text is wrapped in an array whose second element must be the sentinel.

    For duplicate keys the last value is used. Spark only supports this through a session setting.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_json = concat(lit("["), "json_text", lit(f',"{_END_SENTINEL}"]'))
    is_valid_json = f"try_variant_get(_json, '$[1]', 'string') <=> '{_END_SENTINEL}'"
    entries_sql = f"try_variant_get(_json, '$[0].value', 'array<{entry_type}>')"
    reason_sql = f"CASE WHEN NOT {is_valid_json} THEN 'bad_json' WHEN entries IS NULL THEN 'no_list' END"
    return (
        with_column_no_pushdown(responses, "_json", try_parse_json(wrapped_json))
        .withColumn("entries", expr(f"if({is_valid_json}, {entries_sql}, NULL)"))
        .withColumn("reason", expr(reason_sql))
        .withColumn("rejected_text", expr("if(entries IS NULL, json_text, NULL)"))
        .drop("_json", "json_text")
    )


def _as_string(variant: Column) -> Column:
    return when(schema_of_variant(variant) == "STRING", strip(variant.cast("string")))


def _as_double(variant: Column) -> Column:
    variant_type = substring_index(schema_of_variant(variant), "(", 1)
    return when(variant_type.isin(*_JSON_TYPES["number"]), variant.try_cast("double"))


def _as_bigint(variant: Column) -> Column:
    return when(_as_double(variant) % 1 == 0, variant.try_cast("bigint"))


def parse_feed_pages(pages: DataFrame) -> DataFrame:
    """Parse each ``json_text`` into typed feed records, keeping the page's other columns.

    A page that is truncated, is invalid JSON or has no record array yields a single rejected row.
    """
    passthrough_cols = [name for name in pages.columns if name != "json_text"]
    record = col("record")
    return (
        _parse_entries(pages, _build_variant_struct_ddl(_STANDARD_FIELDS.values()))
        .withColumn("record", explode_outer("entries"))
        .filter("record IS NOT NULL OR reason IS NOT NULL")
        .select(
            *passthrough_cols,
            _as_bigint(record[ID_FIELD]).alias(ID_FIELD.lower()),
            _as_string(record[DATE_FIELD]).alias(DATE_FIELD.lower()),
            *[_as_double(record[field]).alias(field.lower()) for field in PRICE_FIELDS],
            "reason",
            "rejected_text",
        )
        .withColumns({field.lower(): finite(field.lower()) for field in PRICE_FIELDS})
    )


def _as_typed_value(variant: Column) -> Column:
    """Convert a variant of any type to a struct of ``value_type``, ``number_value`` and ``text_value``."""

    def convert_by_type(variant_type: Column) -> Column:
        number = finite(variant.try_cast("double"))
        text = variant.cast("string")
        values = {
            "number": (number, None),
            "string": (None, strip(text)),
            "boolean": (None, text),
        }

        def build_struct(json_type: str) -> Column:
            value_struct = struct(
                *map(lit, [json_type, *values.get(json_type, (None, None))])
            )
            return value_struct.cast(
                "struct<value_type: string, number_value: double, text_value: string>"
            )

        type_pairs = [
            (prefix, json_type)
            for json_type, prefixes in _JSON_TYPES.items()
            for prefix in prefixes
        ]
        return coalesce(
            *[when(variant_type.startswith(p), build_struct(t)) for p, t in type_pairs],
            build_struct("null"),
        )

    # Transform a single-element array so that the variant type is evaluated only once.
    return transform(array(schema_of_variant(variant)), convert_by_type)[0]


def parse_schemaless_records(pages: DataFrame) -> DataFrame:
    """Parse pages like ``parse_feed_pages``, but keep all fields of each record in a ``members`` map.

    ``record_no`` is the record's zero-based position in the page.
    """
    passthrough_cols = [name for name in pages.columns if name != "json_text"]
    return (
        _parse_entries(pages, "map<string, variant>")
        .select(
            *passthrough_cols,
            posexplode_outer("entries").alias("record_no", "members"),
            "reason",
            "rejected_text",
        )
        .filter("members IS NOT NULL OR reason IS NOT NULL")
        .withColumn(
            "members",
            transform_values("members", lambda _, variant: _as_typed_value(variant)),
        )
    )


def extract_layout_columns(records: DataFrame, layout: FeedLayout) -> DataFrame:
    """Replace the ``members`` map with the layout's columns: the date as a string, the rest as doubles.

    Field names are case-sensitive, but standard fields may also be given in lowercase. Raises
    ``SchemaError`` if records exist but the date or target field is missing from all of them.
    """

    def get_field(name: str) -> Column:
        return coalesce(
            *[col("members")[key] for key in (name, _STANDARD_FIELDS.get(name, name))]
        )

    for name in (layout.date_column, layout.target_column):
        if records.filter(get_field(name).isNotNull()).isEmpty() and records.dropna(
            subset="members"
        ).take(1):
            raise SchemaError(f"no record of the feed has the member {name!r}")
    numeric_fields = {
        name.lower(): name for name in (*layout.unused_columns, layout.target_column)
    }
    columns = {name: get_field(name).number_value for name in numeric_fields.values()}
    columns[layout.date_column] = get_field(layout.date_column).text_value
    return records.withColumns(columns).drop("members")


def explode_fields_with_descriptions(
    records: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Return one row per record and field, with the ``title`` and ``unit`` of the field's first description."""
    join_keys = [*SERIES, "member_name"]
    fields = records.select("*", explode("members").alias("member_name", "member"))
    first_description = min_by(struct("title", "unit"), "entry_no").alias("first")
    field_metadata = (
        descriptions.withColumnRenamed("column_key", "member_name")
        .groupBy(*join_keys)
        .agg(first_description)
    )
    join_inputs = fields.select(
        "page_id", "record_no", *join_keys, "member.*"
    ), field_metadata.select(*join_keys, "first.*")
    joined_df = salted_join(
        *join_inputs,
        join_keys,
        ["page_id", "record_no"],
        "left",
        key_counts=estimate_key_counts(fields, join_keys),
        measure_right=True,
    )
    value_cols = ["value_type", "number_value", "text_value"]
    return joined_df.select(
        "page_id", *SERIES, "record_no", "member_name", *value_cols, "title", "unit"
    )


def parse_metadata(documents: DataFrame) -> DataFrame:
    """Parse each metadata document into an array of column descriptions, or a rejection reason."""

    def parse_description(entry: Column, index: Column) -> Column:
        text_cols = [
            _as_string(entry[field]).alias(name)
            for field, name in DESCRIPTION_FIELDS.items()
        ]
        return when(entry.isNotNull(), struct(index.alias("entry_no"), *text_cols))

    descriptions = array_compact(transform("entries", parse_description))
    return _parse_entries(
        documents, _build_variant_struct_ddl(DESCRIPTION_FIELDS)
    ).withColumn("entries", descriptions)


def get_latest_descriptions(valid_documents: DataFrame) -> DataFrame:
    """Return one row per column description in the most recently fetched document of each series."""
    latest_document = max_by(
        struct("document_id", "entries"), struct("fetched_at", "document_id")
    )
    return (
        valid_documents.groupBy(*SERIES)
        .agg(latest_document.alias("newest"))
        .select(*SERIES, "newest.document_id", inline("newest.entries"))
    )
