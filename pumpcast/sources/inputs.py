"""Locations and formats of the raw inputs for data preparation."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pumpcast.config import SERIES, CsvLayout, FeedLayout
from pumpcast.operators.columns import rename_columns, require_columns, require_schema
from pumpcast.sources.csv_files import scan_csv
from pumpcast.sources.json_pages import (
    extract_layout_columns,
    parse_schemaless_records,
    scan_json_files,
)
from pumpcast.sources.landing import Landing, repartition_small_scan
from pumpcast.sources.table import Table

# Default series or crude grade ID for inputs without an ID column.
DEFAULT_ID = 0

# Maps each JSON file extension to its page separator.
_PAGE_SEPARATORS = {".json": None, ".jsonl": "\n"}


def _with_id(df: DataFrame, id_col: str) -> DataFrame:
    value = col(id_col) if id_col in df.columns else lit(DEFAULT_ID)
    return df.withColumn(id_col, value.cast("bigint"))


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    df = spark.read.parquet(path)
    require_schema(df, schema, path)
    return df


@dataclass(frozen=True)
class Inputs:
    """Input files, directories or glob patterns, read as Parquet unless the extension indicates otherwise.

    Quotes and rates may be ``.csv`` files with a header. The feed may be single-page ``.json`` files,
    ``.jsonl`` files with one page per line, or the table written by ``store_feed_records``. IDs
    come from a column or from partition directories such as ``grade_id=7`` or ``series_id=7``.
    Without IDs and without ``series``, the input is treated as one series mapped to one grade.
    """

    feed: str
    quotes: str
    rates: str
    series: str | None = None
    feed_layout: FeedLayout = FeedLayout()
    csv_layout: CsvLayout = CsvLayout()

    @classmethod
    def landed(cls, landing: Landing) -> Inputs:
        """Return the paths of the four input tables in a landing zone."""
        return cls(
            *map(landing.path, ("fuel_feed", "oil_quotes", "fx_rates", "fuel_series"))
        )

    def read_series(self, spark: SparkSession) -> DataFrame:
        if self.series is None:
            return _with_id(
                _with_id(spark.range(1).drop("id"), "series_id"), "grade_id"
            )
        return _read_parquet(spark, self.series, "series_id bigint, grade_id bigint")

    def read_feed(self, spark: SparkSession) -> DataFrame:
        """Read the raw feed records. A malformed JSON page yields one row with a ``reason`` and no date."""
        if (extension := posixpath.splitext(self.feed)[1]) in _PAGE_SEPARATORS:
            pages = _with_id(
                scan_json_files(spark, self.feed, _PAGE_SEPARATORS[extension]),
                "series_id",
            )
            return extract_layout_columns(
                parse_schemaless_records(pages), self.feed_layout
            )
        if (feed_table := Table(spark, self.feed)).exists():
            return extract_layout_columns(feed_table.read(), self.feed_layout)
        records = _read_parquet(spark, self.feed, "series_id bigint")
        require_columns(records, [self.feed_layout.date_column], self.feed)
        return repartition_small_scan(records, *SERIES, self.feed_layout.date_column)

    def read_quotes(self, spark: SparkSession) -> DataFrame:
        if self.quotes.endswith(".csv"):
            return _with_id(self._read_csv(spark, self.quotes), "grade_id")
        return _read_parquet(
            spark, self.quotes, "grade_id bigint, date_text string, price double"
        )

    def read_rates(self, spark: SparkSession) -> DataFrame:
        if self.rates.endswith(".csv"):
            return self._read_csv(spark, self.rates)
        return _read_parquet(spark, self.rates, "date_text string, price double")

    def _read_csv(self, spark: SparkSession, path: str) -> DataFrame:
        date_col = self.csv_layout.date_column
        price_col = self.csv_layout.price_column
        df = scan_csv(spark, path, f"`{date_col}` string, `{price_col}` double")
        return rename_columns(df, {date_col: "date_text", price_col: "price"})
