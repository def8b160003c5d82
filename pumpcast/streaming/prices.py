"""Streaming jobs that maintain the price tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pumpcast.config import DAY, FUEL_COLUMNS, FUELS, SERIES, TARGET
from pumpcast.jobs.downloads import DailyPriceTable, read_feed_pages
from pumpcast.operators.calendar import preaggregate_daily
from pumpcast.operators.joins import KeySet
from pumpcast.plans import feed
from pumpcast.plans.quotes import QUOTE_MEASURES, convert_quotes, with_price_date
from pumpcast.session import compute_task_count
from pumpcast.sources.landing import repartition_small_scan
from pumpcast.sources.table import KeyedTable, partition_by_quarter
from pumpcast.streaming.base import StreamJob

TARGET_RECORD = (*SERIES, "perioden", FUEL_COLUMNS[TARGET])
QUOTE_LINE = ("grade_id", "date_text", "price")
SERIES_DAY = "series_id bigint, price_date date"

# Approximate number of records per task in the daily aggregation, which needs about 200 MB.
RECORDS_PER_TASK = 1_000_000


def build_double_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


def parse_record_dates(batch: DataFrame) -> DataFrame:
    """Add parsed dates to a batch of feed records."""
    return feed.with_dates(repartition_small_scan(batch, *SERIES, "perioden"))


def compute_batch_task_count(records: DataFrame) -> int:
    """Compute a batch's task count from its row count. The first batch contains the entire backlog."""
    return compute_task_count(records.sparkSession, records.count(), RECORDS_PER_TASK)


def aggregate_daily_target(parsed_records: DataFrame, tasks: int) -> DataFrame:
    """Pre-aggregate the target to daily maxima per file split, with ``tasks`` as the task count.

    History readers already take the maximum across batches, which also merges these partial aggregates.
    """
    prices = parsed_records.filter(col(DAY).isNotNull()).withColumnRenamed(
        FUEL_COLUMNS[TARGET], TARGET
    )
    return preaggregate_daily(prices, [TARGET], tasks)


class PageIngest(StreamJob):
    """Maintain the latest pump price per series and day from raw pages that may arrive out of order."""

    name = "page_ingest"
    sources = {"feed_pages": ("page_id", *SERIES, "fetched_at", "json_text")}

    def process(self, token: str, pages: DataFrame) -> None:
        records = read_feed_pages(
            self.workspace, repartition_small_scan(pages, "page_id"), token
        )
        DailyPriceTable.at_the_pump(self.workspace).merge(records, token)

    def result(self) -> DataFrame:
        schema = f"{SERIES_DAY}, eu95 double, fetched_at timestamp_ntz"
        return DailyPriceTable.at_the_pump(self.workspace).table.read_or_empty(schema)


class DailyMaxima(StreamJob):
    """Maintain each fuel's maximum price and the record count per series and day."""

    name = "daily_maxima"
    sources = {"fuel_feed": (*SERIES, "perioden", *FUEL_COLUMNS.values())}

    def process(self, token: str, records: DataFrame) -> None:
        prices = feed.select_fuel_prices(parse_record_dates(records)).withColumn(
            "n_rows", lit(1)
        )
        self._days().merge(self._combine(prices), self._combine, token)

    def result(self) -> DataFrame:
        return self._days().read_or_empty(
            f"{SERIES_DAY}, {build_double_columns_ddl(FUELS)}, n_rows bigint"
        )

    def _days(self) -> KeyedTable:
        return self.workspace.keyed_table(
            "days", [*SERIES, DAY], partition_by_quarter(DAY)
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        max_exprs = [F.max(fuel).alias(fuel) for fuel in FUELS]
        return df.groupBy(*SERIES, DAY).agg(*max_exprs, F.sum("n_rows").alias("n_rows"))


class QuoteConversion(StreamJob):
    """Convert quotes to euros, writing each quote-rate pair in the first batch where both are available."""

    name = "quote_conversion"
    sources = {"oil_quotes": QUOTE_LINE, "fx_rates": ("date_text", "price")}

    def process(
        self, token: str, quote_lines: DataFrame, rate_lines: DataFrame
    ) -> None:
        quotes, rates = self.remember(
            token,
            quotes=(
                with_price_date(quote_lines).withColumn("batch", lit(token)),
                partition_by_quarter(DAY),
            ),
            rates=(with_price_date(rate_lines), None),
        )
        output_table = self.workspace.table("converted")
        converted_quotes = convert_quotes(quotes.new, rates.table.read())
        if output_table.exists():
            previous_quotes = quotes.table.read(KeySet(rates.new, [DAY])).filter(
                col("batch") != token
            )
            converted_quotes = converted_quotes.union(
                convert_quotes(previous_quotes, rates.new)
            )
        output_table.compact()
        output_table.append(converted_quotes, token)

    def result(self) -> DataFrame:
        schema = f"grade_id bigint, price_date date, {build_double_columns_ddl(QUOTE_MEASURES)}"
        return self.workspace.table("converted").read_or_empty(schema)
