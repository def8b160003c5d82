"""Queries that parse, validate and upsert raw input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from pumpcast.config import SERIES
from pumpcast.jobs import downloads, prepare
from pumpcast.operators.columns import union_with_labels
from pumpcast.plans import quality, quotes
from pumpcast.queries import common
from pumpcast.queries.common import RUN, table
from pumpcast.sources.csv_files import parse_quote_files
from pumpcast.sources.inputs import Inputs
from pumpcast.sources.json_pages import (
    get_latest_descriptions,
    parse_feed_pages,
    parse_metadata,
)
from pumpcast.sources.landing import Landing
from pumpcast.sources.quarantine import filter_accepted, stage_and_quarantine
from pumpcast.sources.snapshots import FeedSnapshots
from pumpcast.sources.workspace import Workspace

SECOND_FETCH = date(2023, 9, 25)


def scan_quote_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date string and price from each valid line of the downloaded crude price files."""
    lines = parse_quote_files(Landing(spark, folder).files())
    return stage_and_quarantine(
        Workspace.scratch(spark), "quote_files", lines, RUN.token
    ).drop("fetched_at")


def scan_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each well-formed JSON feed page into typed records."""
    records = parse_feed_pages(Landing(spark, folder).pages())
    return stage_and_quarantine(
        Workspace.scratch(spark), "feed_pages", records, RUN.token
    ).drop("fetched_at")


def scan_feed_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return the column descriptions from each series' latest valid metadata document."""
    documents = parse_metadata(table(spark, folder, "feed_metadata"))
    valid_documents = stage_and_quarantine(
        Workspace.scratch(spark), "feed_metadata", documents, RUN.token
    )
    return get_latest_descriptions(valid_documents)


def scan_feed_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per feed record field, of any name or type, with its column description."""
    pages = Landing(spark, folder).pages()
    metadata = table(spark, folder, "feed_metadata")
    return downloads.store_feed_records(Workspace.scratch(spark), pages, metadata, RUN)


def check_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing required columns and extra columns in each series' feed."""
    valid_documents = filter_accepted(
        parse_metadata(table(spark, folder, "feed_metadata"))
    )
    return quality.check_feed_schema(
        table(spark, folder, "fuel_series"), get_latest_descriptions(valid_documents)
    )


def cache_feed_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the snapshots served before the second fetch, after it, and with caching disabled."""
    snapshots = FeedSnapshots(Workspace.scratch(spark))
    pages = Landing(spark, folder).pages()
    metadata = table(spark, folder, "feed_metadata")
    before_second_fetch = to_date("fetched_at") < SECOND_FETCH
    results_by_call = {
        1: snapshots.serve(
            pages.filter(before_second_fetch), metadata.filter(before_second_fetch)
        ),
        2: snapshots.serve(pages, metadata),
        3: snapshots.serve(pages, metadata, use_cache=False),
    }
    return (
        union_with_labels(results_by_call, "call_no")
        .groupBy("call_no", *SERIES, "served_from")
        .agg(
            expr("count_if(part = 'record') AS n_records"),
            expr("coalesce(sum(length(perioden)), 0) AS n_chars"),
            expr("count_if(part = 'description') AS n_columns"),
        )
    )


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return invalid feed, quote and exchange rate rows with their rejection reasons."""
    return prepare.validate_inputs(Workspace.scratch(spark), Landing(spark, folder))


def normalize_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the petrol price and date of each feed record with a parseable Dutch date."""
    return prepare.normalize_feed(
        Workspace.scratch(spark), Inputs.landed(Landing(spark, folder))
    )


def convert_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Convert crude quotes to euros, returning one row per quote and matching exchange rate."""
    landing = Landing(spark, folder)
    return quotes.convert_quotes(landing.read("oil_quotes"), landing.read("fx_rates"))


def quotes_without_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Report the grades and dates whose quotes are dropped by the exchange rate join, and why."""
    landing = Landing(spark, folder)
    return quotes.quotes_without_rate(
        landing.read("oil_quotes"), landing.read("fx_rates")
    )


def upsert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the fetched pages into the daily petrol prices and return the result."""
    existing_prices = common.load_fuel_prices(spark, folder)
    pages = Landing(spark, folder).pages()
    return downloads.upsert_feed(Workspace.scratch(spark), existing_prices, pages, RUN)


def upsert_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the downloaded files into the daily USD crude prices and return the result."""
    existing_quotes = table(spark, folder, "oil_quotes")
    files = Landing(spark, folder).files()
    return downloads.upsert_quotes(
        Workspace.scratch(spark), existing_quotes, files, RUN
    )
