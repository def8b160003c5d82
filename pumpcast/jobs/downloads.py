"""Jobs that parse raw downloads and upsert them into the price tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pumpcast.config import DAY, FUEL_COLUMNS, SERIES, TARGET, Run, Settings
from pumpcast.files import materialize
from pumpcast.functions.numbers import finite
from pumpcast.jobs.training import train_and_register
from pumpcast.operators.calendar import resample_daily
from pumpcast.plans import feed, quotes
from pumpcast.plans.daily import Market
from pumpcast.plans.features import prepare_sets
from pumpcast.plans.quotes import GRADE
from pumpcast.plans.updates import (
    latest_lines,
    get_latest_prices,
    classify_upsert_outcomes,
)
from pumpcast.session import run_concurrently
from pumpcast.sources.csv_files import parse_quote_files
from pumpcast.sources.json_pages import (
    get_latest_descriptions,
    explode_fields_with_descriptions,
    parse_schemaless_records,
    parse_feed_pages,
    parse_metadata,
)
from pumpcast.sources.quarantine import reject_invalid_dates, stage_and_quarantine
from pumpcast.sources.splits import SPLITS_TABLE, write_splits
from pumpcast.sources.table import KeyedTable, partition_by_quarter
from pumpcast.sources.workspace import Workspace


def read_feed_pages(workspace: Workspace, pages: DataFrame, token: str) -> DataFrame:
    """Parse feed pages into dated target prices, quarantining malformed pages and invalid dates."""
    records = reject_invalid_dates(feed.with_dates(parse_feed_pages(pages)))
    return stage_and_quarantine(workspace, "feed_pages", records, token).selectExpr(
        *SERIES, DAY, f"{FUEL_COLUMNS[TARGET]} AS {TARGET}", "fetched_at"
    )


def read_quote_files(workspace: Workspace, files: DataFrame, token: str) -> DataFrame:
    """Parse CSV files into dated quotes, quarantining malformed files or lines and invalid dates."""
    lines = reject_invalid_dates(quotes.with_price_date(parse_quote_files(files)))
    return stage_and_quarantine(workspace, "quote_files", lines, token).select(
        *GRADE, DAY, "date_text", "price", "fetched_at"
    )


def store_feed_records(
    workspace: Workspace, pages: DataFrame, metadata: DataFrame, run: Run
) -> DataFrame:
    """Store feed records without a fixed schema and return their fields with descriptions.

    The stored table's path can be used as the feed for preparation, with any fields as date and target.
    """
    token = run.of_job("store-feed").token
    records, parsed_metadata = run_concurrently(
        workspace.spark,
        lambda: stage_and_quarantine(
            workspace, "feed_members", parse_schemaless_records(pages), token
        ),
        lambda: stage_and_quarantine(
            workspace, "feed_metadata", parse_metadata(metadata), token
        ),
    )
    return explode_fields_with_descriptions(
        records, get_latest_descriptions(parsed_metadata)
    )


def _merge_landed_rows(
    table: KeyedTable, landed: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge landed rows that are missing from the table, skipping keys that already have a fetched row.

    The merge is idempotent, so it needs no token and a resumed run also picks up newly landed rows.
    """
    landed = landed.withColumn("fetched_at", lit(None).cast("timestamp_ntz"))
    if not table.exists():
        table.replace(landed)
        return
    existing = table.read()
    fetched_keys = existing.filter("fetched_at IS NOT NULL").select(*table.keys)
    new_rows = materialize(
        landed.subtract(existing.select(landed.columns)).join(
            fetched_keys, table.keys, "anti"
        )
    )
    if not new_rows.isEmpty():
        table.merge(new_rows, merge_fn)


class DailyPriceTable:
    """A table with one price per entity and day, where the latest fetch takes precedence."""

    def __init__(
        self, workspace: Workspace, name: str, entity_keys: Sequence[str], price: str
    ):
        self.table = workspace.keyed_table(
            name, [*entity_keys, DAY], partition_by_quarter(DAY)
        )
        self.owner = entity_keys
        self.price = price

    @classmethod
    def at_the_pump(cls, workspace: Workspace) -> DailyPriceTable:
        return cls(workspace, "prices/pump", SERIES, TARGET)

    @classmethod
    def of_crude(cls, workspace: Workspace) -> DailyPriceTable:
        return cls(workspace, "prices/crude", GRADE, "oil_usd")

    def take_in(self, landed: DataFrame) -> None:
        """Merge the daily maxima of landed rows into the table. Fetched prices take precedence."""
        _merge_landed_rows(
            self.table, resample_daily(landed, [self.price], self.owner), self._latest
        )

    def merge(self, fetched: DataFrame, token: str) -> DataFrame:
        """Upsert fetched prices, even if lower than the stored ones, and return the merged rows for their days."""
        keys = self.table.keys
        updates = fetched.filter(col(self.price).isNotNull()).select(
            *keys, self.price, "fetched_at"
        )
        return self.table.merge(updates, self._latest, token)

    def merge_and_compare(self, fetched: DataFrame, token: str) -> DataFrame:
        """Upsert fetched prices and return each day's price, previous price and ``outcome``."""
        previous = self.table.read()
        return classify_upsert_outcomes(
            previous, self.merge(fetched, token), self.table.keys, self.price
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_prices(df, self.table.keys, self.price)


def _parse_landed_quotes(landed: DataFrame) -> DataFrame:
    dated_quotes = quotes.with_price_date(landed).filter(col(DAY).isNotNull())
    return dated_quotes.select(*GRADE, DAY, "date_text", finite("price").alias("price"))


def upsert_feed(
    workspace: Workspace, landed: DataFrame, pages: DataFrame, run: Run
) -> DataFrame:
    """Upsert ``landed`` dated prices and feed pages into the daily pump prices. Pages take precedence."""
    prices, run = DailyPriceTable.at_the_pump(workspace), run.of_job("upsert-feed")
    fetched, _ = run_concurrently(
        workspace.spark,
        lambda: read_feed_pages(workspace, pages, run.token),
        lambda: prices.take_in(landed),
    )
    return prices.merge_and_compare(fetched, run.token)


def upsert_quotes(
    workspace: Workspace, landed: DataFrame, files: DataFrame, run: Run
) -> DataFrame:
    """Upsert ``landed`` quotes and CSV downloads into the daily USD prices. Downloads take precedence."""
    prices, run = DailyPriceTable.of_crude(workspace), run.of_job("upsert-quotes")
    fetched, _ = run_concurrently(
        workspace.spark,
        lambda: read_quote_files(workspace, files, run.token),
        lambda: prices.take_in(
            _parse_landed_quotes(landed).withColumnRenamed("price", prices.price)
        ),
    )
    return prices.merge_and_compare(
        fetched.withColumnRenamed("price", prices.price), run.token
    )


def _prepare_and_train(
    workspace: Workspace, market: Market, settings: Settings, run: Run
) -> DataFrame:
    splits = write_splits(
        workspace.table(SPLITS_TABLE), prepare_sets(market, settings), run.token
    )
    return train_and_register(
        workspace, splits, settings, run, SPLITS_TABLE, market.series
    )


def downloads_to_scores(
    workspace: Workspace,
    series: DataFrame,
    pages: DataFrame,
    files: DataFrame,
    rates: DataFrame,
    settings: Settings,
    run: Run,
) -> DataFrame:
    """Write splits, register models and return holdout scores using only raw downloads.

    Overlapping fetches resolve to the daily maximum. Every write uses the run's idempotency token,
    so a resumed run skips completed stages.
    """
    run = run.of_job("from-downloads")
    prices, quote_lines = run_concurrently(
        workspace.spark,
        lambda: read_feed_pages(workspace, pages, run.token),
        lambda: read_quote_files(workspace, files, run.token),
    )
    return _prepare_and_train(
        workspace, Market(series, prices, quote_lines, rates), settings, run
    )


def weekly_refresh(
    workspace: Workspace,
    landed: Market,
    pages: DataFrame,
    files: DataFrame,
    settings: Settings,
    run: Run,
) -> DataFrame:
    """Upsert new downloads into the price tables, then rebuild the splits, retrain and score.

    Each refresh first ingests the rows ``landed`` since the previous one. Quotes are stored as
    individual lines because their raw date string determines which exchange rate applies.
    """
    prices, run = DailyPriceTable.at_the_pump(workspace), run.of_job("weekly-refresh")
    quote_table = workspace.keyed_table(
        "prices/quote_lines", [*GRADE, DAY], partition_by_quarter(DAY)
    )
    keep_latest = partial(latest_lines, keys=quote_table.keys)
    fetched_prices, fetched_lines, *_ = run_concurrently(
        workspace.spark,
        lambda: read_feed_pages(workspace, pages, run.token),
        lambda: read_quote_files(workspace, files, run.token).filter(
            "price IS NOT NULL"
        ),
        lambda: prices.take_in(landed.prices),
        lambda: _merge_landed_rows(
            quote_table, _parse_landed_quotes(landed.quotes), keep_latest
        ),
    )
    run_concurrently(
        workspace.spark,
        lambda: prices.merge(fetched_prices, run.token),
        lambda: quote_table.merge(fetched_lines, keep_latest, run.token),
    )
    market = Market(
        landed.series, prices.table.read(), quote_table.read(), landed.rates
    )
    return _prepare_and_train(workspace, market, settings, run)
