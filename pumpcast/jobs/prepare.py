"""Jobs that prepare the train/test splits and maintain the feature table."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, to_json

from pumpcast.config import DAY, MEASURES, SERIES, Settings
from pumpcast.files import materialize
from pumpcast.operators.columns import union_with_labels, trim_strings
from pumpcast.plans import daily, feed, quality, quotes
from pumpcast.plans.daily import Market
from pumpcast.plans.features import build_features, prepare_sets
from pumpcast.plans.updates import find_affected_series, find_changed_days
from pumpcast.session import shared_on_disk, run_concurrently, with_unsorted_writes
from pumpcast.sources.inputs import Inputs
from pumpcast.sources.landing import Landing
from pumpcast.sources.quarantine import reject_invalid_dates, filter_rejected
from pumpcast.sources.snapshots import get_or_load_table
from pumpcast.sources.splits import SPLITS_TABLE, write_splits
from pumpcast.sources.table import KeyedTable, Partitioning
from pumpcast.sources.workspace import Workspace

UNREADABLE_DATES = "unreadable_dates"


class DateParseError(ValueError):
    """Raised in strict mode when an input date cannot be parsed."""


def _raise_on_invalid_dates(invalid_rows: DataFrame) -> None:
    if examples := invalid_rows.take(3):
        raise DateParseError(
            f"the input has unreadable dates, for example in {examples}"
        )


def _get_invalid_date_rows(**dated_tables: DataFrame) -> DataFrame:
    """Union the rows with invalid dates from the given tables, serializing each full row as JSON."""
    rejected_by_table = {
        name: filter_rejected(reject_invalid_dates(df)).select(
            to_json(struct(*[f"`{column}`" for column in df.columns])).alias("row"),
            "reason",
        )
        for name, df in dated_tables.items()
    }
    return union_with_labels(rejected_by_table, "source_table")


def load_feed_snapshot(
    workspace: Workspace, inputs: Inputs, use_cache: bool = True
) -> DataFrame:
    """Load the feed from a cached snapshot with trimmed strings and parsed dates.

    Snapshots are keyed by feed path and layout. Partitioning by ``is_dated`` isolates the few records
    without a valid date. An input split can hold tens of millions of records, so they are written in
    read order without sorting.
    """
    layout = inputs.feed_layout

    def load_feed() -> DataFrame:
        records = inputs.read_feed(with_unsorted_writes(workspace.spark))
        feed.check_layout(records, layout)
        return feed.with_dates(trim_strings(records), layout).withColumn(
            "is_dated", col(DAY).isNotNull()
        )

    cache_key = json.dumps([inputs.feed, *astuple(layout)])
    table_name = f"snapshots/feed-{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"
    return get_or_load_table(
        workspace.table(table_name), load_feed, use_cache, partition_by=["is_dated"]
    )


def normalize_feed(
    workspace: Workspace, inputs: Inputs, *, strict: bool = False
) -> DataFrame:
    """Normalize the feed to dated target prices. Quarantine invalid dates, or raise if ``strict``."""
    dated_feed = feed.with_dates(inputs.read_feed(workspace.spark), inputs.feed_layout)
    prices = feed.normalize_feed(dated_feed, inputs.feed_layout)
    invalid = _get_invalid_date_rows(fuel_feed=dated_feed)
    if strict:
        _raise_on_invalid_dates(invalid)
    workspace.quarantine("unreadable_feed_dates").replace(invalid)
    return prices


def read_market(
    workspace: Workspace, inputs: Inputs, use_cache: bool = True
) -> tuple[Market, DataFrame]:
    """Read the inputs, using the feed snapshot, and return the market data and any rows with invalid dates."""
    spark = workspace.spark
    dated_feed, series, quote_lines, rate_lines = run_concurrently(
        spark,
        lambda: load_feed_snapshot(workspace, inputs, use_cache),
        lambda: inputs.read_series(spark),
        lambda: inputs.read_quotes(spark),
        lambda: inputs.read_rates(spark),
    )
    invalid = _get_invalid_date_rows(
        fuel_feed=dated_feed.filter("NOT is_dated").drop("is_dated"),
        oil_quotes=quotes.with_price_date(quote_lines),
        fx_rates=quotes.with_price_date(rate_lines),
    )
    return (
        Market(
            series,
            feed.select_target_prices(dated_feed, inputs.feed_layout),
            quote_lines,
            rate_lines,
        ),
        invalid,
    )


def prepare_dataset(
    workspace: Workspace,
    inputs: Inputs,
    settings: Settings,
    data_path: str = SPLITS_TABLE,
    *,
    use_cache: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Build train/test splits from the raw quotes, rates and feed, overwriting the existing splits.

    Rows with invalid dates are quarantined. In ``strict`` mode they also fail the job, leaving the
    existing splits unchanged.
    """
    market, invalid = read_market(workspace, inputs, use_cache)

    def save_splits() -> DataFrame:
        return write_splits(workspace.table(data_path), prepare_sets(market, settings))

    def quarantine_invalid_rows() -> DataFrame:
        return workspace.quarantine(UNREADABLE_DATES).replace(invalid)

    if not strict:
        return run_concurrently(workspace.spark, save_splits, quarantine_invalid_rows)[
            0
        ]
    _raise_on_invalid_dates(quarantine_invalid_rows())
    return save_splits()


def prepare_experiments(
    workspace: Workspace, market: Market, experiments: Mapping[str, Settings]
) -> None:
    """Write train/test splits for each experiment's data path and settings, scanning the market data once.

    Writes are sequential: concurrent writes could each recompute the daily prices before they are cached.
    """
    prices = (
        daily.aggregate_daily_maxima(market)
        .select(*SERIES, DAY, *MEASURES)
        .sortWithinPartitions(*SERIES, DAY)
    )
    with shared_on_disk(prices) as cached_prices:
        for data_path, settings in experiments.items():
            write_splits(
                workspace.table(data_path),
                prepare_sets(market, settings, cached_prices),
            )


def validate_inputs(workspace: Workspace, landing: Landing) -> DataFrame:
    """Validate the raw table schemas, then quarantine, count and return the invalid rows."""
    landing.verify("fuel_series", "fuel_feed", "oil_quotes", "fx_rates")
    series, quote_lines, rate_lines = map(
        landing.read, ("fuel_series", "oil_quotes", "fx_rates")
    )
    invalid = quality.faulty_rows(series, landing.feed(), quote_lines, rate_lines)
    invalid = workspace.quarantine("faulty_rows").replace(invalid)
    counts = invalid.groupBy("source_table", "reason").agg(count("*").alias("n_rows"))
    workspace.table("monitoring/fault_counts").replace(counts)
    return invalid


def export_aligned(workspace: Workspace, market: Market) -> DataFrame:
    """Write aligned pump and crude prices, ordered by date within each series."""
    return workspace.table("prepared/aligned").replace(daily.align_series(market))


def feature_table(
    workspace: Workspace, partitioning: Partitioning | None = None
) -> KeyedTable:
    """Return the feature table, keyed by series and day."""
    return workspace.keyed_table("prepared/features", [*SERIES, DAY], partitioning)


def store_features(
    workspace: Workspace, market: Market, settings: Settings
) -> DataFrame:
    """Build the feature table from scratch."""
    return feature_table(workspace).replace(build_features(market, settings))


def refresh_features(
    workspace: Workspace, market: Market, settings: Settings, since: date
) -> DataFrame:
    """Incrementally update the feature table for rows landed ``since`` a date and return the changes.

    A late-arriving row changes earlier interpolated values and later lags, so affected series are
    fully recomputed. Only changed rows are upserted. Changes to the series list have no landing
    timestamp and require a full rebuild with ``store_features``.
    """
    table = feature_table(workspace)
    affected_series = find_affected_series(market.landed_since(since), market.quotes)
    affected_market = market.only(affected_series)
    features = build_features(affected_market, settings)
    changes = materialize(
        find_changed_days(
            table.read(matching=affected_series), features, affected_market.tasks()
        )
    )
    table.upsert(changes.drop("outcome"))
    return changes
