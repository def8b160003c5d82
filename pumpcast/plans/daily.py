"""Align each series' pump prices with its grade's crude prices by date."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    inline_outer,
    struct,
    to_date,
    when,
)

from pumpcast.config import DAY, SERIES, TARGET
from pumpcast.files import materialize
from pumpcast.operators.calendar import preaggregate_daily, resample_daily
from pumpcast.operators.columns import union_with_labels
from pumpcast.operators.joins import (
    KeySet,
    collect_in_chunks,
    fan_out_join,
    salted_join,
)
from pumpcast.operators.totals import balanced_ranges
from pumpcast.plans import feed
from pumpcast.plans.quotes import (
    GRADE,
    QUOTE_MEASURES,
    convert_quotes_at_max,
    convert_quotes,
    daily_maxima,
)
from pumpcast.session import shared_on_disk, run_concurrently, compute_task_count
from pumpcast.sources.inputs import Inputs
from pumpcast.sources.landing import Landing

DAILY_MEASURES = (*QUOTE_MEASURES, TARGET)

# Rows per chunk when joining a day's prices and quotes.
BUNDLE_ROWS = 256

# A series whose aligned row count may exceed the first limit is treated as skewed and split
# across tasks. The second limit caps the rows written per task.
CROWDED_SERIES_ROWS = 500_000
ALIGNED_ROWS_PER_TASK = 2_000_000

# Series merged and sorted per task. This takes about 200 MB per year of history.
SERIES_PER_TASK = 1000

_PRICE, _QUOTE, _PAIR = range(3)


@dataclass(frozen=True)
class Market:
    """Input DataFrames for a forecast.

    ``series`` has one row per ``series_id``, with the ``grade_id`` of its reference crude.
    ``prices`` holds dated pump prices (``series_id``, ``price_date``, ``eu95``). ``quotes``
    (``grade_id``, ``date_text``, ``price``) and ``rates`` (``date_text``, ``price``) hold raw
    records. Point-in-time replay also requires ``landed_at`` on those three.
    """

    series: DataFrame
    prices: DataFrame
    quotes: DataFrame
    rates: DataFrame

    @classmethod
    def landed(cls, landing: Landing) -> Market:
        """Load the tables from a landing zone, including prices for all fuels."""
        landing.verify("fuel_series", "fuel_feed", "oil_quotes", "fx_rates")
        series, quotes, rates = map(
            landing.read, ("fuel_series", "oil_quotes", "fx_rates")
        )
        return cls(
            series,
            feed.select_fuel_prices(feed.with_dates(landing.feed())),
            quotes,
            rates,
        )

    @classmethod
    def read(cls, spark: SparkSession, inputs: Inputs) -> Market:
        """Read the inputs from the given paths, validate their columns and select the configured target."""
        layout = inputs.feed_layout
        prices = feed.select_target_prices(
            feed.with_dates(inputs.read_feed(spark), layout), layout
        )
        return cls(
            inputs.read_series(spark),
            prices,
            inputs.read_quotes(spark),
            inputs.read_rates(spark),
        )

    @cached_property
    def _n_series(self) -> int:
        return self.series.count()

    def tasks(self, variants: int = 1) -> int:
        """Return the task count needed to process the given number of variants of every series.

        Adaptive query execution sizes partitions by shuffle bytes, which greatly understate memory use here.
        """
        return compute_task_count(
            self.series.sparkSession, self._n_series * variants, SERIES_PER_TASK
        )

    def known_before(self, day: date) -> Market:
        """Filter to rows that landed before ``day``."""
        return self._where(to_date("landed_at") < day)

    def landed_since(self, day: date) -> Market:
        """Filter to rows that landed on or after ``day``."""
        return self._where(to_date("landed_at") >= day)

    def _where(self, condition: Column) -> Market:
        return Market(
            self.series,
            *(df.filter(condition) for df in (self.prices, self.quotes, self.rates)),
        )

    def only(self, series_ids: KeySet) -> Market:
        """Filter to the given series and their grades' quotes, keeping all rates."""
        series = series_ids.pick(self.series)
        quotes = KeySet(series, GRADE).pick(self.quotes)
        return Market(series, series_ids.pick(self.prices), quotes, self.rates)


@contextmanager
def parsed_once(market: Market) -> Iterator[Market]:
    """Yield the market with prices persisted to disk, so repeated replays read and parse the feed once.

    Prices retain only the series key, date, target and ``landed_at`` columns.
    """
    with shared_on_disk(
        market.prices.select(*SERIES, DAY, TARGET, "landed_at")
    ) as prices:
        yield replace(market, prices=prices)


def join_grades_to_series(
    series: DataFrame, grade_rows: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Fan out each grade's rows to every series that references it, splitting up skewed grades."""
    series_grades = series.select(*SERIES, *GRADE).filter("grade_id IS NOT NULL")
    return fan_out_join(series_grades, grade_rows, GRADE, tasks=tasks).drop(*GRADE)


def _estimate_aligned_sizes(
    series: DataFrame, prices: DataFrame, converted_quotes: DataFrame
) -> DataFrame:
    """Estimate each listed series' aligned row count and flag skewed or duplicate series as ``crowded``."""
    daily_counts = converted_quotes.groupBy(*GRADE, DAY).agg(count("*").alias("n"))
    grade_stats = daily_counts.groupBy(*GRADE).agg(
        F.sum("n").alias("n_quotes"), avg("n").alias("usual"), F.max("n").alias("most")
    )
    n_listings = count("*").over(Window.partitionBy(*SERIES))
    return (
        series.select(*SERIES, *GRADE, n_listings.alias("listings"))
        .join(
            prices.groupBy(*SERIES).agg(count("*").alias("n_prices")),
            list(SERIES),
            "left",
        )
        .join(grade_stats, list(GRADE), "left")
        .fillna({"n_prices": 0, "n_quotes": 0, "usual": 1, "most": 1})
        .selectExpr(
            *SERIES,
            *GRADE,
            "ceil(n_prices * usual) + n_quotes AS n_rows",
            f"n_prices * most + n_quotes > {CROWDED_SERIES_ROWS} OR listings > 1 AS crowded",
        )
        .filter("n_rows > 0")
    )


def _join_daily_chunks(
    series: DataFrame, prices: DataFrame, converted_quotes: DataFrame
) -> DataFrame:
    """Collect each series' prices and quotes into chunks and full outer join the chunks by date."""
    prices = collect_in_chunks(
        KeySet(series, SERIES).pick(prices),
        [*SERIES, DAY],
        [TARGET],
        "prices",
        BUNDLE_ROWS,
    )
    converted_quotes = KeySet(series, GRADE).pick(converted_quotes)
    quotes = collect_in_chunks(
        converted_quotes, [*GRADE, DAY], QUOTE_MEASURES, "quotes", BUNDLE_ROWS
    )
    listed = prices.join(series.select(*SERIES, *GRADE), list(SERIES))
    listed, quotes = run_concurrently(
        listed.sparkSession, *[partial(materialize, df) for df in (listed, quotes)]
    )

    join_keys = [*GRADE, DAY]
    left, right = (df.groupBy(*join_keys).count() for df in (listed, quotes))
    pair_counts = left.join(right, join_keys).select(
        *join_keys, (left["count"] * right["count"]).alias("count")
    )
    joined_prices = salted_join(
        listed,
        quotes,
        join_keys,
        [*SERIES, "prices_no"],
        "left",
        rows_per_slice=10_000,
        key_counts=pair_counts,
    )
    price_dates = listed.select(*SERIES, DAY).distinct()
    unmatched_quotes = join_grades_to_series(series, quotes).join(
        price_dates, [*SERIES, DAY], "anti"
    )
    return joined_prices.unionByName(unmatched_quotes, allowMissingColumns=True)


def align_series(market: Market) -> DataFrame:
    """Full outer join each listed series' prices with its grade's quotes by date.

    The output is sorted by series and date. Partition ranges are derived from row counts, so prices
    and quotes of non-skewed series are shuffled directly to the task that joins them. Duplicate keys
    on both sides multiply rows, so skewed series are first joined as chunks, and the chunk pairs are
    distributed over the ranges. This spreads a hot date over many tasks and avoids shuffling the
    exploded rows.
    """
    inputs = market.prices.select(*SERIES, DAY, TARGET), convert_quotes(
        market.quotes, market.rates
    )
    prices, quotes = run_concurrently(
        market.series.sparkSession, *[partial(materialize, df) for df in inputs]
    )
    sizes = materialize(_estimate_aligned_sizes(market.series, prices, quotes))
    chunk_pairs = _join_daily_chunks(sizes.filter("crowded"), prices, quotes)
    assigned, n_tasks = balanced_ranges(
        chunk_pairs.unionByName(sizes.filter("NOT crowded"), allowMissingColumns=True),
        [*SERIES, DAY, "prices_no", "quotes_no"],
        expr(
            "coalesce(n_rows, coalesce(array_size(prices), 1) * coalesce(array_size(quotes), 1))"
        ),
        ALIGNED_ROWS_PER_TASK,
    )
    non_skewed = materialize(
        assigned.filter("NOT crowded").select(*SERIES, *GRADE, "_task")
    )
    dfs_by_kind = {
        _PRICE: prices.join(non_skewed.drop(*GRADE), list(SERIES)),
        _QUOTE: fan_out_join(non_skewed, quotes, GRADE, tasks=n_tasks).drop(*GRADE),
        _PAIR: assigned.filter("crowded IS NULL").select(
            *SERIES, DAY, "prices", "quotes", "_task"
        ),
    }
    sort_cols = ["_task", *SERIES, DAY]
    is_price = col("kind") == _PRICE
    is_quote = col("kind") == _QUOTE
    day_window = Window.partitionBy(*sort_cols)
    quote = struct(*QUOTE_MEASURES)
    window_cols = {
        "days_quotes": collect_list(when(is_quote, quote)).over(day_window),
        "is_priced": F.max(is_price).over(day_window),
    }
    matching_quotes = when(is_price, col("days_quotes")).when(is_quote, array(quote))
    return (
        union_with_labels(dfs_by_kind, "kind")
        .repartitionById(n_tasks, "_task")
        .withColumns(window_cols)
        .filter(~(is_quote & col("is_priced")))
        .sortWithinPartitions(*sort_cols)
        .select(
            *SERIES,
            DAY,
            "prices",
            TARGET,
            inline_outer(coalesce(matching_quotes, "quotes")),
        )
        .select(
            *SERIES,
            DAY,
            *QUOTE_MEASURES,
            inline(coalesce("prices", array(struct(TARGET)))),
        )
    )


def gather_by_series(
    market: Market, daily_prices: DataFrame, daily_quotes: DataFrame, variants: int = 1
) -> DataFrame:
    """Union each series' daily pump prices and crude quotes, and repartition by series.

    This is the last shuffle in most plans: daily aggregation, interpolation, smoothing, lags and
    fitting all reuse its partitioning. More series or ``variants`` increase task count, not task size.
    """
    series_quotes = join_grades_to_series(market.series, daily_quotes, market.tasks())
    combined = daily_prices.unionByName(series_quotes, allowMissingColumns=True)
    # Filter nulls here: a later join would push this filter into its own branch only, preventing shuffle reuse.
    return combined.filter("series_id IS NOT NULL").repartition(
        market.tasks(variants), *SERIES
    )


def aggregate_daily_maxima(
    market: Market, fuels: Sequence[str] = (TARGET,), variants: int = 1
) -> DataFrame:
    """Return the maximum pump and crude prices for each series and date present in either source.

    Both sides are pre-aggregated by day before the union. This avoids a many-to-many join and
    removes skew before the per-series stage, even if one series holds a third of all records.
    Unlisted series get no crude price, so their rows are always incomplete.
    """
    daily_prices = preaggregate_daily(market.prices, fuels, market.tasks())
    daily_quotes = daily_maxima(
        convert_quotes_at_max(market.quotes, market.rates), tasks=market.tasks()
    )
    combined = gather_by_series(market, daily_prices, daily_quotes, variants)
    return resample_daily(combined, [*QUOTE_MEASURES, *fuels])


def filter_listed_series(observed: DataFrame, series: DataFrame) -> DataFrame:
    """Filter ``aggregate_daily_maxima`` output to listed series, giving the daily maxima of ``align_series``."""
    return observed.join(series.select(*SERIES), list(SERIES))
