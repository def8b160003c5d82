"""Data quality checks on raw inputs: invalid rows, schema drift, gaps, price jumps and stale feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    lag,
    lit,
    pmod,
    sort_array,
    trunc,
    xxhash64,
)

from pumpcast.config import (
    DAY,
    FUEL_COLUMNS,
    FLOAT_TOLERANCE,
    SERIES,
    TARGET,
    MonitorSettings,
)
from pumpcast.functions.dates import last_published_day, week_start
from pumpcast.functions.numbers import finite
from pumpcast.operators.calendar import date_ordered_window
from pumpcast.operators.columns import union_with_labels
from pumpcast.operators.joins import estimate_key_counts, salted_join
from pumpcast.plans import feed as feed_plans
from pumpcast.plans import quotes as quote_plans
from pumpcast.session import compute_task_count
from pumpcast.sources.json_pages import DATE_FIELD, PRICE_FIELDS

REQUIRED_KEYS = (DATE_FIELD, *PRICE_FIELDS)

# Target number of records per task for duplicate detection.
RECORDS_PER_TASK = 1_000_000
# Number of salt buckets: a skewed day is aggregated across up to this many tasks.
_SLICES_PER_DAY = 256

# Expressions that roll daily statistics up into the feed quality counts.
_COUNTS = {
    "n_rows": "sum(n_rows)",
    "n_repeats": "sum(n_repeats)",
    "n_unreadable": f"sum(n_rows) FILTER (WHERE {DAY} IS NULL)",
    "n_late": "sum(n_late)",
    "n_conflict_days": f"count({DAY}) FILTER (WHERE conflicts)",
}


def faulty_rows(
    series: DataFrame, feed: DataFrame, quotes: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return raw rows that fail validation, with the first failed check as ``reason``."""
    listed_series = series.select(*SERIES, lit(True).alias("is_listed"))
    key_counts = estimate_key_counts(feed, SERIES)
    flagged_feed = salted_join(
        feed,
        listed_series,
        SERIES,
        ["id", "perioden"],
        "left",
        key_counts=key_counts,
        measure_right=True,
    )
    sources = {
        "fuel_feed": feed_plans.with_dates(flagged_feed).selectExpr(
            "series_id AS owner_id",
            "perioden AS date_text",
            f"{FUEL_COLUMNS[TARGET]} AS price",
            DAY,
            "is_listed IS NULL AS is_unknown",
        ),
        "oil_quotes": quote_plans.with_price_date(quotes).selectExpr(
            "grade_id AS owner_id", "date_text", "price", DAY
        ),
        "fx_rates": quote_plans.with_price_date(rates).select(
            "date_text", "price", DAY
        ),
    }
    reason = f"""CASE WHEN {DAY} IS NULL THEN 'bad_date'
                      WHEN is_unknown THEN 'unknown_series'
                      WHEN price IS NULL THEN 'no_price'
                      WHEN price <= 0 THEN 'not_positive' END"""
    return (
        union_with_labels(sources, "source_table")
        .withColumn("price", finite("price"))
        .selectExpr(
            "source_table", "owner_id", "date_text", "price", f"{reason} AS reason"
        )
        .filter("reason IS NOT NULL")
    )


def check_feed_schema(series: DataFrame, column_metadata: DataFrame) -> DataFrame:
    """Report missing and extra columns in each series' feed, given one current metadata document per series."""
    feed_columns = column_metadata.groupBy(*SERIES).agg(
        collect_set("column_key").alias("keys")
    )
    actual_keys = coalesce("keys", array())
    required_keys = lit(list(REQUIRED_KEYS))
    status = """CASE WHEN keys IS NULL THEN 'no_metadata'
                     WHEN size(missing_keys) > 0 THEN 'missing_columns'
                     WHEN size(extra_keys) > 0 THEN 'extra_columns'
                     ELSE 'ok' END"""
    return (
        series.join(feed_columns, list(SERIES), "left")
        .withColumn(
            "missing_keys", sort_array(array_except(required_keys, actual_keys))
        )
        .withColumn("extra_keys", sort_array(array_except(actual_keys, required_keys)))
        .selectExpr(*SERIES, f"{status} AS schema_status", "missing_keys", "extra_keys")
    )


def _record_counts(
    dated_feed: DataFrame,
    n_records: int,
    monitor: MonitorSettings,
    periods: Sequence[Column] = (),
) -> DataFrame:
    """Compute quality counts and ``last_price_date`` per series, optionally also grouped by ``periods``."""
    is_late = f"datediff(landed_at, {DAY}) > {monitor.late_after_days}"
    tasks = compute_task_count(dated_feed.sparkSession, n_records, RECORDS_PER_TASK)
    salted_keys = [*SERIES, DAY, "_slice"]
    daily_stats = (
        dated_feed.withColumn(
            "_slice", pmod(xxhash64(*dated_feed.columns), lit(_SLICES_PER_DAY))
        )
        .repartition(tasks, *salted_keys)
        .groupBy(*dated_feed.columns, "_slice")
        .agg(count("*").alias("copies"))
        .withColumn("price", finite(FUEL_COLUMNS[TARGET]))
        .groupBy(*salted_keys)
        .agg(
            F.expr("sum(copies) AS n_rows"),
            F.expr("sum(copies - 1) AS n_repeats"),
            F.expr(f"sum(copies) FILTER (WHERE {is_late}) AS n_late"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
        .repartition(tasks, *SERIES)
        .groupBy(*SERIES, DAY)
        .agg(
            *[F.sum(name).alias(name) for name in ("n_rows", "n_repeats", "n_late")],
            F.expr("count(lowest) > 0 AS is_priced"),
            F.expr("min(lowest) < max(highest) AS conflicts"),
        )
    )
    last_price_date = (
        f"max({DAY}) FILTER (WHERE is_priced AND {DAY} <= DATE '{monitor.as_of}')"
    )
    return daily_stats.groupBy(*SERIES, *periods).agg(
        *[F.expr(expr).alias(name) for name, expr in _COUNTS.items()],
        F.expr(last_price_date).alias("last_price_date"),
    )


def monthly_counts(
    dated_feed: DataFrame, n_records: int, monitor: MonitorSettings
) -> DataFrame:
    """Compute the ``feed_quality`` counts per series and ``month_start`` (null for unparseable dates).

    ``n_records`` is the row count of ``dated_feed`` and determines the number of tasks.
    """
    return _record_counts(
        dated_feed, n_records, monitor, [trunc(DAY, "month").alias("month_start")]
    )


def feed_quality(
    series: DataFrame,
    dated_feed: DataFrame,
    monitor: MonitorSettings,
    monthly_stats: DataFrame | None = None,
) -> DataFrame:
    """Count duplicate, unparseable, late and conflicting records for each series in the feed or ``series``.

    ``dated_feed`` is the full feed after ``with_dates``. Pass its ``monthly_counts`` as ``monthly_stats``
    to roll those up instead of rescanning the feed. A series is stale if it has no price in or after the
    last published week.
    """
    if monthly_stats is None:
        summary = _record_counts(dated_feed, dated_feed.count(), monitor)
    else:
        summary = monthly_stats.groupBy(*SERIES).agg(
            *[F.sum(name).alias(name) for name in _COUNTS],
            F.max("last_price_date").alias("last_price_date"),
        )
    freshness_cutoff = week_start(last_published_day(lit(monitor.as_of)))
    return (
        series.select(*SERIES, lit(True).alias("is_listed"))
        .join(summary, list(SERIES), "full")
        .withColumn("is_stale", col("last_price_date") < freshness_cutoff)
        .fillna({"is_listed": False, "is_stale": True, **dict.fromkeys(_COUNTS, 0)})
    )


def _with_previous_price(published_prices: DataFrame) -> DataFrame:
    window = date_ordered_window()
    return published_prices.withColumns(
        {
            "previous_date": lag(DAY).over(window),
            f"previous_{TARGET}": lag(TARGET).over(window),
        }
    )


def find_feed_gaps(published_prices: DataFrame) -> DataFrame:
    """Find missing date ranges between a series' consecutive prices from ``aggregate_published_prices``."""
    return (
        _with_previous_price(published_prices)
        .selectExpr(
            *SERIES,
            "date_add(previous_date, 1) AS gap_start",
            f"date_sub({DAY}, 1) AS gap_end",
            f"datediff({DAY}, previous_date) - 1 AS n_days",
            f"previous_{TARGET} AS price_before",
            f"{TARGET} AS price_after",
        )
        .filter("n_days > 0")
    )


def price_jumps(published_prices: DataFrame, max_change: float = 0.05) -> DataFrame:
    """Return published prices whose relative change from the previous price exceeds ``max_change``."""
    previous_price = col(f"previous_{TARGET}")
    is_jump = (
        F.abs(col(TARGET) - previous_price)
        > max_change * F.abs(previous_price) + FLOAT_TOLERANCE
    )
    return _with_previous_price(published_prices).filter(is_jump)
