"""DuckDB SQL that reproduces the final output tables of the ``streams`` queries."""

from __future__ import annotations

from pumpcast.queries.common_sql import (
    FEATURES_CTES,
    FEED_CTES,
    FORECASTS_CTES,
    PAGES_CTES,
    QUOTES_CTES,
    build_query,
)

STREAM_INGEST_PAGES = build_query(PAGES_CTES, "SELECT * FROM fetched_prices")

STREAM_DAILY_MAX = build_query(
    FEED_CTES,
    """SELECT series_id, price_date, max(eu95) AS eu95, max(diesel) AS diesel, max(lpg) AS lpg,
              count(*) AS n_rows
       FROM records GROUP BY ALL""",
)

STREAM_CONVERT_QUOTES = build_query(QUOTES_CTES, "SELECT * FROM converted")

STREAM_FEATURES = build_query(FEATURES_CTES, "SELECT * FROM features")

STREAM_PERFORMANCE_ALERTS = build_query(FORECASTS_CTES, "SELECT * FROM weeks")

STREAM_PRICE_JUMPS = build_query(
    FEED_CTES,
    """SELECT *, lag(price_date) OVER days AS previous_date, lag(eu95) OVER days AS previous_eu95
       FROM published WINDOW days AS (PARTITION BY series_id ORDER BY price_date)
       QUALIFY abs(eu95 - previous_eu95) > 0.05 * abs(previous_eu95) + 1e-9""",
)
