"""DuckDB reference SQL for the only ``modelling`` query that does not fit a model."""

from __future__ import annotations

from pumpcast.queries.common_sql import FILLED_CTES, build_query

OIL_LEAD_CORRELATION = build_query(
    FILLED_CTES,
    """changes AS (
        SELECT series_id, price_date, oil - lag(oil) OVER days AS x, eu95 - lag(eu95) OVER days AS y
        FROM filled WINDOW days AS (PARTITION BY series_id ORDER BY price_date))""",
    """leads AS (
        SELECT series_id, lead_days, price_date - lead_days AS price_date, y
        FROM (SELECT *, CAST(unnest(range(22)) AS INTEGER) AS lead_days FROM changes))""",
    """pairs AS (
        SELECT series_id, lead_days, x, CASE WHEN x IS NOT NULL THEN leads.y END AS y
        FROM leads LEFT JOIN changes USING (series_id, price_date))""",
    """correlations AS (
        SELECT series_id, lead_days, count(y) AS n_pairs,
               CASE WHEN count(y) >= 3 AND least(max(x) - min(x), max(y) - min(y)) >= 1e-9
                    THEN corr(x, y) END AS correlation
        FROM pairs GROUP BY ALL)""",
    """ranked AS (
        SELECT *, correlation >= max(correlation) OVER (PARTITION BY series_id) - 1e-9 AS near_top
        FROM correlations)""",
    """SELECT * EXCLUDE (near_top),
              lead_days IS NOT DISTINCT FROM
                  min(lead_days) FILTER (near_top) OVER (PARTITION BY series_id) AS is_best
       FROM ranked""",
)
