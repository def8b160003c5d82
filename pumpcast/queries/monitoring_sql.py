"""DuckDB reference SQL for the exact (non-approximate) ``monitoring`` queries."""

from __future__ import annotations

from pumpcast.config import ALL_FEATURES, TARGET
from pumpcast.queries.common_sql import (
    FEATURES_CTES,
    FEED_CTES,
    FILLED_CTES,
    FORECASTS_CTES,
    build_query,
)

_MONTH_START = "CAST(date_trunc('month', price_date) AS DATE) AS month_start"
_SCOPES = (
    "unnest(['area', 'all']) AS scope_name, unnest([fuel_series.area, NULL]) AS area"
)
_MONITORED_COLUMNS = [*ALL_FEATURES, TARGET]

READINGS_CTES = f"""{FEED_CTES}, readings AS (
    SELECT series_id, price_date, unnest(['eu95', 'diesel', 'lpg']) AS fuel,
           unnest([eu95, diesel, lpg]) AS price
    FROM records)"""

PROFILE_COLUMNS = build_query(
    READINGS_CTES,
    f"""SELECT series_id, {_MONTH_START}, fuel, count(*) AS n_rows,
               1 - count(price) / count(*) AS missing_share, min(price) AS min_price,
               max(price) AS max_price, avg(price) AS mean_price, stddev_samp(price) AS stddev_price,
               quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS q2,
               quantile_cont(price, 0.75) AS q3
        FROM readings GROUP BY ALL""",
)

FLAG_ANOMALIES = build_query(
    READINGS_CTES,
    """baselines AS (
        SELECT series_id, fuel, avg(price) AS baseline_mean, stddev_samp(price) AS baseline_stddev
        FROM readings WHERE price_date BETWEEN '2022-01-01' AND '2023-08-20' GROUP BY ALL)""",
    """SELECT series_id, price_date, fuel, price, baseline_mean, baseline_stddev,
              CASE WHEN baseline_stddev >= 1e-9 THEN (price - baseline_mean) / baseline_stddev END
                  AS z_score
       FROM readings JOIN baselines USING (series_id, fuel)
       WHERE abs(price - baseline_mean) - 3 * baseline_stddev > 1e-9""",
)

FEATURE_DRIFT = build_query(
    FEATURES_CTES,
    f"""cells AS (
        SELECT * FROM (
            SELECT series_id, year(price_date) = 2022 AS is_old, unnest({_MONITORED_COLUMNS}) AS column_name,
                   unnest([{", ".join(_MONITORED_COLUMNS)}]) AS amount
            FROM features WHERE year(price_date) >= 2022)
        WHERE amount IS NOT NULL)""",
    """ranges AS (
        SELECT series_id, column_name, count(*) FILTER (is_old) AS n_baseline,
               count(*) FILTER (NOT is_old) AS n_current,
               min(amount) FILTER (is_old) AS low, max(amount) FILTER (is_old) AS high
        FROM cells GROUP BY ALL HAVING n_baseline > 0 AND n_current > 0)""",
    """shares AS (
        SELECT series_id, column_name,
               least(greatest(floor(10 * (amount - low) / (high - low) + 1e-9), 0), 9) AS bin,
               greatest(count(*) FILTER (is_old) / max(n_baseline), 1e-4) AS p,
               greatest(count(*) FILTER (NOT is_old) / max(n_current), 1e-4) AS q
        FROM cells JOIN ranges USING (series_id, column_name)
        WHERE high - low >= 1e-9 GROUP BY ALL)""",
    """SELECT series_id, column_name, n_baseline, n_current, sum((p - q) * ln(p / q)) AS psi
       FROM ranges LEFT JOIN shares USING (series_id, column_name) GROUP BY ALL""",
)

PREDICTION_DRIFT = build_query(
    f"""scoped AS (
        SELECT {_SCOPES}, prediction, issued_at < '2023-08-21' AS is_old
        FROM (SELECT DISTINCT * FROM served_forecasts WHERE isfinite(prediction))
        LEFT JOIN fuel_series USING (series_id))""",
    """gaps AS (
        SELECT *, count(*) FILTER (is_old) OVER below / count(*) FILTER (is_old) OVER scope
                - count(*) FILTER (NOT is_old) OVER below / count(*) FILTER (NOT is_old) OVER scope
                  AS gap
        FROM scoped
        WINDOW scope AS (PARTITION BY scope_name, area),
               below AS (PARTITION BY scope_name, area ORDER BY prediction))""",
    """SELECT scope_name, area, count(*) FILTER (is_old) AS n_baseline,
              count(*) FILTER (NOT is_old) AS n_current, max(abs(gap)) AS ks_distance,
              avg(prediction) FILTER (NOT is_old) - avg(prediction) FILTER (is_old) AS mean_shift
       FROM gaps GROUP BY ALL HAVING n_baseline > 0 AND n_current > 0""",
)

MONITOR_PERFORMANCE = build_query(
    FORECASTS_CTES, "SELECT * EXCLUDE (n_pending) FROM weeks WHERE n_scored > 0"
)

FORECAST_ACCURACY = build_query(
    FORECASTS_CTES,
    """SELECT f.series_id, coalesce(m.model_name, 'unknown') AS model_name, count(*) AS n_scored,
              avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(mse) AS rmse,
              CASE WHEN count(*) = 1 THEN NULL
                   WHEN max(actual) - min(actual) < 1e-9 THEN if(mse < 1e-12, 1, 0)
                   ELSE 1 - mse / var_pop(actual) END AS r2
       FROM forecasts AS f LEFT JOIN model_versions AS m USING (model_id)
       WHERE actual IS NOT NULL GROUP BY 1, 2""",
)

FEED_GAPS = build_query(
    FEED_CTES,
    """SELECT series_id, price_date + 1 AS gap_start, lead(price_date) OVER days - 1 AS gap_end,
              CAST(gap_end - price_date AS INTEGER) AS n_days,
              eu95 AS price_before, lead(eu95) OVER days AS price_after
       FROM published WINDOW days AS (PARTITION BY series_id ORDER BY price_date)
       QUALIFY n_days > 0""",
)

FEED_QUALITY = build_query(
    FEED_CTES,
    """counts AS (
        SELECT series_id, count(*) AS n_rows, count(*) - count(price_date) AS n_unreadable,
               count(*) FILTER (CAST(landed_at AS DATE) - price_date > 14) AS n_late,
               max(price_date) FILTER (eu95 IS NOT NULL AND price_date <= '2023-09-20')
                   AS last_price_date
        FROM all_records GROUP BY ALL)""",
    """originals AS (
        SELECT series_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM fuel_feed) GROUP BY ALL)""",
    """conflicts AS (
        SELECT series_id, count(*) AS n_days
        FROM (SELECT series_id FROM records GROUP BY series_id, price_date
              HAVING count(DISTINCT eu95) > 1)
        GROUP BY ALL)""",
    """SELECT series_id, fuel_series.series_id IS NOT NULL AS is_listed,
              coalesce(counts.n_rows, 0) AS n_rows,
              coalesce(counts.n_rows - n_distinct, 0) AS n_repeats,
              coalesce(n_unreadable, 0) AS n_unreadable, coalesce(n_late, 0) AS n_late,
              coalesce(n_days, 0) AS n_conflict_days, last_price_date,
              coalesce(last_price_date < '2023-09-04', true) AS is_stale
       FROM fuel_series FULL JOIN counts USING (series_id)
       LEFT JOIN originals USING (series_id) LEFT JOIN conflicts USING (series_id)""",
)

PRICE_TRENDS = build_query(
    FILLED_CTES,
    f"""months AS (
        SELECT scope_name, area, month_start, count(DISTINCT series_id) AS n_series,
               count(*) AS n_days, avg(eu95) AS mean_eu95, avg(oil) AS mean_oil
        FROM (SELECT {_SCOPES}, {_MONTH_START}, series_id, eu95, oil
              FROM filled JOIN fuel_series USING (series_id))
        GROUP BY ALL)""",
    """SELECT this.*, this.mean_eu95 - earlier.mean_eu95 AS eu95_change
       FROM months AS this LEFT JOIN months AS earlier
         ON earlier.scope_name = this.scope_name AND earlier.area IS NOT DISTINCT FROM this.area
        AND earlier.month_start + INTERVAL 1 MONTH = this.month_start""",
)

MONITORING_REPORT = build_query(
    f"anomalies AS (SELECT series_id, count(*) AS n FROM ({FLAG_ANOMALIES}) GROUP BY ALL)",
    f"drift AS (SELECT series_id, max(psi) AS max_psi FROM ({FEATURE_DRIFT}) GROUP BY ALL)",
    f"""latest AS (
        FROM ({MONITOR_PERFORMANCE})
        QUALIFY week_start = max(week_start) OVER (PARTITION BY series_id))""",
    f"""SELECT series_id, last_price_date, is_stale, coalesce(n, 0) AS n_anomalies, max_psi,
               week_start AS latest_week, mae AS latest_mae,
               is_stale OR coalesce(latest.alert, false) AS alert
        FROM ({FEED_QUALITY}) LEFT JOIN anomalies USING (series_id)
        LEFT JOIN drift USING (series_id) LEFT JOIN latest USING (series_id)
        WHERE is_listed""",
)
