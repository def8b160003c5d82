"""DuckDB SQL equivalents of the ``tracking`` queries that don't fit models."""

from __future__ import annotations

from pumpcast.config import ALL_FEATURES
from pumpcast.queries.common_sql import FEATURES_CTES, build_query

_LATEST_VERSIONS_CTE = f"""newest AS (
    SELECT *, count(DISTINCT model_version) OVER (PARTITION BY series_id, model_name) AS n_versions,
           coalesce(
               len(features) > 0
               AND len(features) = len(coefficients)
               AND len(features) = len(list_filter(coefficients, lambda c: isfinite(c)))
               AND len(features) = len(list_intersect(features, {list(ALL_FEATURES)})),
               false) AS usable
    FROM model_versions
    QUALIFY row_number() OVER (
        PARTITION BY series_id, model_name ORDER BY model_version DESC, model_id DESC) = 1)"""

LATEST_MODELS = build_query(
    _LATEST_VERSIONS_CTE,
    "SELECT series_id, model_name, model_id, model_version, n_versions, usable FROM newest",
)

SCORE_WITH_REGISTRY = build_query(
    FEATURES_CTES,
    _LATEST_VERSIONS_CTE,
    """weights AS (
        SELECT series_id, model_version, unnest(newest.features) AS feature,
               unnest(coefficients) AS coefficient
        FROM newest WHERE usable AND model_name = 'ordinary-least-squares')""",
    f"""cells AS (
        SELECT series_id, price_date, unnest({list(ALL_FEATURES)}) AS feature,
               unnest([{", ".join(ALL_FEATURES)}]) AS amount
        FROM features)""",
    """SELECT series_id, price_date, model_version, sum(coefficient * amount) AS prediction
       FROM cells JOIN weights USING (series_id, feature)
       GROUP BY ALL HAVING count(amount) = count(*)""",
)

BEST_RUNS = build_query(
    """last_logged AS (
        FROM run_metrics QUALIFY logged_at = max(logged_at) OVER (PARTITION BY run_id, metric))""",
    """entrants AS (
        SELECT run_id, metric, max(metric_value) AS metric_value
        FROM last_logged WHERE isfinite(metric_value) GROUP BY ALL)""",
    """SELECT series_id, experiment, metric,
              CAST(row_number() OVER (
                  PARTITION BY series_id, experiment, metric
                  ORDER BY if(metric = 'r2-score', -metric_value, metric_value),
                           started_at DESC, run_id DESC) AS INTEGER) AS place,
              run_id, metric_value,
              count(*) OVER (PARTITION BY series_id, experiment, metric) AS n_runs
       FROM entrants JOIN training_runs USING (run_id)
       WHERE run_status = 'FINISHED' QUALIFY place <= 3""",
)

FORECAST_LINEAGE = """
    SELECT DISTINCT forecast_id, f.series_id, m.model_name, model_version, m.run_id, experiment,
           data_path,
           CASE WHEN m.model_id IS NULL THEN 'no_model' WHEN r.run_id IS NULL THEN 'no_run'
                WHEN data_path IS NULL THEN 'no_data' ELSE 'complete' END AS lineage
    FROM served_forecasts AS f
    LEFT JOIN model_versions AS m ON m.model_id = f.model_id
    LEFT JOIN training_runs AS r ON r.run_id = m.run_id"""

RETRAIN_DUE = build_query(
    """registered AS (
        SELECT series_id, grade_id, max(registered_at) AS since
        FROM fuel_series LEFT JOIN model_versions USING (series_id) GROUP BY ALL)""",
    """counted AS (
        SELECT series_id, CAST(since AS DATE) AS last_model_date,
               (SELECT count(*) FROM fuel_feed AS f
                WHERE f.series_id = s.series_id AND (since IS NULL OR landed_at > since))
                   AS n_new_records,
               (SELECT count(*) FROM oil_quotes AS q
                WHERE q.grade_id = s.grade_id AND (since IS NULL OR landed_at > since))
                   AS n_new_quotes
        FROM registered AS s)""",
    "SELECT *, n_new_records > 0 AS is_due FROM counted",
)

RUN_HEALTH = build_query(
    """runs AS (
        SELECT *, CAST(date_trunc('week', started_at) AS DATE) AS week_start,
               run_status = 'FINISHED' AS finished, run_status = 'FAILED' AS failed,
               if(finished AND ended_at >= started_at, date_diff('us', started_at, ended_at) / 1e6, NULL)
                   AS seconds,
               if(failed, string_split(error_text, chr(10))[1], NULL) AS first_line
        FROM training_runs)""",
    """compared AS (
        SELECT *,
               count(first_line) OVER (PARTITION BY experiment, model_name, week_start, first_line) AS alike,
               max(started_at) FILTER (finished) OVER (
                   PARTITION BY experiment, model_name, week_start, series_id) AS last_success
        FROM runs)""",
    """SELECT experiment, model_name, week_start, count(*) AS n_runs,
              count(*) FILTER (finished) AS n_finished, count(*) FILTER (failed) AS n_failed,
              count(*) FILTER (NOT finished AND NOT failed) AS n_open,
              count(*) FILTER (failed AND started_at < last_success) AS n_recovered,
              median(seconds) AS median_seconds, max(seconds) AS max_seconds,
              first(first_line ORDER BY alike DESC, first_line) AS top_error
       FROM compared GROUP BY ALL""",
)
