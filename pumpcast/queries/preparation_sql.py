"""DuckDB SQL equivalents of the ``preparation`` queries."""

from __future__ import annotations

from pumpcast.config import ALL_FEATURES, TARGET
from pumpcast.queries.common_sql import (
    ALIGNED_CTES,
    DAILY_CTES,
    FEATURES_CTES,
    FILLED_CTES,
    SPLITS_CTES,
    last_sunday,
    build_query,
    rolling_week_mean,
)

ALIGN_SERIES = build_query(ALIGNED_CTES, "SELECT * FROM aligned")

RESAMPLE_DAILY = build_query(DAILY_CTES, "SELECT * FROM daily")

INTERPOLATE_DAILY = build_query(FILLED_CTES, "SELECT * FROM filled")

SMOOTH_PRICES = build_query(
    FILLED_CTES,
    f"""SELECT series_id, price_date, oil, eu95, {rolling_week_mean("oil", "series_id", 0)} AS oil_smoothed,
               {rolling_week_mean("eu95", "series_id", 0)} AS eu95_smoothed
        FROM filled""",
)

BUILD_FEATURES = build_query(FEATURES_CTES, "SELECT * FROM features")

_INCREMENTAL_TABLES = ("fuel_feed", "oil_quotes", "fx_rates")
_CHANGED_CONDITION = " OR ".join(
    f"abs(n.{name} - o.{name}) > 1e-9 OR (n.{name} IS NULL) != (o.{name} IS NULL)"
    for name in (*ALL_FEATURES, TARGET)
)
_EARLY_FEATURES = build_query(
    *[f"{table} AS (FROM early_{table})" for table in _INCREMENTAL_TABLES],
    FEATURES_CTES,
    "FROM features",
)
REFRESH_FEATURES = build_query(
    *[
        f"early_{table} AS (FROM {table} WHERE landed_at < '2023-09-01')"
        for table in _INCREMENTAL_TABLES
    ],
    f"""SELECT series_id, price_date, if(o.eu95 IS NULL, 'inserted', 'updated') AS outcome,
               n.* EXCLUDE (series_id, price_date)
        FROM ({BUILD_FEATURES}) AS n LEFT JOIN ({_EARLY_FEATURES}) AS o USING (series_id, price_date)
        WHERE {_CHANGED_CONDITION}""",
)

PREPARE_DATASET = build_query(SPLITS_CTES, "SELECT * FROM sets")

RELOAD_SPLITS = build_query(
    SPLITS_CTES, "SELECT series_id, price_date, 'y_' || split AS label, eu95 FROM sets"
)

HOLDOUT_WINDOWS = build_query(
    f"""bounds AS (
        SELECT run_id, CAST(started_at AS DATE) AS as_of_date, {last_sunday("as_of_date")} AS sunday,
               sunday - (coalesce(predict_days, 14) + coalesce(long_lag_days, 14) - 1)
                   AS embargo_start,
               embargo_start + coalesce(rolling_days, 7) AS test_start, sunday - 7 AS test_end
        FROM training_runs)""",
    """SELECT run_id, as_of_date, embargo_start - 1 AS train_end, embargo_start, test_start,
              test_end, CAST(greatest(test_end - test_start + 1, 0) AS INTEGER) AS n_test_days
       FROM bounds""",
)

TIME_SERIES_FOLDS = build_query(
    SPLITS_CTES,
    """numbered AS (
        SELECT series_id, price_date, count(*) OVER (PARTITION BY series_id) AS n, n // 6 AS block,
               row_number() OVER (PARTITION BY series_id ORDER BY price_date) - 1 AS place
        FROM sets WHERE split = 'train' AND oil_delta IS NOT NULL)""",
    """folds AS (
        SELECT *, n - (5 - fold) * block AS block_start
        FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM numbered)
        WHERE block > 0 AND n - 5 * block >= 8)""",
    """SELECT series_id, fold, price_date, if(place < block_start, 'train', 'validate') AS fold_role
       FROM folds
       WHERE place <= block_start - 8 OR place BETWEEN block_start AND block_start + block - 1""",
)

TRACE_TARGETS = build_query(
    SPLITS_CTES,
    """sources AS (
        SELECT series_id, price_date AS day, id, landed_at, eu95 AS price
        FROM records WHERE eu95 IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY series_id, day ORDER BY eu95 DESC, landed_at, id) = 1)""",
    """SELECT sets.series_id, price_date, split, eu95,
              CASE WHEN s.day = price_date THEN 'published'
                   WHEN n.day IS NOT NULL THEN 'interpolated' ELSE 'carried' END AS made_by,
              s.day AS source_date, s.id AS source_id,
              s.landed_at AS source_landed_at, s.price AS source_eu95,
              if(s.day < price_date, n.day, NULL) AS next_date,
              if(s.day < price_date, n.id, NULL) AS next_id,
              if(s.day < price_date, n.landed_at, NULL) AS next_landed_at,
              if(s.day < price_date, n.price, NULL) AS next_eu95
       FROM sets
       ASOF LEFT JOIN sources AS s ON s.series_id = sets.series_id AND price_date >= s.day
       ASOF LEFT JOIN sources AS n ON n.series_id = sets.series_id AND price_date < n.day""",
)
