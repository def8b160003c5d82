"""DuckDB SQL equivalents of the ``steps`` queries that don't need model coefficients."""

from __future__ import annotations

from functools import reduce

from pumpcast.functions.dates import MONTHS, WEEKDAYS
from pumpcast.queries.common_sql import (
    FEED_CTES,
    QUOTES_CTES,
    SPLITS_CTES,
    WEEK_AHEAD_SPLITS_CTES,
    date_spine,
    finite_or_null,
    interpolate_nulls,
    last_sunday,
    rounded,
    build_query,
    strip_whitespace,
    rolling_week_mean,
)

CACHED_TABLE = (
    f"SELECT * REPLACE ({strip_whitespace('perioden')} AS perioden) FROM fuel_feed"
)

WRITE_SPLITS = build_query(WEEK_AHEAD_SPLITS_CTES, "SELECT * FROM sets")

READ_SPLITS = build_query(SPLITS_CTES, "SELECT * FROM sets WHERE split = 'test'")

REGISTER_MODEL = build_query(
    SPLITS_CTES,
    """fitted AS (
        SELECT series_id, 'ordinary-least-squares' AS model_name, count(oil_delta) AS n_obs
        FROM sets WHERE split = 'train' GROUP BY ALL HAVING n_obs >= 7)""",
    """SELECT series_id, model_name, coalesce(max(model_version), 0) + 1 AS model_version, n_obs
       FROM fitted LEFT JOIN model_versions USING (series_id, model_name) GROUP BY ALL""",
)

SUFFIX_COLUMNS = r"SELECT COLUMNS('.*') AS '\0_usd' FROM oil_quotes"

RENAME_COLUMNS = """
    SELECT series_id, id, perioden, benzineeuro95_1 AS eu95, diesel_2 AS diesel, lpg_3 AS lpg,
           landed_at
    FROM fuel_feed"""

SELECT_COLUMNS = "SELECT grade_id, date_text, price FROM oil_quotes"

DROP_COLUMNS = "SELECT series_id, perioden, benzineeuro95_1, landed_at FROM fuel_feed"

TRIM_STRINGS = (
    f"SELECT series_id, id, {strip_whitespace('perioden')} AS perioden FROM fuel_feed"
)

_ENGLISH_DATE_TEXT = reduce(
    lambda expr, pair: f"replace({expr}, '{pair[0]}', '{pair[1]}')",
    (WEEKDAYS | MONTHS).items(),
    "perioden",
)
TRANSLATE_TOKENS = (
    f"SELECT series_id, id, {_ENGLISH_DATE_TEXT} AS date_text FROM fuel_feed"
)

PARSE_DATES = build_query(
    QUOTES_CTES, "SELECT grade_id, date_text, price_date FROM quotes"
)

DROP_INCOMPLETE = build_query(
    QUOTES_CTES, "SELECT * FROM converted WHERE oil IS NOT NULL"
)

SLICE_DATES = build_query(
    FEED_CTES,
    """SELECT series_id, price_date, eu95 FROM records
       WHERE price_date BETWEEN '2022-01-01' AND '2023-09-10'""",
)

SORT_BY_DATE = build_query(
    QUOTES_CTES, "SELECT * FROM converted ORDER BY ALL NULLS FIRST"
)

STACK_LABELLED = """
    SELECT 'quote' AS kind, grade_id, date_text, price FROM oil_quotes
    UNION ALL SELECT 'rate', NULL, date_text, price FROM fx_rates"""

JOIN_RATES = build_query(QUOTES_CTES, "SELECT * EXCLUDE (oil) FROM converted")

CONVERT_CURRENCY = build_query(
    QUOTES_CTES,
    "SELECT * EXCLUDE (oil), oil_usd / nullif(eur_usd, 0) AS oil FROM converted",
)

ROUND_EXACT = f"""
    SELECT forecast_id, {rounded(finite_or_null("prediction"), 3)} AS rounded FROM served_forecasts"""

HOLDOUT_DATES = f"""
    SELECT model_id, sunday - 28 AS train_end, sunday - 27 AS embargo_start,
           sunday - 20 AS test_start, sunday - 7 AS test_end
    FROM (SELECT model_id, {last_sunday("CAST(registered_at AS DATE)")} AS sunday
          FROM model_versions)"""

HOLDOUT_SPLIT = build_query(
    FEED_CTES,
    """SELECT *, CASE WHEN price_date BETWEEN '2022-01-01' AND '2023-08-20' THEN 'train'
                      WHEN price_date BETWEEN '2023-08-28' AND '2023-09-10' THEN 'test' END AS split
       FROM published WHERE split IS NOT NULL""",
)

FILL_CALENDAR = build_query(
    FEED_CTES,
    f"FROM {date_spine('published', 'series_id')} LEFT JOIN published USING (series_id, price_date)",
)

_CRUDE_CTES = f"""{QUOTES_CTES},
crude_days AS (
    SELECT grade_id, price_date, max(oil) AS quoted
    FROM {date_spine("converted", "grade_id")} LEFT JOIN converted USING (grade_id, price_date)
    GROUP BY ALL),
crude AS (
    SELECT grade_id, price_date, {interpolate_nulls("quoted", "grade_id")} AS oil,
           quoted IS NULL AND oil IS NOT NULL AS oil_imputed
    FROM crude_days)"""
_SMOOTHED_COLUMNS = f"grade_id, price_date, oil, {rolling_week_mean('oil', 'grade_id', 0)} AS oil_smoothed"

INTERPOLATE_LINEAR = build_query(_CRUDE_CTES, "SELECT * FROM crude")

ROLLING_MEAN = build_query(_CRUDE_CTES, f"SELECT {_SMOOTHED_COLUMNS} FROM crude")

LAG_FEATURES = build_query(
    _CRUDE_CTES,
    f"""SELECT {_SMOOTHED_COLUMNS}, {rolling_week_mean("oil", "grade_id", 14)} AS oil_short_lag,
               {rolling_week_mean("oil", "grade_id", 21)} AS oil_long_lag,
               oil_long_lag - oil_short_lag AS oil_delta
        FROM crude""",
)

LAG_DELTA = build_query(
    _CRUDE_CTES,
    f"""SELECT grade_id, price_date,
               {rolling_week_mean("oil", "grade_id", 7)} - {rolling_week_mean("oil", "grade_id", 0)} AS oil_delta
        FROM crude""",
)
