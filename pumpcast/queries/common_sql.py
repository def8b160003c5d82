"""Shared SQL fragments and CTEs for the DuckDB reference queries.

These implement each definition as directly as possible, using all-pairs joins and full date
spines, and share no code with the Spark plans that they validate.
"""

from __future__ import annotations

# Dutch weekday and month names, and a pattern matching Unicode whitespace.
_WEEKDAYS = "maandag|dinsdag|woensdag|donderdag|vrijdag|zaterdag|zondag"
_MONTHS = "januari februari maart april mei juni juli augustus september oktober november december"
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def build_query(*parts: str) -> str:
    """Build a WITH statement from CTE definitions followed by the final query."""
    return "WITH " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def rounded(expr: str, digits: int) -> str:
    return f"CAST(printf('%.{digits}f', {expr}) AS DOUBLE)"


def parse_feed_date(expr: str) -> str:
    pattern = f"^{_WHITESPACE_PATTERN}*([0-9]{{4}}) +(?:{_WEEKDAYS}) +([0-9]{{1,2}}) +([a-z]+){_WHITESPACE_PATTERN}*$"
    year, day, month = (
        f"regexp_extract({expr}, '{pattern}', {group})" for group in (1, 2, 3)
    )
    iso_date = (
        f"{year} || '-' || list_position({_MONTHS.split()}, {month}) || '-' || {day}"
    )
    return f"CASE WHEN {year} BETWEEN '1678' AND '2261' THEN TRY_CAST({iso_date} AS DATE) END"


def parse_quote_date(expr: str) -> str:
    pattern = "([0-9]{1,2}/[0-9]{1,2}/|[A-Z][a-z]{2} [0-9]{1,2}, )[0-9]{4}"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
                     AND right({expr}, 4) BETWEEN '1678' AND '2261'
                    THEN CAST(try_strptime({expr}, ['%m/%d/%Y', '%b %d, %Y']) AS DATE) END"""


def last_sunday(date_expr: str) -> str:
    return f"({date_expr} - CAST(dayofweek({date_expr}) AS INTEGER))"


def interpolate_nulls(measure: str, partition_key: str) -> str:
    """Return SQL that linearly interpolates nulls on a date spine and forward-fills trailing ones."""
    observed_date = f"CASE WHEN {measure} IS NOT NULL THEN price_date END"
    (v0, t0), (v1, t1) = (
        [
            f"last_value({expr} IGNORE NULLS) OVER (PARTITION BY {partition_key} ORDER BY price_date {direction})"
            for expr in (measure, observed_date)
        ]
        for direction in ("ASC", "DESC")
    )
    return f"coalesce({measure}, {v0} + ({v1} - {v0}) / ({t1} - {t0}) * (price_date - {t0}), {v0})"


def rolling_week_mean(measure: str, partition_key: str, lag_days: int) -> str:
    """Return SQL for a 7-day rolling mean lagged by ``lag_days``, null if any value is missing."""
    window = f"""(PARTITION BY {partition_key} ORDER BY price_date
                 ROWS BETWEEN {lag_days + 6} PRECEDING AND {lag_days} PRECEDING)"""
    return f"CASE WHEN count({measure}) OVER {window} = 7 THEN avg({measure}) OVER {window} END"


def date_spine(source: str, key: str) -> str:
    """Return a subquery with one row per key and day, from the key's first date to its last."""
    return f"""(
        SELECT {key}, first_day + CAST(unnest(range(last_day - first_day + 1)) AS INTEGER) AS price_date
        FROM (SELECT {key}, min(price_date) AS first_day, max(price_date) AS last_day
              FROM {source} GROUP BY {key}))"""


def features(horizon: int) -> str:
    lag_columns = ", ".join(
        f"""{rolling_week_mean(measure, "series_id", horizon)} AS {measure}_short_lag,
            {rolling_week_mean(measure, "series_id", horizon + 7)} AS {measure}_long_lag,
            {measure}_long_lag - {measure}_short_lag AS {measure}_delta"""
        for measure in ("oil", "eu95")
    )
    return f"{FILLED_CTES}, features AS (SELECT series_id, price_date, oil, {lag_columns}, eu95 FROM filled)"


def sets(horizon: int, train_end: str, test_start: str) -> str:
    return f"""{features(horizon)}, sets AS (
        SELECT series_id, price_date, if(price_date <= '{train_end}', 'train', 'test') AS split,
               * EXCLUDE (series_id, price_date)
        FROM features
        WHERE price_date BETWEEN '2022-01-01' AND '{train_end}'
           OR price_date BETWEEN '{test_start}' AND '2023-09-10')"""


FEED_CTES = f"""
all_records AS (
    SELECT *, {parse_feed_date("perioden")} AS price_date, {finite_or_null("benzineeuro95_1")} AS eu95,
           {finite_or_null("diesel_2")} AS diesel, {finite_or_null("lpg_3")} AS lpg
    FROM fuel_feed),
records AS (SELECT * FROM all_records WHERE price_date IS NOT NULL),
published AS (
    SELECT series_id, price_date, max(eu95) AS eu95 FROM records WHERE eu95 IS NOT NULL GROUP BY ALL)"""

QUOTES_CTES = f"""
quotes AS (
    SELECT grade_id, date_text, {parse_quote_date("date_text")} AS price_date, {finite_or_null("price")} AS oil_usd
    FROM oil_quotes),
rates AS (
    SELECT date_text, {parse_quote_date("date_text")} AS rate_date, {finite_or_null("price")} AS eur_usd
    FROM fx_rates),
converted AS (
    SELECT grade_id, price_date, {rounded("oil_usd / nullif(eur_usd, 0)", 2)} AS oil, oil_usd, eur_usd
    FROM quotes JOIN rates USING (date_text)
    WHERE price_date IS NOT NULL)"""

ALIGNED_CTES = f"""{FEED_CTES}, {QUOTES_CTES},
aligned AS (
    SELECT series_id, price_date, oil, oil_usd, eur_usd, eu95
    FROM (SELECT * FROM fuel_series JOIN converted USING (grade_id))
    FULL JOIN (SELECT * FROM records SEMI JOIN fuel_series USING (series_id))
    USING (series_id, price_date))"""

DAILY_CTES = f"""{ALIGNED_CTES},
daily AS (
    SELECT series_id, price_date,
           max(oil) AS oil, max(oil_usd) AS oil_usd, max(eur_usd) AS eur_usd, max(eu95) AS eu95
    FROM {date_spine("aligned", "series_id")} LEFT JOIN aligned USING (series_id, price_date)
    GROUP BY ALL)"""

_FILLED_MEASURES = ", ".join(
    f"{interpolate_nulls(f'daily.{measure}', 'series_id')} AS {measure}"
    for measure in ("oil", "oil_usd", "eur_usd", "eu95")
)
FILLED_CTES = f"""{DAILY_CTES},
filled AS (
    SELECT * FROM (
        SELECT series_id, price_date, {_FILLED_MEASURES},
               daily.oil IS NULL AS oil_imputed, daily.eu95 IS NULL AS eu95_imputed
        FROM daily)
    WHERE oil + oil_usd + eur_usd + eu95 IS NOT NULL)"""

FEATURES_CTES = features(14)
SPLITS_CTES = sets(14, train_end="2023-08-20", test_start="2023-08-28")
WEEK_AHEAD_SPLITS_CTES = sets(7, train_end="2023-08-27", test_start="2023-09-04")


def select_json_entries(table: str) -> str:
    """Return a subquery of the rows whose JSON ``value`` field is an array, exposed as ``entries``."""
    return f"""(
        SELECT *, json_extract(answer, '$.value[*]') AS entries
        FROM (SELECT *, if(json_valid(json_text), json_text, NULL) AS answer FROM {table})
        WHERE json_type(answer, '$.value') = 'ARRAY')"""


def member(field_name: str, json_types: str, sql_type: str) -> str:
    """Return SQL that extracts a field of ``entry``, or null if its type is not in ``json_types``."""
    value = f"TRY_CAST(json_extract_string(entry, '$.{field_name}') AS {sql_type})"
    return f"CASE WHEN json_type(entry, '$.{field_name}') IN {json_types.split()} THEN {value} END"


_NUMERIC_TYPES = "BIGINT UBIGINT DOUBLE"
_PAGE_PRICES = ", ".join(
    f"{finite_or_null(member(field_name, _NUMERIC_TYPES, 'DOUBLE'))} AS {field_name.lower()}"
    for field_name in ("BenzineEuro95_1", "Diesel_2", "Lpg_3")
)
PAGES_CTES = f"""
page_records AS (
    SELECT page_id, series_id,
           if({member("ID", _NUMERIC_TYPES, "DOUBLE")} % 1 = 0, {member("ID", _NUMERIC_TYPES, "BIGINT")}, NULL) AS id,
           {strip_whitespace(member("Perioden", "VARCHAR", "VARCHAR"))} AS perioden,
           {_PAGE_PRICES}, fetched_at
    FROM (SELECT page_id, series_id, fetched_at, unnest(entries) AS entry
          FROM {select_json_entries("feed_pages")})
    WHERE json_type(entry) = 'OBJECT'),
fetched_prices AS (
    SELECT * FROM (
        SELECT series_id, {parse_feed_date("perioden")} AS price_date, benzineeuro95_1 AS eu95, fetched_at
        FROM page_records)
    WHERE price_date IS NOT NULL AND eu95 IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id, price_date ORDER BY fetched_at DESC, eu95 DESC) = 1)"""

FORECASTS_CTES = f"""{FEED_CTES},
forecasts AS (
    SELECT f.*, published.eu95 AS actual, prediction - actual AS miss,
           CAST(date_trunc('week', target_date) AS DATE) AS week_start
    FROM (SELECT DISTINCT * FROM served_forecasts WHERE isfinite(prediction)) AS f
    LEFT JOIN published ON published.series_id = f.series_id AND price_date = target_date),
weeks AS (
    SELECT series_id, week_start, count(actual) AS n_scored, count(*) - count(actual) AS n_pending,
           avg(abs(miss)) AS mae, avg(miss) AS bias, coalesce(mae - 0.05 > 1e-9, false) AS alert
    FROM forecasts GROUP BY series_id, week_start)"""
