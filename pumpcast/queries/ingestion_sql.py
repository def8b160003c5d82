"""DuckDB reference SQL for the ``ingestion`` queries."""

from __future__ import annotations

from pumpcast.queries.common_sql import (
    FEED_CTES,
    PAGES_CTES,
    QUOTES_CTES,
    finite_or_null,
    select_json_entries,
    member,
    parse_quote_date,
    build_query,
    strip_whitespace,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_FILE_LINES_CTES = rf"""
split_lines AS (
    SELECT file_id, grade_id, fetched_at, line_no,
           list_transform(
               regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1),
               lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM (SELECT file_id, grade_id, fetched_at, unnest(lines) AS line,
                 unnest(range(len(lines))) AS line_no
          FROM (SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{{feff}}', ''), '\r?\n')
                          AS lines
                FROM quote_files))
    WHERE regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')),
file_lines AS (
    SELECT file_id, grade_id, nullif(date_text, '') AS date_text,
           CAST(nullif(regexp_extract(price_text, '^-?[0-9]+(\.[0-9]+)?$'), '') AS DOUBLE) AS price,
           fetched_at
    FROM (SELECT body.*, body.fields[list_position(head.fields, 'Date')] AS date_text,
                 body.fields[list_position(head.fields, 'Price')] AS price_text
          FROM split_lines AS head JOIN split_lines AS body USING (file_id)
          WHERE head.line_no = 0 AND body.line_no > 0 AND len(head.fields) = len(body.fields)
            AND list_has_all(head.fields, ['Date', 'Price'])))"""


def _build_descriptions_query(condition: str = "true") -> str:
    text_columns = ", ".join(
        f"{strip_whitespace(member(field_name, 'VARCHAR', 'VARCHAR'))} AS {alias}"
        for field_name, alias in (
            ("Key", "column_key"),
            ("Title", "title"),
            ("Unit", "unit"),
        )
    )
    return f"""
        SELECT series_id, document_id, CAST(entry_no AS INTEGER) AS entry_no, {text_columns}
        FROM (SELECT series_id, document_id, unnest(entries) AS entry,
                     unnest(range(len(entries))) AS entry_no
              FROM (SELECT * FROM {select_json_entries("feed_metadata")} WHERE {condition}
                    QUALIFY row_number() OVER (
                        PARTITION BY series_id ORDER BY fetched_at DESC, document_id DESC) = 1))
        WHERE json_type(entry) = 'OBJECT'"""


def _build_snapshot_cte(cte_name: str, condition: str) -> str:
    return f"""{cte_name} AS (
        SELECT series_id, n_records, n_chars, coalesce(n_columns, 0) AS n_columns
        FROM (SELECT series_id, count(*) AS n_records,
                     CAST(coalesce(sum(length(perioden)), 0) AS BIGINT) AS n_chars
              FROM page_records WHERE {condition} GROUP BY ALL)
        LEFT JOIN (SELECT series_id, count(*) AS n_columns FROM ({_build_descriptions_query(condition)})
                   GROUP BY ALL) USING (series_id))"""


def _merged(key_col: str, price_col: str, existing: str, incoming: str) -> str:
    return f"""
        SELECT {key_col}, price_date, coalesce(i.{price_col}, s.{price_col}) AS {price_col},
               s.{price_col} AS previous_{price_col},
               CASE WHEN s.{price_col} IS NULL THEN 'inserted'
                    WHEN s.{price_col} != i.{price_col} THEN 'updated' ELSE 'kept' END AS outcome
        FROM {existing} AS s FULL JOIN {incoming} AS i USING ({key_col}, price_date)"""


SCAN_QUOTE_FILES = build_query(
    _FILE_LINES_CTES, "SELECT * EXCLUDE (fetched_at) FROM file_lines"
)

SCAN_FEED_PAGES = build_query(
    PAGES_CTES, "SELECT * EXCLUDE (fetched_at) FROM page_records"
)

SCAN_FEED_METADATA = _build_descriptions_query()

CHECK_FEED_SCHEMA = build_query(
    f"offered AS (SELECT series_id, list(column_key) AS keys FROM ({_build_descriptions_query()}) GROUP BY ALL)",
    """compared AS (
        SELECT series_id, keys, ['BenzineEuro95_1', 'Diesel_2', 'Lpg_3', 'Perioden'] AS required,
               list_distinct(coalesce(keys, [])) AS present
        FROM fuel_series LEFT JOIN offered USING (series_id))""",
    """listed AS (
        SELECT *, list_filter(required, lambda k: NOT list_contains(present, k)) AS missing_keys,
               list_sort(list_filter(present, lambda k: NOT list_contains(required, k))) AS extra_keys
        FROM compared)""",
    """SELECT series_id,
              CASE WHEN keys IS NULL THEN 'no_metadata'
                   WHEN len(missing_keys) > 0 THEN 'missing_columns'
                   WHEN len(extra_keys) > 0 THEN 'extra_columns' ELSE 'ok' END AS schema_status,
              missing_keys, extra_keys
       FROM listed""",
)

CACHE_FEED_SNAPSHOT = build_query(
    PAGES_CTES,
    _build_snapshot_cte("early", "fetched_at < '2023-09-25'"),
    _build_snapshot_cte("late", "true"),
    """calls AS (
        SELECT 1 AS call_no, 'load' AS served_from, * FROM early
        UNION ALL SELECT 2, 'cache', * FROM early
        UNION ALL SELECT 2, 'load', * FROM late ANTI JOIN early USING (series_id)
        UNION ALL SELECT 3, 'load', * FROM late)""",
    "SELECT call_no, series_id, served_from, n_records, n_chars, n_columns FROM calls",
)

VALIDATE_INPUTS = build_query(
    FEED_CTES,
    QUOTES_CTES,
    """raw AS (
        SELECT 'fuel_feed' AS source_table, series_id AS owner_id, perioden AS date_text,
               eu95 AS price, price_date,
               series_id NOT IN (SELECT series_id FROM fuel_series) AS is_unknown
        FROM all_records
        UNION ALL SELECT 'oil_quotes', grade_id, date_text, oil_usd, price_date, false FROM quotes
        UNION ALL SELECT 'fx_rates', NULL, date_text, eur_usd, rate_date, false FROM rates)""",
    """SELECT source_table, owner_id, date_text, price,
              CASE WHEN price_date IS NULL THEN 'bad_date' WHEN is_unknown THEN 'unknown_series'
                   WHEN price IS NULL THEN 'no_price' WHEN price <= 0 THEN 'not_positive'
              END AS reason
       FROM raw WHERE reason IS NOT NULL""",
)

NORMALIZE_FEED = build_query(
    FEED_CTES, "SELECT series_id, price_date, eu95 FROM records"
)

CONVERT_QUOTES = build_query(QUOTES_CTES, "SELECT * FROM converted")

QUOTES_WITHOUT_RATE = build_query(
    QUOTES_CTES,
    """checked AS (
        SELECT *, EXISTS (FROM rates WHERE rates.date_text = quotes.date_text) AS has_rate,
               EXISTS (FROM rates WHERE rate_date = price_date) AS day_has_rate
        FROM quotes WHERE price_date IS NOT NULL)""",
    """SELECT grade_id, price_date, count(*) FILTER (NOT has_rate) AS n_lost,
              if(bool_or(day_has_rate), 'spelling', 'no_rate') AS cause,
              bool_or(has_rate) AS day_covered
       FROM checked GROUP BY ALL HAVING n_lost > 0""",
)

UPSERT_FEED = build_query(
    FEED_CTES, PAGES_CTES, _merged("series_id", "eu95", "published", "fetched_prices")
)

UPSERT_QUOTES = build_query(
    QUOTES_CTES,
    _FILE_LINES_CTES,
    """landed AS (
        SELECT grade_id, price_date, max(oil_usd) AS oil_usd FROM quotes
        WHERE price_date IS NOT NULL AND oil_usd IS NOT NULL GROUP BY ALL)""",
    f"""incoming AS (
        SELECT * FROM (
            SELECT grade_id, {parse_quote_date("date_text")} AS price_date, price AS oil_usd, fetched_at
            FROM file_lines)
        WHERE price_date IS NOT NULL AND oil_usd IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY grade_id, price_date ORDER BY fetched_at DESC, oil_usd DESC) = 1)""",
    _merged("grade_id", "oil_usd", "landed", "incoming"),
)

SCAN_FEED_MEMBERS = build_query(
    f"""elements AS (
        SELECT page_id, series_id, unnest(entries) AS entry,
               CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS record_no
        FROM {select_json_entries("feed_pages")})""",
    """members AS (
        SELECT page_id, series_id, record_no, unnest(json_keys(entry)) AS member_name,
               unnest(json_type(entry, '$.*')) AS kind, unnest(json_extract_string(entry, '$.*')) AS spelled,
               generate_subscripts(json_keys(entry), 1) AS place
        FROM elements WHERE json_type(entry) = 'OBJECT')""",
    f"""titles AS (
        SELECT series_id, column_key AS member_name, title, unit FROM ({SCAN_FEED_METADATA})
        QUALIFY row_number() OVER (PARTITION BY series_id, column_key ORDER BY entry_no) = 1)""",
    f"""SELECT page_id, series_id, record_no, member_name,
               CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END
                   AS value_type,
               if(value_type = 'number', {finite_or_null("TRY_CAST(spelled AS DOUBLE)")}, NULL) AS number_value,
               if(kind IN ('VARCHAR', 'BOOLEAN'), {strip_whitespace("spelled")}, NULL) AS text_value, title, unit
        FROM members LEFT JOIN titles USING (series_id, member_name)
        QUALIFY place = max(place) OVER (PARTITION BY page_id, record_no, member_name)""",
)
