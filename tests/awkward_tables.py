"""Generate a small landing zone of edge-case test data.

All data is synthetic, including the deliberately malformed dates, CSV and JSON.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pumpcast.config import ALL_FEATURES
from pumpcast.functions.dates import MONTHS, WEEKDAYS
from pumpcast.sources.landing import SCHEMAS

NAN, INF = math.nan, math.inf
FIRST, LAST = date(2021, 11, 1), date(2023, 9, 10)
EARLY_FETCH = datetime(2023, 9, 21, 8)
LATE_FETCH = datetime(2023, 9, 28, 8)
OLS = "ordinary-least-squares"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

# Series ID, edge case description, area, grade, first feed date, last feed date.
SERIES = [
    (1, "gaps, spikes and stray years", "north", 10, FIRST, LAST),
    (2, "many records a day", "north", 10, FIRST, LAST),
    (3, "never changes", "North", 10, FIRST, LAST),
    (4, "always zero", None, 11, FIRST, LAST),
    (5, "weekly, stops early", "south", 11, FIRST, date(2023, 6, 1)),
    (6, "seven train rows", "south", 10, date(2023, 7, 18), LAST),
    (7, "six train rows", "south", 10, date(2023, 7, 19), LAST),
    (8, "folds but no backtest", "all", 10, date(2023, 7, 2), LAST),
    (9, "no grade", "south", None, FIRST, LAST),
    (10, "unquoted grade", "", 99, date(2023, 1, 1), LAST),
    (11, "only in the pages", None, 10, LAST, FIRST),
    (12, "ends with one test day", "east", 12, date(2022, 10, 1), date(2023, 8, 28)),
    (13, "ends before the test", "west", 13, FIRST, date(2022, 12, 15)),
    (14, "no data at all", "west", None, LAST, FIRST),
    (15, "only test rows", "west", 11, date(2023, 8, 5), LAST),
]
UNLISTED_SERIES = (77, "not in the list of series", None, None, date(2023, 8, 1), LAST)
LAST_QUOTE_DATES = {
    10: date(2023, 9, 19),
    11: date(2023, 9, 15),
    12: date(2023, 8, 25),
    13: date(2022, 12, 1),
}

INVALID_FEED_DATES = [
    None,
    "",
    "\u00a0 \t",
    "2023 MAANDAG 6 MAART",
    "2023 maandag 30 februari",
    "2023 maandag 0 maart",
    "2023 maandag 006 maart",
    "2023 maandag 6 maar",
    "2023 maandag 6 dag",
    "2023\tmaandag 6 maart",
    "2023 maandag 6 maart*",
    "1677 vrijdag 31 december",
    "2262 woensdag 1 januari",
    "\u0662\u0660\u0662\u0663 maandag 6 maart",
    "\u200b2023 maandag 6 maart",
    "voorlopig " * 500,
]
INVALID_QUOTE_DATES = [
    None,
    "",
    "n/a",
    " 03/06/2023",
    "03/06/2023\n",
    "13/06/2023",
    "02/29/2023",
    "3/6/23",
    "MAR 06, 2023",
    "March 06, 2023",
    "01/01/1677",
    "01/01/2262",
]


def days(start_date: date, end_date: date) -> list[date]:
    return [start_date + timedelta(n) for n in range((end_date - start_date).days + 1)]


def dutch(day: date) -> str:
    return f"{day.year} {list(WEEKDAYS)[day.weekday()]} {day.day} {list(MONTHS)[day.month - 1]}"


def _timestamp_after(day: date, delay_days: int) -> datetime:
    return datetime.combine(day + timedelta(delay_days), time(6))


def _crude_price(day: date, grade_id: int) -> float:
    n = day.toordinal()
    return 85 + grade_id % 7 + 12 * math.sin(n / 60) + 4 * math.sin(n / 5.3 + grade_id)


def _pump_price(
    day: date, series_id: int, grade_id: int | None, rng: random.Random
) -> float:
    price = (
        1 + _crude_price(day - timedelta(5), grade_id or 0) / 100 + rng.gauss(0, 0.004)
    )
    return {3: 1.899, 4: 0.0}.get(series_id, round(price, 3))


def _generate_fuel_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for series_id, _, _, grade_id, start_date, end_date in [*SERIES, UNLISTED_SERIES]:
        for index, day in enumerate(
            days(start_date, end_date)[:: 7 if series_id == 5 else 1]
        ):
            if series_id == 1 and (rng.random() < 0.1 or 300 < index < 345):
                continue
            for _ in range(4 if series_id == 2 else 1):
                price = _pump_price(day, series_id, grade_id, rng)
                if series_id in (1, 2) and rng.random() < 0.03:
                    price = rng.choice([None, NAN, INF, -INF, 0.0, -1.0, price * 10])
                date_template = rng.choice(
                    ["{}"] * 6 + [" {} ", "\t{}\n", "{}\u00a0", "\u2003{}\u3000"]
                )
                lpg = None if series_id == 5 else round(rng.uniform(0.7, 0.9), 3)
                diesel = (
                    NAN if index % 50 == 0 else _pump_price(day, 0, grade_id, rng) - 0.2
                )
                landed_at = _timestamp_after(
                    day, 30 if rng.random() < 0.05 else 10 - day.weekday()
                )
                rows.append(
                    (
                        series_id,
                        index,
                        date_template.format(dutch(day)),
                        price,
                        diesel,
                        lpg,
                        landed_at,
                    )
                )
    edge_cases = [(text, 1.9) for text in INVALID_FEED_DATES]
    edge_cases += [("2019  zondag   1  mei", 1.5), ("2026 maandag 01 januari", None)]
    rows += [
        (1, 9000, text, price, None, None, datetime(2023, 9, 1))
        for text, price in edge_cases
    ]
    return rows + rng.sample(rows, 200)


def _format_quote_date(day: date) -> str:
    return f"{day:%b %d, %Y}" if day.year == 2021 else f"{day:%m/%d/%Y}"


def _generate_oil_quotes(rng: random.Random) -> list[tuple]:
    rows = []
    for grade_id, end_date in LAST_QUOTE_DATES.items():
        for day in days(FIRST + timedelta(grade_id - 10), end_date):
            for _ in range(0 if day.weekday() > 4 else rng.choice([1, 1, 1, 2])):
                price = round(_crude_price(day, grade_id) + rng.gauss(0, 0.5), 2)
                if rng.random() < 0.02:
                    price = rng.choice([None, NAN, INF])
                text = (
                    f"{day.month}/{day.day}/{day.year}"
                    if rng.random() < 0.03
                    else _format_quote_date(day)
                )
                rows.append(
                    (
                        grade_id,
                        text,
                        price,
                        _timestamp_after(day, 25 if rng.random() < 0.05 else 1),
                    )
                )
    landed_at = datetime(2023, 3, 13)
    rows += [(11, text, 80.0, landed_at) for text in INVALID_QUOTE_DATES]
    rows += [(11, "03/04/2023", price, landed_at) for price in (-37.63, -2.0)]
    rows += [
        (11, "03/05/2023", price, landed_at) for price in (2.675, 2.665, 0.125, 0.0)
    ]
    rows += [(11, "03/11/2023", price, landed_at) for price in (-90.0, 20.0)]
    rows += rng.sample(rows, 50)
    return [
        (grade_id, text, price, 70.0, 90.0, None, "1K", landed_at)
        for grade_id, text, price, landed_at in rows
    ]


def _generate_fx_rates(rng: random.Random) -> list[tuple]:
    rows = []
    for day in days(FIRST, date(2023, 9, 29)):
        for _ in range(0 if day.weekday() > 4 else rng.choice([0, 2] + [1] * 20)):
            rate = round(1.08 + rng.gauss(0, 0.003), 4)
            if rng.random() < 0.03:
                rate = rng.choice([None, NAN, INF, 0.0])
            rows.append(
                (
                    _format_quote_date(day),
                    rate,
                    _timestamp_after(day, 20 if rng.random() < 0.1 else 1),
                )
            )
    landed_at = datetime(2023, 3, 13)
    rows += [(text, 1.1, landed_at) for text in INVALID_QUOTE_DATES]
    rows += [("03/04/2023", rate, landed_at) for rate in (1.0, 1.3, 0.0)]
    rows += [("03/11/2023", rate, landed_at) for rate in (-1.1, -2.0, 0.9, 1.2)]
    return [*rows, ("03/05/2023", 1.0, landed_at), *rng.sample(rows, 20)]


def _generate_feed_pages(rng: random.Random) -> list[tuple]:
    def build_page(series_id: int, start_date: date, end_date: date) -> str:
        records = [
            {
                "ID": n,
                "Perioden": f" {dutch(day)}\u00a0",
                "BenzineEuro95_1": _pump_price(day, series_id, 10, rng),
            }
            for n, day in enumerate(days(start_date, end_date))
        ]
        return json.dumps({"skip": 0, "value": records})

    edge_case_page = """{"value": [7, null, [1], "text", {}, {"id": 1, "perioden": "x"},
        {"ID": "7", "Perioden": 2023, "BenzineEuro95_1": "1.9", "Diesel_2": true, "Lpg_3": [1]},
        {"ID": 7.5, "Perioden": "  ", "BenzineEuro95_1": 2, "Diesel_2": 17e-1, "Lpg_3": -0.5},
        {"ID": -3, "Perioden": "2023 vrijdag 22 september", "BenzineEuro95_1": "   ."},
        {"ID": 4, "Perioden": "2023 vrijdag 8 september", "BenzineEuro95_1": 0.5, "More": {"ID": 1}},
        {"ID": 6.0, "": 1e999, " a.b ": "\\u00a0", "\\u0041": false, "big": 12345678901234567890123},
        {"ID": 5, "Note": 1, "Note": " last ",
         "Perioden": "2023 vrijdag 8 september", "BenzineEuro95_1": 0.6},
        {"ID": null, "Perioden": "g\\u00e9\\u00e9n \\ud83d\\ude97", "BenzineEuro95_1": 1.0}]}"""
    valid_page = build_page(2, date(2023, 9, 1), date(2023, 9, 3))
    invalid_pages = [
        None,
        "",
        "<html></html>",
        valid_page[:-2],
        valid_page + " x",
        valid_page + valid_page,
        f"[{valid_page}]",
    ]
    invalid_pages += [
        f"{valid_page},{valid_page}",
        valid_page + "]",
        '{"error": 503}',
        '{"value": "[]"}',
        '{"Value": [{}]}',
    ]
    pages = [
        (11, EARLY_FETCH, build_page(11, date(2023, 1, 1), date(2023, 9, 17))),
        (11, LATE_FETCH, build_page(11, date(2023, 9, 4), date(2023, 9, 24))),
        (1, EARLY_FETCH, build_page(1, date(2023, 8, 28), date(2023, 9, 24))),
        (1, LATE_FETCH, edge_case_page),
        (3, LATE_FETCH, build_page(3, date(2023, 9, 4), date(2023, 9, 24))),
        (78, LATE_FETCH, f"\n {valid_page}\r\n"),
        (4, EARLY_FETCH, '{"value": []}'),
        *[(2, LATE_FETCH, text) for text in invalid_pages],
    ]
    return [(page_id, *row) for page_id, row in enumerate([*pages, pages[2]])]


def _generate_feed_metadata(rng: random.Random) -> list[tuple]:
    def build_document(*keys) -> str:
        entries = [
            {"Key": key, "Title": f"\t{key} ", "Unit": rng.choice(["euro", None, 1])}
            for key in keys
        ]
        return json.dumps({"value": entries}, indent=1)

    required_keys = ("Perioden", "BenzineEuro95_1", "Diesel_2", "Lpg_3")
    documents = [
        (1, EARLY_FETCH, build_document(*required_keys)),
        (1, LATE_FETCH, build_document(*required_keys)[:-5]),
        (2, LATE_FETCH, build_document("Perioden")),
        (
            2,
            LATE_FETCH,
            build_document(
                *required_keys, "\U0001f697", "\uff21", "b", "Z", "b", None, 3
            ),
        ),
        (3, LATE_FETCH, build_document("\u00a0Perioden ", "diesel_2")),
        (4, EARLY_FETCH, build_document(*required_keys)),
        (4, LATE_FETCH, build_document()),
        (5, LATE_FETCH, '{"value": [1, {"key": "Perioden"}]}'),
        (6, LATE_FETCH, None),
        (11, EARLY_FETCH, build_document("Perioden")),
        (11, LATE_FETCH, build_document(*required_keys)),
    ]
    return [(document_id, *row) for document_id, row in enumerate(documents)]


def _generate_quote_files(rng: random.Random) -> list[tuple]:
    def build_csv_lines(start_date: date, end_date: date) -> list[str]:
        trading_days = [day for day in days(start_date, end_date) if day.weekday() < 5]
        return [
            f'"{_format_quote_date(day)}","{_crude_price(day, 10) + rng.random():.2f}"'
            for day in trading_days
        ]

    history_csv = "\ufeff" + "\r\n".join(
        ['"Date","Price"', *build_csv_lines(date(2023, 1, 1), date(2023, 9, 20))]
    )
    edge_case_lines = [
        'Note,Price,"Date",Price',
        '"a, ""b""",70.5,"Sep 04, 2023",1',
        ",-3,9/5/2023,1",
        "",
        'x,"1,070.5",09/06/2023,1',
        "x,1e2,09/06/2023,1",
        "x,.5,09/06/2023,1",
        "x, 71,09/06/2023,1",
        'x,-,"",1',
        'x,72,"say ""when""",1',
        'x,"73,09/07/2023,1',
        'x,"73"0,09/07/2023,1',
        'x",73,09/07/2023,1',
        "x,74,09/07/2023",
        "x,74,09/07/2023,1,",
        f'"{"long, " * 20_000}",75,09/08/2023,',
        "Note,Price,Date,Price",
        "Highest: 99",
    ]
    files = [
        (10, EARLY_FETCH, history_csv),
        (
            10,
            LATE_FETCH,
            "\n".join(
                [
                    "Date,Price",
                    *build_csv_lines(date(2023, 9, 1), date(2023, 9, 27)),
                    "",
                ]
            ),
        ),
        (11, LATE_FETCH, "\n".join(edge_case_lines)),
        (11, EARLY_FETCH, "Date,Price\n09/04/2023,99\n09/06/2023,98\n09/06/2023,97"),
        *[
            (12, LATE_FETCH, text)
            for text in (None, "", "Date,Price", "date,Price\n9/4/2023,1")
        ],
        *[
            (12, LATE_FETCH, text)
            for text in ("\nDate,Price\n9/4/2023,1", "Date,Close\n9/4/2023,1")
        ],
    ]
    return [(file_id, *row) for file_id, row in enumerate([*files, files[1]])]


def _generate_training_runs(rng: random.Random) -> list[tuple]:
    runs = [
        (
            run_id,
            rng.choice([1, 1, 2, 77]),
            rng.choice(["pump-forecast", "Pump-Forecast"]),
            OLS,
            datetime(2023, 9, rng.randint(9, 18), 23, 59),
            rng.choice(["FINISHED"] * 4 + ["FAILED", "finished"]),
            rng.choice([None, 0, 7, 14]),
            rng.choice([None, 3, 30]),
            rng.choice([None, -1, 21]),
            rng.choice([None, "", "prepared/splits"]),
        )
        for run_id in range(60)
    ]

    def sample_end_time(started_at: datetime) -> datetime | None:
        return rng.choice(
            [
                None,
                *[
                    started_at + timedelta(seconds=n)
                    for n in (-1, 0, 2.5, 7.000001, 90_000)
                ],
            ]
        )

    errors = [
        None,
        "",
        "\nlate",
        "no rows\nat line 1",
        "no rows\r\n",
        "no rows",
        "\uff21",
        "\U0001f697",
    ]
    return [
        (*run[:5], sample_end_time(run[4]), *run[5:], rng.choice(errors))
        for run in runs
    ]


def _generate_run_metrics(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.randrange(65),
            rng.choice(["rmse", "r2-score", "R2-score"]),
            rng.choice([0.1, 0.2, -0.3, 0.0, NAN, INF]),
            datetime(2023, 9, 19, rng.randint(1, 2)),
        )
        for _ in range(500)
    ]


def _generate_model_versions(rng: random.Random) -> list[tuple]:
    valid_model = (list(ALL_FEATURES), [0.001, 0.0, 0.0, 0.0, 0.6, 0.35, -0.2])
    invalid_models = [
        (None, [1.0]),
        (["oil"], None),
        ([], []),
        (["oil"], [1.0, 2.0]),
        (["oil", "oil"], [1.0, 2.0]),
        (["oil", None], [1.0, 2.0]),
        (["Oil"], [1.0]),
        (["eu95"], [1.0]),
        *[(["oil"], [value]) for value in (None, NAN, INF)],
    ]
    versions = [
        (1, OLS, 5, ["eu95_delta", "eu95_short_lag"], [-0.5, 1.0]),
        (1, OLS, 2, *valid_model),
        (2, OLS, 1, *valid_model),
        (2, OLS, 3, *invalid_models[4]),
        (3, OLS, 1, ["eu95_short_lag"], [1.0]),
        (4, OLS, 2, *invalid_models[5]),
        (5, OLS.upper(), 9, *valid_model),
        (6, OLS, 1, ["oil"], [0.02]),
        (8, OLS, 1, *invalid_models[3]),
        (12, OLS, 1, *invalid_models[6]),
        (77, OLS, 1, *valid_model),
        *[(9, f"trial-{n}", 1, *model) for n, model in enumerate(invalid_models)],
    ]
    return [
        (
            n,
            series_id,
            name,
            version,
            rng.choice([None, 999, *range(8)]),
            _timestamp_after(LAST, -n),
            *model,
        )
        for n, (series_id, name, version, *model) in enumerate(versions)
    ]


def _generate_served_forecasts(rng: random.Random) -> list[tuple]:
    rows = []
    for forecast_id in range(1500):
        series_id = rng.choice([1, 2, 2, 3, 4, 5, 6, 8, 14, 77])
        issue_date = date(2023, 7, 1) + timedelta(
            rng.randrange(40 if series_id == 8 else 80)
        )
        target_date = issue_date + timedelta(rng.randint(-1, 14))
        prediction = round(
            _pump_price(target_date, series_id, 10, rng)
            + (series_id != 3) * rng.gauss(0, 0.06),
            4,
        )
        if rng.random() < 0.05:
            prediction = rng.choice([None, NAN, -INF])
        model_id = rng.choice([None, 999, *range(12)])
        rows.append(
            (
                forecast_id,
                series_id,
                model_id,
                _timestamp_after(issue_date, 0),
                target_date,
                prediction,
            )
        )
    return rows + rng.sample(rows, 100)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the landing table's declared schema."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_edge_case_tables(output_dir: Path) -> str:
    builders = {
        "fuel_series": lambda rng: [row[:4] for row in SERIES],
        "fuel_feed": _generate_fuel_feed,
        "oil_quotes": _generate_oil_quotes,
        "fx_rates": _generate_fx_rates,
        "feed_pages": _generate_feed_pages,
        "feed_metadata": _generate_feed_metadata,
        "quote_files": _generate_quote_files,
        "training_runs": _generate_training_runs,
        "run_metrics": _generate_run_metrics,
        "model_versions": _generate_model_versions,
        "served_forecasts": _generate_served_forecasts,
    }
    for table_name, build_rows in builders.items():
        write_table(
            output_dir / f"{table_name}.parquet",
            table_name,
            build_rows(random.Random(table_name)),
        )
    return str(output_dir)
