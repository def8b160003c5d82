"""Test readers for raw files, JSON pages and landed tables. Pages are synthetic, some deliberately malformed."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from pumpcast.config import FeedLayout
from pumpcast.jobs import downloads, prepare
from pumpcast.operators.columns import SchemaError
from pumpcast.queries import monitoring, preparation, steps, streams
from pumpcast.queries.common import RUN
from pumpcast.sources.csv_files import scan_csv
from pumpcast.sources.inputs import Inputs
from pumpcast.sources.json_pages import (
    parse_feed_pages,
    parse_metadata,
    scan_json_files,
)
from tests.support import assert_same_rows, collect_sorted_rows


def create_responses_df(spark, *json_texts: str):
    """Create a DataFrame with one row per JSON string, in a new session with default JSON settings."""
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    return session.createDataFrame(
        list(enumerate(json_texts)), "page_id long, json_text string"
    )


def test_csv_columns_are_resolved_by_name_and_cast(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufeffVol.,Price,Date\r\n1K,70.5,"Sep 04, 2023"\r\n"a ""b""",-,\r\n'
    )
    df = scan_csv(spark, str(tmp_path), "Date string, Price double")
    assert collect_sorted_rows(df) == [
        ("1K", 70.5, "Sep 04, 2023"),
        ('a "b"', None, None),
    ]
    with pytest.raises(SchemaError, match="Close"):
        scan_csv(spark, str(tmp_path), "Close double")


def test_json_file_is_read_as_single_page_or_line_delimited(spark, tmp_path):
    (tmp_path / "series_id=7").mkdir()
    (tmp_path / "series_id=7" / "pages").write_text(
        '{"value": [{"ID": 1}]}\n{"value": [{"ID": 2}]}'
    )
    per_file_df, per_line_df = (
        parse_feed_pages(scan_json_files(spark, str(tmp_path), sep))
        for sep in (None, "\n")
    )
    assert collect_sorted_rows(per_file_df.select("series_id", "reason")) == [
        (7, "bad_json")
    ]
    assert collect_sorted_rows(per_line_df.select("series_id", "id")) == [
        (7, 1),
        (7, 2),
    ]


def test_duplicate_json_key_keeps_last_value_regardless_of_session_config(spark):
    page = '{"a": 1, "a": 2, "value": [{"ID": 1, "ID": 7.0, "Key": "x", "Key": "y"}, {"ID": 7.5}]}'
    assert collect_sorted_rows(
        parse_feed_pages(create_responses_df(spark, page)).select("id", "reason")
    ) == [(None, None), (7, None)]
    assert (
        parse_metadata(create_responses_df(spark, page)).first().entries[0].column_key
        == "y"
    )


def test_rejects_trailing_content_after_json_object(spark):
    suffixes = [',"end of the answer"', ',"end of the answer"]', "]", ",1", " {}"]
    records = parse_feed_pages(
        create_responses_df(
            spark, *['{"value": [{"ID": 1}]}' + suffix for suffix in suffixes]
        )
    )
    assert [row.reason for row in records.collect()] == ["bad_json"] * len(suffixes)


def test_json_feed_supports_custom_field_names(workspace, tmp_path):
    records = [
        {"ID": 1, "Dag": " 2023 maandag 6 maart", "Super98": 2},
        {"Dag": "2023 dinsdag 7 maart"},
    ]
    (tmp_path / "feed.jsonl").write_text(
        "\n".join(json.dumps({"value": [record]}) for record in records)
    )
    inputs = Inputs(
        str(tmp_path / "feed.jsonl"),
        "",
        "",
        feed_layout=FeedLayout("Dag", "Super98", ("ID",)),
    )
    prices = prepare.normalize_feed(workspace, inputs)
    assert collect_sorted_rows(prices) == [
        (0, date(2023, 3, 6), 2.0),
        (0, date(2023, 3, 7), None),
    ]
    with pytest.raises(SchemaError, match="super98"):
        prepare.normalize_feed(
            workspace, replace(inputs, feed_layout=FeedLayout("Dag", "super98", ()))
        )


def test_staged_records_can_be_used_as_feed_input(workspace, landing):
    downloads.store_feed_records(
        workspace, landing.pages(), landing.read("feed_metadata"), RUN
    )
    assert not workspace.read("quarantine/feed_members").isEmpty()
    assert not workspace.read("quarantine/feed_metadata").isEmpty()
    staged_inputs = Inputs(workspace.path("staging/feed_members"), "", "")
    expected = downloads.read_feed_pages(workspace, landing.pages(), RUN.token).drop(
        "fetched_at"
    )
    assert_same_rows(prepare.normalize_feed(workspace, staged_inputs), expected)


@pytest.mark.parametrize(
    "query",
    [
        preparation.build_features,
        streams.stream_price_jumps,
        monitoring.monitoring_report,
    ],
)
def test_missing_column_raises_schema_error(spark, awkward_folder, tmp_path, query):
    folder = shutil.copytree(awkward_folder, tmp_path / "copy")
    feed = pq.read_table(folder / "fuel_feed.parquet")
    pq.write_table(feed.drop_columns("benzineeuro95_1"), folder / "fuel_feed.parquet")
    with pytest.raises(SchemaError, match="benzineeuro95_1"):
        query(spark, str(folder))


def test_all_quote_columns_are_suffixed(spark, folder):
    column_names = pq.read_schema(f"{folder}/oil_quotes.parquet").names
    assert len(column_names) == 8
    assert steps.suffix_columns(spark, folder).columns == [
        f"{name}_usd" for name in column_names
    ]
