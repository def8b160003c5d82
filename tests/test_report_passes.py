"""The monitoring report avoids count-only scans of the feed and matches the standalone queries."""

from __future__ import annotations

from functools import partial
from unittest import mock

import pytest

from pumpcast.files import materialize_with_count
from pumpcast.jobs.monitoring import write_monitoring_report
from pumpcast.operators import profiles
from pumpcast.queries import monitoring
from pumpcast.queries.common import MONITOR_SETTINGS, SETTINGS
from tests.scans import EDGE_CASE_FEEDS, file_scans, with_edge_case_feed
from tests.support import assert_same_rows


@pytest.mark.parametrize("n_rows", [0, 50])
def test_materialize_with_count_returns_rows_and_row_count(spark, n_rows):
    df = (
        spark.range(n_rows).selectExpr("nullif(id % 3, 0) AS key").repartition(4, "key")
    )
    materialized_df, row_count = materialize_with_count(df)
    assert row_count == n_rows
    assert_same_rows(materialized_df, df)


def test_detects_skewed_months_without_count_only_scan(
    spark, workspace, landing, monkeypatch
):
    expected = monitoring.profile_columns(spark, landing.folder)
    monkeypatch.setattr(
        profiles,
        "profile_columns",
        partial(profiles.profile_columns, max_sorted_rows=30),
    )
    with mock.patch.object(
        profiles, "exact_quantiles", wraps=profiles.exact_quantiles
    ) as quantiles_spy:
        with file_scans(spark) as scans:
            write_monitoring_report(workspace, landing, SETTINGS, MONITOR_SETTINGS)
    assert quantiles_spy.called
    assert_same_rows(workspace.read("monitoring/profiles"), expected)

    n_records = landing.read("fuel_feed").count()
    full_scans = [columns for columns, n_rows in scans if n_rows == n_records]
    assert full_scans and all("benzineeuro95_1" in columns for columns in full_scans)


@pytest.mark.parametrize("kind", EDGE_CASE_FEEDS)
def test_report_matches_quality_and_profile_queries_on_edge_cases(
    spark, workspace, landing, tmp_path, kind
):
    edge_case = with_edge_case_feed(landing, kind, tmp_path / "odd")
    write_monitoring_report(workspace, edge_case, SETTINGS, MONITOR_SETTINGS)
    assert_same_rows(
        workspace.read("monitoring/quality"),
        monitoring.feed_quality(spark, edge_case.folder),
    )
    assert_same_rows(
        workspace.read("monitoring/profiles"),
        monitoring.profile_columns(spark, edge_case.folder),
    )
