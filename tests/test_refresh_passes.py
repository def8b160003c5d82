"""Building and refreshing the feature table parses the feed only once."""

from __future__ import annotations

import pytest
from pyspark import StorageLevel

from pumpcast.jobs import prepare
from pumpcast.plans import daily
from pumpcast.queries import preparation
from pumpcast.queries.common import SETTINGS
from pumpcast.queries.preparation import LAST_REFRESH
from tests.scans import EDGE_CASE_FEEDS, file_scans, with_edge_case_feed
from tests.support import Stopped, assert_same_rows


def test_build_and_refresh_scan_feed_once(spark, landing):
    with file_scans(spark) as scans:
        assert preparation.refresh_features(spark, landing.folder).collect()
    assert sum("perioden" in columns for columns, _ in scans) == 1


def test_parsed_prices_are_persisted_to_disk_and_unpersisted_on_error(landing):
    with pytest.raises(Stopped), daily.parsed_once(
        daily.Market.landed(landing)
    ) as market:
        assert market.prices.storageLevel == StorageLevel.DISK_ONLY
        raise Stopped
    assert market.prices.storageLevel == StorageLevel.NONE


@pytest.mark.parametrize("kind", EDGE_CASE_FEEDS)
def test_refresh_matches_separate_jobs_on_edge_case_feeds(
    spark, workspace, landing, tmp_path, kind
):
    edge_case_landing = with_edge_case_feed(landing, kind, tmp_path / "odd")
    market = daily.Market.landed(edge_case_landing)
    prepare.store_features(workspace, market.known_before(LAST_REFRESH), SETTINGS)
    expected = prepare.refresh_features(workspace, market, SETTINGS, LAST_REFRESH)
    changes = preparation.refresh_features(spark, edge_case_landing.folder)
    assert_same_rows(changes, expected.select(changes.columns), tolerance=0.0)
