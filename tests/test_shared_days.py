"""Experiments share one scan of the market data and get the same splits as when prepared separately."""

from __future__ import annotations

from unittest import mock

import pytest

from pumpcast.jobs import prepare, training
from pumpcast.plans.daily import Market
from pumpcast.plans.features import prepare_sets
from pumpcast.queries import tracking
from pumpcast.queries.common import SETTINGS
from pumpcast.sources.splits import read_splits, write_splits
from tests.scans import EDGE_CASE_FEEDS, file_scans, with_edge_case_feed
from tests.support import Stopped, assert_same_rows


def test_experiments_scan_market_once_and_reuse_cache_without_shuffle(
    spark, landing, capsys
):
    def explain_and_write(table, splits_df):
        capsys.readouterr()
        splits_df.explain()
        return write_splits(table, splits_df)

    with mock.patch.object(prepare, "write_splits", explain_and_write), file_scans(
        spark
    ) as scans:
        with mock.patch.object(
            training, "train_and_score", side_effect=Stopped
        ), pytest.raises(Stopped):
            tracking.record_runs(spark, landing.folder)
    assert sum("perioden" in columns for columns, _ in scans) == 1
    assert sum("grade_id,date_text" in columns for columns, _ in scans) == 1

    plan_above_cache = capsys.readouterr().out.split("InMemoryTableScan")[0]
    assert "Window" in plan_above_cache and "Exchange" not in plan_above_cache


@pytest.mark.parametrize("kind", EDGE_CASE_FEEDS)
def test_splits_from_shared_scan_match_separately_prepared_splits(
    workspace, landing, tmp_path, kind
):
    market = Market.landed(with_edge_case_feed(landing, kind, tmp_path / "odd"))
    experiments = {"fortnight": SETTINGS, "week": SETTINGS.week_ahead()}
    prepare.prepare_experiments(workspace, market, experiments)
    for data_path, settings in experiments.items():
        actual = read_splits(workspace.table(data_path))
        expected = prepare_sets(market, settings)
        assert_same_rows(actual, expected, tolerance=0.0)
        assert (
            actual.schema["price_date"].metadata
            == expected.schema["price_date"].metadata
        )
