"""More series make more tasks, and wide or multiplied rows stay out of the shuffles."""

from __future__ import annotations

import re
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from pumpcast.jobs import cycle, training
from pumpcast.operators import arima, lags, profiles, regression
from pumpcast.plans import daily, models, quality, rivals, studies, updates
from pumpcast.plans.daily import Market
from pumpcast.queries import common, tracking
from pumpcast.queries.common import RUN, SETTINGS
from tests.support import (
    Stopped,
    assert_same_rows,
    iter_builtin_queries,
    session_options,
)


@pytest.fixture
def market(landing):
    return Market.landed(landing)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(daily, "SERIES_PER_TASK", 2)


@pytest.fixture
def plan(spark, capsys):
    """A DataFrame's plan as it would be if no table were small enough to broadcast."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


def parse_series_partition_count(text: str) -> int:
    return int(
        re.search(
            r"hashpartitioning\(series_id#\d+L, (\d+)\), REPARTITION_BY_NUM", text
        )[1]
    )


def test_every_replayed_week_adds_tasks(plan, market, small_tasks):
    scores = studies.walk_forward_scores(market, SETTINGS, weeks=8)
    assert parse_series_partition_count(plan(scores)) >= 8 * market.series.count() / 2


def test_ordinary_series_are_placed_by_one_row_each_and_aligned_like_crowded_ones(
    market, monkeypatch
):
    with mock.patch.object(
        daily, "balanced_ranges", wraps=daily.balanced_ranges
    ) as ranges:
        aligned = daily.align_series(market)
    assert ranges.call_args.args[0].count() <= market.series.count()
    monkeypatch.setattr(daily, "CROWDED_SERIES_ROWS", 0)
    assert_same_rows(aligned, daily.align_series(market), tolerance=0.0)


def test_tuning_slides_no_frames_and_sends_its_features_as_one_column(plan, market):
    text = plan(studies.tune_windows(daily.aggregate_daily_maxima(market), SETTINGS))
    assert not re.search(r"RowFrame, -\d+, currentrow", text)
    assert (
        re.search(r"FlatMapGroupsInArrow .*predict\(([^)]*)\)", text)[1].count("#") == 7
    )


@pytest.mark.parametrize("days", [1, 7])
def test_means_of_lags_equal_those_of_a_frame_exactly(spark, monkeypatch, days):
    rows = spark.range(200).selectExpr(
        "id % 2 AS series_id",
        "DATE '2023-01-01' + int(id div 2) AS price_date",
        "sin(nullif(id, 50)) AS x",
    )
    lagged = lags.rolling_mean(rows, ["x"], days)
    monkeypatch.setattr(lags, "MAX_LAGGED_DAYS", 0)
    assert_same_rows(lagged, lags.rolling_mean(rows, ["x"], days), tolerance=0.0)


def test_weekly_cycles_do_not_each_parse_the_feed(spark, plan, landing):
    with mock.patch.object(
        cycle, "weekly_cycle", side_effect=Stopped
    ) as week, pytest.raises(Stopped):
        tracking.continuous_training(spark, landing.folder)
    prices = week.call_args.args[1].prices
    assert "regexp_extract" not in plan(prices)
    assert_same_rows(prices, Market.landed(landing).prices.select(prices.columns))


def test_every_fuel_adds_tasks(plan, market, small_tasks):
    assert (
        parse_series_partition_count(plan(studies.score_all_fuels(market, SETTINGS)))
        >= 3 * market.series.count() / 2
    )


def test_only_days_with_another_fingerprint_are_compared_by_value(spark):
    def days(x: str, y: str):
        day = "DATE '2023-01-01' + int(id % 100) AS price_date"
        return spark.range(400).selectExpr(
            "id div 100 AS series_id", day, f"{x} AS x", f"{y} AS y"
        )

    old = days("if(id = 7, NULL, 1D)", "1D")
    old = old.filter("series_id < 2 OR series_id = 2 AND price_date != '2023-04-08'")
    new = days(
        "CASE id WHEN 150 THEN 2D WHEN 151 THEN 1 + 1e-12 ELSE 1D END",
        "if(id = 7, NULL, 1D)",
    )
    expected = updates.changed_rows(old, new, ["series_id", "price_date"])
    with mock.patch.object(
        updates, "changed_rows", wraps=updates.changed_rows
    ) as compared:
        assert_same_rows(
            updates.find_changed_days(old, new, tasks=2), expected, tolerance=0.0
        )
    assert expected.count() == 103
    assert [side.count() for side in compared.call_args.args[:2]] == [5, 106]


@pytest.mark.parametrize("n_days", [12, 40, 600])
def test_arima_orders_are_solved_together_with_the_same_forecast(monkeypatch, n_days):
    dice = np.random.default_rng(0)
    crude = 80 + dice.normal(size=n_days + 21).cumsum()
    pump = crude[:n_days] / 50 + dice.normal(scale=0.01, size=n_days).cumsum()
    with mock.patch.object(np.linalg, "lstsq", side_effect=AssertionError):
        together = arima.forecast_series(pump, crude)
    monkeypatch.setattr(arima, "_WELL_CONDITIONED", 1.0)
    for name, value in arima.forecast_series(pump, crude).items():
        assert together[name] == pytest.approx(value, rel=1e-10)


def test_an_experiment_folds_its_saved_sets_in_tasks_sized_by_their_rows(
    spark, plan, landing, monkeypatch
):
    monkeypatch.setattr(models, "SET_ROWS_PER_TASK", 500)
    with mock.patch.object(
        models, "with_folds", side_effect=Stopped
    ) as folds, pytest.raises(Stopped):
        training.experiment_run(
            common.create_workspace_with_splits(spark, landing.folder), SETTINGS, RUN
        )
    rows = folds.call_args.args[0]
    assert parse_series_partition_count(plan(rows)) >= rows.count() / 500


def test_the_forest_sorts_its_rows_in_tasks_sized_by_their_number(
    spark, plan, monkeypatch
):
    monkeypatch.setattr(rivals, "SET_ROWS_PER_TASK", 10)
    train = spark.range(300).selectExpr(
        "id AS series_id",
        "DATE '2023-01-01' AS price_date",
        "2D AS eu95",
        "1.9D AS eu95_short_lag",
    )
    with mock.patch.object(rivals.Pipeline, "fit") as fit:
        rivals.train_forest(train, rivals.ForestSettings())
    assert parse_series_partition_count(plan(fit.call_args.args[0])) == 30


def test_feed_quality_and_profiles_get_tasks_by_their_records(
    spark, plan, landing, market, monkeypatch
):
    dated = common.load_dated_feed(spark, landing.folder)
    monkeypatch.setattr(quality, "RECORDS_PER_TASK", dated.count() // 50)
    monkeypatch.setattr(profiles, "MAX_SORTED_ROWS", dated.count() // 50)
    assert (
        parse_series_partition_count(
            plan(quality.feed_quality(market.series, dated, common.MONITOR_SETTINGS))
        )
        >= 50
    )
    assert (
        parse_series_partition_count(
            plan(profiles.profile_columns(dated, ["series_id"], ["lpg_3"]))
        )
        >= 50
    )


def test_saved_rows_reach_their_fit_as_one_list_each(spark, plan):
    rows = spark.range(20).selectExpr(
        "1L AS series_id", "sin(id) AS a", "1D AS b", "2 * sin(id) + 3 AS y"
    )
    fitted = regression.ols_fit_condensed(rows, ["a", "b"], "y", ["series_id"])
    assert re.search(r"condense\(([^)]*)\)", plan(fitted))[1].count("#") == 2
    assert fitted.first()["coefficients"] == pytest.approx([2, 3])


@pytest.mark.parametrize(
    "name",
    [
        "stream_features",
        "prepare_dataset",
        "promote_models",
        "read_splits",
        "record_runs",
        "retrain_on_arrival",
        "train_and_score",
        "write_splits",
        "score_with_registry",
    ],
)
def test_a_job_builds_its_features_in_tasks_sized_by_its_series(
    spark, landing, market, small_tasks, name
):
    query = next(query for query in iter_builtin_queries() if query.__name__ == name)
    gather, counts = daily.gather_by_series, []

    def count_and_stop(*arguments):
        counts.append(gather(*arguments).rdd.getNumPartitions())
        raise Stopped

    with mock.patch.object(daily, "gather_by_series", count_and_stop):
        with pytest.raises((Stopped, StreamingQueryException)):
            query(spark, landing.folder)
    assert (
        min(counts)
        >= market.series.join(market.prices, "series_id", "semi").count() / 2
    )
