"""Tests for batch job outputs, including failure recovery and idempotent reruns."""

from __future__ import annotations

import shutil
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from pumpcast.config import FeedLayout, MetricNames
from pumpcast.jobs import (
    challenger,
    cycle,
    downloads,
    monitoring,
    prepare,
    serving,
    training,
)
from pumpcast.operators.columns import SchemaError
from pumpcast.operators.joins import KeySet
from pumpcast.plans.daily import Market
from pumpcast.plans.features import build_features
from pumpcast.queries import common, modelling
from pumpcast.queries.common import MONITOR_SETTINGS, RUN, SETTINGS
from pumpcast.sources.inputs import Inputs
from pumpcast.sources.landing import Landing
from pumpcast.sources.splits import SPLITS_TABLE, read_splits, read_splits_with_retry
from pumpcast.sources.workspace import Workspace
from pumpcast.tracking import audits
from pumpcast.tracking.metric_log import MetricLog
from pumpcast.tracking.registry import ModelRegistry
from pumpcast.tracking.runs import RunLog
from tests.awkward_tables import INVALID_FEED_DATES, INVALID_QUOTE_DATES
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_sorted_rows,
    fail_before_commit,
)


@pytest.fixture(scope="module")
def saved_sets(spark, awkward_folder) -> str:
    return common.create_workspace_with_splits(spark, awkward_folder).path(SPLITS_TABLE)


def count_values(df, column: str) -> Counter:
    return Counter(row[0] for row in df.select(column).collect())


def count_commits(workspace, table_name: str) -> int:
    return len(list(Path(workspace.path(table_name), "_commits").glob("0*")))


def test_preparation_quarantines_invalid_dates_and_preserves_splits_on_failure(
    workspace, landing
):
    inputs = Inputs.landed(landing)
    initial_df = prepare.prepare_dataset(workspace, inputs, SETTINGS)
    with pytest.raises(Stopped), fail_before_commit(SPLITS_TABLE):
        prepare.prepare_dataset(workspace, inputs, SETTINGS.week_ahead())
    with pytest.raises(prepare.DateParseError):
        prepare.prepare_dataset(workspace, inputs, SETTINGS.week_ahead(), strict=True)
    assert_same_rows(read_splits(workspace.table(SPLITS_TABLE)), initial_df)

    quarantine_counts = count_values(
        workspace.read("quarantine/unreadable_dates").distinct(), "source_table"
    )
    assert (
        quarantine_counts["oil_quotes"]
        == quarantine_counts["fx_rates"]
        == len(INVALID_QUOTE_DATES)
    )
    assert quarantine_counts["fuel_feed"] == len(
        {text and text.strip() for text in INVALID_FEED_DATES}
    )


@pytest.mark.parametrize(
    "layout",
    [
        FeedLayout(date_column="gone"),
        FeedLayout(target_column="gone"),
        FeedLayout(unused_columns=("gone",)),
    ],
)
def test_preparation_fails_if_a_configured_column_is_missing(
    workspace, landing, layout
):
    with pytest.raises(SchemaError, match="gone"):
        prepare.prepare_dataset(
            workspace, replace(Inputs.landed(landing), feed_layout=layout), SETTINGS
        )
    assert not Path(workspace.root).exists()


def test_target_column_is_configurable(workspace, landing):
    inputs = replace(
        Inputs.landed(landing), feed_layout=FeedLayout(target_column="Diesel_2")
    )
    expected_df = Market.landed(landing).prices.selectExpr(
        "series_id", "price_date", "diesel AS eu95"
    )
    assert_same_rows(prepare.normalize_feed(workspace, inputs), expected_df)
    with pytest.raises(prepare.DateParseError):
        prepare.normalize_feed(workspace, inputs, strict=True)


def test_validation_counts_invalid_rows_and_rejects_schema_mismatch(
    spark, workspace, landing, tmp_path
):
    invalid_df = prepare.validate_inputs(workspace, landing)
    counts_df = workspace.read("monitoring/fault_counts")
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        invalid_df.groupBy("source_table", "reason").count()
    )

    landing_copy = Landing(spark, shutil.copytree(landing.folder, tmp_path / "copy"))
    rates = pq.read_table(landing_copy.path("fx_rates"))
    pq.write_table(
        rates.set_column(1, "price", rates["price"].cast("string")),
        landing_copy.path("fx_rates"),
    )
    with pytest.raises(SchemaError, match="price is string, not double"):
        prepare.validate_inputs(workspace, landing_copy)


def test_aligned_series_are_written_in_date_order(workspace, landing):
    files = sorted(
        prepare.export_aligned(workspace, Market.landed(landing)).inputFiles()
    )
    sort_keys = [
        tuple(row.values())[:2]
        for path in files
        for row in pq.read_table(path).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)


def test_incremental_feature_refresh_is_idempotent_and_matches_full_rebuild(
    workspace, landing
):
    market = Market.landed(landing)
    since = date(2023, 3, 1)
    prepare.store_features(workspace, market.known_before(since), SETTINGS)
    assert not prepare.refresh_features(workspace, market, SETTINGS, since).isEmpty()
    assert prepare.refresh_features(workspace, market, SETTINGS, since).isEmpty()
    assert_same_rows(
        workspace.read("prepared/features"), build_features(market, SETTINGS)
    )


def test_reading_splits_retries_three_times(workspace, saved_sets):
    table = workspace.table(saved_sets)
    splits_df = table.read()
    with mock.patch.object(table, "read", side_effect=[OSError()] * 3 + [splits_df]):
        assert (
            read_splits_with_retry(table, pause_seconds=0).count() == splits_df.count()
        )
    with mock.patch.object(
        table, "read", side_effect=[OSError()] * 4 + [splits_df]
    ), pytest.raises(OSError):
        read_splits_with_retry(table, pause_seconds=0)


def test_training_rejects_splits_with_missing_feature(workspace, saved_sets):
    workspace.table(SPLITS_TABLE).replace(workspace.read(saved_sets).drop("oil_delta"))
    with pytest.raises(SchemaError, match="oil_delta"):
        training.train_and_score(workspace, SETTINGS, RUN)


@pytest.mark.parametrize("stopped_at", ["models", "scores", "metrics"])
def test_resumed_training_run_logs_and_registers_once(
    workspace, saved_sets, stopped_at
):
    with pytest.raises(Stopped), fail_before_commit(stopped_at):
        training.train_and_score(workspace, SETTINGS, RUN, saved_sets)
    n_scored = training.train_and_score(workspace, SETTINGS, RUN, saved_sets).count()
    assert set(
        count_values(workspace.read("tracking/models"), "series_id").values()
    ) == {1}
    assert workspace.read("tracking/reports").count() == n_scored
    assert (
        count_values(workspace.read("tracking/runs"), "run_status")["FINISHED"]
        == n_scored
    )
    assert count_values(workspace.read("tracking/metrics"), "metric") == dict.fromkeys(
        ["mean-absolute-error", "mean-squared-error", "r2-score"], n_scored
    )


def test_each_run_adds_model_version_and_metrics(workspace, saved_sets):
    for run_key in ("monday", "tuesday"):
        training.train_and_score(
            workspace, SETTINGS, replace(RUN, key=run_key), saved_sets
        )
    versions_df = (
        ModelRegistry(workspace)
        .versions()
        .select("run_key", "model_version")
        .distinct()
    )
    assert collect_sorted_rows(versions_df) == [("monday", 1), ("tuesday", 2)]
    assert set(count_values(MetricLog(workspace).current(), "run_key")) == {
        "monday",
        "tuesday",
    }


def test_jobs_sharing_run_key_each_write_once(workspace, landing, saved_sets):
    market = Market.landed(landing)
    run = replace(RUN, metric_names=MetricNames("it's MAE", "`mse`", "r.2"))
    for _ in range(2):
        training.train_and_score(workspace, SETTINGS, run, saved_sets, market.series)
        training.experiment_run(workspace, SETTINGS, run, saved_sets)
        training.tune_windows(workspace, market, SETTINGS, run)
    assert [
        count_commits(workspace, f"tracking/{name}")
        for name in ("metrics", "models", "runs")
    ] == [3, 2, 3]
    runs_df = RunLog(workspace).runs()
    metrics_df = MetricLog(workspace).entries()
    assert set(count_values(metrics_df, "metric")) == {
        "it's MAE",
        "`mse`",
        "r.2",
        "rmse",
        "cv-rmse",
    }
    assert metrics_df.join(runs_df, "run_id", "anti").isEmpty()
    tuning_errors = dict(
        collect_sorted_rows(
            runs_df.filter("job = 'tune'").select("series_id", "error_text")
        )
    )
    assert (tuning_errors[1], tuning_errors[7]) == (
        None,
        "too few rows to cross-validate",
    )

    training_runs_df = runs_df.filter("job = 'train' AND ended_at > started_at")
    training_errors = dict(
        collect_sorted_rows(training_runs_df.select("series_id", "error_text"))
    )
    assert len(training_errors) == market.series.count()
    assert [training_errors[series_id] for series_id in (1, 7, 13, 14)] == [
        None,
        "too few complete train rows",
        "no complete test row",
        "no day has both a pump and a crude price",
    ]
    assert "r.2" in count_values(audits.rank_best_runs(runs_df, metrics_df), "metric")


def test_scoring_rejects_models_with_mismatched_forecast_horizon(workspace, landing):
    prepare.prepare_dataset(
        workspace, Inputs.landed(landing), replace(SETTINGS, predict_days=7)
    )
    n_trained = training.train_and_score(workspace, SETTINGS, RUN).count()
    features_df = build_features(Market.landed(landing), SETTINGS)
    versions_df = ModelRegistry(workspace).versions()
    assert serving.score_with_registry(
        workspace, features_df, versions_df, RUN.model_name, SETTINGS
    ).isEmpty()
    assert count_values(workspace.read("serving/rejected_models"), "reason") == {
        "other_predict_days": n_trained
    }


def test_resumed_weekly_cycle_serves_once_with_complete_lineage(workspace, landing):
    market = Market.landed(landing)
    previous_df = cycle.weekly_cycle(
        workspace, market, replace(SETTINGS, as_of=date(2023, 9, 6)), RUN
    )
    with pytest.raises(Stopped), fail_before_commit("served_forecasts"):
        cycle.weekly_cycle(workspace, market, SETTINGS, RUN)
    n_served = (
        previous_df.count()
        + cycle.weekly_cycle(workspace, market, SETTINGS, RUN).count()
    )
    for table in (
        "tracking/models",
        "tracking/runs",
        "serving/deployments",
        "serving/served_forecasts",
    ):
        assert count_commits(workspace, table) == 2

    lineage_df = workspace.read("monitoring/served_lineage")
    assert count_values(lineage_df, "lineage") == {"complete": n_served}
    assert all(
        workspace.table(path).exists() for path in count_values(lineage_df, "data_path")
    )
    performance_df = workspace.read("monitoring/served_performance")
    n_scored, n_pending = performance_df.groupBy().sum("n_scored", "n_pending").first()
    assert n_scored > 0 and n_scored + n_pending == n_served


def test_unscored_versions_are_recorded_with_reason(workspace, landing):
    ModelRegistry(workspace).adopt(landing.read("model_versions"))
    scores_df = serving.evaluate_registry(workspace, Market.landed(landing), SETTINGS)
    reason_counts = count_values(workspace.read("serving/unscored_models"), "reason")
    assert {"no_data", "not_finite", "unknown_feature"} <= set(reason_counts)
    assert reason_counts.total() == scores_df.filter("outcome != 'scored'").count()


def test_experiment_rerun_does_not_duplicate_fits_or_predictions(workspace, saved_sets):
    for _ in range(2):
        stages_df = training.experiment_run(workspace, SETTINGS, RUN, saved_sets)
    fits_df = workspace.read("tracking/fits").filter(
        "series_id = 1 AND durbin_watson IS NOT NULL"
    )
    assert count_values(fits_df, "fold") == dict.fromkeys([None, 0, 1, 2, 3, 4], 1)
    prediction_keys_df = workspace.read("tracking/predictions").select(
        "series_id", "price_date"
    )
    assert prediction_keys_df.count() == prediction_keys_df.distinct().count()
    assert collect_sorted_rows(
        workspace.read("tracking/models").select("features").distinct()
    ) == [(list(SETTINGS.features),)]
    metrics_df = (
        MetricLog(workspace).current().select("series_id", "variant", "metric_value")
    )
    assert collect_sorted_rows(metrics_df) == collect_sorted_rows(
        stages_df.select("series_id", "stage", "rmse")
    )


def test_week_ahead_study_saves_chart(spark, workspace, landing):
    training.week_ahead_study(workspace, Inputs.landed(landing), SETTINGS)
    assert_same_rows(
        workspace.read("study/chart"), modelling.forecast_overlay(spark, landing.folder)
    )


def test_window_search_logs_every_parameter_combination(workspace, landing):
    training.tune_windows(workspace, Market.landed(landing), SETTINGS, RUN)
    variants = count_values(MetricLog(workspace).current(), "variant")
    assert len(variants) == 9 and "rolling_days=3,short_lag_days=14" in variants


def test_reloaded_forest_produces_same_predictions(workspace, saved_sets):
    original_df = challenger.nonlinear_challenger(workspace, RUN, saved_sets)
    with mock.patch.object(challenger, "train_forest", side_effect=AssertionError):
        reloaded_df = challenger.nonlinear_challenger(workspace, RUN, saved_sets)
    assert_same_rows(reloaded_df, original_df, tolerance=0)
    logged_params = MetricLog(workspace).current().first().variant.split(",")
    assert {"max_depth=6", "max_learned_move=0.25", "damping=0.5"} <= set(logged_params)
    finished_runs_df = (
        RunLog(workspace).runs().filter("run_status = 'FINISHED'").select("run_id")
    )
    assert_same_rows(
        finished_runs_df, MetricLog(workspace).entries().select("run_id").distinct()
    )


def test_forest_depends_only_on_training_rows(workspace, saved_sets):
    splits_df = workspace.read(saved_sets)
    modified_df = splits_df.withColumn(
        "eu95", expr("if(split = 'test', 99, eu95)")
    ).repartition(3)
    workspace.table(SPLITS_TABLE).replace(modified_df)
    first_run_df = challenger.nonlinear_challenger(workspace, RUN, saved_sets)
    second_run_df = challenger.nonlinear_challenger(
        workspace, replace(RUN, key="altered")
    )
    assert_same_rows(second_run_df.drop("actual"), first_run_df.drop("actual"))


def test_invalid_downloads_are_quarantined_and_resume_skips_completed_stages(
    spark, workspace, landing
):
    tables = list(
        map(landing.read, ("fuel_series", "feed_pages", "quote_files", "fx_rates"))
    )
    with pytest.raises(Stopped), fail_before_commit("models"):
        downloads.downloads_to_scores(workspace, *tables, SETTINGS, RUN)
    scores_df = downloads.downloads_to_scores(workspace, *tables, SETTINGS, RUN)
    assert_same_rows(scores_df, modelling.downloads_to_scores(spark, landing.folder))
    assert (
        count_commits(workspace, SPLITS_TABLE)
        == count_commits(workspace, "staging/feed_pages")
        == 1
    )
    pages_df, files_df = (
        workspace.read(f"quarantine/{name}") for name in ("feed_pages", "quote_files")
    )
    assert count_values(pages_df, "reason") == {
        "bad_json": 8,
        "no_list": 4,
        "bad_date": 6,
    }
    assert count_values(files_df, "reason") == {
        "bad_header": 5,
        "bad_quoting": 3,
        "wrong_field_count": 3,
        "bad_date": 3,
    }


def test_feed_upsert_preserves_data_on_failure_and_is_idempotent(workspace, landing):
    landed_df = Market.landed(landing).prices
    pages_df = landing.read("feed_pages")
    with pytest.raises(Stopped), fail_before_commit("quarantine/feed_pages"):
        downloads.upsert_feed(workspace, landed_df, pages_df, RUN)
    snapshot = workspace.read("prices/pump").toArrow()
    with pytest.raises(Stopped), fail_before_commit("prices/pump"):
        downloads.upsert_feed(workspace, landed_df, pages_df, RUN)
    assert_same_rows(workspace.read("prices/pump"), snapshot)

    merged_df = downloads.upsert_feed(workspace, landed_df, pages_df, RUN).select(
        "series_id", "price_date", "eu95"
    )
    older_pages_df = pages_df.filter("fetched_at < '2023-09-25'")
    rerun_df = downloads.upsert_feed(
        workspace, landed_df, older_pages_df, replace(RUN, key="again")
    )
    assert set(count_values(rerun_df, "outcome")) == {"kept"}
    assert_same_rows(
        workspace.read("prices/pump").drop("fetched_at").dropna(), merged_df
    )


def test_resumed_weekly_refresh_merges_and_registers_once(spark, workspace, landing):
    inputs = (
        Market.landed(landing),
        landing.read("feed_pages"),
        landing.read("quote_files"),
    )
    settings = replace(SETTINGS, as_of=modelling.NEXT_REFRESH)
    with pytest.raises(Stopped), fail_before_commit("scores"):
        downloads.weekly_refresh(workspace, *inputs, settings, RUN)
    scores_df = downloads.weekly_refresh(workspace, *inputs, settings, RUN)
    assert (
        count_commits(workspace, "prices/pump"),
        count_commits(workspace, "tracking/models"),
    ) == (2, 1)
    rerun_df = downloads.weekly_refresh(
        workspace, *inputs, settings, replace(RUN, key="again")
    )
    assert_same_rows(rerun_df, scores_df)


def test_second_weekly_refresh_ingests_newly_landed_data(
    spark, workspace, landing, tmp_path
):
    market = Market.landed(landing)
    download_dfs = (landing.read("feed_pages"), landing.read("quote_files"))
    settings = replace(SETTINGS, as_of=modelling.NEXT_REFRESH)
    fresh_workspace = Workspace(spark, tmp_path / "fresh")
    downloads.weekly_refresh(
        workspace, market.known_before(date(2023, 6, 1)), *download_dfs, settings, RUN
    )
    second_run_df = downloads.weekly_refresh(
        workspace, market, *download_dfs, settings, replace(RUN, key="second")
    )
    assert_same_rows(
        second_run_df,
        downloads.weekly_refresh(fresh_workspace, market, *download_dfs, settings, RUN),
    )
    for table in ("prices/pump", "prices/quote_lines"):
        assert collect_sorted_rows(
            workspace.read(table).distinct()
        ) == collect_sorted_rows(fresh_workspace.read(table).distinct())


def test_second_quote_upsert_ingests_newly_landed_data(
    spark, workspace, landing, tmp_path
):
    landed_df = landing.read("oil_quotes")
    files_df = landing.read("quote_files")
    fresh_workspace = Workspace(spark, tmp_path / "fresh")
    downloads.upsert_quotes(
        workspace, landed_df.filter("landed_at < '2023-06-01'"), files_df, RUN
    )
    downloads.upsert_quotes(workspace, landed_df, files_df, replace(RUN, key="second"))
    downloads.upsert_quotes(fresh_workspace, landed_df, files_df, RUN)
    assert_same_rows(
        workspace.read("prices/crude"), fresh_workspace.read("prices/crude")
    )


def test_rejected_models_are_recorded_with_reason(workspace, landing):
    features_df = build_features(Market.landed(landing), SETTINGS).drop("eu95_delta")
    versions_df = landing.read("model_versions")
    serving.score_with_registry(
        workspace, features_df, versions_df, RUN.model_name, SETTINGS
    )
    assert dict(
        collect_sorted_rows(
            workspace.read("serving/rejected_models").select("series_id", "reason")
        )
    ) == {
        1: "unknown_feature",
        2: "repeated_feature",
        4: "unknown_feature",
        8: "unequal_lengths",
        12: "unknown_feature",
        77: "unknown_feature",
    }
    assert set(count_values(workspace.read("serving/predictions"), "series_id")) == {
        3,
        6,
    }


def test_only_promoted_models_are_registered_and_deployed(
    workspace, landing, saved_sets
):
    ModelRegistry(workspace).adopt(landing.read("model_versions"))
    with pytest.raises(Stopped), fail_before_commit("deployments"):
        serving.promote_models(workspace, SETTINGS, RUN, saved_sets)
    decisions_df = serving.promote_models(workspace, SETTINGS, RUN, saved_sets)
    live_versions_df = decisions_df.select("series_id", "live_version", "promoted")
    assert set(count_values(live_versions_df, "promoted")) == {True, False}
    registered_df = workspace.read("tracking/models").filter("run_key = 'new'")
    assert collect_sorted_rows(
        registered_df.select("series_id", "model_version")
    ) == collect_sorted_rows(live_versions_df.filter("promoted").drop("promoted"))
    rerun_df = serving.promote_models(
        workspace, SETTINGS, replace(RUN, key="again"), saved_sets
    )
    assert set(count_values(rerun_df, "promoted")) == {False}
    deployed_df = workspace.read("serving/deployments").drop("model_name")
    assert collect_sorted_rows(deployed_df) == collect_sorted_rows(
        live_versions_df.drop("promoted")
    )


def test_publishing_overwrites_only_forecasts_with_same_origin(
    spark, workspace, landing
):
    market = Market.landed(landing)
    previous_df = serving.publish_forecasts(
        workspace, market, replace(SETTINGS, as_of=date(2023, 9, 13))
    )
    serving.publish_forecasts(workspace, market, SETTINGS)
    series_keys = KeySet(spark.sql("SELECT 1L AS series_id"), ["series_id"])
    serving.publish_forecasts(workspace, market.only(series_keys), SETTINGS)
    origin_counts = count_values(workspace.read("serving/forecasts"), "origin")
    assert origin_counts == {
        date(2023, 9, 3): previous_df.count(),
        date(2023, 9, 10): 14,
    }


def test_monitoring_report_overwrites_previous_report(workspace, landing):
    strict_status_df = monitoring.write_monitoring_report(
        workspace, landing, SETTINGS, MONITOR_SETTINGS
    )
    lenient_settings = replace(
        MONITOR_SETTINGS, max_weekly_mae=100.0, max_deviations=1000.0
    )
    lenient_status_df = monitoring.write_monitoring_report(
        workspace, landing, SETTINGS, lenient_settings
    )
    assert workspace.read("monitoring/anomalies").isEmpty()
    assert_same_rows(
        workspace.read("monitoring/alerts"), lenient_status_df.filter("is_stale")
    )
    assert (
        lenient_status_df.filter("alert").count()
        < strict_status_df.filter("alert").count()
    )
