"""Test the physical plan properties that determine whether queries scale on a cluster."""

from __future__ import annotations

import re

import pytest

from pumpcast.jobs.prepare import read_market
from pumpcast.operators.joins import KeySet
from pumpcast.plans import feed, models
from pumpcast.plans.daily import Market
from pumpcast.plans.features import build_features, prepare_sets
from pumpcast.queries import common, modelling, tracking
from pumpcast.queries.common import SETTINGS
from pumpcast.sources.inputs import Inputs
from pumpcast.sources.splits import SPLITS_TABLE, read_splits
from pumpcast.sources.table import partition_by_bucket, partition_by_quarter
from tests.support import session_options


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with session_options(spark, options):
        yield explain


@pytest.fixture
def market(landing):
    series, records, quotes, rates = map(
        landing.read, ("fuel_series", "fuel_feed", "oil_quotes", "fx_rates")
    )
    return Market(
        series, feed.select_fuel_prices(feed.with_dates(records)), quotes, rates
    )


def test_feature_plan_stays_in_jvm_and_prunes_columns(plan, market):
    plan_text = plan(build_features(market, SETTINGS))
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian|NestedLoop", plan_text
    )
    assert (
        "ReadSchema: struct<series_id:bigint,perioden:string,benzineeuro95_1:double>"
        in plan_text
    )
    assert plan_text.count("fuel_feed.parquet") == 1


def test_dates_are_not_reparsed_in_filters(plan, market):
    assert not re.search(
        r"Filter .*regexp_extract", plan(build_features(market, SETTINGS))
    )


def test_only_bounded_skewed_key_list_is_broadcast(plan, market):
    lines = plan(build_features(market, SETTINGS)).splitlines()
    subplans = [
        lines[i + 1 : i + 4]
        for i, line in enumerate(lines)
        if "BroadcastExchange" in line
    ]
    assert subplans and all(
        "TakeOrderedAndProject(limit=" in "".join(nodes) for nodes in subplans
    )


@pytest.mark.parametrize(
    "step", [models.fit_models, models.holdout_predictions, models.backtest]
)
def test_no_shuffle_between_interpolation_and_fit(plan, market, step):
    plan_text = plan(step(prepare_sets(market, SETTINGS), SETTINGS))
    assert plan_text.count("FlatMapGroupsInArrow") == 1
    assert plan_text.rindex("Window") < plan_text.index("Exchange")


@pytest.mark.parametrize(
    "query",
    [
        modelling.explain_predictions,
        modelling.forecast_overlay,
        modelling.recursive_forecast,
        modelling.auto_arima_forecast,
    ],
)
def test_plan_reusing_daily_prices_scans_feed_once(spark, plan, landing, query):
    result = query(spark, landing.folder)
    result.collect()
    final_plan = plan(result).split("== Initial Plan ==")[0]
    assert final_plan.count("fuel_feed.parquet") == 1


def test_reading_one_split_prunes_partitions(spark, plan, landing):
    splits_table = common.create_workspace_with_splits(spark, landing.folder).table(
        SPLITS_TABLE
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*= test", plan(read_splits(splits_table, "test"))
    )


def test_best_runs_applies_window_group_limit_before_shuffle(spark, plan, landing):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan(tracking.best_runs(spark, landing.folder))
    )


def test_small_key_lookup_uses_predicate_pushdown(spark, plan, workspace):
    table = workspace.keyed_table("t", ["series_id", "price_date"])
    stored_df = table.replace(
        spark.sql("SELECT 1L AS series_id, DATE '2023-03-06' AS price_date")
    )
    assert "EqualTo(price_date,2023-03-06)" in plan(
        table.read(matching=KeySet(stored_df, table.keys))
    )


@pytest.mark.parametrize(
    "partitioning",
    [partition_by_quarter("price_date"), partition_by_bucket("series_id", 8)],
)
def test_history_lookup_prunes_partitions_for_large_key_sets(
    spark, plan, workspace, partitioning
):
    table = workspace.table("t", partitioning)
    df = spark.range(9000).selectExpr(
        "id AS series_id", "DATE '2023-01-01' + int(id % 360) AS price_date"
    )
    for _ in range(2):
        table.append(df)
    partition_value = df.selectExpr(partitioning.sql).first()[0]
    keys_df = df.where(f"{partitioning.sql} = {partition_value}")
    matched_df = table.read(KeySet(keys_df, df.columns))
    assert (
        len(
            re.findall(
                rf"PartitionFilters: \[[^]]*= {partition_value}\)", plan(matched_df)
            )
        )
        == 2
    )
    assert matched_df.count() == 2 * keys_df.count()


def test_unparseable_dates_are_read_from_separate_partition(plan, workspace, landing):
    _, unparseable_df = read_market(workspace, Inputs.landed(landing))
    assert re.search(r"PartitionFilters: \[[^]]*NOT is_dated", plan(unparseable_df))
