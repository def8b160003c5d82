"""Filtering a table by a key set holds the keys in memory, not the table's rows."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from pumpcast.operators import joins
from pumpcast.queries import streams
from pumpcast.streaming import models
from tests.support import Stopped, assert_same_rows, session_options


@pytest.fixture(autouse=True)
def nothing_is_broadcast_by_size(spark):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_retraining_semi_joins_prices_and_quotes_without_sorting(
    spark, landing, capsys
):
    def explain_and_stop(market, settings):
        market.prices.explain()
        market.quotes.explain()
        raise Stopped

    with mock.patch.object(models, "prepare_sets", explain_and_stop), pytest.raises(
        StreamingQueryException
    ):
        streams.retrain_on_arrival(spark, landing.folder)
    plans = capsys.readouterr().out
    assert plans.count("LeftSemi") == 2
    assert "Sort" not in plans


@pytest.mark.parametrize(
    ("hashed_values", "join"),
    [(40, "BroadcastHashJoin"), (39, "ShuffledHashJoin"), (1, "SortMergeJoin")],
)
def test_key_count_changes_join_strategy_but_not_result(
    spark, capsys, hashed_values, join
):
    df = spark.range(600).selectExpr(
        "nullif(id % 50, 0) AS series_id", "id % 2 AS week", "id % 300 AS x"
    )
    keys_df = df.filter("series_id <= 20 OR series_id IS NULL")
    with mock.patch.object(joins, "MAX_HASHED_VALUES", hashed_values, create=True):
        matched_df = joins.KeySet(keys_df, ["series_id", "week"]).pick(df)
    matched_df.explain()
    assert join in capsys.readouterr().out
    assert_same_rows(matched_df, df.filter("series_id <= 20"))
