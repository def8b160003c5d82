"""Tests that skew-handling code paths return the same rows as the standard implementations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnull,
    percentile,
    spark_partition_id,
)

from pumpcast.operators import joins
from pumpcast.operators.drift import kolmogorov_smirnov
from pumpcast.operators.profiles import profile_columns
from pumpcast.operators.totals import running_totals
from pumpcast.plans.daily import Market, align_series
from tests.support import assert_same_rows, collect_sorted_rows, session_options

MANY_SMALL_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    with session_options(spark, MANY_SMALL_PARTITIONS):
        yield


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(0)
    keys = [1] * 3000 + [2] * 500 + [3] * 50 + [4] + [None] * 200
    rows = [
        (
            n,
            key,
            rng.choice([None, 1.0, *[rng.gauss(0, 1)] * 8]),
            None if key == 2 else float(n % 3),
        )
        for n, key in enumerate(keys)
    ]
    return spark.createDataFrame(rows, "id long, key long, x double, y double")


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(1, "a"), (1, "b"), (3, "c"), (9, "d"), (None, "e")]
    return spark.createDataFrame(rows, "key long, label string")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("salted_keys", [1, 100])
def test_salted_join_matches_regular_join(
    readings, labels, how, salted_keys, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", salted_keys)
    salted_df = joins.salted_join(
        readings, labels, ["key"], ["id"], how, rows_per_slice=100
    )
    assert_same_rows(salted_df, readings.join(labels, "key", how))


def test_salted_join_distributes_skewed_key_across_partitions(readings, labels):
    salted_df = joins.salted_join(readings, labels, ["key"], ["id"], rows_per_slice=50)
    partition_sizes = [
        row["count"]
        for row in salted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_salted_join_distributes_null_keys_across_partitions(readings, labels):
    unmatched_df = joins.salted_join(
        readings.filter("key IS NULL"), labels, ["key"], ["id"], "left"
    )
    partition_sizes = [
        row["count"]
        for row in unmatched_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_align_series_distributes_skewed_date_across_ordered_partitions(spark):
    date_expr = "DATE '2023-03-06' + int(if(id < 1500, 0, id - 1550))"
    market = Market(
        spark.sql("SELECT 1L AS series_id, 7L AS grade_id"),
        spark.range(1600).selectExpr(
            "1L AS series_id", f"{date_expr} AS price_date", "double(id % 5) AS eu95"
        ),
        spark.range(600).selectExpr(
            "7L AS grade_id", "'03/06/2023' AS date_text", "80D AS price"
        ),
        spark.sql("SELECT '03/06/2023' AS date_text, 1.25D AS price"),
    )
    by_partition = align_series(market).groupBy(spark_partition_id())
    _, partition_sizes, min_dates, max_dates = zip(
        *collect_sorted_rows(
            by_partition.agg(count("*"), F.min("price_date"), F.max("price_date"))
        )
    )
    assert (
        sum(partition_sizes) == 1501 * 600 + 99
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
    assert all(end <= start for end, start in zip(max_dates, min_dates[1:]))


def test_fan_out_join_matches_inner_join_and_balances_partitions(
    spark, readings, labels
):
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        joined_df = joins.fan_out_join(readings, labels, ["key"], members_per_slice=50)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
    assert_same_rows(joined_df, readings.join(labels, "key"))


@pytest.mark.parametrize("listed_values", [0, 200])
def test_key_set_returns_same_rows_with_or_without_in_list(
    readings, labels, listed_values, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", listed_values)
    assert_same_rows(
        joins.KeySet(labels, ["key"]).pick(readings), readings.filter("key IN (1, 3)")
    )
    assert joins.KeySet(labels.limit(0), ["key"]).pick(readings).isEmpty()


def test_running_totals_match_window_aggregation(readings):
    window = Window.partitionBy("key")
    expected_df = readings.withColumns(
        {
            "id_so_far": F.sum("id").over(window.orderBy("x")),
            "id_total": F.sum("id").over(window),
        }
    )
    assert_same_rows(running_totals(readings, ["key"], "x", ["id"]), expected_df)


@pytest.mark.parametrize("max_sorted_rows", [0, 100, 10_000])
def test_column_profiles_are_independent_of_sort_threshold(readings, max_sorted_rows):
    keyed_df = readings.filter("key IS NOT NULL")
    expected_df = (
        keyed_df.unpivot("key", ["x", "y"], "column_name", "v")
        .groupBy("key", "column_name")
        .agg(
            count("*").alias("n_rows"),
            avg(isnull("v").cast("int")).alias("missing_share"),
            *[
                expr(f"{name}(v) AS {name}")
                for name in ("min", "max", "mean", "stddev")
            ],
            *[percentile("v", n / 4).alias(f"q{n}") for n in (1, 2, 3)],
        )
    )
    actual_df = profile_columns(
        keyed_df, ["key"], ["x", "y"], max_sorted_rows=max_sorted_rows
    )
    assert_same_rows(actual_df, expected_df)


def test_kolmogorov_smirnov_handles_tied_values(spark):
    baseline = [1.0, 2.0, 2.0, 3.0]
    current = [2.0, 2.0, 3.0, 5.0]
    rows = (
        [(None, x, True) for x in baseline]
        + [(None, x, False) for x in current]
        + [("one", 1.0, True)]
    )
    samples_df = spark.createDataFrame(rows, "area string, x double, old boolean")
    distances_df = kolmogorov_smirnov(samples_df, ["area"], "x", col("old"))
    assert collect_sorted_rows(distances_df) == [(None, 4, 4, 0.25, 1.0)]
