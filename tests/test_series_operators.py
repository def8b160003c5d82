"""Tests for calendar filling, lag features, cross-validation splits and schema-validated projections."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pumpcast.operators import columns
from pumpcast.operators.calendar import (
    fill_calendar,
    interpolate_linear,
    resample_daily,
)
from pumpcast.operators.lags import add_lag_features, rolling_mean
from pumpcast.operators.splits import mark_folds, time_series_folds
from pumpcast.plans.daily import Market, aggregate_daily_maxima
from pumpcast.plans.features import interpolate_days
from tests.support import assert_same_rows, collect_sorted_rows


def day(number: int) -> date:
    return date(2023, 1, 1) + timedelta(number)


def series(spark, values: dict[int, float | None]):
    rows = [(1, day(offset), value) for offset, value in values.items()]
    return spark.createDataFrame(rows, "series_id long, price_date date, x double")


def test_resample_daily_takes_max_per_column(spark):
    rows = [
        (datetime(2023, 1, 1, 0), 1.0, 9.0),
        (datetime(2023, 1, 1, 23), 2.0, math.nan),
        (datetime(2023, 1, 3, 12), math.inf, None),
    ]
    readings_df = spark.createDataFrame(rows, "at timestamp_ntz, a double, b double")
    daily_df = resample_daily(readings_df, ["a", "b"], keys=(), date_col="at")
    assert collect_sorted_rows(daily_df) == [(day(0), 2.0, 9.0), (day(2), None, None)]
    assert collect_sorted_rows(fill_calendar(daily_df, (), "at"))[1] == (
        day(1),
        None,
        None,
    )


def test_interpolation_keeps_leading_nulls_and_forward_fills_trailing_nulls(spark):
    filled_df = interpolate_linear(
        series(spark, {0: None, 1: 1.0, 2: None, 4: 4.0, 6: None}), ["x"]
    )
    assert [row[2] for row in collect_sorted_rows(filled_df)] == [
        None,
        1,
        2,
        3,
        4,
        4,
        4,
    ]
    assert [row[3] for row in collect_sorted_rows(filled_df)] == [
        False,
        False,
        True,
        True,
        False,
        True,
        True,
    ]


def test_interpolation_uses_observations_outside_date_range(spark):
    sparse_df = series(spark, {-50_000: -50_000.0, 50_000: 50_000.0})
    filled_df = interpolate_linear(sparse_df, ["x"], start=day(1), end=day(2))
    assert collect_sorted_rows(filled_df) == [
        (1, day(1), 1.0, True),
        (1, day(2), 2.0, True),
    ]


def test_interpolation_extends_calendar_to_end_date(spark):
    filled_df = interpolate_linear(
        series(spark, {0: 5.0}), ["x"], end=day(2), extend=True
    )
    assert [row[1:3] for row in collect_sorted_rows(filled_df)] == [
        (day(n), 5.0) for n in range(3)
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(st.integers(1, 3), st.integers(0, 60)),
        st.none() | st.floats(-100, 100),
        min_size=5,
    )
)
def test_interpolation_and_rolling_mean_match_pandas(spark, readings):
    rows = [
        (series_id, day(offset), value)
        for (series_id, offset), value in readings.items()
    ]
    sparse_df = spark.createDataFrame(rows, "series_id long, price_date date, x double")
    actual = rolling_mean(
        interpolate_linear(sparse_df, ["x"]).drop("x_imputed"), ["x"], 3
    )

    pdf = pd.DataFrame(rows, columns=sparse_df.columns).astype(
        {"price_date": "M8[s]", "x": float}
    )
    expected = {}
    for series_id, group in pdf.groupby("series_id"):
        x = group.set_index("price_date").x.sort_index().asfreq("D").interpolate()
        expected[series_id] = pd.DataFrame({"x": x, "x_smoothed": x.rolling(3).mean()})
    assert_same_rows(actual, pd.concat(expected, names=["series_id"]).reset_index())


def test_lag_features_on_linear_series(spark):
    smoothed_df = rolling_mean(
        series(spark, {n: float(n) for n in range(30)}), ["x"], 7
    )
    rows = collect_sorted_rows(
        add_lag_features(smoothed_df, ["x"], horizon=14, spacing=7)
    )
    for n, (*_, mean, short_lag, long_lag, delta) in enumerate(rows):
        assert mean == (n - 3 if n >= 6 else None)
        assert short_lag == (n - 17 if n >= 20 else None)
        assert (long_lag, delta) == ((n - 24, -7) if n >= 27 else (None, None))


def test_join_resample_and_interpolate_match_hand_computed_values(spark):
    pump_prices = {-1: 2.00, 0: 2.01, 1: 2.02, 3: 2.06, 4: 2.07}
    quotes = [
        (7, "1/1/2023", 88.0),
        (7, "1/4/2023", 91.3),
        (7, "1/4/2023", 90.2),
        (7, "1/5/2023", 95.0),
    ]
    market = Market(
        spark.createDataFrame([(1, 7)], "series_id long, grade_id long"),
        series(spark, pump_prices).withColumnRenamed("x", "eu95"),
        spark.createDataFrame(quotes, "grade_id long, date_text string, price double"),
        spark.createDataFrame(
            [("1/1/2023", 1.1), ("1/4/2023", 1.1)], "date_text string, price double"
        ),
    )
    dates, oil, petrol = zip(
        *collect_sorted_rows(
            interpolate_days(aggregate_daily_maxima(market)).select(
                "price_date", "oil", "eu95"
            )
        )
    )
    assert dates == tuple(map(day, range(5)))
    assert oil == (80, 81, 82, 83, 83)
    assert petrol == pytest.approx((2.01, 2.02, 2.04, 2.06, 2.07))


def create_train_df(spark, lengths: list[int]):
    rows = [(length, day(n), "train") for length in lengths for n in range(length)]
    return spark.createDataFrame(rows, "series_id long, price_date date, split string")


def test_folds_use_expanding_window_with_gap(spark):
    folds = time_series_folds(create_train_df(spark, [604, 5, 42])).toPandas()
    assert set(folds.series_id) == {604}
    date_ranges = folds.groupby(["fold_role", "fold"]).price_date.agg(
        ["min", "max", "size"]
    )
    for fold, start in enumerate([104, 204, 304, 404, 504]):
        assert tuple(date_ranges.loc["train", fold]) == (
            day(0),
            day(start - 8),
            start - 7,
        )
        assert tuple(date_ranges.loc["validate", fold]) == (
            day(start),
            day(start + 99),
            100,
        )


def test_mark_folds_matches_time_series_folds(spark):
    train_df = create_train_df(spark, list(range(1, 40)))
    expanded_df = time_series_folds(train_df, n_folds=3, gap=2)
    train_counts = (
        expanded_df.where("fold_role = 'train'").groupBy("series_id", "fold").count()
    )
    expected = expanded_df.where("fold_role = 'validate'").join(
        train_counts, ["series_id", "fold"]
    )
    actual = mark_folds(train_df, n_folds=3, gap=2).where("fold IS NOT NULL")
    key_cols = ["series_id", "price_date", "fold"]
    assert collect_sorted_rows(
        actual.select(*key_cols, "n_fit")
    ) == collect_sorted_rows(expected.select(*key_cols, "count"))


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: columns.drop_columns(df, ["gone"]),
        lambda df: columns.rename_columns(df, {"gone": "y"}),
        lambda df: columns.select_columns(df, ["x", "gone"]),
        lambda df: columns.drop_incomplete(df, ["gone"]),
        lambda df: columns.require_schema(df, "gone double"),
    ],
)
def test_missing_column_raises_schema_error(spark, operation):
    with pytest.raises(columns.SchemaError, match="gone"):
        operation(series(spark, {}))


def test_type_mismatch_raises_schema_error(spark):
    with pytest.raises(columns.SchemaError, match="x is double, not string"):
        columns.require_schema(series(spark, {}), "x string")


def test_drop_incomplete_removes_null_and_nan_rows(spark):
    df = series(spark, {0: None, 1: math.nan, 2: 0.0})
    assert collect_sorted_rows(columns.drop_incomplete(df)) == [(1, day(2), 0.0)]


def test_slice_dates_is_inclusive_and_sort_by_date_orders_rows(spark):
    sliced_df = columns.slice_dates(
        series(spark, dict.fromkeys([4, 1, 3, 0, 2], 1.0)), day(1), day(3)
    )
    assert [row.price_date for row in columns.sort_by_date(sliced_df).collect()] == [
        day(1),
        day(2),
        day(3),
    ]
