"""Approximate queries keep estimates within their error bounds and compute exact aggregates correctly."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Row

from pumpcast.queries import monitoring
from pumpcast.queries.common_sql import FEED_CTES, FORECASTS_CTES, build_query
from pumpcast.queries.monitoring_sql import READINGS_CTES
from tests.support import run_sql


def assert_quantiles(
    row, values, percentiles: tuple[int, ...], rank_error: float
) -> None:
    estimates = [row[f"p{percentile}"] for percentile in percentiles]
    assert estimates == sorted(estimates)
    for percentile, estimate in zip(percentiles, estimates):
        assert (values == estimate).any()
        assert np.mean(values < estimate) <= percentile / 100 + rank_error
        assert np.mean(values <= estimate) >= percentile / 100 - rank_error


def test_approx_profile_within_error_bounds(result_of, database):
    period_expr = "unnest([strftime(price_date, '%Y-%m'), 'all']) AS period_name"
    sql = build_query(
        READINGS_CTES, f"SELECT *, {period_expr} FROM readings WHERE price IS NOT NULL"
    )
    groups = dict(
        list(run_sql(database, sql).to_pandas().groupby(["fuel", "period_name"]))
    )
    rows = [Row(**row) for row in result_of(monitoring.approx_profile).to_pylist()]
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        group = groups[row[:2]]
        assert row[2:5] == (len(group), group.price.min(), group.price.max())
        assert row.n_series == pytest.approx(group.series_id.nunique(), rel=0.05, abs=2)
        assert row.n_prices == pytest.approx(group.price.nunique(), rel=0.05, abs=2)
        assert_quantiles(row, group.price, (25, 50, 75, 99), 0.01)


def test_approx_publication_delay_within_error_bounds(result_of, database):
    sql = build_query(
        FEED_CTES,
        """SELECT CAST(date_trunc('month', price_date) AS DATE) AS month_start,
                  CAST(min(landed_at) AS DATE) - price_date AS delay
           FROM records WHERE eu95 IS NOT NULL GROUP BY series_id, price_date""",
    )
    groups = dict(list(run_sql(database, sql).to_pandas().groupby("month_start").delay))
    rows = [
        Row(**row) for row in result_of(monitoring.approx_publication_delay).to_pylist()
    ]
    assert sorted(row.month_start for row in rows) == sorted(groups)
    for row in rows:
        delays = groups[row.month_start]
        assert row[1:4] == (len(delays), (delays > 7).sum(), delays.max())
        assert_quantiles(row, delays, (50, 90, 99), 0.005)


def test_approx_error_by_lead_within_error_bounds(result_of, database):
    sql = build_query(
        FORECASTS_CTES,
        """SELECT target_date - CAST(issued_at AS DATE) AS lead_days, abs(miss) AS error
           FROM forecasts WHERE actual IS NOT NULL""",
    )
    groups = dict(list(run_sql(database, sql).to_pandas().groupby("lead_days").error))
    rows = [
        Row(**row) for row in result_of(monitoring.approx_error_by_lead).to_pylist()
    ]
    assert sorted(row.lead_days for row in rows) == sorted(groups)
    for row in rows:
        errors = groups[row.lead_days]
        assert (row.n_scored, row.mae) == (
            len(errors),
            pytest.approx(errors.mean(), abs=1e-12),
        )
        assert_quantiles(row, errors, (50, 90, 99), 0.005)
