"""Quotes are reduced to days in tasks whose number follows the series."""

from __future__ import annotations

from unittest import mock

import pytest

from pumpcast.plans import daily, quotes
from tests.support import Stopped, assert_same_rows, iter_builtin_queries


def test_quotes_are_dealt_out_before_any_day_is_looked_up(landing, capsys):
    conversions = quotes.convert_quotes_at_max(
        landing.read("oil_quotes"), landing.read("fx_rates")
    )
    days = quotes.daily_maxima(conversions, tasks=11)
    days.explain()
    lines = capsys.readouterr().out.splitlines()
    steps = [
        line
        for line in lines
        if "keys=[grade_id" in line or "hashpartitioning(grade_id" in line
    ]
    assert "Exchange" in steps[-1]
    assert all(
        ", 11), REPARTITION_BY_NUM" in line for line in steps if "Exchange" in line
    )
    assert_same_rows(days, quotes.daily_maxima(conversions), tolerance=0.0)


@pytest.mark.parametrize(
    "name",
    [
        "write_splits",
        "promote_models",
        "read_splits",
        "record_runs",
        "train_and_score",
        "score_with_registry",
    ],
)
def test_a_job_reduces_its_quotes_in_tasks_sized_by_its_series(
    spark, landing, monkeypatch, name
):
    query = next(query for query in iter_builtin_queries() if query.__name__ == name)
    counts = []
    monkeypatch.setattr(daily, "SERIES_PER_TASK", 1)

    def count_and_stop(market, pump_days, crude_days, variants):
        counts.append(crude_days.rdd.getNumPartitions())
        raise Stopped

    with mock.patch.object(daily, "gather_by_series", count_and_stop), pytest.raises(
        Stopped
    ):
        query(spark, landing.folder)
    assert min(counts) >= landing.read("fuel_series").count()
