"""Tests that larger micro-batches increase the task count rather than the task size."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from pumpcast.plans.feed import aggregate_published_prices
from pumpcast.queries import common, streams
from pumpcast.session import get_shuffle_partitions
from pumpcast.streaming import prices
from pumpcast.streaming.base import StreamJob
from tests.support import Stopped, assert_same_rows


@pytest.mark.parametrize(
    ("query", "history"),
    [
        (streams.stream_features, "prices"),
        (streams.retrain_on_arrival, "days"),
    ],
)
def test_aggregation_and_write_task_counts_scale_with_batch_size(
    spark, landing, query, history
):
    records_per_task = landing.read("fuel_feed").count() // 20
    original_remember = StreamJob.remember
    captured = {}

    def capture_batch_and_fail(job, token, **batches):
        (stored,) = original_remember(job, token, **{history: batches[history]})
        captured.update(
            tasks=batches[history][0].rdd.getNumPartitions(), days=stored.new
        )
        raise Stopped

    with mock.patch.object(prices, "RECORDS_PER_TASK", records_per_task, create=True):
        with mock.patch.object(
            StreamJob, "remember", capture_batch_and_fail
        ), pytest.raises(StreamingQueryException):
            query(spark, landing.folder)
    assert captured["tasks"] >= 20
    partition_ids = {
        path.rsplit("/part-", 1)[1][:5] for path in captured["days"].inputFiles()
    }
    assert len(partition_ids) > get_shuffle_partitions(captured["days"])
    expected_df = common.load_published_prices(spark, landing.folder)
    assert_same_rows(
        aggregate_published_prices(captured["days"]), expected_df, tolerance=0.0
    )
