"""The feed snapshot is written without buffering an input split in memory."""

from __future__ import annotations

from unittest import mock

from pumpcast.jobs.prepare import load_feed_snapshot
from pumpcast.operators.columns import trim_strings
from pumpcast.plans import feed
from pumpcast.sources.inputs import Inputs
from pumpcast.sources.table import Table
from tests.support import assert_same_rows, session_options

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_snapshot_uses_concurrent_writers_without_changing_caller_session(
    spark, workspace, landing
):
    with session_options(
        spark,
        {
            MAX_CONCURRENT_WRITERS_KEY: "0",
            "spark.sql.parquet.compression.codec": "gzip",
        },
    ):
        with mock.patch.object(
            Table, "replace", autospec=True, side_effect=Table.replace
        ) as replace_spy:
            snapshot_df = load_feed_snapshot(workspace, Inputs.landed(landing))
        assert (
            int(
                replace_spy.call_args.args[1].sparkSession.conf.get(
                    MAX_CONCURRENT_WRITERS_KEY
                )
            )
            > 2
        )
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"
    assert snapshot_df.sparkSession is spark
    assert all(path.endswith(".gz.parquet") for path in snapshot_df.inputFiles())
    expected = feed.with_dates(trim_strings(landing.read("fuel_feed")))
    assert_same_rows(
        snapshot_df,
        expected.selectExpr("*", "price_date IS NOT NULL AS is_dated"),
        tolerance=0.0,
    )
