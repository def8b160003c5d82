"""Streaming results match batch results despite out-of-order input and restarts after a failure."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pumpcast.queries import modelling, streams_sql
from pumpcast.queries.common import RUN, SETTINGS
from pumpcast.sources.landing import SCHEMAS, Landing
from pumpcast.sources.table import Table
from pumpcast.streaming.alerts import PerformanceAlerts, PriceJumpAlerts
from pumpcast.streaming.models import FeatureUpdates, Retraining
from pumpcast.streaming.prices import DailyMaxima, PageIngest, QuoteConversion
from tests.awkward_tables import LATE_FETCH, write_table
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    run_sql,
    session_options,
    fail_before_commit,
)

NUM_CHUNKS = 3


@pytest.fixture(autouse=True)
def as_with_large_tables(spark, monkeypatch):
    monkeypatch.setattr(Table, "MAX_PARTS", 1)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


class IncrementalLandingFolder(Landing):
    """A copy of a landing zone whose streamed tables are delivered in randomly assigned chunks."""

    def __init__(self, source: Landing, folder: Path, streamed_tables):
        super().__init__(source.spark, folder)
        self.tables = {
            name: pq.read_table(source.path(name)) for name in streamed_tables
        }
        for name in SCHEMAS:
            Path(self.path(name)).mkdir(parents=True)
            if name not in streamed_tables:
                shutil.copy(source.path(name), self.path(name))

    def deliver(self, chunk_index: int) -> None:
        for name, table in self.tables.items():
            row_indices = np.random.default_rng(0).permutation(len(table))[
                chunk_index::NUM_CHUNKS
            ]
            pq.write_table(
                table.take(row_indices), Path(self.path(name), f"{chunk_index}.parquet")
            )

    def deliver_price(self, series_id: int, date_text: str, price: float) -> None:
        path = Path(self.path("fuel_feed"), f"{series_id} {date_text} {price}.parquet")
        write_table(
            path,
            "fuel_feed",
            [(series_id, 0, date_text, price, None, None, LATE_FETCH)],
        )


def run_with_restart(make_job, landing: IncrementalLandingFolder, failing_table: str):
    initial_df = make_job().catch_up()
    landing.deliver(0)
    assert initial_df.isEmpty() and initial_df.dtypes == make_job().catch_up().dtypes
    landing.deliver(1)
    with pytest.raises(StreamingQueryException, match="Stopped"), fail_before_commit(
        failing_table
    ):
        make_job().catch_up()
    landing.deliver(2)
    return make_job().catch_up(files_per_batch=1)


@pytest.mark.parametrize(
    ("kind", "extras", "stopped_at", "sql"),
    [
        (PageIngest, [], "prices/pump", streams_sql.STREAM_INGEST_PAGES),
        (DailyMaxima, [], "days", streams_sql.STREAM_DAILY_MAX),
        (QuoteConversion, [], "converted", streams_sql.STREAM_CONVERT_QUOTES),
        (QuoteConversion, [], "rates", streams_sql.STREAM_CONVERT_QUOTES),
        (FeatureUpdates, [SETTINGS], "features", streams_sql.STREAM_FEATURES),
        (PerformanceAlerts, [], "weeks", streams_sql.STREAM_PERFORMANCE_ALERTS),
        (PriceJumpAlerts, [], "alerts", streams_sql.STREAM_PRICE_JUMPS),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_stream_matches_batch_after_restart(
    workspace, landing, tmp_path, kind, extras, stopped_at, sql
):
    stream_landing = IncrementalLandingFolder(
        landing, tmp_path / "landing", kind.sources
    )
    result = run_with_restart(
        lambda: kind(workspace, stream_landing, *extras), stream_landing, stopped_at
    )
    assert_same_rows(result, run_sql(connect_duckdb(landing.folder), sql))


def test_replaying_committed_batch_is_idempotent(workspace, landing):
    job = DailyMaxima(workspace, landing)
    for _ in range(2):
        job.process("batch-0", landing.read("fuel_feed"))
    assert_same_rows(
        job.result(),
        run_sql(connect_duckdb(landing.folder), streams_sql.STREAM_DAILY_MAX),
    )


def test_stream_fails_when_tables_exist_without_checkpoint(workspace, landing):
    job = DailyMaxima(workspace, landing)
    job.process("batch-0", landing.read("fuel_feed"))
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        job.catch_up()


def test_retraining_matches_batch_models_and_refits_only_updated_series(
    workspace, landing, tmp_path
):
    stream_landing = IncrementalLandingFolder(
        landing, tmp_path / "landing", Retraining.sources
    )
    job = Retraining(workspace, stream_landing, SETTINGS, RUN)
    result = run_with_restart(lambda: job, stream_landing, "quarantine/fuel_feed")
    expected = modelling.ols_fit(workspace.spark, landing.folder)
    assert_same_rows(result.drop("model_version"), expected.drop("matrix_rank"), 1e-8)

    versions_before = collect_sorted_rows(
        job.registry.versions().select("series_id", "model_version")
    )
    assert [version for series_id, version in versions_before if series_id == 2] == [
        1,
        2,
        3,
    ]
    stream_landing.deliver_price(2, "2023 maandag 6 maart", 9.0)
    stream_landing.deliver_price(3, "onbekend", 9.0)
    job.catch_up()
    versions_after = collect_sorted_rows(
        job.registry.versions().select("series_id", "model_version")
    )
    assert versions_after == sorted([*versions_before, (2, 4)])
    assert (
        job.workspace.read("quarantine/fuel_feed").filter("series_id = 3").count() == 1
    )
    finished_runs = workspace.read("tracking/runs").filter("run_status = 'FINISHED'")
    assert_same_rows(
        finished_runs.select("run_id"), job.registry.versions().select("run_id")
    )
    assert workspace.table(finished_runs.first().data_path).exists()


def test_late_arriving_price_retracts_jump_alert(workspace, landing, tmp_path):
    stream_landing = IncrementalLandingFolder(
        landing, tmp_path / "landing", PriceJumpAlerts.sources
    )
    job = PriceJumpAlerts(workspace, stream_landing)
    stream_landing.deliver_price(1, "2023 maandag 6 maart", 2.00)
    stream_landing.deliver_price(1, "2023 woensdag 8 maart", 2.16)
    assert [row.eu95 for row in job.catch_up().collect()] == [2.16]
    stream_landing.deliver_price(1, "2023 dinsdag 7 maart", 2.08)
    assert job.catch_up().isEmpty()


@pytest.mark.parametrize(
    ("kind", "extras", "history"),
    [
        (DailyMaxima, [], "days"),
        (PriceJumpAlerts, [], "prices"),
        (PerformanceAlerts, [], "prices"),
        (FeatureUpdates, [SETTINGS], "prices"),
        (Retraining, [SETTINGS, RUN], "days"),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_micro_batch_reads_only_affected_partitions(
    workspace, landing, tmp_path, kind, extras, history
):
    stream_landing = IncrementalLandingFolder(
        landing, tmp_path / "landing", kind.sources
    )
    job = kind(workspace, stream_landing, *extras)
    stream_landing.deliver(0)
    stream_landing.deliver_price(2, "2023 maandag 6 maart", 1.9)
    job.catch_up()

    key_filters = [("series_id", "=", 2), ("price_date", "=", date(2023, 3, 6))]
    partition_dirs = Path(job.workspace.path(history)).glob("*/_part=*")
    unaffected_dirs = [
        path
        for path in partition_dirs
        if not pq.read_table(path, filters=key_filters).num_rows
    ]
    assert len(unaffected_dirs) > 3
    for file in (file for path in unaffected_dirs for file in path.glob("*.parquet")):
        file.write_text("corrupted on purpose, so that opening it fails the batch")
    stream_landing.deliver_price(2, "2023 maandag 6 maart", 9.0)
    job.start().awaitTermination()
